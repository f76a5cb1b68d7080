"""Pivot bounded matrix slices to wide format for spreadsheets and single-machine tools, and unpivot them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.errors import TooLargeError
from ratinglab.operators.joins import lookup

MAX_COLUMNS = 2000


def pivot_wide(
    cells: DataFrame, rows: DataFrame, columns: DataFrame, value: str
) -> DataFrame:
    """Pivot to one row per id in ``rows`` and one column, named by its id, per id in ``columns``. Missing cells are 0.

    ``rows`` and ``columns`` are single-column DataFrames of distinct ids. ``cells`` has one row per cell, with those
    two key columns and ``value``.
    """
    (row_key,), (col_key,) = rows.columns, columns.columns
    col_ids = sorted(col_id for (col_id,) in columns.limit(MAX_COLUMNS + 1).collect())
    if len(col_ids) > MAX_COLUMNS:
        raise TooLargeError(f"A wide table is limited to {MAX_COLUMNS} columns.")
    cell_maps_df = (
        lookup(lookup(cells, rows, row_key, "left_semi"), columns, col_key, "left_semi")
        .groupBy(row_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(col_key, value))).alias("listed")
        )
    )
    ids_sql = ", ".join(f"{col_id}L" for col_id in col_ids)
    zero_filled_sql = (
        f"transform(array({ids_sql}), id -> nvl(try_element_at(listed, id), 0D))"
    )
    return (
        rows.join(cell_maps_df, row_key, "left")
        .selectExpr(row_key, f"{zero_filled_sql} AS filled")
        .selectExpr(
            row_key,
            *(f"filled[{idx}] AS `{col_id}`" for idx, col_id in enumerate(col_ids)),
        )
    )


def unpivot_long(wide_df: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Unpivot a wide DataFrame to (``row``, ``column``, ``value``), parsing its column names as ids."""
    col_ids = [name for name in wide_df.columns if name != row]
    ids_sql, values_sql = (
        ", ".join(template.format(col_id) for col_id in col_ids)
        for template in ("{}L", "`{}`")
    )
    pairs_sql = f"arrays_zip(cast(array({ids_sql}) AS array<bigint>), cast(array({values_sql}) AS array<double>))"
    return wide_df.selectExpr(row, f"inline({pairs_sql}) AS ({column}, {value})")
