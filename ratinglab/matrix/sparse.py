"""A labelled matrix as a table of its listed cells. Unlisted cells are real zeros."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.numeric import round_for_ranking
from ratinglab.operators.joins import lookup
from ratinglab.operators.ranking import with_row_numbers
from ratinglab.operators.sizing import repartition_by_size
from ratinglab.session import concurrently
from ratinglab.sources.scratch import is_materialized, transfer_ownership, materialize


@dataclass(frozen=True)
class Axis:
    """The rows, or the columns, of a matrix.

    ``summary`` has one row per ``id`` with its ``n_cells``, their ``total`` and ``variance``, their sum of squares
    ``energy``, and a ``fingerprint`` that is the same for equal vectors.
    """

    name: str
    summary: DataFrame
    size: int


@dataclass(frozen=True)
class SparseMatrix:
    """``cells`` (row, col, value), with the two axes, the number of listed cells and their sum of squares."""

    cells: DataFrame
    rows: Axis
    columns: Axis
    n_cells: int
    energy: float

    @classmethod
    def from_cells(
        cls, df: DataFrame, row: str, column: str, value: str
    ) -> SparseMatrix:
        """Store a table with one row per cell, labelled by two integer ids, and summarise its axes.

        A table that is stored already is not copied: the matrix takes it over.
        """
        typed = df.selectExpr(
            f"bigint({row}) AS row",
            f"bigint({column}) AS col",
            f"double({value}) AS value",
        )
        cells = (
            transfer_ownership(typed, df)
            if is_materialized(df)
            else materialize(typed, compression="zstd")
        )
        (rows, n_cells, energy), (columns, _, _) = concurrently(
            df.sparkSession,
            lambda: _summarize(cells, row, "row", "col"),
            lambda: _summarize(cells, column, "col", "row"),
        )
        return cls(cells, rows, columns, n_cells, energy)

    def transposed(self) -> SparseMatrix:
        """The same cells with rows and columns swapped. Nothing is computed."""
        cells = self.cells.selectExpr("col AS row", "row AS col", "value")
        return SparseMatrix(cells, self.columns, self.rows, self.n_cells, self.energy)


def row_means(matrix: SparseMatrix) -> DataFrame:
    """Each row's id and ``row_mean`` over all columns."""
    mean = f"try_divide(total, {matrix.columns.size}L)"
    return matrix.rows.summary.selectExpr(
        f"id AS {matrix.rows.name}", f"{mean} AS row_mean"
    )


def column_spread(matrix: SparseMatrix) -> DataFrame:
    """Per column: ``n_rated`` cells, ``col_mean`` and ``col_sd`` over all rows, and the overall ``mean_col_sd``."""
    height = f"{matrix.rows.size}D"
    # Squared deviations within the listed cells, plus those between their mean and the zeros.
    squares = (
        f"n_cells * variance + total * total * (1 / n_cells - try_divide(1, {height}))"
    )
    spread = matrix.columns.summary.selectExpr(
        f"id AS {matrix.columns.name}",
        "n_cells AS n_rated",
        f"try_divide(total, {height}) AS col_mean",
        f"sqrt(try_divide({squares}, {height} - 1)) AS col_sd",
    )
    return spread.withColumn("mean_col_sd", spread.agg(F.avg("col_sd")).scalar())


def column_index(matrix: SparseMatrix) -> DataFrame:
    """``col_no``, counting from 0 by ascending id, with the column's id."""
    numbered = with_row_numbers(matrix.columns.summary.select("id"), ["id"])
    return numbered.selectExpr(
        "int(place - 1) AS col_no", f"id AS {matrix.columns.name}"
    )


def row_vectors(matrix: SparseMatrix, index: DataFrame) -> DataFrame:
    """Each row as a sparse vector under a ``column_index``: its id, n_columns, col_nos, values and row_mean.

    This is an export format, in which a row has to be one record. The products, decompositions and clusterings of
    this package work on cells instead and never assemble a row.
    """
    width = matrix.columns.size
    numbered = lookup(
        matrix.cells, index.withColumnRenamed(matrix.columns.name, "col"), "col"
    )
    # Lists that were begun before the shuffle would be larger than their cells, and would need a sort of their own.
    return (
        repartition_by_size(numbered, "row")
        .groupBy("row")
        .agg(
            F.expr("sort_array(collect_list(struct(col_no, value))) AS entries"),
            F.expr("sum(value) AS total"),
        )
        .selectExpr(
            f"row AS {matrix.rows.name}",
            f"int({width}) AS n_columns",
            "entries.col_no AS col_nos",
            "entries.value AS values",
            f"try_divide(total, {width}L) AS row_mean",
        )
    )


def _summarize(
    cells: DataFrame, name: str, own: str, other: str
) -> tuple[Axis, int, float]:
    rounded = round_for_ranking(F.col("value"), 12)
    summary = materialize(
        cells.groupBy(F.col(own).alias("id")).agg(
            F.expr("count(*) AS n_cells"),
            F.expr("sum(value) AS total"),
            F.expr("var_pop(value) AS variance"),
            F.expr("sum(value * value) AS energy"),
            F.bit_xor(
                F.when(rounded != 0, F.xxhash64(other, rounded)).otherwise(0)
            ).alias("fingerprint"),
        )
    )
    size, n_cells, energy = summary.selectExpr(
        "count(*)", "nvl(sum(n_cells), 0)", "nvl(sum(energy), 0D)"
    ).first()
    return Axis(name, summary, size), n_cells, energy
