"""Pairwise dot products and distances for a bounded number of matrix rows.

The output is quadratic in the row count, which is limited to ``MAX_ROWS``. The column count is unbounded.
Rows are split into bands and columns are hashed into slices; each task multiplies two bands within one slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.errors import TooLargeError
from ratinglab.matrix.arrays import group_by_index, pack, sum_packed, unpack
from ratinglab.matrix.sparse import SparseMatrix

# A square matrix of doubles with this many rows takes 288 MB.
MAX_ROWS = 6000

_FEWEST_BANDS = 3
_MOST_ROWS_PER_BAND = 750
_CELLS_PER_SLICE = 4_000_000
_DENSE_COLUMNS_AT_A_TIME = 2048
# Relative tolerance: a squared distance within this fraction of the summed squared norms is rounding error.
_CANCELLATION = 8e-15


@dataclass(frozen=True)
class RowProducts:
    """The upper triangle of the Gram matrix of the rows, stored as ``tiles`` (first, second, data).

    ``first`` and ``second`` are the start offsets of a tile's two bands in the sorted ``ids``. ``data`` holds the dot
    products and, if requested, the shared cell counts as a second layer.
    """

    ids: np.ndarray
    energies: np.ndarray
    tiles: DataFrame

    def collect(self) -> np.ndarray:
        """Collect the full symmetric Gram matrix to the driver."""
        products = np.zeros((len(self.ids), len(self.ids)))
        for start_a, start_b, data in zip(*self.tiles.toArrow().columns):
            tile = unpack(data.as_buffer())[0]
            rows, cols = (
                slice(start.as_py(), start.as_py() + n)
                for start, n in zip((start_a, start_b), tile.shape)
            )
            products[rows, cols], products[cols, rows] = tile, tile.T
        return products


def row_products(
    matrix: SparseMatrix,
    only: DataFrame | None = None,
    count_shared: bool = False,
    against: DataFrame | None = None,
) -> RowProducts:
    """Compute pairwise dot products of all rows, or ``only`` those in a subset of the row summary.

    If a second, disjoint subset ``against`` is given, only pairs across the two are computed, and its ids come last.
    """
    subsets = [
        matrix.rows.summary if only is None else only,
        *([] if against is None else [against]),
    ]
    tables = [
        subset.select("id", "energy").limit(MAX_ROWS + 1).toArrow().sort_by("id")
        for subset in subsets
    ]
    ids, sq_norms = (
        np.concatenate([table[name].to_numpy() for table in tables])
        for name in ("id", "energy")
    )
    if len(ids) > MAX_ROWS:
        raise TooLargeError(
            f"Products between all rows are limited to {MAX_ROWS} rows."
        )
    band_size = max(1, min(_MOST_ROWS_PER_BAND, math.ceil(len(ids) / _FEWEST_BANDS)))
    n_left = tables[0].num_rows
    edges = [
        *range(0, n_left, band_size),
        *range(n_left, len(ids), band_size),
        len(ids),
    ]
    n_bands = max(1, len(edges) - 1)
    n_left_bands = math.ceil(n_left / band_size)
    n_slices = max(1, math.ceil(matrix.n_cells / _CELLS_PER_SLICE))

    def multiply_bands(cells: pa.Table) -> pa.Table:
        bands = [
            slice(*edges[cells[band_col][0].as_py() :][:2])
            for band_col in ("low", "high")
        ]
        start_a, start_b = (band.start for band in bands)
        tile = _tile(
            *(cells[name].to_numpy() for name in ("position", "col", "value")),
            *bands,
            count_shared,
        )
        key_cols = (
            pa.array([key], pa.int32())
            for key in (start_a, start_b, cells["part"][0].as_py())
        )
        return pa.table(
            [*key_cols, pa.array([pack(tile)], pa.binary())],
            ["first", "second", "part", "data"],
        )

    index = {
        "row": ids,
        "position": np.arange(len(ids)),
        "band": np.repeat(np.arange(len(edges) - 1), np.diff(edges)),
    }
    index_df = matrix.cells.sparkSession.createDataFrame(pa.table(index))
    n_tiles = n_bands * (n_bands + 1) // 2
    replicated_df = (
        matrix.cells.join(F.broadcast(index_df), "row")
        .selectExpr(
            "band",
            "position",
            "col",
            "value",
            f"int(pmod(xxhash64(col), {n_slices})) AS part",
        )
        .selectExpr("*", f"explode(sequence(0, {n_bands - 1})) AS other")
        .selectExpr(
            "* EXCEPT (band, other)",
            "least(band, other) AS low",
            "greatest(band, other) AS high",
        )
        .where(
            "true"
            if against is None
            else f"low < {n_left_bands} AND high >= {n_left_bands}"
        )
        .selectExpr(
            "*", f"int(part * {n_tiles} + high * (high + 1) div 2 + low) AS task"
        )
    )
    grouped = group_by_index(replicated_df, "task", n_tiles * n_slices)
    partial_tiles_df = grouped.applyInArrow(
        multiply_bands, "first int, second int, part int, data binary"
    )
    return RowProducts(
        ids,
        sq_norms,
        sum_packed(partial_tiles_df, ["first", "second"], n_slices).drop("part"),
    )


def distances_from_products(
    products: np.ndarray, sq_norms_a: np.ndarray, sq_norms_b: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances from dot products and the squared norms of both sets of vectors."""
    sq_norm_sums = sq_norms_a + sq_norms_b
    sq_distances = sq_norm_sums - 2 * products
    sq_distances[sq_distances <= _CANCELLATION * sq_norm_sums] = 0.0
    return np.sqrt(sq_distances, out=sq_distances)


def pairwise_distances(
    matrix: SparseMatrix,
    count_shared: bool = False,
    only: DataFrame | None = None,
    against: DataFrame | None = None,
) -> DataFrame:
    """Return the ``distance``, and optionally ``n_shared``, for each pair of rows with ``id_a`` < ``id_b``.

    If both subsets are given (see ``row_products``), ``id_a`` comes from ``only`` and ``id_b`` from ``against``.
    """
    products = row_products(matrix, only, count_shared, against)
    ids, sq_norms = products.ids, products.energies

    def explode_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start_a, start_b, data in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            tile = unpack(data.as_buffer())
            rows, cols = (
                start.as_py() + np.arange(n)
                for start, n in zip((start_a, start_b), tile.shape[1:])
            )
            distances = distances_from_products(
                tile[0], sq_norms[rows, None], sq_norms[cols]
            )
            a, b = np.nonzero(rows[:, None] < cols)
            pairs = {"id_a": ids[rows[a]], "id_b": ids[cols[b]]}
            shared_counts = (
                {"n_shared": tile[1, a, b].astype(np.int64)} if count_shared else {}
            )
            yield pa.record_batch(
                {**pairs, **shared_counts, "distance": distances[a, b]}
            )

    schema = f"id_a bigint, id_b bigint, {'n_shared bigint,' if count_shared else ''} distance double"
    return products.tiles.mapInArrow(explode_tiles, schema)


def summarize_distances(matrix: SparseMatrix, pairs_df: DataFrame) -> DataFrame:
    """Return each row's ``norm`` and the min (``nearest``), mean and max (``farthest``) of its pairwise distances."""
    stats_df = (
        pairs_df.selectExpr("stack(2, id_a, id_b) AS id", "distance")
        .groupBy("id")
        .agg(
            F.expr("min(distance) AS nearest"),
            F.expr("avg(distance) AS mean_distance"),
            F.expr("max(distance) AS farthest"),
        )
    )
    return matrix.rows.summary.selectExpr("id", "sqrt(energy) AS norm").join(
        stats_df, "id", "left"
    )


def _tile(
    row_idx: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    band_a: slice,
    band_b: slice,
    count_shared: bool,
) -> np.ndarray:
    """Compute the dot products between two row bands, processing their shared columns in dense chunks."""
    band_masks = [
        (band.start <= row_idx) & (row_idx < band.stop) for band in (band_a, band_b)
    ]
    shared_cols = np.intersect1d(*(columns[band_mask] for band_mask in band_masks))
    col_idx = np.where(
        np.isin(columns, shared_cols), np.searchsorted(shared_cols, columns), -1
    )
    layers = np.stack([values, np.ones_like(values)]) if count_shared else values[None]
    tile = np.zeros(
        (len(layers), band_a.stop - band_a.start, band_b.stop - band_b.start)
    )
    for start in range(0, len(shared_cols), _DENSE_COLUMNS_AT_A_TIME):
        width = min(_DENSE_COLUMNS_AT_A_TIME, len(shared_cols) - start)
        chunks = []
        for band, band_mask in zip((band_a, band_b), band_masks):
            mask = band_mask & (start <= col_idx) & (col_idx < start + width)
            chunks.append(np.zeros((len(layers), band.stop - band.start, width)))
            chunks[-1][:, row_idx[mask] - band.start, col_idx[mask] - start] = layers[
                :, mask
            ]
        tile += chunks[0] @ chunks[1].mT
    return tile
