"""The fifth model stage: subtract a low-rank approximation of the training residuals."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.numeric import dot_product
from ratinglab.matrix.krylov import each_vector, remaining_error
from ratinglab.matrix.projection import project_rows
from ratinglab.matrix.sparse import SparseMatrix
from ratinglab.matrix.svd import (
    GramSvd,
    IterativeSvd,
    gram_svd,
    iterative_svd,
    spectrum,
)
from ratinglab.models.cohorts import top_keys_by_error
from ratinglab.models.evaluation import rmse
from ratinglab.operators.joins import enrich, lookup, prefilter_by_keys, sparse_lookup
from ratinglab.operators.sampling import sample_keys_uniform
from ratinglab.session import create_local_table
from ratinglab.sources.schemas import PAIR_KEYS
from ratinglab.sources.scratch import is_materialized, materialize
from ratinglab.sources.versions import Version, save_tables

# Size and approximation rank of the block of highest-error users and movies.
N_WORST_USERS = 6000
N_WORST_MOVIES = 1000
RANK = 500
# Size, seed and approximation rank of the block of randomly sampled users.
N_RANDOM_USERS = 6000
RANDOM_SEED = 4
RANDOM_RANK = 1000
# Singular values at or below this fraction of the largest are dropped from spectra and saved factors.
SPECTRUM_FLOOR = 1e-3

_ERROR_TOLERANCE = 0.01
_VECTOR_TOLERANCE = 0.05


def compute_residual_cells(
    scored: DataFrame, users: DataFrame | None = None, movies: DataFrame | None = None
) -> DataFrame:
    """Compute the mean ``residual`` per (user, movie) pair, optionally filtered to the given users and movies."""
    for selected_ids, key in ((users, "user_id"), (movies, "movie_id")):
        if selected_ids is not None:
            scored = lookup(scored, selected_ids.select(key), key, "left_semi")
    return scored.groupBy(*PAIR_KEYS).agg(F.expr("avg(residual) AS residual"))


def select_worst_block(
    scored: DataFrame, n_users: int = N_WORST_USERS, n_movies: int = N_WORST_MOVIES
) -> DataFrame:
    """Return cells for the highest-error users and movies, ranked independently. Scans ``scored`` three times."""
    return compute_residual_cells(
        scored,
        top_keys_by_error(scored, "user_id", n_users),
        top_keys_by_error(scored, "movie_id", n_movies),
    )


def sample_random_block(scored: DataFrame) -> DataFrame:
    """Return all residual cells for a seeded uniform sample of users."""
    return compute_residual_cells(
        scored, sample_keys_uniform(scored, "user_id", N_RANDOM_USERS, RANDOM_SEED)
    )


def build_residual_matrix(cells: DataFrame) -> SparseMatrix:
    """Build a sparse user-by-movie matrix from residual cells."""
    return SparseMatrix.from_cells(cells, "user_id", "movie_id", "residual")


@dataclass(frozen=True)
class Correction:
    """A block's ``matrix``, its retained singular ``values`` and its ``estimates`` (user_id, movie_id, estimate)."""

    matrix: SparseMatrix
    values: np.ndarray
    estimates: DataFrame

    @property
    def energy_share(self) -> float | None:
        """The fraction of the block's sum of squares captured by the approximation."""
        return (
            float(np.sum(self.values**2)) / self.matrix.energy
            if self.matrix.energy
            else None
        )

    def apply(self, rows: DataFrame, base: str = "base") -> DataFrame:
        """Add ``in_block`` and ``prediction``: the ``base`` column minus the pair's estimate, without re-clamping.

        If ``rows`` is materialized, only rows that may belong to the block are shuffled.
        """
        return _subtract_estimates(
            rows,
            self.estimates,
            base,
            sparse_lookup if is_materialized(rows) else lookup,
        )

    def report(self, **splits: DataFrame) -> DataFrame:
        """Return split, n, n_in_block, rmse_before and rmse_after per materialized split with rating and ``base``."""
        split_metrics = (
            _subtract_estimates(rows, self.estimates, "base", sparse_lookup).agg(
                F.lit(name).alias("split"),
                F.expr("count(*) AS n"),
                F.expr("count_if(in_block) AS n_in_block"),
                rmse("base").alias("rmse_before"),
                rmse("prediction").alias("rmse_after"),
            )
            for name, rows in splits.items()
        )
        return reduce(DataFrame.union, split_metrics)


def compute_iterative_svd(matrix: SparseMatrix, rank: int) -> IterativeSvd:
    """Compute the truncated SVD for a correction when both matrix dimensions grow with the data."""
    return iterative_svd(
        matrix,
        rank,
        tolerance=_ERROR_TOLERANCE,
        measure=remaining_error,
        precision=np.float32,
    )


def fit_correction(
    cells: DataFrame,
    query_pairs: DataFrame,
    rank: int = RANK,
    decompose: Callable[[SparseMatrix, int], GramSvd | IterativeSvd] = gram_svd,
) -> Correction:
    """Compute low-rank estimates for a block's cells and the ``query_pairs`` whose user and movie are both in it."""
    cells = materialize(cells)
    for key in PAIR_KEYS:
        query_pairs = lookup(
            query_pairs.select(*PAIR_KEYS),
            cells.select(key).distinct(),
            key,
            "left_semi",
        )
    # Missing cells are implicitly 0, so adding explicit zeros for the query pairs does not change the matrix.
    padded_cells = cells.unionByName(query_pairs.withColumn("residual", F.lit(0.0)))
    matrix = build_residual_matrix(
        padded_cells.groupBy(*PAIR_KEYS).agg(F.expr("sum(residual) AS residual"))
    )
    svd = decompose(matrix, rank)
    return Correction(
        matrix, svd.values, materialize(svd.estimates().toDF(*PAIR_KEYS, "estimate"))
    )


def build_factor_tables(svd: GramSvd | IterativeSvd) -> dict[str, DataFrame]:
    """Build the ``user_factors`` and ``movie_factors`` tables (id, factors) and the ``singular_values`` table."""
    user_factors, movie_factors = svd.factors()
    return {
        "user_factors": user_factors,
        "movie_factors": movie_factors,
        "singular_values": spectrum(svd.matrix, svd.values),
    }


def save_factors(matrix: SparseMatrix, output_dir: str, rank: int = RANK) -> Version:
    """Decompose a block of bounded size and publish its factor tables."""
    return save_tables(
        build_factor_tables(gram_svd(matrix, rank, SPECTRUM_FLOOR)), output_dir
    )


def save_unbounded_factors(
    matrix: SparseMatrix, output_dir: str, rank: int = RANK
) -> Version:
    """Decompose a matrix of any size, accurately enough for per-pair corrections, and publish its factor tables."""
    svd = iterative_svd(
        matrix, rank, 0.0, _VECTOR_TOLERANCE, each_vector, precision=np.float32
    )
    tables = build_factor_tables(svd)
    for name in ("user_factors", "movie_factors"):
        tables[name] = tables[name].withColumn(
            "factors", F.col("factors").cast("array<float>")
        )
    with closing(svd):
        return save_tables(tables, output_dir)


def compression(matrix: SparseMatrix, rank: int) -> DataFrame:
    """Return one row of compression statistics for a block of bounded size.

    It has the shape, the retained energy and parameter ratio at ``rank``, and the rank and ratio needed to retain 90%
    of the energy. The ratio is the parameter count of the factors divided by that of the dense block.
    """
    n_users = matrix.rows.size
    n_movies = matrix.columns.size
    retained_rank = min(n_users, n_movies, rank)
    ratio_per_rank = (n_users + n_movies + 1) / max(n_users * n_movies, 1)
    energy_share = rank_90 = ratio_90 = None
    if matrix.energy:
        cumulative_shares = (
            np.cumsum(gram_svd(matrix, min(n_users, n_movies)).values ** 2)
            / matrix.energy
        )
        energy_share = float(cumulative_shares[:retained_rank][-1])
        rank_90 = int(np.searchsorted(cumulative_shares, 0.9)) + 1
        ratio_90 = rank_90 * ratio_per_rank
    row = (
        n_users,
        n_movies,
        matrix.n_cells,
        retained_rank,
        energy_share,
        retained_rank * ratio_per_rank if retained_rank else None,
        rank_90,
        ratio_90,
    )
    schema = "n_users bigint, n_movies bigint, n_cells bigint, rank_kept int, energy_share double, "
    schema += "parameter_ratio double, rank_90 int, ratio_90 double"
    return create_local_table(matrix.cells.sparkSession, [row], schema)


def correct_with_factors(
    rows: DataFrame, factors: Version, base: str = "base"
) -> DataFrame:
    """Like ``Correction.apply``, but correct any pairs from saved factors. Vectors are joined to distinct pairs only."""
    scaled_factors = F.zip_with(
        "factors",
        F.lit(_read_singular_values(factors)),
        lambda factor, value: factor * value,
    )
    movie_factors = factors.read("movie_factors").select(
        F.col("id").alias("movie_id"), scaled_factors.alias("scaled")
    )
    user_factors = factors.read("user_factors").toDF("user_id", "factors")
    query_pairs = materialize(rows.select(*PAIR_KEYS).dropna().distinct())
    user_factors, movie_factors = (
        prefilter_by_keys(table, query_pairs, key)
        for table, key in zip((user_factors, movie_factors), PAIR_KEYS)
    )
    joined = enrich(query_pairs, (movie_factors, "movie_id"), (user_factors, "user_id"))
    return _subtract_estimates(
        rows,
        materialize(
            joined.select(
                *PAIR_KEYS, dot_product("factors", "scaled").alias("estimate")
            )
        ),
        base,
    )


def fold_in_users(cells: DataFrame, factors: Version) -> DataFrame:
    """Compute user factors by projecting the output of ``compute_residual_cells`` onto the saved movie factors.

    This is SVD folding-in (Berry, Dumais and O'Brien 1995): an unchanged row reproduces its saved factors. The result
    has user_id, n_cells, ``n_known`` (cells whose movie has factors), ``energy_share`` (fraction of the row's energy
    retained, null for an all-zero row) and ``factors``. Declining energy shares indicate that the SVD needs refitting.
    """
    singular_values = _read_singular_values(factors)
    unscaled_factors = F.zip_with(
        "products",
        F.lit(singular_values),
        lambda dot, value: F.nvl(F.try_divide(dot, value), F.lit(0.0)),
    )
    return project_rows(
        build_residual_matrix(cells),
        factors.read("movie_factors"),
        len(singular_values),
    ).select(
        F.col("id").alias("user_id"),
        "n_cells",
        "n_known",
        F.try_divide(dot_product("products", "products"), "energy").alias(
            "energy_share"
        ),
        unscaled_factors.alias("factors"),
    )


def upsert_user_factors(
    factors: Version, folded_in_users: DataFrame
) -> dict[str, DataFrame]:
    """Return the saved factor tables with the output of ``fold_in_users`` upserted into ``user_factors``."""
    tables = {name: factors.read(name) for name in factors.names()}
    existing = tables["user_factors"]
    updates = folded_in_users.select(
        F.col("user_id").alias("id"),
        F.col("factors").cast(existing.schema["factors"].dataType),
    )
    return tables | {
        "user_factors": lookup(
            existing, materialize(updates.select("id")), "id", "left_anti"
        ).union(updates)
    }


def _read_singular_values(factors: Version) -> np.ndarray:
    return np.array(
        [
            row.singular_value
            for row in sorted(factors.read("singular_values").collect())
        ]
    )


def _subtract_estimates(
    rows: DataFrame, estimates: DataFrame, base: str, join_fn: Callable = lookup
) -> DataFrame:
    correction_exprs = (
        "estimate IS NOT NULL AS in_block",
        f"{base} - nvl(estimate, 0) AS prediction",
    )
    return join_fn(rows, estimates, PAIR_KEYS).selectExpr(
        *rows.columns, *correction_exprs
    )
