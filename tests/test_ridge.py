from __future__ import annotations

import numpy as np

from ratinglab.models.additive import fit_trend
from ratinglab.models.ridge import fit_joint_effects
from tests.support import SUNDAY, count_rows_shuffled

N_RATINGS = 20_000


def test_iterations_shuffle_blocks_instead_of_per_user_rows(spark):
    id_columns = (
        "bigint(pmod(hash(id), 4000)) AS user_id",
        "bigint(pmod(hash(id, 1), 1000)) AS movie_id",
    )
    ratings = spark.range(N_RATINGS, numPartitions=8).selectExpr(
        *id_columns, "1D + id % 5 AS rating", f"{SUNDAY}L AS ts"
    )
    trend, results = fit_trend(ratings), []
    n_shuffled = count_rows_shuffled(
        spark,
        lambda: results.append(
            fit_joint_effects(ratings, trend, tolerance=1e-6).toPandas()
        ),
    )
    assert n_shuffled < 5 * N_RATINGS
    detrended = trend.detrend(ratings).toPandas()
    effects = results[0].set_index(["side", "id"]).effect.sort_index()
    for side, other_side in (("user", "movie"), ("movie", "user")):
        residuals = (
            detrended.excess - detrended[f"{other_side}_id"].map(effects[other_side])
        ).groupby(detrended[f"{side}_id"])
        assert (
            np.abs(
                (residuals.sum() / (residuals.size() + 5)).values - effects[side].values
            ).max()
            <= 1e-6
        )
