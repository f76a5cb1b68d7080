"""Movie and user effects that jointly minimise the regularised squared error.

The additive model fits movies and then users, once each. This module alternates between them until convergence. The
ratings are partitioned into blocks once, so each update shuffles one value per link, whereas a join would shuffle a
row for most ratings.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.errors import ConvergenceError
from ratinglab.matrix.blocked import (
    LINKS,
    Arrays,
    Block,
    BlockedAxis,
    BlockedMatrix,
    select_arrays,
)
from ratinglab.matrix.sparse import SparseMatrix
from ratinglab.models.additive import DEFAULT_SHRINKAGE, Trend, fit_movie_effects
from ratinglab.session import concurrently
from ratinglab.sources.scratch import checkpoint, materialize_and_observe

_MAX_ITERATIONS = 200
# Working memory of a task per id or link.
_BYTES_PER_ID = 96
_EFFECTS_SCHEMA = "id bigint, n bigint, effect double"


def fit_joint_effects(
    ratings: DataFrame,
    trend: Trend,
    shrinkage: float = DEFAULT_SHRINKAGE,
    tolerance: float = 8e-4,
) -> DataFrame:
    """Return (side, id, n, effect) per movie and user, each within ``tolerance`` of its optimum given the others."""
    initial_effects = fit_movie_effects(ratings, trend, shrinkage).selectExpr(
        "movie_id AS id", "movie_effect AS effect"
    )
    detrended, (initial_effects, (movie_sum,)) = concurrently(
        ratings.sparkSession,
        lambda: SparseMatrix.from_cells(
            trend.detrend(ratings), "user_id", "movie_id", "excess"
        ),
        lambda: materialize_and_observe(
            initial_effects, F.expr("nvl(sum(effect), 0D)")
        ),
    )
    # Each rating is stored as a 1, so duplicate (user, movie) pairs are summed in every matrix product.
    blocked = BlockedMatrix.build(
        replace(detrended, cells=detrended.cells.withColumn("value", F.lit(1.0))),
        _BYTES_PER_ID,
    )
    with blocked.kept_in_place():
        users = _SideState(
            blocked.rows,
            detrended.rows.summary.withColumn("effect", F.lit(0.0)),
            shrinkage,
        )
        movies = _SideState(
            blocked.columns,
            detrended.columns.summary.join(initial_effects, "id"),
            shrinkage,
        )
        for _ in range(_MAX_ITERATIONS):
            user_sum, shift_sensitivity, _ = users.refit(movies.links())
            # Shift the optimal constant from user effects to movie effects, keeping the user effects optimal. This
            # barely changes the predictions, so alternating updates alone would take many iterations to find it.
            shift = (user_sum - movie_sum) / max(
                shift_sensitivity + detrended.columns.size, 1
            )
            movie_sum, _, n_unconverged = movies.refit(
                users.links(shift), shift, tolerance
            )
            if not n_unconverged:
                movie_effects = movies.effects().selectExpr("'movie' AS side", "*")
                return movie_effects.union(
                    users.effects(shift).selectExpr("'user'", "*")
                )
    raise ConvergenceError(
        f"The effects did not settle in {_MAX_ITERATIONS} iterations."
    )


class _SideState:
    """Solver state for one side (users or movies): rating count, detrended total and current effect per id."""

    def __init__(self, axis: BlockedAxis, start: DataFrame, shrinkage: float):
        self._axis, self._shrinkage = axis, shrinkage
        self._state = checkpoint(
            axis.start(
                start.selectExpr("id", "n_cells AS n", "total", "effect"),
                _init_block_state,
            )
        )

    def links(self, shift: float = 0.0) -> DataFrame:
        """Scatter the effects to the other side, compensating for a ``shift`` in that side's effects."""
        return select_arrays(
            self._axis.step(
                select_arrays(self._state, "n", "effect"),
                partial(_scatter_effects, self._shrinkage, shift),
            ),
            LINKS,
        )

    def refit(
        self, other_effects: DataFrame, shift: float = 0.0, tolerance: float = 0.0
    ) -> np.ndarray:
        """Update the effects to their optimum given the other side's effects.

        Returns their sum, their total sensitivity to a shift, and the number whose change differs from ``shift`` by
        more than ``tolerance``.
        """
        kernel = partial(_update_effects, self._shrinkage, shift, tolerance)
        self._state = checkpoint(
            self._axis.step(self._state.union(other_effects), kernel),
            replaces=self._state,
        )
        return self._axis.totals(self._state, "sums").get("sums", np.zeros((1, 3)))[0]

    def effects(self, shift: float = 0.0) -> DataFrame:
        """Return the effects that ``links`` scatters as an (id, n, effect) DataFrame."""
        return self._axis.finish(
            select_arrays(self._state, "n", "effect"),
            _EFFECTS_SCHEMA,
            partial(_export_effects, self._shrinkage, shift),
        )


def _init_block_state(block: Block, columns: Arrays) -> Arrays:
    return {name: column for name, column in columns.items() if name != "id"}


def _shifted_effects(shrinkage: float, shift: float, block: Block) -> np.ndarray:
    n = block["n"]
    return block["effect"] - shift * n / (n + shrinkage)


def _scatter_effects(shrinkage: float, shift: float, block: Block) -> Arrays:
    return {LINKS: block.scatter(_shifted_effects(shrinkage, shift, block)[:, None])}


def _update_effects(
    shrinkage: float, shift: float, tolerance: float, block: Block
) -> Arrays:
    n = block["n"]
    effect = (block["total"] - block.gather(block[LINKS])[:, 0]) / (n + shrinkage)
    unconverged = np.abs(effect - (block["effect"] + shift)) > tolerance
    return {
        "effect": effect,
        "sums": np.array(
            [effect.sum(), np.sum(n / (n + shrinkage)), unconverged.sum()]
        ),
    }


def _export_effects(shrinkage: float, shift: float, block: Block) -> dict:
    return {
        "id": block.ids,
        "n": block["n"],
        "effect": _shifted_effects(shrinkage, shift, block),
    }
