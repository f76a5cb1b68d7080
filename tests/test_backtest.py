from __future__ import annotations

from ratinglab.plans.modelling import yearly_backtest
from tests.support import physical_plan, disable_broadcast_joins


def test_user_genre_effects_are_not_shuffled_with_ratings(spark, odd_folder):
    with disable_broadcast_joins(spark):
        plan = physical_plan(yearly_backtest(spark, odd_folder))
    assert plan.index("SortMergeJoin [user_id") < plan.index("SortMergeJoin [movie_id")
