from __future__ import annotations

from ratinglab.models.scoring import residuals
from ratinglab.models.tuning import tune_shrinkage
from ratinglab.sources.tables import read_train
from tests.support import assert_same_table, physical_plan


def test_in_sample_refit_scores_training_data_without_join(spark, odd_folder):
    ratings = read_train(spark, odd_folder)
    tuning = tune_shrinkage(ratings, grid=[0, 3])
    scored_df = residuals(ratings, tuning.refit(in_sample=True))
    assert "Join" not in physical_plan(scored_df)
    assert_same_table(scored_df.toArrow(), residuals(ratings, tuning.refit()).toArrow())
