from __future__ import annotations

from ratinglab.models import scoring
from ratinglab.plans.clustering import effect_forest_study
from tests.brute_force import Truth, check_job


def test_forest_study_joins_model_only_to_holdout(spark, odd_folder, monkeypatch):
    join_inputs = []
    attach_terms = scoring.attach_terms
    monkeypatch.setattr(
        scoring,
        "attach_terms",
        lambda df, model: join_inputs.append(df) or attach_terms(df, model),
    )
    check_job(
        effect_forest_study,
        effect_forest_study(spark, odd_folder).toArrow(),
        Truth(odd_folder),
    )
    assert ["holdout_ratings" in df.inputFiles()[0] for df in join_inputs] == [True]
