"""Modelling jobs: fitting, tuning and scoring the rating predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab import workflows
from ratinglab.models import (
    evaluation,
    list_quality,
    low_rank,
    neighbourhood,
    scoring,
    tuning,
)
from ratinglab.models.additive import RatingModel, fit_model, fit_trend, store_training
from ratinglab.models.backtest import backtest_by_year
from ratinglab.models.blend import fit_blend
from ratinglab.models.factors import fit_factors
from ratinglab.models.recommend import recommend
from ratinglab.models.ridge import fit_joint_effects
from ratinglab.models.storage import (
    compare_models,
    list_effects,
    read_model,
    save_model,
)
from ratinglab.operators.joins import lookup
from ratinglab.operators.quality import require_predictions
from ratinglab.plans.common import (
    stage_archives,
    fit_training_model,
    resolve_output_folder,
    load_or_fit_model,
    scored_train,
    train_and_model,
)
from ratinglab.session import concurrently
from ratinglab.sources.schemas import PAIR_KEYS, RATING_COLUMNS
from ratinglab.sources.scratch import discard, materialize
from ratinglab.sources.tables import read_holdout, read_movies, read_table, read_train
from ratinglab.sources.versions import list_versions, save_tables


def fit_rating_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the additive model, and return all its effects."""
    return list_effects(
        save_model(
            fit_training_model(spark, data_dir),
            f"{resolve_output_folder(spark, out_dir)}/model",
        )
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four additive predictors by their holdout RMSE."""
    return evaluation.leaderboard(_scored_holdout(spark, data_dir))


def training_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each additive predictor's training and holdout RMSE to detect overfitting."""
    model = fit_training_model(spark, data_dir)
    train_metrics, holdout_metrics = (
        evaluation.leaderboard(scoring.predict_stages(df, model)).selectExpr(
            "step", "method", f"rmse AS {alias}"
        )
        for alias, df in (
            ("train_rmse", read_train(spark, data_dir)),
            ("holdout_rmse", read_holdout(spark, data_dir)),
        )
    )
    return train_metrics.join(holdout_metrics, ["step", "method"]).selectExpr(
        "*", "holdout_rmse - train_rmse AS gap"
    )


def stage_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each stage's holdout improvement is significant, using a confidence interval across users."""
    train = read_train(spark, data_dir)
    holdout = read_holdout(spark, data_dir)
    scored = _five_stage_holdout(train, holdout, fit_training_model(spark, data_dir))
    return evaluation.gain_intervals(
        scored, {**scoring.STAGES, "low_rank": "pred_low_rank"}
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each stage on each year's ratings, refitting the model on all earlier ratings."""
    return backtest_by_year(read_train(spark, data_dir), read_movies(spark, data_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every holdout rating with each of the four additive predictors; a missing prediction fails the job."""
    return require_predictions(
        _scored_holdout(spark, data_dir), list(scoring.STAGES.values())
    )


def holdout_rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout RMSE per genre with and without the user-genre effects."""
    return evaluation.errors_by_genre(
        _scored_holdout(spark, data_dir), read_movies(spark, data_dir)
    )


def train_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the training ratings with their residuals, the input to all error analysis."""
    return save_tables(
        {"residuals": scored_train(spark, data_dir)},
        resolve_output_folder(spark, out_dir),
    ).read("residuals")


def predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every request with the saved model, and save the predictions."""
    out_dir = resolve_output_folder(spark, out_dir)
    model = load_or_fit_model(spark, data_dir, f"{out_dir}/model")
    scored = scoring.predict(read_table(spark, data_dir, "score_requests"), model).drop(
        "user_id", "movie_id", "ts"
    )
    return save_tables({"predictions": scored}, f"{out_dir}/predictions").read(
        "predictions"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each requested prediction into its additive terms, including the individual genre effects."""
    return scoring.explain(
        read_table(spark, data_dir, "score_requests"),
        fit_training_model(spark, data_dir),
        "request_id",
    )


def top_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Recommend the top ``n`` unrated movies for each user with a score request."""
    requests = read_table(spark, data_dir, "score_requests")
    return recommend(
        fit_training_model(spark, data_dir), requests, read_train(spark, data_dir), n
    )


def recommendation_quality(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Evaluate top-``n`` recommendations from the model and a popularity baseline against relevant holdout movies."""
    train = read_train(spark, data_dir)
    model = fit_training_model(spark, data_dir)
    relevant_pairs = materialize(
        list_quality.get_relevant_pairs(read_holdout(spark, data_dir), train, model)
    )

    def evaluate(method: str, ranker: RatingModel) -> DataFrame:
        metrics = list_quality.evaluate_recommendations(
            recommend(ranker, relevant_pairs, train, n), relevant_pairs, n
        )
        return metrics.selectExpr(f"'{method}' AS method", "*")

    baseline = list_quality.build_popularity_baseline(model)
    model_df, baseline_df = concurrently(
        spark, lambda: evaluate("model", model), lambda: evaluate("popular", baseline)
    )
    return model_df.union(baseline_df)


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = 10,
    min_shared: int = 5,
) -> DataFrame:
    """Save each movie's nearest neighbours by cosine similarity of the residuals after time, movie and user effects."""
    train = read_train(spark, data_dir)
    neighbours = neighbourhood.neighbour_lists(
        neighbourhood.bias_cells(train, fit_model(train)), n, min_shared
    )
    titles = read_movies(spark, data_dir).selectExpr(
        "movie_id AS similar_id", "title AS similar_title"
    )
    columns = [
        "movie_id",
        "place",
        "similar_id",
        "similar_title",
        "n_shared",
        "similarity",
    ]
    enriched = lookup(neighbours, titles, "similar_id").select(*columns)
    return save_tables(
        {"similar_movies": enriched}, resolve_output_folder(spark, out_dir)
    ).read("similar_movies")


def neighbour_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout RMSE before and after item-based residual correction, by number of neighbours the user rated."""
    train = read_train(spark, data_dir)
    model = store_training(fit_model(train, in_sample=True))
    residuals = neighbourhood.bias_cells(train, model)
    scored = scoring.predict_stages(read_holdout(spark, data_dir), model)
    holdout = materialize(scored.select(*RATING_COLUMNS, "pred_bias"))
    discard(model.training.terms)
    corrected = neighbourhood.correct_with_neighbours(
        holdout, residuals, neighbourhood.neighbour_lists(residuals)
    )
    return corrected.groupBy("n_neighbours").agg(
        F.expr("count(*) AS n"),
        F.expr("sqrt(avg(pow(pred_bias - rating, 2))) AS rmse_before"),
        F.expr("sqrt(avg(pow(prediction - rating, 2))) AS rmse_after"),
    )


def blended_model_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Blend the additive, low-rank and neighbourhood predictors, cross-validate by user, and save the weights."""
    train, model = train_and_model(spark, data_dir)
    scored = _five_stage_holdout(train, read_holdout(spark, data_dir), model)
    residuals = neighbourhood.bias_cells(train, model)
    discard(model.training.terms)
    corrected = neighbourhood.correct_with_neighbours(
        scored, residuals, neighbourhood.neighbour_lists(residuals)
    )
    blend = fit_blend(corrected.withColumnRenamed("prediction", "pred_neighbour"))
    save_tables({"weights": blend.weights}, resolve_output_folder(spark, out_dir))
    return blend.folds


def lambda_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the shrinkage of the movie and user effects on a validation split of the training ratings."""
    return tuning.tune_shrinkage(read_train(spark, data_dir)).curve


def genre_shrinkage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE across shrinkage values for the user-genre effects."""
    return tuning.genre_shrinkage_curve(
        read_holdout(spark, data_dir), fit_training_model(spark, data_dir)
    )


def joint_ridge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit the movie and user effects by minimising the regularised squared error."""
    ratings = read_train(spark, data_dir)
    return fit_joint_effects(ratings, fit_trend(ratings))


def observed_cell_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the bias model's holdout predictions with latent factors fitted on observed ratings only."""
    ratings = read_train(spark, data_dir)
    model = fit_model(ratings)
    train, holdout = (
        scoring.predict_stages(df, model).selectExpr(
            *RATING_COLUMNS, "pred_bias AS base"
        )
        for df in (ratings, read_holdout(spark, data_dir))
    )
    return fit_factors(train).improve(holdout)


def refresh_model_from_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a model version that includes the feed, and compare its effects with the first version's."""
    model_dir = f"{resolve_output_folder(spark, out_dir)}/model"
    load_or_fit_model(spark, data_dir, model_dir)
    feed = read_table(spark, data_dir, "rating_feed")
    new_model = workflows.refresh_model(
        read_train(spark, data_dir), feed, read_movies(spark, data_dir), model_dir
    )
    return compare_models(read_model(list_versions(spark, model_dir)[0]), new_model)


def tuned_model_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a snapshot, write the report tables from it with tuned shrinkage, and return the leaderboard."""
    out_dir = resolve_output_folder(spark, out_dir)
    train, holdout = (
        read_table(spark, data_dir, name) for name in ("ratings", "holdout_ratings")
    )
    workflows.save_snapshot(
        train, holdout, read_movies(spark, data_dir), f"{out_dir}/snapshot"
    )
    return workflows.write_report(
        spark, f"{out_dir}/snapshot", f"{out_dir}/report"
    ).read("leaderboard")


def full_study_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the study end to end on the downloaded archives; reuse ``out_dir`` to resume an interrupted run."""
    out_dir = resolve_output_folder(spark, out_dir)
    return workflows.run_study(spark, stage_archives(spark, data_dir, out_dir), out_dir)


def _five_stage_holdout(
    train: DataFrame, holdout: DataFrame, model: RatingModel
) -> DataFrame:
    residuals = materialize(
        scoring.residuals(train, model).select(*PAIR_KEYS, "residual")
    )
    correction = low_rank.fit_correction(
        low_rank.select_worst_block(residuals), holdout
    )
    discard(residuals)
    corrected = correction.apply(
        materialize(scoring.predict_stages(holdout, model)), base="pred_genre"
    )
    return corrected.withColumnRenamed("prediction", "pred_low_rank")


def _scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.predict_stages(
        read_holdout(spark, data_dir), fit_training_model(spark, data_dir)
    )
