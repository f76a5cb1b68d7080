"""Reproducible splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.models.cohorts import COHORT_SEED, COHORT_SIZE
from ratinglab.models.low_rank import RANDOM_SEED, N_RANDOM_USERS
from ratinglab.models.tuning import TUNING_SEED, TUNING_SHARE
from ratinglab.operators import sampling, splitting
from ratinglab.operators.joins import lookup
from ratinglab.sources.tables import read_table, read_train


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an exact 20% sample of the training ratings, stratified by rating, in the ``drawn`` column."""
    return splitting.stratified_split(
        read_train(spark, data_dir), TUNING_SHARE, TUNING_SEED
    )


def repair_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the holdout rows whose user or movie is unseen in training back into the training set."""
    train, holdout = (
        read_table(spark, data_dir, name) for name in ("ratings", "holdout_ratings")
    )
    return splitting.repair_cold_start(train, holdout)


def sample_users_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample users in proportion to their activity by sampling 100 ratings."""
    ratings = read_train(spark, data_dir)
    sample = sampling.sample_keys_by_activity(
        ratings, "user_id", COHORT_SIZE, COHORT_SEED
    )
    return (
        lookup(ratings, sample, "user_id", "inner")
        .groupBy(*sample.columns)
        .agg(F.expr("count(*) AS n_ratings"))
    )


def sample_users_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 6000 distinct users uniformly at random."""
    sample = sampling.sample_keys_uniform(
        read_train(spark, data_dir), "user_id", N_RANDOM_USERS, RANDOM_SEED
    )
    return sample.withColumnRenamed("n_rows", "n_ratings")
