"""Score a stream of prediction requests with a static model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratinglab.models.additive import RatingModel
from ratinglab.models.scoring import predict
from ratinglab.sources.scratch import materialize
from ratinglab.sources.versions import read_appended, save_tables
from ratinglab.streaming.batches import publish_batches


def start_prediction_stream(
    requests: DataFrame,
    model: RatingModel,
    out_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that appends one prediction per request to the ``answers`` table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = predict(materialize(batch_df), model).select(
            "request_id", "user_id", "movie_id", "prediction"
        )
        save_tables({"answers": scored}, out_dir, batch_id)

    return publish_batches(requests, out_dir, write_batch, trigger_interval)


def answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all predictions written to the ``answers`` table so far."""
    schema = "request_id bigint, user_id bigint, movie_id bigint, prediction double"
    return read_appended(spark, out_dir, "answers", schema)
