from __future__ import annotations

from pyspark.sql import functions as F

from ratinglab.functions.numeric import round_half_up
from ratinglab.sources.scratch import materialize
from tests.support import rows


def test_round_half_up_matches_spark_round_including_ties(spark):
    values_expr = "explode(array(id / 1e9, id / 1e7, id / 2e6 + 3, sin(id), id * 1e9 / 7)) AS value"
    rounded_df = (
        spark.range(-20_000, 20_000)
        .selectExpr(values_expr)
        .select(round_half_up(F.col("value"), 6), F.round("value", 6))
    )
    assert (
        rounded_df.toDF("fast", "slow").where("string(fast) != string(slow)").count()
        == 0
    )
