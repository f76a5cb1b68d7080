"""Box plot statistics, histograms, and exact or approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.joins import lookup, split_by_hot_keys
from ratinglab.operators.ranking import with_running_totals
from ratinglab.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend to the furthest value within this many interquartile ranges of the box.
_WHISKER_IQR_FACTOR = 1.5
# A value within this tolerance below a bin edge is treated as on the edge.
_EDGE_TOLERANCE = 1e-9
# Differences below this are floating-point noise.
_EPSILON = 1e-12


def value_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count each distinct non-null value per group (``copies``), with the ``running`` sum and the group ``total``.

    For pre-aggregated input, ``weight`` names the column that holds each row's count.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(frequency.alias("copies"))
    )
    return with_running_totals(counts, [value_col], "copies", by)


def exact_quantile(value_col: str, probability: float, over: str = "") -> Column:
    """Build an aggregate over ``value_counts`` for the exact quantile, linearly interpolated between adjacent ranks.

    With a SQL ``over`` clause it is a window function instead.
    """
    position = f"(total - 1) * {probability}D"
    lower, upper = (
        f"min(if(running > {fn}({position}), `{value_col}`, NULL)) {over}"
        for fn in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * min({position} - floor({position})) {over}"
    )


def summarize(
    df: DataFrame, value_col: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``n`` and the mean, exact median and sample standard deviation of ``value_col`` per group."""
    counts = value_counts(df, value_col, by, weight)
    mean = f"sum(copies * `{value_col}`) / sum(copies)"
    sum_squares = (
        f"sum(copies * `{value_col}` * `{value_col}`) - sum(copies) * pow({mean}, 2)"
    )
    clamped_sum_squares = (
        f"if(min(`{value_col}`) = max(`{value_col}`), 0D, greatest({sum_squares}, 0D))"
    )
    return counts.groupBy(*by).agg(
        F.sum("copies").alias("n"),
        F.expr(mean).alias(f"mean_{value_col}"),
        exact_quantile(value_col, 0.5).alias(f"median_{value_col}"),
        F.expr(f"sqrt(try_divide({clamped_sum_squares}, sum(copies) - 1))").alias(
            f"sd_{value_col}"
        ),
    )


def box_stats(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, exact quartiles, whiskers and ``n_outliers`` per group, for groups of any size.

    A regular group is sorted in one task after one shuffle. A hot group is ranked across multiple tasks.
    """
    values = materialize(df.select(F.struct(*by).alias("_group"), value_col)).where(
        F.col(value_col).isNotNull()
    )
    regular_rows, hot_rows = split_by_hot_keys(values, "_group")
    with_quartiles = _with_quartiles(regular_rows, value_col)
    if hot_rows is not None:
        with_quartiles = with_quartiles.unionByName(
            _with_hot_group_quartiles(hot_rows, value_col)
        )
    fence_offset = f"({_WHISKER_IQR_FACTOR}D * (q3 - q1) + {_EPSILON})"
    is_inlier = (
        f"`{value_col}` >= q1 - {fence_offset} AND `{value_col}` <= q3 + {fence_offset}"
    )
    statistics = {
        "n": "sum(copies)",
        **{name: f"min({name})" for name in QUARTILES},
        "whisker_low": f"min(if({is_inlier}, `{value_col}`, NULL))",
        "whisker_high": f"max(if({is_inlier}, `{value_col}`, NULL))",
        "n_outliers": f"sum(if({is_inlier}, 0, copies))",
    }
    return (
        with_quartiles.groupBy("_group")
        .agg(
            *(
                F.expr(f"{statistic} AS {name}")
                for name, statistic in statistics.items()
            )
        )
        .select("_group.*", *statistics)
    )


def approximate_percentiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Return the exact ``n`` and an ``estimate`` per group and ``pct``, with a rank error of at most n / accuracy."""
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], accuracy
    )
    pairs = F.arrays_zip(F.lit(list(percents)).alias("pct"), "estimate")
    aggregated = df.groupBy(*by).agg(
        F.count(value_col).alias("n"), estimates.alias("estimate")
    )
    return aggregated.select(*by, "n", F.inline(pairs)).select(
        *by, "pct", "n", "estimate"
    )


def histogram(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    bins: int = 30,
    shared_range: bool = False,
) -> DataFrame:
    """Return (bin, bin_low, bin_high, n) for ``bins`` equal-width bins per group, from the minimum to the maximum.

    The range is computed per group unless ``shared_range`` is set. Empty bins are included. Each bin includes its
    lower edge, and the last also includes its upper edge. If all values are equal, they fall in the first bin.
    ``df`` is scanned twice.
    """
    non_null = df.where(F.col(value_col).isNotNull()).select(
        F.struct(*by).alias("_group"), F.col(value_col).alias("_value")
    )
    range_agg = F.expr("struct(min(_value) AS low, max(_value) AS high) AS _range")
    if shared_range:
        with_range = non_null.withColumn("_range", non_null.agg(range_agg).scalar())
    else:
        with_range = lookup(
            non_null, materialize(non_null.groupBy("_group").agg(range_agg)), "_group"
        )
    width = f"((_range.high - _range.low) / {bins})"
    bin_index = (
        f"least(floor((_value - _range.low + {_EDGE_TOLERANCE}) / {width}) + 1, {bins})"
    )
    return (
        with_range.groupBy(
            "_group",
            "_range",
            F.expr(f"int(if({width} < {_EPSILON}, 1, {bin_index})) AS bin"),
        )
        .count()
        .groupBy("_group", "_range")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .withColumn("bin", F.expr(f"explode(sequence(1, {bins}))"))
        .selectExpr(
            "_group.*",
            "bin",
            f"_range.low + (bin - 1) * {width} AS bin_low",
            f"if(bin = {bins}, _range.high, _range.low + bin * {width}) AS bin_high",
            "coalesce(try_element_at(counts, bin), 0L) AS n",
        )
    )


def _with_quartiles(values: DataFrame, value_col: str) -> DataFrame:
    window = "OVER (PARTITION BY _group)"
    row_number = f"row_number() OVER (PARTITION BY _group ORDER BY `{value_col}`)"
    ranked = values.selectExpr(
        "*",
        "1L AS copies",
        f"bigint({row_number}) AS running",
        f"count(*) {window} AS total",
    )
    return ranked.withColumns(
        {name: exact_quantile(value_col, p, window) for name, p in QUARTILES.items()}
    )


def _with_hot_group_quartiles(values: DataFrame, value_col: str) -> DataFrame:
    counts = materialize(value_counts(values, value_col, ["_group"]))
    quartiles = counts.groupBy("_group").agg(
        *(exact_quantile(value_col, p).alias(name) for name, p in QUARTILES.items())
    )
    # Safe to broadcast: there are only a few hot groups per shuffle partition.
    return counts.join(F.broadcast(quartiles), "_group")
