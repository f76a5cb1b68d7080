"""Weekly time series: means, local regression (LOESS; Cleveland 1979) and gap interpolation.

Ratings are first aggregated to one point per week, so a series is normally short regardless of the rating count.
Corrupt timestamps can make it long, in which case it is split into overlapping tiles. Each point is assigned to at
most three tiles, and the cost per tile is nearly linear regardless of the number of neighbours in each fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.weeks import nearest_week
from ratinglab.operators.joins import enrich
from ratinglab.operators.local_fits import compute_bandwidths, fit_local_polynomials
from ratinglab.operators.ranking import with_running_totals
from ratinglab.operators.sizing import estimated_bytes
from ratinglab.sources.scratch import materialize

# LOESS neighbourhood size for the rating trend: five years of weeks.
TREND_WEEKS = 260
# Span (fraction of the series) and polynomial degree of the broad LOESS fit that the trend is compared with.
BROAD_SPAN = 0.75
BROAD_DEGREE = 2

# Inputs up to this size (a few thousand points) do not need tiling.
_UNTILED_BYTES = 64 << 10
_POINTS_PER_TILE = 2048


def weekly_means(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rating count ``n`` and ``mean_rating`` for each group and nearest week."""
    return ratings.groupBy(*by, nearest_week().alias("week")).agg(
        F.expr("count(*) AS n"), F.expr("avg(rating) AS mean_rating")
    )


def loess(
    points: DataFrame,
    x: str,
    y: str,
    name: str,
    *,
    neighbours: int | None = None,
    span: float | None = None,
    degree: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the fitted value of a tricube-weighted local polynomial at each point.

    Each series must have one row per ``x``. The bandwidth extends to the ``neighbours``-th nearest point, counting the
    point itself, or covers the fraction ``span`` of the series. If the series is shorter than that, the bandwidth is
    scaled up proportionally. Falls back to ``y`` where too few points have nonzero weight to determine the polynomial.
    """
    if (neighbours is None) == (span is None):
        raise ValueError("Give either neighbours or span.")
    if degree not in (1, 2):
        raise ValueError("The degree must be 1 or 2.")
    neighbours_expr = (
        str(neighbours)
        if span is None
        else f"greatest(int(floor({span}D * _length + 1e-9)), 1)"
    )
    columns = points.columns

    def smooth_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(x)
        xs, ys = (tile[column].to_numpy().astype(np.float64) for column in (x, y))
        targets = np.flatnonzero(tile["_is_own"])
        bandwidths = compute_bandwidths(
            xs, targets, tile["_wanted"][0].as_py(), tile["_length"][0].as_py()
        )
        return (
            tile.select(columns)
            .take(targets)
            .append_column(
                name,
                pa.array(fit_local_polynomials(xs, ys, targets, bandwidths, degree)),
            )
        )

    tiles = _assign_overlapping_tiles(
        points.dropna(subset=[x, y]), x, by, f"({neighbours_expr} - 1)"
    ).withColumn("_wanted", F.expr(neighbours_expr))
    return tiles.groupBy(*by, "_tile").applyInArrow(
        smooth_tile, points.schema.toNullable().add(name, "double")
    )


def rating_trend(ratings: DataFrame) -> DataFrame:
    """Return weekly n, mean_rating, ``raw_effect`` (offset from the mean), five-year ``trend`` and broad ``smooth``."""
    return smooth_weeks(materialize(weekly_means(ratings)))


def smooth_weeks(weekly: DataFrame) -> DataFrame:
    """Compute ``rating_trend`` from materialised ``weekly_means`` output."""
    raw_effect = (
        F.col("mean_rating")
        - weekly.selectExpr("sum(n * mean_rating) / sum(n)").scalar()
    )
    trend = loess(weekly, "week", "mean_rating", "trend", neighbours=TREND_WEEKS)
    smooth = loess(
        weekly, "week", "mean_rating", "smooth", span=BROAD_SPAN, degree=BROAD_DEGREE
    )
    joined = trend.join(smooth.select("week", "smooth"), "week")
    return joined.select(
        *weekly.columns, raw_effect.alias("raw_effect"), "trend", "smooth"
    )


def interpolate_gaps(
    known_points: DataFrame, query_points: DataFrame, x: str, y: str
) -> DataFrame:
    """Interpolate ``y`` from ``known_points`` for each distinct non-null ``x`` in ``query_points``.

    ``source`` is ``fitted`` at a known point, ``interpolated`` (linearly) between two known points, and ``carried``
    outside their range, where ``y`` is the nearest known value, or 0 if there are no known points.
    """
    merged = (
        query_points.selectExpr(f"`{x}` AS x", "double(NULL) AS y", "true AS wanted")
        .union(known_points.selectExpr(f"`{x}`", f"`{y}`", "false"))
        .where("x IS NOT NULL")
        .groupBy("x")
        .agg(F.expr("max(y) AS y"), F.expr("bool_or(wanted) AS wanted"))
    )
    # A running count of known points gives each row the indices of its previous and next known neighbours.
    indexed = materialize(
        with_running_totals(merged, ["x"], F.expr("int(y IS NOT NULL)"))
    )
    points = indexed.where("y IS NOT NULL").selectExpr(
        "running", "struct(double(x) AS x, y)"
    )
    neighbours = [
        (points.toDF("running", "earlier"), "running"),
        (points.toDF("following", "later"), "following"),
    ]
    interpolation_expr = "earlier.y + (later.y - earlier.y) * try_divide(x - earlier.x, later.x - earlier.x)"
    return enrich(
        indexed.where("wanted").selectExpr("*", "running + 1 AS following"), *neighbours
    ).selectExpr(
        f"x AS `{x}`",
        f"coalesce(y, {interpolation_expr}, earlier.y, later.y, 0D) AS `{y}`",
        """CASE WHEN y IS NOT NULL THEN 'fitted'
                WHEN earlier IS NOT NULL AND later IS NOT NULL THEN 'interpolated'
                ELSE 'carried' END AS source""",
    )


def _assign_overlapping_tiles(
    points: DataFrame, x: str, by: Sequence[str], overlap: str
) -> DataFrame:
    """Add the series ``_length`` and assign each point to its own ``_tile`` and any tile within ``overlap`` rows."""
    if estimated_bytes(points) <= _UNTILED_BYTES:
        single_tile = points.withColumns({"_tile": F.lit(0), "_is_own": F.lit(True)})
        return single_tile.withColumn(
            "_length", F.count("*").over(Window.partitionBy(*by, "_tile"))
        )
    tile_size = f"greatest({overlap}, {_POINTS_PER_TILE})"
    first_row = f"greatest(running - {overlap}, 1)"
    last_row = f"least(running + {overlap}, _length)"
    return (
        with_running_totals(points, [x], F.lit(1), by)
        .withColumnRenamed("total", "_length")
        .selectExpr(
            "*",
            f"explode(sequence({first_row} div {tile_size}, {last_row} div {tile_size})) AS _tile",
        )
        .selectExpr("*", f"_tile = running div {tile_size} AS _is_own")
    )
