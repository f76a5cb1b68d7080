"""Assign new or updated rows to existing clusters without refitting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.matrix.projection import project_rows
from ratinglab.matrix.sparse import SparseMatrix


def nearest_centroids(matrix: SparseMatrix, centroids: DataFrame) -> DataFrame:
    """Assign each row to the nearest of ``centroids`` (group, column id, value) and return (id, group, distance).

    Missing centroid entries are 0, so an unseen column adds the same amount to every squared distance. Ties go to the
    lowest group id. If there are no centroids, ``group`` and ``distance`` are null. Only one value per cluster is
    collected to the driver.
    """
    entries = centroids.toDF("group", "col", "value")
    sq_norm_by_group = dict(
        sorted(entries.groupBy("group").agg(F.expr("sum(value * value)")).collect())
    )
    centroid_values = F.array(
        *(F.expr(f"sum(if(group = {group}, value, 0))") for group in sq_norm_by_group)
    ).cast("array<double>")
    projected = project_rows(
        matrix, entries.groupBy("col").agg(centroid_values), len(sq_norm_by_group)
    )
    group_ids = F.lit(np.fromiter(sq_norm_by_group, np.int32))
    sq_norms = F.lit(np.fromiter(sq_norm_by_group.values(), np.float64))
    partial_sq_distances = F.zip_with(
        sq_norms, "products", lambda sq_norm, product: sq_norm - 2 * product
    )
    nearest = F.array_min(
        F.zip_with(
            partial_sq_distances,
            group_ids,
            lambda d, g: F.struct(d.alias("excess"), g.alias("group")),
        )
    )
    return projected.withColumn("nearest", nearest).selectExpr(
        "id",
        "nearest.group",
        "nvl2(nearest, sqrt(greatest(energy + nearest.excess, 0)), NULL) AS distance",
    )
