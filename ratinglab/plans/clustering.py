"""Jobs that cluster users and movies by residuals and fit tree models to predict residuals from the clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab import studies
from ratinglab.clustering import linkage, profile
from ratinglab.clustering.assignment import nearest_centroids
from ratinglab.clustering.divisive import divisive_tree
from ratinglab.clustering.kmeans import GROUPS, cluster_both_axes, kmeans
from ratinglab.functions.numeric import (
    clamp,
    round_half_up,
    round_for_ranking,
    round_to_step,
)
from ratinglab.matrix.radius import close_groups
from ratinglab.matrix.sparse import SparseMatrix
from ratinglab.matrix.tiles import pairwise_distances, summarize_distances
from ratinglab.models import low_rank, scoring, trees
from ratinglab.models.evaluation import rmse
from ratinglab.models.forest import Forest, fit_numeric_forest
from ratinglab.operators.distributions import box_stats
from ratinglab.operators.joins import lookup
from ratinglab.plans.common import (
    materialize_residual_cells,
    feed_user_residual_cells,
    folder_for_model,
    build_full_matrix,
    resolve_output_folder,
    load_or_fit_model,
    score_splits,
    scored_train,
    materialize_train_residuals,
    train_and_model,
    build_worst_block_matrix,
)
from ratinglab.sources.schemas import PAIR_KEYS, RATING_COLUMNS
from ratinglab.sources.scratch import discard, materialize, materialize_and_observe
from ratinglab.sources.tables import read_holdout, read_train
from ratinglab.sources.versions import latest_version, list_versions, save_tables

FINE_USER_GROUPS = 60
COARSE_MOVIE_GROUPS = 10
TREE_DEPTH = 4


def movie_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the residual vectors of the worst block's movies."""
    distances = pairwise_distances(
        build_worst_block_matrix(spark, data_dir).transposed(), count_shared=True
    )
    return distances.toDF("movie_a", "movie_b", "n_shared", "distance")


def user_distance_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save pairwise distances between the worst block's users and return distance statistics per user."""
    matrix = build_worst_block_matrix(spark, data_dir)
    version = save_tables(
        {"user_distances": pairwise_distances(matrix)},
        resolve_output_folder(spark, out_dir),
    )
    return summarize_distances(
        matrix, version.read("user_distances")
    ).withColumnRenamed("id", "user_id")


def close_user_groups(
    spark: SparkSession, data_dir: str, radius: float = 0.5
) -> DataFrame:
    """Group all users into classes of identical residual vectors and connected components within ``radius``."""
    cells = materialize_residual_cells(spark, data_dir)
    entries = cells.toDF("row", "col", "value")
    rounded = materialize(
        entries.withColumn("value", round_half_up(F.col("value"), 6)),
        compression="zstd",
    )
    discard(cells)
    # Pad the radius so that distances compare as if rounded to four decimals.
    return close_groups(rounded, radius + 0.00005 - 1e-12).withColumnRenamed(
        "id", "user_id"
    )


def movie_cluster_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete-linkage merge table (dendrogram) for the worst block's movies."""
    tree = linkage.complete_linkage(
        build_worst_block_matrix(spark, data_dir).transposed()
    )
    return tree.merge_table().withColumnRenamed("size", "n_movies")


def movie_tree_cuts(
    spark: SparkSession, data_dir: str, height: int = 50, count: int = 5
) -> DataFrame:
    """Cut the movie dendrogram by height and by cluster count, and return both sets of assignments."""
    tree = linkage.complete_linkage(
        build_worst_block_matrix(spark, data_dir).transposed()
    )
    by_height = tree.cut(height=height).selectExpr(f"'height_{height}' AS cut", "*")
    by_count = tree.cut(count=count).selectExpr(f"'count_{count}'", "*")
    return by_height.union(by_count).withColumnRenamed("id", "movie_id")


def user_height_cut(
    spark: SparkSession, data_dir: str, height: float = 30
) -> DataFrame:
    """Cluster the worst block's users with a maximum cluster diameter of ``height``."""
    return linkage.cluster_by_max_diameter(
        build_worst_block_matrix(spark, data_dir), height
    ).withColumnRenamed("id", "user_id")


def divisive_user_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a divisive cluster tree of all users, save its nodes, and return each user's leaf assignment."""
    tree = divisive_tree(build_full_matrix(spark, data_dir), TREE_DEPTH)
    save_tables({"nodes": tree.node_table()}, resolve_output_folder(spark, out_dir))
    return tree.members.withColumnRenamed("id", "user_id")


def divisive_movie_clusters(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Cut a divisive cluster tree of all movies, not only the worst block's, into ``count`` flat clusters."""
    tree = divisive_tree(build_full_matrix(spark, data_dir).transposed(), TREE_DEPTH)
    return tree.cut(count=count).withColumnRenamed("id", "movie_id")


def kmeans_user_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster all users by residuals with k-means (k=20) and save the cost of each of the five initialisations."""
    clustering = kmeans(build_full_matrix(spark, data_dir), GROUPS)
    save_tables(
        {"start_costs": clustering.costs}, resolve_output_folder(spark, out_dir)
    )
    return clustering.assignments.toDF(
        "user_id", "user_group", "group_size", "distance"
    )


def feed_user_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign the feed's new and active users to the nearest of the 20 saved centroids; others keep their cluster."""
    out_dir = resolve_output_folder(spark, out_dir)
    model = load_or_fit_model(spark, data_dir, f"{out_dir}/model")
    groups_dir = folder_for_model(spark, out_dir, "user_groups")
    if not list_versions(spark, groups_dir):
        matrix = low_rank.build_residual_matrix(
            scoring.pair_residuals(read_train(spark, data_dir), model)
        )
        assignments = kmeans(matrix, GROUPS).assignments
        centroids = materialize(profile.centroids(matrix, assignments))
        save_tables({"members": assignments, "centroids": centroids}, groups_dir)
        discard(matrix.cells, centroids)
    version = latest_version(spark, groups_dir)
    feed_matrix = low_rank.build_residual_matrix(
        feed_user_residual_cells(spark, data_dir, model)
    )
    updates_df = nearest_centroids(feed_matrix, version.read("centroids")).withColumn(
        "in_feed", F.lit(True)
    )
    previous_df = version.read("members").selectExpr(
        "id", "group AS previous_group", "distance AS previous_distance"
    )
    return previous_df.join(updates_df, "id", "full").selectExpr(
        "id AS user_id",
        "in_feed IS NOT NULL AS in_feed",
        "previous_group",
        "nvl(group, previous_group) AS user_group",
        "nvl(distance, previous_distance) AS distance",
    )


def kmeans_movie_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster all movies by residuals (k=20), add within-cluster standard deviations, and save initialisation costs."""
    scored = materialize_train_residuals(spark, data_dir)
    clustering = kmeans(
        low_rank.build_residual_matrix(
            low_rank.compute_residual_cells(scored)
        ).transposed(),
        GROUPS,
    )
    save_tables(
        {"start_costs": clustering.costs}, resolve_output_folder(spark, out_dir)
    )
    profile_df = profile.with_group_spread(clustering.assignments, scored, "movie_id")
    return profile_df.toDF(
        "movie_id", "movie_group", "group_size", "distance", "group_sd"
    )


def centroid_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster all users (k=60), save the centroids, and return the mean residual of each user and their centroid."""
    matrix = build_full_matrix(spark, data_dir)
    clustering = kmeans(matrix, FINE_USER_GROUPS)
    centroids = profile.centroids(matrix, clustering.assignments).withColumnRenamed(
        "group", "user_group"
    )
    save_tables(
        {"centroids": centroids, "start_costs": clustering.costs},
        resolve_output_folder(spark, out_dir),
    )
    return profile.with_centroid_means(matrix, clustering.assignments).selectExpr(
        "id AS user_id",
        "group AS user_group",
        "group_size",
        "row_mean",
        "centroid_mean",
        "distance",
    )


def block_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the worst block's users with k-means and summarise residual variation per cluster and movie."""
    matrix = build_worst_block_matrix(spark, data_dir)
    groups = kmeans(matrix, GROUPS).assignments.selectExpr(
        "id AS user_id", "group AS user_group"
    )
    return profile.residual_profile(matrix.cells.toDF(*PAIR_KEYS, "residual"), groups)


def user_group_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k-means clusters of the worst block's users using the errors on all their members' ratings."""
    scored = materialize_train_residuals(spark, data_dir)
    groups = kmeans(
        low_rank.build_residual_matrix(low_rank.select_worst_block(scored)), GROUPS
    ).assignments.drop("distance")
    errors = profile.member_errors(groups, scored, "user_id")
    errors = errors.withColumn(
        "overall_mean_square", scored.selectExpr("avg(residual * residual)").scalar()
    )
    return errors.withColumnsRenamed({"id": "user_id", "group": "user_group"})


def block_movie_group_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cluster and residual box-plot statistics for each movie in the worst block."""
    matrix = build_worst_block_matrix(spark, data_dir)
    groups = kmeans(matrix.transposed(), GROUPS).assignments.selectExpr(
        "id AS movie_id", "group AS movie_group"
    )
    return lookup(
        box_stats(matrix.cells.toDF(*PAIR_KEYS, "residual"), "residual", ["movie_id"]),
        groups,
    )


def co_cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label training ratings with user (k=60) and movie (k=10) clusters, and round residuals to the nearest 0.5."""
    scored = materialize(
        scored_train(spark, data_dir).select(*PAIR_KEYS, "ts", "residual")
    )
    matrix = low_rank.build_residual_matrix(low_rank.compute_residual_cells(scored))
    user_clustering, movie_clustering = cluster_both_axes(
        matrix, FINE_USER_GROUPS, COARSE_MOVIE_GROUPS
    )
    return profile.label_pairs(
        scored, user_clustering.assignments, movie_clustering.assignments
    ).select(
        *PAIR_KEYS,
        "ts",
        "user_group",
        "movie_group",
        "residual",
        round_to_step(F.col("residual")).alias("rounded_residual"),
    )


def residual_forest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the worst block's residuals from its user and movie clusters with a small random forest."""
    cells = _labelled_cells(build_worst_block_matrix(spark, data_dir))
    forest = trees.fit_forest(cells)
    ensemble_rmse = forest.curve.agg(F.max_by("in_sample_rmse", "n_trees"))
    return forest.predict(cells).withColumn("rmse", ensemble_rmse.scalar())


def forest_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual forest's out-of-bag error curve for one to five trees."""
    return trees.fit_forest(
        _labelled_cells(build_worst_block_matrix(spark, data_dir))
    ).curve


def tuned_residual_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict all residuals from user and movie clusters with a cross-validated tree, and save its tuning curve."""
    cells = _labelled_cells(build_full_matrix(spark, data_dir))
    tree = trees.fit_tuned_tree(cells)
    save_tables(
        {"tuning_curve": tree.curve, "leaves": tree.predictions},
        resolve_output_folder(spark, out_dir),
    )
    return tree.predict(cells)


def tree_tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual tree's cross-validated RMSE and size for each value of the complexity parameter."""
    return trees.fit_tuned_tree(
        _labelled_cells(build_full_matrix(spark, data_dir))
    ).curve


def tree_holdout_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the clusters and the tuned residual tree, and use them to correct the training and holdout predictions."""
    ratings, model = train_and_model(spark, data_dir)
    train, holdout = score_splits(ratings, model, read_holdout(spark, data_dir))
    matrix = low_rank.build_residual_matrix(scoring.pair_residuals(ratings, model))
    user_groups, movie_groups = (
        clustering.assignments
        for clustering in cluster_both_axes(matrix, GROUPS, GROUPS)
    )
    cells = profile.store_labelled(
        matrix.cells.toDF(*PAIR_KEYS, "residual"), user_groups, movie_groups
    )
    tree = trees.fit_tuned_tree(cells)
    discard(matrix.cells, cells)
    tables = {
        "user_groups": user_groups,
        "movie_groups": movie_groups,
        "leaves": tree.predictions,
        "tuning_curve": tree.curve,
    }
    user_groups, movie_groups, leaves, curve = map(
        save_tables(tables, resolve_output_folder(spark, out_dir)).read, tables
    )

    def correct_predictions(split: str, rows: DataFrame) -> DataFrame:
        split_df = rows.selectExpr(f"'{split}' AS split", *RATING_COLUMNS, "base")
        corrected_df = _apply_correction(
            trees.TreeFit(leaves, curve).predict(
                profile.store_labelled(split_df, user_groups, movie_groups)
            )
        )
        return _with_rmse_columns(
            corrected_df, *corrected_df.agg(rmse("base"), rmse("prediction")).first()
        )

    predictions = correct_predictions("train", train).union(
        correct_predictions("holdout", holdout)
    )
    discard(model.training.terms, holdout)
    return predictions


def effect_forest_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a forest that predicts residuals from user and movie effects, and use it to correct both splits."""
    (ratings, model), effect_cols = train_and_model(spark, data_dir), [
        "user_effect",
        "movie_effect",
    ]

    def with_effects(
        split: str, rows: DataFrame, min_prediction: float | None
    ) -> DataFrame:
        base = clamp(F.col("total"), min_prediction, scoring.HIGHEST_PREDICTION).alias(
            "base"
        )
        terms = scoring.attach_effects(rows, model).fillna(0.0, effect_cols)
        return terms.select(
            F.lit(split).alias("split"), *RATING_COLUMNS, *effect_cols, base
        )

    train = with_effects("train", ratings, None)
    holdout = with_effects(
        "holdout", read_holdout(spark, data_dir), scoring.LOWEST_PREDICTION
    )
    train_residuals = train.withColumn(
        "residual", round_for_ranking(F.expr("base - rating"))
    )
    nodes = fit_numeric_forest(train_residuals, effect_cols, RATING_COLUMNS).to_table(
        spark
    )
    forest = Forest.from_table(
        save_tables({"forest": nodes}, resolve_output_folder(spark, out_dir)).read(
            "forest"
        )
    )
    return _with_prediction_and_rmse(forest.predict(train)).union(
        _with_prediction_and_rmse(forest.predict(holdout))
    )


def residual_mining_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the worst block's cells with latent factors, centroids and a forest, reusing any saved residuals."""
    out_dir = resolve_output_folder(spark, out_dir)
    if not list_versions(spark, f"{out_dir}/residuals"):
        save_tables(
            {"residuals": scored_train(spark, data_dir)}, f"{out_dir}/residuals"
        )
    scored = latest_version(spark, f"{out_dir}/residuals").read("residuals")
    return studies.analyze_residuals(scored, f"{out_dir}/mined").read("estimates")


def _with_prediction_and_rmse(rows: DataFrame) -> DataFrame:
    """Derive ``prediction`` from the ``predicted`` residuals and add the overall RMSE before and after correction."""
    corrected_df, rmse_values = materialize_and_observe(
        _apply_correction(rows), rmse("base"), rmse("prediction")
    )
    return _with_rmse_columns(corrected_df, *rmse_values)


def _apply_correction(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "* EXCEPT (predicted)", "base - nvl(predicted, 0) AS prediction"
    )


def _with_rmse_columns(
    rows: DataFrame, before: float | None, after: float | None
) -> DataFrame:
    return rows.withColumns(
        {
            "rmse_before": F.lit(before).cast("double"),
            "rmse_after": F.lit(after).cast("double"),
        }
    )


def _labelled_cells(matrix: SparseMatrix) -> DataFrame:
    """Materialize the cells with their user and movie cluster labels, then discard the matrix's scratch tables."""
    user_clustering, movie_clustering = cluster_both_axes(matrix, GROUPS, GROUPS)
    cells = profile.store_labelled(
        matrix.cells.toDF(*PAIR_KEYS, "residual"),
        user_clustering.assignments,
        movie_clustering.assignments,
    )
    discard(matrix.cells, matrix.rows.summary, matrix.columns.summary)
    return cells
