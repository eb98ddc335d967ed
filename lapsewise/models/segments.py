"""K-means customer segmentation by spending and usage."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lapsewise.models.linear import (
    FitError,
    ScalingStats,
    assemble_features,
    select_features,
)
from lapsewise.operators.frames import create_local_df
from lapsewise.session import run_concurrently
from lapsewise.sources.scratch import truncate_lineage
from lapsewise.sources.warehouse import Table, Warehouse

CUSTOMER_SEGMENTS = Table("models", "customer_segments", ("customer_id",))
SEGMENT_CENTRES = Table("models", "segment_centres", ("segment",))
SEGMENT_SCALING = Table("models", "segment_scaling", ("input",))

FEATURE_EXPRS = {
    "lateness": "late_payment_rate",
    "mobile_share": "mobile_user_share",
    "log_fee": "log1p(avg_monthly_fee)",
    "log_paid": "log1p(total_payments_amount)",
    "log_usage_days": "log1p(usage_days_count)",
    "log_daily_minutes": "log1p(avg_minutes_per_active_day)",
}
SEGMENT_COUNT = 5
# K-means converges to a local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

_FEATURE_COLUMNS = list(FEATURE_EXPRS)
_MAX_ITERATIONS = 200
_CENTRE_TOLERANCE = 2e-3
_POINTS_PER_TASK = 250_000
_MIN_TASKS = 8
_MAX_TASKS = 20_000

Point = Sequence[float]


def segment_customers(
    warehouse: Warehouse, features: DataFrame, k: int = SEGMENT_COUNT
) -> DataFrame:
    """Store and return each customer's ``segment`` and ``distance`` from that segment's centroid.

    Segments are numbered in descending order of size. The centroids and scaling statistics are
    published in the same step, for use by ``assign_segments``.
    """
    spark = warehouse.spark
    unscaled_df = truncate_lineage(
        select_features(features, FEATURE_EXPRS, "customer_id"), "segments"
    )
    scaling = ScalingStats.fit(unscaled_df, _FEATURE_COLUMNS)
    points = scaling.apply(unscaled_df, _FEATURE_COLUMNS)
    centres, clusters = _refine_centres(
        points, _fit_initial_centres(points, scaling.row_count, k), k
    )

    sorted_clusters = sorted(
        clusters, key=lambda cluster: (-cluster.size, cluster.first_member)
    )
    segment_ids = [0] * len(centres)
    means = list(centres)
    for segment_id, cluster in enumerate(sorted_clusters, 1):
        segment_ids[cluster.nearest], means[cluster.nearest] = segment_id, cluster.mean
    assignments_df = _with_nearest_centre(points, centres).select(
        "customer_id",
        F.get(F.lit(segment_ids), "nearest").alias("segment"),
        F.sqrt(F.get(_squared_distances(means), "nearest")).alias("distance"),
    )
    centres_df = create_local_df(
        spark,
        [
            (segment_id, cluster.size, *cluster.mean)
            for segment_id, cluster in enumerate(sorted_clusters, 1)
        ],
        ", ".join(
            [
                "segment int",
                "customers bigint",
                *(f"{column} double" for column in _FEATURE_COLUMNS),
            ]
        ),
    )
    results = {
        CUSTOMER_SEGMENTS: assignments_df,
        SEGMENT_CENTRES: centres_df,
        SEGMENT_SCALING: scaling.to_frame(spark),
    }
    warehouse.publish(*warehouse.stage_all(results))
    return warehouse.read(CUSTOMER_SEGMENTS)


def assign_segments(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Assign customers to the nearest stored segment without refitting."""
    scaling = ScalingStats.load(warehouse.read(SEGMENT_SCALING))
    centres = (
        warehouse.read(SEGMENT_CENTRES)
        .orderBy("segment")
        .select(*_FEATURE_COLUMNS)
        .collect()
    )
    points = scaling.apply(
        select_features(features, FEATURE_EXPRS, "customer_id"), _FEATURE_COLUMNS
    )
    return _with_nearest_centre(points, centres).selectExpr(
        "customer_id", "nearest + 1 AS segment", "sqrt(squared[nearest]) AS distance"
    )


def _fit_initial_centres(points: DataFrame, point_count: int, k: int) -> list[Point]:
    if point_count <= k:
        return [[0.0] * len(_FEATURE_COLUMNS)]
    # MLlib samples initial centres by position, so partitions and row order must be deterministic.
    num_partitions = min(_MIN_TASKS + point_count // _POINTS_PER_TASK, _MAX_TASKS)
    partitioned_df = points.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    vectors = partitioned_df.select(assemble_features(_FEATURE_COLUMNS))
    make_estimator = partial(
        KMeans, k=k, maxIter=_MAX_ITERATIONS, tol=_CENTRE_TOLERANCE
    )
    fit_fns = [partial(make_estimator(seed=seed).fit, vectors) for seed in SEEDS]
    best_model = min(
        run_concurrently(points.sparkSession, *fit_fns),
        key=lambda model: model.summary.trainingCost,
    )
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: list[Point], k: int
) -> tuple[list[Point], list[Row]]:
    """Run Lloyd's algorithm to convergence (usually one pass) and return the centres and clusters.

    When most points are identical, MLlib can leave a cluster empty. It is then reinitialized at
    the point farthest from its centre, among the clusters that can still be split.
    """
    for _ in range(_MAX_ITERATIONS):
        clusters = _describe_clusters(points, centres)
        means = [cluster.mean for cluster in clusters]
        splittable_ids = [cluster.nearest for cluster in clusters if cluster.divisible]
        if len(clusters) < k and splittable_ids:
            candidates = _with_nearest_centre(points, centres).filter(
                F.col("nearest").isin(splittable_ids)
            )
            farthest_points = candidates.orderBy(
                F.expr("-squared[nearest]"), "customer_id"
            ).select(*_FEATURE_COLUMNS)
            means.append(list(farthest_points.first()))
        elif all(
            math.dist(c.mean, centres[c.nearest]) <= _CENTRE_TOLERANCE for c in clusters
        ):
            return centres, clusters
        centres = means
    raise FitError(f"The segments did not settle in {_MAX_ITERATIONS} passes")


def _describe_clusters(points: DataFrame, centres: Sequence[Point]) -> list[Row]:
    clusters = _with_nearest_centre(points, centres).groupBy("nearest")
    return sorted(
        clusters.agg(
            F.count("*").alias("size"),
            F.min("customer_id").alias("first_member"),
            F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean"),
            F.expr(
                " OR ".join(
                    f"min({column}) < max({column})" for column in _FEATURE_COLUMNS
                )
            ).alias("divisible"),
        ).collect()
    )


def _with_nearest_centre(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    nearest = F.expr("int(array_position(squared, array_min(squared))) - 1")
    return points.withColumn("squared", _squared_distances(centres)).withColumn(
        "nearest", nearest
    )


def _squared_distances(centres: Sequence[Point]) -> Column:
    diffs_by_centre = (
        [f"({column} - {value}D)" for column, value in zip(_FEATURE_COLUMNS, centre)]
        for centre in centres
    )
    return F.array(
        *(F.expr(" + ".join(f"{d} * {d}" for d in diffs)) for diffs in diffs_by_centre)
    )
