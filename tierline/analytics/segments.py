"""K-means segmentation of sponsors by recruiting activity and earnings."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.money import sum_inflows
from tierline.operators.joins import skew_join, union_all
from tierline.session import run_in_parallel
from tierline.sources.scratch import materialize
from tierline.sources.store import publishing
from tierline.sources.tables import Sources

SEGMENTS_TABLE = "sponsor_segments"
PROFILES_TABLE = "segment_profiles"
MEASURES = ("recruits", "customers", "earnings")

# K-means can converge to a poor local optimum (e.g. a single-outlier cluster), so keep the best fit of several seeds.
SEEDS = (1, 2, 3, 4)
POINTS_PER_TASK = 1_000_000


def compute_sponsor_measures(sources: Sources) -> DataFrame:
    """Compute recruit count, customer count and gross earnings for promoters with at least one recruit or customer."""
    recruits = sources.promoters.filter(
        F.col("sponsor_id") != F.col("promoter_id")
    ).select(
        F.col("sponsor_id").alias("promoter_id"),
        F.col("promoter_id").alias("recruit_id"),
    )
    promoter_totals = (
        union_all(
            [
                sources.promoters.select("promoter_id", "user_id"),
                recruits,
                sources.ledger,
            ]
        )
        .groupBy("promoter_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.count("recruit_id").alias("recruits"),
            sum_inflows("amount").alias("earnings"),
        )
        .filter(F.isnotnull("user_id"))
    )
    referrals = sources.accounts.filter(F.col("sponsor_user_id") != F.col("user_id"))
    customer_counts = referrals.groupBy(F.col("sponsor_user_id").alias("user_id")).agg(
        F.count("*").alias("customers")
    )
    return (
        skew_join(promoter_totals, customer_counts, "user_id", "left")
        .fillna({"customers": 0})
        .filter(F.col("recruits") + F.col("customers") > 0)
        .select("promoter_id", *MEASURES)
    )


def publish_segments(
    sources: Sources, location: str, num_segments: int = 5
) -> DataFrame:
    """Cluster sponsors with k-means on their standardized log measures, and return them with a `segment` column.

    Segments are numbered from least to most active. Their sizes and means are published to `PROFILES_TABLE`.
    """
    with publishing(sources.spark, location) as draft:
        sponsors = materialize(compute_sponsor_measures(sources))
        features = _standardize_log_measures(sponsors)
        segmented = draft.replace(
            SEGMENTS_TABLE,
            sponsors.withColumn(
                "segment", _assign_cluster(sponsors, features, num_segments)
            ),
        )
        profiles = segmented.groupBy("segment").agg(
            F.count("*").alias("sponsors"),
            *(F.avg(name).cast("double").alias(f"mean_{name}") for name in MEASURES),
            F.array(*map(F.avg, features)).alias("mean_point"),
        )
        draft.replace(PROFILES_TABLE, profiles)
    return segmented


def _standardize_log_measures(sponsors: DataFrame) -> list[Column]:
    log_measures = [F.log1p(name) for name in MEASURES]
    stddev_exprs = (
        F.when(F.min(value) < F.max(value), F.stddev_pop(value))
        for value in log_measures
    )
    means, stddevs = sponsors.agg(
        F.array(*map(F.avg, log_measures)), F.array(*stddev_exprs)
    ).first()
    measure_stats = zip(log_measures, means, stddevs, strict=True)
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in measure_stats
    ]


def _assign_cluster(
    sponsors: DataFrame, features: list[Column], num_segments: int
) -> Column:
    """Fit k-means and return an expression for the index of the nearest centroid.

    Training uses distinct points weighted by frequency. Partitioning and sort order depend only on
    the data, so results are reproducible.
    """
    distinct_points = materialize(
        sponsors.groupBy(*MEASURES).agg(F.count("*").alias("weight"))
    )
    if (num_points := distinct_points.count()) == 0:
        return F.lit(0)
    training_df = (
        distinct_points.repartition(num_points // POINTS_PER_TASK + 1, *MEASURES)
        .sortWithinPartitions(*MEASURES)
        .select(array_to_vector(F.array(*features)).alias("features"), "weight")
    )
    estimators = [
        KMeans(
            k=num_segments,
            weightCol="weight",
            solver="row",
            seed=seed,
            maxIter=100,
            tol=2e-3,
        )
        for seed in SEEDS
    ]
    models = run_in_parallel(
        sponsors.sparkSession,
        [partial(estimator.fit, training_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )
    squared_distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True))
            for centroid in centroids
        )
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
