"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import DEFAULT_AS_OF, compute_rfm_metrics
from tillhouse.session import materialize
from tillhouse.sources.inputs import read_bronze_history

NUM_SEGMENTS = 5
FEATURES = ("spend_cents", "sale_count", "recency_days")

_POINTS_PER_TASK = 200_000


def segment_customers(
    customers: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Add `segment_no` to the output of `compute_rfm_metrics`; segment 1 has the lowest spend.

    Features are log-transformed and standardised. K-means is fitted on the distinct points,
    weighted by customer count, and each customer is assigned to the nearest centroid.
    """
    customers = materialize(customers)
    scaled_features = _standardise_features(customers)
    points_df = materialize(customers.groupBy(*FEATURES).count())
    point_count = points_df.count()
    if point_count < 2:
        return customers.withColumn("segment_no", F.lit(1))

    # Initialisation samples by row position, so fix partitioning and order for reproducibility.
    num_partitions = point_count // _POINTS_PER_TASK + 1
    training_df = points_df.repartition(num_partitions, *FEATURES).sortWithinPartitions(
        *FEATURES
    )
    num_clusters = min(num_segments, point_count)
    feature_vector = array_to_vector(F.array(*scaled_features))
    estimator = KMeans(
        k=num_clusters, seed=seed, weightCol="count", maxIter=100, tol=0.005
    )
    model = estimator.fit(training_df.select(feature_vector.alias("features"), "count"))
    squared_distances = [
        sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(scaled_features, centroid)
        )
        for centroid in sorted(centroid.tolist() for centroid in model.clusterCenters())
    ]
    nearest_cluster = F.array_position(
        F.array(*squared_distances), F.array_min(F.array(*squared_distances))
    )
    return customers.withColumn("segment_no", nearest_cluster.cast("int"))


def _standardise_features(customers: DataFrame) -> list[Column]:
    log_features = [F.log1p(name) for name in FEATURES]
    # Cast to float to drop the low-order bits, which vary with task completion order.
    stats = [
        F.array(F.avg(feature), F.stddev_pop(feature)).cast("array<float>")
        for feature in log_features
    ]
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, customers.agg(*stats).first())
    ]


def customer_segmentation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's RFM metrics and assign one of five k-means segments."""
    return segment_customers(
        compute_rfm_metrics(read_bronze_history(spark, data_dir), as_of)
    )
