"""Customer segmentation using k-means on recency, frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.runtime.scratch import materialize

_RFM_COLUMNS = ("recency_days", "n_orders", "inr_spent")


def customer_segments(
    rfm_metrics: DataFrame, n_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a `segment`, numbered by ascending spend, to `customers.compute_rfm_metrics` output.

    The metrics have long tails and different units, so they are log-transformed and standardised.
    """
    metrics = materialize(rfm_metrics, "rfm")
    log_features = [F.log1p(name) for name in _RFM_COLUMNS]
    n_customers, means, stddevs = metrics.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if n_customers == 0:
        return metrics.withColumn("segment", F.lit(0))

    z_scores = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = metrics.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)

    cluster_spend = [
        centroid[_RFM_COLUMNS.index("inr_spent")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(cluster_spend)), key=cluster_spend.__getitem__)
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *metrics.columns, segment.cast("int").alias("segment")
    )
