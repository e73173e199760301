"""Cluster stations by failure rates so that one type of repair can be planned per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.measures import is_missing
from gaugelake.storage.scratch import materialize

FAILURE_RATE_COLUMNS = ["missing_share", "reject_share"]


def compute_failure_rates(
    valid_df: DataFrame, rejected_df: DataFrame, min_rows: int = 20
) -> DataFrame:
    """Return missing and rejection rates for stations with at least ``min_rows`` stored rows."""
    stored_counts = valid_df.groupBy("station").agg(
        F.count("*").alias("stored"), F.count_if(is_missing()).alias("missing")
    )
    rejected_counts = rejected_df.groupBy("station").agg(F.count("*").alias("rejected"))
    return (
        stored_counts.where(F.col("stored") >= min_rows)
        .join(rejected_counts, "station", "left")
        .fillna({"rejected": 0})
        .select(
            "station",
            (F.col("missing") / F.col("stored")).alias("missing_share"),
            (F.col("rejected") / (F.col("stored") + F.col("rejected"))).alias(
                "reject_share"
            ),
        )
    )


def fit_centroids(
    failure_rates: DataFrame, n_clusters: int, seed: int
) -> list[tuple[float, float]]:
    """Return the k-means centroids of ``failure_rates``, sorted by ascending missing rate.

    If there are at most ``n_clusters`` distinct points, each point becomes a centroid.
    """
    distinct_points = (
        failure_rates.select(FAILURE_RATE_COLUMNS).distinct().take(n_clusters + 1)
    )
    if len(distinct_points) <= n_clusters:
        return sorted(map(tuple, distinct_points)) or [(0.0, 0.0)]
    features = failure_rates.select(
        array_to_vector(F.array(*FAILURE_RATE_COLUMNS)).alias("features")
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-3).fit(features)
    return sorted({tuple(centroid.tolist()) for centroid in model.clusterCenters()})


def cluster_stations(
    valid_df: DataFrame, rejected_df: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each station's failure rates and nearest centroid.

    Cluster 1 has the lowest missing rate.
    """
    failure_rates = materialize(compute_failure_rates(valid_df, rejected_df))
    missing_rate, rejection_rate = map(F.col, FAILURE_RATE_COLUMNS)
    candidates = [
        F.struct(
            F.hypot(missing_rate - x, rejection_rate - y).alias("distance"),
            F.lit(cluster_no).alias("cluster_no"),
            F.lit(x).alias("centre_missing"),
            F.lit(y).alias("centre_reject"),
        )
        for cluster_no, (x, y) in enumerate(
            fit_centroids(failure_rates, n_clusters, seed), start=1
        )
    ]
    assignments = failure_rates.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assignments.select(*failure_rates.columns, "nearest.*").drop("distance")
