"""Peer groups of underlyings with similar volatility, spreads and contract risk."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, stddev_pop

from strikelens.workspace import materialize

FEATURES = ("hist_vol", "avg_score", "avg_spread")

_TICKERS_PER_TASK = 250_000
_MAX_STARTS = 20


def build_risk_profiles(scored: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` per ticker, dropping tickers where any is missing."""
    return (
        scored.groupBy("ticker", "hist_vol")
        .agg(avg("score").alias("avg_score"), avg("spr").alias("avg_spread"))
        .dropna()
    )


def _with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add ``point``, the features scaled to unit variance, and repartition deterministically.

    Partitioning matters because k-means samples its initial centroids per partition.
    """
    count, *stddevs = profiles.agg(F.count("*"), *map(stddev_pop, FEATURES)).first()
    scaled = (
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(FEATURES, stddevs, strict=True)
    )
    points = profiles.withColumn("point", array(*scaled))
    repartitioned = points.repartition(count // _TICKERS_PER_TASK + 1, "ticker")
    return materialize(repartitioned.sortWithinPartitions("ticker"))


def cluster_tickers(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add each ticker's k-means ``cluster``, numbered from 0 by ascending mean volatility.

    No cluster is empty. With fewer distinct profiles than ``num_clusters``, each gets its own.
    """
    points = _with_scaled_features(materialize(profiles))
    num_clusters = points.select("point").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return points.select(*profiles.columns, lit(0).alias("cluster"))

    points = points.withColumn("features", array_to_vector("point"))
    for seed in range(_MAX_STARTS):
        assignments = (
            KMeans(k=num_clusters, seed=seed, maxIter=500, tol=1e-5)
            .fit(points)
            .transform(points)
        )
        centroids = assignments.groupBy("prediction").agg(*map(avg, FEATURES)).collect()
        if len(centroids) == num_clusters:
            sorted_ids = lit(
                [centroid[0] for centroid in sorted(centroids, key=lambda row: row[1:])]
            )
            cluster = array_position(sorted_ids, col("prediction")) - 1
            return assignments.select(
                *profiles.columns, cluster.cast("int").alias("cluster")
            )
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")
