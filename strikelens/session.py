"""SparkSession factory tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Each load or batch reruns the same stages, more than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Clean up unreferenced checkpoints; long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that the cluster or spark-submit configuration can override.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Daily series have narrow rows that are expensive to process, so even a small shuffle should
    # use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Large enough to broadcast the market state of about a million tickers; above that, lookups
    # fall back to a salted shuffle join.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of the settings above."""
    builder_conf = {**_STARTUP_SETTINGS, **(overrides or {})}
    spark = (
        SparkSession.builder.appName("strikelens")
        .config(map=builder_conf)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_SETTINGS.items():
        if key not in builder_conf and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
