"""Size limit for the Arrow batches of text that Spark sends to Python workers."""

from pyspark.sql import SparkSession

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 2 MB, unless the session already configures a limit.

    Full texts fill Spark's default 64 MB batches. Each task holds its batch on-heap, off-heap and
    in Python, and long-lived processes retain much of their peak memory. Texts over the limit are
    not split. Spark only reads the setting at execution time, so it is not restored afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)
