"""Shared streaming infrastructure: the file source, triggers and exactly-once batch handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strikelens.sources.stored_table import StoredTable
from strikelens.sources.tables import SCHEMAS


def read_inbox(
    spark: SparkSession, inbox: str, table_name: str, max_batch_bytes: int = 8 * 2**30
) -> DataFrame:
    """Stream the Parquet files that land in ``inbox``, using the declared schema of ``table_name``.

    Each micro-batch reads up to ``max_batch_bytes``, so a backlog is processed incrementally.
    """
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_batch_bytes}
    return (
        spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(inbox)
    )


class StreamingJob:
    """Base class for streaming jobs that maintain the stored table ``result`` under ``store_dir``.

    Override ``transform`` to use Spark's streaming operators and state, or ``apply`` to combine
    each micro-batch with the stored data. Each job needs its own store folder.
    """

    result: StoredTable

    def __init__(self, store_dir: str):
        self.store = store_dir

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream of changes passed to ``apply``."""
        (stream,) = streams
        return stream

    def apply(self, batch_df: DataFrame, load_name: str) -> None:
        """Apply one micro-batch to the stored tables; ``result`` must be written last."""
        self.result.upsert(batch_df, load_name)

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
        )
        return [self._launch(writer, "progress", every)]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result.read()

    def _launch(
        self, writer: DataStreamWriter, checkpoint_name: str, every: str | None
    ) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.store}/{checkpoint_name}"
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        load_name = f"batch-{batch_id}"
        if self.result.holds(load_name):
            # Spark commits state only when a batch is consumed, so consume replayed batches too.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, load_name)
