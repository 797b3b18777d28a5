"""Streaming jobs on the lines of the exchange volume report."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from strikelens.jobs.incremental import DAY_SHARD_EXPR, VolumeSeries
from strikelens.operators import volume
from strikelens.sources.stored_table import StoredTable
from strikelens.streaming.job import StreamingJob

_DAILY_KEY = ("ticker", "dt")


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


class DistinctVolumeTotals(StreamingJob):
    """Compute daily volume totals over deduplicated report lines.

    Duplicates can arrive arbitrarily late, so Spark's state retains every distinct line. Lines with
    a null date or ticker are written to the Parquet folder ``unattributed_lines``.
    """

    def __init__(self, spark: SparkSession, store_path: str):
        super().__init__(store_path)
        schema = "ticker string, dt date, n_lines bigint, tot_vol double"
        self.result = StoredTable(
            spark, f"{store_path}/daily_totals", schema, _DAILY_KEY
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        (report_df,) = streams
        lines_df = volume.drop_null_keys(volume.project_volume(report_df))
        # Streaming dropDuplicates shuffles all copies of a line to one task, so deduplicate locally first.
        locally_deduped_df = lines_df.mapInArrow(
            _deduplicate_per_batch, lines_df.schema
        )
        return volume.aggregate_daily_volume(locally_deduped_df.dropDuplicates())

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        (report_df,) = streams
        unattributed_writer = (
            volume.project_volume(report_df, "loaded_at", "trade_date")
            .filter(isnull("dt") | isnull("ticker"))
            .writeStream.format("parquet")
            .option("path", f"{self.store}/unattributed_lines")
        )
        totals_queries = super().start(report_df, every=every)
        return [
            *totals_queries,
            self._launch(unattributed_writer, "unattributed_progress", every),
        ]


class VolumeSpikeAlerts(StreamingJob):
    """Maintain the active volume spike alerts. Late data can raise, update or retract an alert."""

    def __init__(self, spark: SparkSession, store_path: str):
        super().__init__(store_path)
        self.volume = VolumeSeries(spark, store_path)
        schema = "ticker string, dt date, tot_vol double, ma20 double"
        self.result = StoredTable(
            spark,
            f"{store_path}/spike_alerts",
            schema,
            _DAILY_KEY,
            shard=DAY_SHARD_EXPR,
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self.volume.add(batch_df, load_id)
        changed_df = self.volume.series.read_load(load_id)
        non_spike_days_df = changed_df.filter(col("weird_vol") == 0).select(*_DAILY_KEY)
        stale_alerts_df = self.result.read(
            non_spike_days_df, self.result.shards_of(non_spike_days_df)
        )
        retractions_df = stale_alerts_df.withColumn("is_over", lit(True))
        alerts_df = volume.filter_spike_days(changed_df).unionByName(
            retractions_df, allowMissingColumns=True
        )
        self.result.upsert(alerts_df, load_id, withdraw=col("is_over"))
