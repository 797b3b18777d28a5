"""Tests that streams recover from failures without lost or duplicate rows and handle late data."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from strikelens.operators import joins
from strikelens.plans import streams, streams_sql
from strikelens.sources.stored_table import StoredTable
from strikelens.streaming.job import read_inbox
from strikelens.streaming.quotes import QuoteWindows, RiskChangeAlerts
from strikelens.streaming.volume import DistinctVolumeTotals, VolumeSpikeAlerts
from tests import made_up
from tests.comparing import assert_same_rows, to_sorted_tuples, run_sql
from tests.made_up import NOON, TODAY, make_volume_line
from tests.stopping import Stopped, fail_after_write, fail_before_write
from tests.watching import rows_scanned

EXPECTED_RESULTS = {
    streams.stream_volume_dedup: ("daily_totals", streams_sql.DISTINCT_VOLUME_TOTALS),
    streams.stream_volume_spikes: ("spike_alerts", streams_sql.SPIKE_ALERTS),
    streams.stream_market_state: ("market_state", streams_sql.LIVE_MARKET_STATE),
    streams.stream_quote_scoring: ("scored_quotes", streams_sql.STREAMED_SCORES),
    streams.stream_quote_windows: ("quote_windows", streams_sql.QUOTE_WINDOWS),
    streams.stream_risk_changes: ("risk_changes", streams_sql.RISK_CHANGES),
    streams.stream_price_volume_join: (
        "option_to_stock",
        streams_sql.OPTION_TO_STOCK_VOLUME,
    ),
}


@pytest.mark.parametrize("plan", EXPECTED_RESULTS)
def test_recovers_from_failures_before_and_after_write(
    spark, awkward_dir, tmp_path, plan
):
    table_name, expected_sql = EXPECTED_RESULTS[plan]
    for injected_failure in (
        fail_before_write(table_name, after=1),
        fail_after_write(table_name),
    ):
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            plan(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        plan(spark, awkward_dir, str(tmp_path)), run_sql(expected_sql, awkward_dir)
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) > 1


def deliver_and_process(spark, job, table_name: str, rows: list[dict]):
    """Append ``rows`` to the job's inbox as one file, then process all available input."""
    inbox_path = str(Path(job.store) / "inbox")
    made_up.table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
        inbox_path
    )
    return job.catch_up(read_inbox(spark, inbox_path, table_name))


def test_late_rows_update_and_retract_spike_alert(spark, tmp_path):
    job = VolumeSpikeAlerts(spark, str(tmp_path))

    def process_volumes(volumes: dict[int, int]):
        rows = [
            make_volume_line("T", TODAY - timedelta(days_ago), volume)
            for days_ago, volume in volumes.items()
        ]
        return to_sorted_tuples(
            deliver_and_process(spark, job, "exchange_volume", rows),
            "dt",
            "tot_vol",
            "ma20",
        )

    assert process_volumes({2: 10, 1: 10, 0: 100}) == [(TODAY, 100, 40)]
    assert process_volumes({1: 3}) == [(TODAY, 100, 41)]
    assert process_volumes({300: 77}) == []


def test_deduplicates_volume_rows_regardless_of_lateness(spark, tmp_path):
    job = DistinctVolumeTotals(spark, str(tmp_path))
    row = make_volume_line("T", TODAY, 5)
    deliver_and_process(
        spark, job, "exchange_volume", [row, row, make_volume_line(None, TODAY, 1)]
    )
    late_rows = [
        row | dict(loaded_at=NOON + timedelta(900)),
        make_volume_line("T", TODAY, None),
    ]
    assert to_sorted_tuples(
        deliver_and_process(spark, job, "exchange_volume", late_rows)
    ) == [("T", TODAY, 2, 5)]
    unattributed_df = spark.read.parquet(f"{tmp_path}/unattributed_lines")
    assert to_sorted_tuples(unattributed_df, "ticker", "vol") == [(None, 1)]


def test_late_quote_updates_risk_change_alert(spark, tmp_path):
    market_df = spark.createDataFrame(
        [], "ticker string, val_dt date, s double, hist_vol double"
    )
    job = RiskChangeAlerts(spark, str(tmp_path), market_df)
    illiquid = dict(bid=0.0, ask=1.0, oi=0.0, opt_vol=0.0)

    def process_quotes(*quotes: tuple[int, dict]):
        rows = [
            dict(
                quote_id=n,
                ticker="T",
                name="N",
                quoted_at=NOON + timedelta(minutes=n),
                **overrides,
            )
            for n, overrides in quotes
        ]
        return to_sorted_tuples(
            deliver_and_process(spark, job, "option_quotes", rows),
            "prev_quote_id",
            "quote_id",
            "risk",
        )

    assert process_quotes((1, {}), (9, illiquid)) == [(1, 9, "caution")]
    assert process_quotes((3, {})) == [(3, 9, "caution")]
    assert process_quotes((5, illiquid), (0, illiquid)) == [
        (0, 1, "review"),
        (3, 5, "caution"),
    ]


def test_label_history_is_scanned_only_from_late_quote_date_onward(spark, tmp_path):
    market_df = spark.createDataFrame(
        [], "ticker string, val_dt date, s double, hist_vol double"
    )
    job = RiskChangeAlerts(spark, str(tmp_path), market_df)

    def apply_and_count_scanned_rows(days: list[int], **overrides) -> int:
        rows = [
            dict(
                quote_id=1000 * day + n,
                ticker=f"T{n}",
                name="N",
                quoted_at=NOON + timedelta(day),
            )
            | overrides
            for day in days
            for n in range(250)
        ]
        with rows_scanned("labels") as row_counts:
            job.apply(made_up.table(spark, "option_quotes", rows), f"from-{days[0]}")
        return sum(row_counts)

    assert (
        apply_and_count_scanned_rows([*range(30), 50])
        == apply_and_count_scanned_rows([51])
        == 0
    )
    assert (
        apply_and_count_scanned_rows([49], bid=0.0, ask=1.0, oi=0.0, opt_vol=0.0)
        == 2 * 250
    )
    alerts_df = job.result.read().filter("ticker = 'T7'")
    assert to_sorted_tuples(alerts_df, "prev_quote_id", "quote_id") == [
        (29_007, 49_007),
        (49_007, 50_007),
    ]


def make_alerts_job_without_prices(spark, store_path: Path) -> RiskChangeAlerts:
    market_df = spark.createDataFrame(
        [], "ticker string, val_dt date, s double, hist_vol double"
    )
    return RiskChangeAlerts(spark, str(store_path), market_df)


def make_labelled_quotes(spark, *quotes: tuple[int, str | None, str]):
    """Build quotes from (id, name, expected risk label) tuples; the id is also the minute offset."""
    overrides_by_risk = {
        "review": {},
        "caution": dict(bid=0.0, ask=1.0, oi=0.0, opt_vol=0.0),
    }
    rows = [
        dict(quote_id=n, ticker="T", name=name, quoted_at=NOON + timedelta(minutes=n))
        | overrides_by_risk[risk]
        for n, name, risk in quotes
    ]
    return made_up.table(spark, "option_quotes", rows)


def test_quote_batch_does_not_rescan_stored_tables(spark, as_if_large, tmp_path):
    job = make_alerts_job_without_prices(spark, tmp_path)
    job.apply(
        make_labelled_quotes(spark, (1, "N", "review"), (9, "N", "caution")), "first"
    )
    with (
        patch.object(joins, "hot_keys", wraps=joins.hot_keys) as hot_keys_spy,
        patch.object(
            StoredTable, "read_load", autospec=True, side_effect=StoredTable.read_load
        ) as read_load_spy,
    ):
        job.apply(make_labelled_quotes(spark, (3, "N", "review")), "late")
    assert not any(call.args[0].inputFiles() for call in hot_keys_spy.call_args_list)
    assert read_load_spy.call_count == 1
    assert to_sorted_tuples(job.result.read(), "prev_quote_id", "quote_id") == [(3, 9)]


@pytest.mark.parametrize("stopped", [False, True])
def test_latest_labels_handle_late_duplicate_and_null_name_quotes(
    spark, tmp_path, stopped
):
    job = make_alerts_job_without_prices(spark, tmp_path)
    first_batch = [
        (1, "A", "review"),
        (9, "A", "caution"),
        (2, "B", "review"),
        (4, None, "review"),
    ]
    job.apply(make_labelled_quotes(spark, *first_batch), "first")
    second_batch_df = make_labelled_quotes(
        spark,
        (3, "A", "review"),
        (5, "B", "caution"),
        (5, "B", "caution"),
        (6, None, "caution"),
    )
    if stopped:
        with fail_before_write("newest"), pytest.raises(Stopped):
            job.apply(second_batch_df, "second")
    job.apply(second_batch_df, "second")
    job.apply(make_labelled_quotes(spark), "empty")
    assert to_sorted_tuples(job.newest.read(), "name", "quote_id") == [
        (None, 6),
        ("A", 9),
        ("B", 5),
    ]
    assert to_sorted_tuples(job.result.read(), "prev_quote_id", "quote_id") == [
        (2, 5),
        (3, 9),
    ]


def test_watermark_closes_windows_to_bound_state(spark, tmp_path):
    job = QuoteWindows(spark, str(tmp_path), close_after="1 hour")
    for hours in (0, 5, 0):
        quote = dict(
            ticker="T", quoted_at=NOON + timedelta(hours=hours), loaded_at=NOON
        )
        windows_df = deliver_and_process(spark, job, "option_quotes", [quote])
    assert to_sorted_tuples(windows_df, "n") == [(1,), (1,)]
