"""Test that stored tables stay consistent across split, reordered, replayed or interrupted loads."""

from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, pmod, xxhash64

from strikelens.jobs.incremental import (
    CurrentChain,
    MarketHistory,
    PriceHistory,
    RiskScores,
    VolumeSeries,
)
from strikelens.jobs.workbook_loader import WorkbookLoader
from strikelens.operators import prices
from strikelens.operators.volume import project_volume, volume_series
from strikelens.plans import loads, loads_sql, screen_sql, streams
from strikelens.sources import folders
from strikelens.sources.replay import InputChangedError
from strikelens.sources.stored_table import StoredTable
from strikelens.sources.tables import read_table
from tests import made_up
from tests.comparing import assert_same_rows, to_sorted_tuples, run_sql
from tests.stopping import Stopped, fail_after_write, fail_before_write
from tests.watching import rows_scanned


@pytest.fixture
def store(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), "key string, value int", ["key"])


def upsert(store: StoredTable, load_id: str, values: dict) -> None:
    df = store.spark.createDataFrame(list(values.items()), store.schema)
    store.upsert(df, load_id, withdraw=col("value") < 0)


def test_later_loads_update_and_delete_rows_across_compactions(store):
    store, expected = replace(store, fan_in=2), {}
    batches = [
        {"a": 1, None: 2},
        {"a": None, "b": 4},
        {"b": -1},
        {},
        {None: -1},
        {"b": 5, "c": -1},
        {"a": 6},
    ]
    for i, values in enumerate(batches):
        upsert(store, f"day {i}/[*]", values)
        expected = {
            key: value for key, value in (expected | values).items() if value != -1
        }
        assert dict(store.read().collect()) == expected
    upsert(store, "day 0/[*]", {"a": 99})
    assert dict(store.read().collect()) == expected
    assert len({file.split("/")[-3] for file in store.read().inputFiles()}) <= 3


def test_uncommitted_load_is_ignored(store, tmp_path):
    upsert(store, "first", {"a": 1})
    upsert(store, "second", {"a": 2, "b": 2})
    next(tmp_path.glob("*/*second/_SUCCESS")).unlink()
    assert to_sorted_tuples(store.read()) == [("a", 1)]
    upsert(store, "second", {"a": 3})
    assert to_sorted_tuples(store.read()) == [("a", 3)]


def test_upsert_does_not_list_all_previous_loads(store, tmp_path):
    upsert(store, "first", {"a": 1})
    # Simulate 4095 more empty loads and a compaction covering all loads.
    empty_loads = [f"{i:08d}-{i:08d}/load-{i}" for i in range(2, 4097)]
    for name in [*empty_loads, "00000001-00004096/merged"]:
        (tmp_path / name).mkdir(parents=True)
        (tmp_path / name / "_SUCCESS").touch()
    with patch.object(
        folders, "finished_subfolders", wraps=folders.finished_subfolders
    ) as list_spy:
        upsert(store, "next", {"b": 2})
    assert list_spy.call_count < 30
    assert all(
        call.args[1].rstrip("/") != store.folder for call in list_spy.call_args_list
    )
    assert (
        store.holds("first")
        and not store.holds("other")
        and store.last_load() == "next"
    )
    assert to_sorted_tuples(store.read()) == [("b", 2)]


@pytest.mark.parametrize("count", [0, 3, 900])
def test_read_filters_by_small_and_large_key_sets(spark, store, count):
    upsert(store, "first", {None: 0, **{str(n): 0 for n in range(1000)}})
    upsert(store, "second", {"1": -1, "2": 7})
    keys_df = spark.range(count).selectExpr("nullif(string(id), '0') AS key")
    expected = {
        key: 7 if key == "2" else 0 for (key,) in keys_df.collect() if key != "1"
    }
    assert dict(store.read(within=keys_df).collect()) == expected


def make_shuffled_loads(df):
    """Split rows by hash into three loads, ignoring arrival order, and repeat one load."""
    bucket = pmod(F.hash(*df.columns), 3)
    return [(df.filter(bucket == i), f"part-{i}") for i in (2, 0, 2, 1)]


def assert_matches_sql(table, query, data_dir):
    expected = run_sql(query, data_dir)
    assert_same_rows(table.read().select(*expected.column_names), expected)


def test_bar_merge_is_order_independent(spark, awkward_dir, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    raw_bars = read_table(spark, awkward_dir, "price_bars")
    for batch_df, load_id in [
        *make_shuffled_loads(raw_bars),
        (raw_bars.limit(200), "under a new name"),
    ]:
        history.merge(batch_df, load_id)
    assert_matches_sql(history.bars, loads_sql.STORED_BARS, awkward_dir)
    assert to_sorted_tuples(history.undated.read(), "ticker") == [
        ("HOT",),
        ("UNDATED",),
    ]


def test_quote_upsert_is_order_independent(spark, awkward_dir, tmp_path):
    chain = CurrentChain(spark, str(tmp_path))
    for batch_df, load_id in make_shuffled_loads(
        read_table(spark, awkward_dir, "option_quotes")
    ):
        chain.upsert(batch_df, load_id)
    assert_matches_sql(chain.contracts, loads_sql.STORED_CONTRACTS, awkward_dir)


def test_volume_aggregation_is_order_independent(spark, awkward_dir, tmp_path):
    volume = VolumeSeries(spark, str(tmp_path))
    for batch_df, load_id in make_shuffled_loads(
        read_table(spark, awkward_dir, "exchange_volume")
    ):
        volume.add(batch_df, load_id)
    assert_matches_sql(volume.series, loads_sql.STORED_VOLUME_SERIES, awkward_dir)


def test_late_record_rewrites_only_affected_days(spark, tmp_path):
    days = [made_up.TODAY + timedelta(offset) for offset in range(60)]
    lines = [
        made_up.make_volume_line(ticker, day, 10) for ticker in "AB" for day in days
    ]
    volume = VolumeSeries(spark, str(tmp_path))
    volume.add(made_up.table(spark, "exchange_volume", lines), "all")
    volume.add(made_up.table(spark, "exchange_volume", [lines[30]]), "late")
    assert to_sorted_tuples(volume.series.read_load("late"), "ticker", "dt") == [
        ("A", day) for day in days[30:50]
    ]


def long_history(spark):
    """Generate 720 days of synthetic values for 250 tickers; ticker 0 is missing most days."""
    return (
        spark.range(250 * 720)
        .selectExpr("id", "string(id % 250) AS ticker", "int(id / 250) AS age")
        .withColumn("dt", date_sub(lit(made_up.TODAY), "age"))
        .withColumn("number", pmod(xxhash64("id"), 1000) + 1)
        .filter("ticker <> '0' OR age % 5 = 0")
    )


def test_volume_load_scans_only_nearby_months(spark, tmp_path):
    report = long_history(spark).selectExpr(
        "age",
        "date_format(dt, 'M/d/yyyy') AS trade_date",
        *(
            f"ticker AS {name}"
            for name in ("options_class", "underlying", "product_type", "exchange")
        ),
        "number AS volume",
    )
    volume = VolumeSeries(spark, str(tmp_path))
    volume.add(report.filter("age NOT IN (0, 400)"), "history")
    for age in (0, 400):
        with rows_scanned("volume_series") as scans:
            volume.add(report.filter(col("age") == age), f"age-{age}")
        assert 0 < sum(scans) < report.count() / 5
    expected = volume_series(project_volume(report))
    assert_same_rows(volume.series.read().drop("n_lines"), expected)


def test_bar_load_scans_only_affected_months(spark, tmp_path):
    raw_bars = long_history(spark).selectExpr(
        "age",
        "id AS bar_id",
        "ticker",
        "dt",
        "timestamp(dt) AS loaded_at",
        *(f"double(number) AS {name}" for name in prices.BAR_NUMERIC_COLUMNS),
    )
    history = MarketHistory(spark, str(tmp_path))
    history.merge(raw_bars.filter("age NOT IN (0, 400)"), "history")
    with rows_scanned("bars") as scans:
        history.merge(raw_bars.filter("age IN (0, 400)"), "new and late")
        market = history.market_after("new and late")
    assert 0 < sum(scans) <= 2 * 31 * 250
    assert_same_rows(market, prices.market_state(raw_bars).select(market.columns))


@pytest.mark.parametrize(
    ("plan", "first_table"),
    [
        (loads.price_bars_merge, "bars"),
        (loads.current_chain_upsert, "contracts"),
        (loads.volume_series_refresh, "volume_series"),
        (loads.incremental_rescore, "bars"),
        (streams.stream_volume_dedup, "daily_totals"),
        (streams.stream_volume_spikes, "volume_series"),
        (streams.stream_market_state, "bars"),
        (streams.stream_quote_scoring, "scored_quotes"),
        (streams.stream_quote_windows, "quote_windows"),
        (streams.stream_risk_changes, "labels"),
        (streams.stream_price_volume_join, "option_to_stock"),
    ],
)
def test_backfill_raises_when_resumed_with_different_input(
    spark, awkward_dir, small_dir, tmp_path, plan, first_table
):
    with fail_after_write(first_table), pytest.raises(
        (Stopped, StreamingQueryException)
    ):
        plan(spark, awkward_dir, str(tmp_path))
    with pytest.raises(InputChangedError):
        plan(spark, small_dir, str(tmp_path))


def test_rescoring_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    with fail_before_write("scores", after=1), pytest.raises(Stopped):
        loads.incremental_rescore(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        score_changes = loads.incremental_rescore(spark, awkward_dir, str(tmp_path))
        assert_same_rows(score_changes, run_sql(loads_sql.SCORE_MOVES, awkward_dir))
    assert not score_changes.isEmpty()
    assert_matches_sql(
        RiskScores(spark, str(tmp_path)).scores, screen_sql.RISK_SCORES, awkward_dir
    )


def test_workbooks_load_exactly_once_after_failure(spark, tmp_path):
    prices = made_up.make_workbook(
        [made_up.PRICE_HEADER, [made_up.TODAY, 1], [made_up.TODAY, 2]]
    )
    chain = made_up.make_workbook([["Calls"], made_up.CHAIN_HEADER, ["T241114C"]])
    # The truncated file is synthetic test data.
    files = {
        "a": ("price", prices),
        "b": ("price", prices),
        "c": ("chain", chain),
        "d": ("chain", prices),
        "e": ("notes", chain),
        "f": ("price", prices[:99]),
    }
    rows = [
        dict(
            path=path, kind=kind, ticker="T", modified_at=made_up.NOON, content=content
        )
        for path, (kind, content) in files.items()
    ]
    workbooks = made_up.table(spark, "workbooks", rows)
    loader = WorkbookLoader(spark, str(tmp_path))
    with fail_before_write("ledger"), pytest.raises(Stopped):
        loader.load(workbooks.filter("path <> 'b'"))
    loader.load(workbooks)
    written_paths = sorted(tmp_path.rglob("*"))
    loader.load(workbooks)

    assert sorted(tmp_path.rglob("*")) == written_paths
    assert to_sorted_tuples(loader.ledger.read(), "path", "status", "n_rows") == [
        ("a", "loaded", 2),
        ("b", "loaded", 2),
        ("c", "loaded", 1),
        ("d", "no_rows", 0),
        ("e", "no_rows", 0),
        ("f", "unreadable", 0),
    ]
    assert (loader.bars.read().count(), loader.contracts.read().count()) == (4, 1)
    assert to_sorted_tuples(loader.quarantine.read(), "source", "reason") == [
        ("f", "unreadable")
    ]
