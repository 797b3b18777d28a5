"""End-to-end tests for the file-based jobs and the CLI. The corrupt files are synthetic."""

import csv
import gzip
import math
import os
import statistics
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import isnotnull

from strikelens.cli import main
from strikelens.jobs.capacity import run_capacity_test
from strikelens.jobs.screen import (
    run_chain_scoring,
    run_download_charts,
    run_market_state,
    run_option_screen,
)
from strikelens.jobs.workbook_loader import WorkbookLoader
from strikelens.operators.sheets import CHAIN_HEADERS, SheetOptions
from strikelens.plans import (
    ingest,
    ingest_sql,
    loads,
    prices_sql,
    runs,
    runs_sql,
    screen_sql,
)
from strikelens.plans.inputs import MarketData
from strikelens.sources.sinks import OutputSnapshot
from strikelens.sources.tables import read_table
from tests import made_up, textbook
from tests.comparing import assert_same_rows, to_sorted_tuples, run_sql
from tests.made_up import CHAIN_HEADER, PRICE_HEADER, TODAY, VOLUME_HEADER


def make_price_sheet(closes: dict[int, float]) -> bytes:
    rows = [
        [TODAY - timedelta(days_ago), 1, 1, 1, close, 1, 1]
        for days_ago, close in closes.items()
    ]
    return made_up.make_workbook([PRICE_HEADER, *rows])


@pytest.fixture
def downloads(tmp_path) -> Path:
    call = [
        "TKA241114C00100000",
        "10/15/2024",
        100,
        4,
        3.9,
        4.3,
        "-0.2",
        "-5%",
        12,
        "1,250",
        "41.2%",
    ]
    report = f"{VOLUME_HEADER}\n1/2/2024,TKA,TKA,S,X,10\n1/3/2024,TKA,TKA,S,X,30"
    files = {
        "books/price/TKA/b older.xlsx": make_price_sheet(
            {0: 50, 1: 102, 2: 99, 3: 100}
        ),
        "books/price/TKA/a newer.xlsx": make_price_sheet({0: 101}),
        "books/price/TKA/cut.xlsx": make_price_sheet({0: 1})[:200],
        "books/chain/TKA/options.xlsx": made_up.make_workbook(
            [call, ["Calls"], CHAIN_HEADER, call]
        ),
        "books/chain/TKB/options.xlsx": made_up.make_workbook(
            [CHAIN_HEADER, ["Puts"], ["TKB241114P"]]
        ),
        "books/chain/TKB/empty.xlsx": b"",
        "volume/tka.csv": report.encode(),
    }
    for mtime, (path, content) in enumerate(files.items()):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
        os.utime(tmp_path / path, (mtime, mtime))
    return tmp_path


CORRECTED_VOL = statistics.stdev(
    map(math.log, (99 / 100, 102 / 99, 101 / 102))
) * math.sqrt(252)


def test_option_screen_end_to_end(spark, downloads):
    output = downloads / "out"
    (output / "scores").mkdir(parents=True)
    (output / "scores" / f"part-00000-{uuid.uuid4()}-c000.csv").write_text(
        "source\nstale\n"
    )
    screened = run_option_screen(
        spark, f"{downloads}/books", f"{downloads}/volume", str(output)
    )

    priced, unpriced = screened.orderBy("ticker").collect()
    assert priced.bs == pytest.approx(
        textbook.black_price("call", 101, 100, 30 / 365, 0.045, CORRECTED_VOL)
    )
    assert (priced.row_no, priced.oi, priced.tot_vol, priced.ma20) == (4, 1250, 30, 20)
    assert (unpriced.type, unpriced.risk) == ("put", "review")
    assert (unpriced.bs, unpriced.vol_dt) == (None, None)
    snapshot = OutputSnapshot(spark, str(output))
    exported = spark.read.csv(snapshot.locate("scores"), header=True)
    assert (exported.columns, exported.count()) == (screened.columns, 2)
    assert to_sorted_tuples(snapshot.table("rejects"), "source", "reason") == [
        ("chain/TKA/options.xlsx", "no_section_or_header"),
        ("chain/TKB/empty.xlsx", "unreadable"),
        ("price/TKA/cut.xlsx", "unreadable"),
    ]
    counts = dict(snapshot.table("row_counts").collect())
    assert counts == {"prices": 4, "rets": 3, "chain": 2, "opts": 2, "daily": 2}
    assert [spark.table(view).count() for view in ("prices", "rets", "opts")] == [
        4,
        3,
        2,
    ]


def test_latest_price_file_takes_precedence(spark, downloads):
    (state,) = run_market_state(
        spark, f"{downloads}/books", f"{downloads}/out"
    ).collect()
    assert (state.val_dt, state.s, state.n) == (TODAY, 101, 3)
    assert (state.hist_vol, state.vol20, state.vol60) == pytest.approx(
        [CORRECTED_VOL] * 3
    )
    rejects = OutputSnapshot(spark, f"{downloads}/out").table("rejects")
    assert to_sorted_tuples(rejects, "source", "reason") == [
        ("price/TKA/cut.xlsx", "unreadable")
    ]


@pytest.fixture(scope="module")
def decoded_dir(spark, medium_dir, tmp_path_factory) -> str:
    """Decode the sample workbooks into ``price_bars`` and ``chain_sheets`` for the reference SQL."""
    folder = made_up.write_tables(spark, tmp_path_factory.mktemp("decoded"), {})
    files = read_table(spark, medium_dir, "workbooks").selectExpr(
        "path AS source", "kind", "modified_at"
    )
    bars = ingest.read_price_workbooks(spark, medium_dir).join(files, "source")
    bars = bars.selectExpr(
        "*", "modified_at AS loaded_at", "struct(source, row_no) AS bar_id"
    )
    grid = ingest.read_sheet_grid(spark, medium_dir).join(
        files.filter("kind = 'chain'"), "source", "semi"
    )
    bars.write.mode("overwrite").parquet(f"{folder}/price_bars.parquet")
    grid.write.mode("overwrite").parquet(f"{folder}/chain_sheets.parquet")
    return folder


SCORED_SHEETS = screen_sql.with_stress_scenarios_sql(
    ingest_sql.TYPED_CONTRACTS, "source, row_no"
)


def assert_output_matches_sql(
    spark, folder: Path, query: str, data_dir: str, **options
) -> None:
    actual = OutputSnapshot(spark, str(folder.parent)).table(folder.name)
    assert_same_rows(actual, run_sql(query, data_dir).select(actual.columns), **options)


def test_option_screen_matches_sql_on_sample_workbooks(
    spark, medium_dir, decoded_dir, tmp_path
):
    screened = runs.option_screen_job(spark, medium_dir, str(tmp_path)).drop(
        "vol_dt", "tot_vol", "ma20", "weird_vol"
    )
    assert_same_rows(
        screened, run_sql(SCORED_SHEETS, decoded_dir).select(screened.columns)
    )
    assert screened.filter(isnotnull("bs")).count() > screened.count() / 2
    (run,) = OutputSnapshot(spark, str(tmp_path)).history()
    assert runs_sql.CHART_DATASETS.keys() < {
        entry.name for entry in Path(run.folder).iterdir()
    }

    by_type = f"""
    SELECT ticker, type, count(*) AS n, avg(k) AS avg_strike, avg(spr) AS avg_spread,
           avg(COLUMNS('^(bid|ask|iv|oi|score|be_dist|itm_prob)$')) AS "avg_\\1"
    FROM ({SCORED_SHEETS}) GROUP BY ticker, type"""
    by_label = f"""
    SELECT ticker, type, risk, count(*) AS n, avg(score) AS avg_score, avg(spr) AS avg_spread,
           avg(itm_prob) AS avg_itm_prob
    FROM ({SCORED_SHEETS}) GROUP BY ALL"""

    def build_top_risk_query(partition_clause: str, limit: int) -> str:
        order_by = "score DESC, spr DESC NULLS LAST, ticker, name, source, row_no"
        return f"""SELECT *, row_number() OVER ({partition_clause} ORDER BY {order_by})::INT AS pos
        FROM ({SCORED_SHEETS}) QUALIFY pos <= {limit}"""

    exact_queries = {
        "chain_summary": by_type,
        "risk_averages": by_type,
        "top_risk": build_top_risk_query("", 10),
        "top_risk_by_ticker": build_top_risk_query("PARTITION BY ticker", 30),
    }
    for name, query in exact_queries.items():
        assert_output_matches_sql(spark, tmp_path / name, query, decoded_dir)
    approx_queries = {
        "risk_summary": by_label,
        "price_summary": prices_sql.PRICE_SUMMARY,
    }
    for name, query in approx_queries.items():
        assert_output_matches_sql(
            spark, tmp_path / name, query, decoded_dir, tolerance=0.0101
        )


def test_market_state_matches_sql_on_sample_workbooks(
    spark, medium_dir, decoded_dir, tmp_path
):
    query = f"""
    SELECT state.* EXCLUDE (rf), vol20, vol60 FROM ({prices_sql.MARKET_STATE}) AS state
    LEFT JOIN ({prices_sql.ROLLING_VOLATILITY}) AS r ON state.ticker = r.ticker AND dt = end_dt"""
    actual = runs.market_state_job(spark, medium_dir, str(tmp_path))
    assert_same_rows(actual, run_sql(query, decoded_dir), 1e-12)
    assert_output_matches_sql(
        spark, tmp_path / "returns", prices_sql.ROLLING_VOLATILITY, decoded_dir
    )


def test_chart_points_match_sql_on_sample_downloads(
    spark, medium_dir, decoded_dir, tmp_path
):
    runs.volume_spike_job(spark, medium_dir, str(tmp_path))
    query = f"""
    WITH opts AS ({SCORED_SHEETS}), bins AS ({prices_sql.RETURN_HISTOGRAM}),
         days AS (FROM '{OutputSnapshot(spark, str(tmp_path)).locate("volume_series")}/*.parquet')
    SELECT chart, ticker, series, dt, bin, source, row_no, x, y::DOUBLE AS y
    FROM ({" UNION ALL BY NAME ".join(f"SELECT ticker, {line}" for line in (
        f"1 chart, 'close' series, dt, close y FROM ({prices_sql.LOG_RETURNS})",
        "2 chart, 'returns' series, bin, (lo + hi) / 2 x, n y FROM bins",
        "3 chart, 'mid' series, source, row_no, k x, mid y FROM opts WHERE type = 'call'",
        "3 chart, 'bs' series, source, row_no, k x, bs y FROM opts WHERE type = 'call'",
        "4 chart, type series, source, row_no, k x, iv y FROM opts",
        "4 chart, 'hist_vol' series, max(hist_vol) y FROM opts GROUP BY ticker",
        "5 chart, type || ' - ' || risk series, count(*) y FROM opts GROUP BY ticker, type, risk",
        "6 chart, 'itm_prob' series, source, row_no, be_dist x, itm_prob y FROM opts",
        "7 chart, 'tot_vol' series, dt, tot_vol y FROM days",
        "7 chart, 'ma20' series, dt, ma20 y FROM days",
        "7 chart, 'spike' series, dt, tot_vol y FROM days WHERE weird_vol = 1",
    ))})"""
    assert_same_rows(
        runs.download_charts_job(spark, medium_dir), run_sql(query, decoded_dir)
    )


def test_chart_rerun_reflects_changed_input_files(spark, downloads):
    folders = (f"{downloads}/books", f"{downloads}/volume", f"{downloads}/out")
    assert run_download_charts(spark, *folders).filter("ticker = 'TKB'").count() == 4
    (downloads / "books/chain/TKB/options.xlsx").write_bytes(b"no workbook")
    assert run_download_charts(spark, *folders).filter("ticker = 'TKB'").isEmpty()
    rejects = to_sorted_tuples(
        OutputSnapshot(spark, f"{downloads}/out").table("rejects"), "source", "reason"
    )
    assert ("chain/TKB/options.xlsx", "unreadable") in rejects


def test_report_rerun_replaces_all_datasets(spark, awkward_dir, small_dir, tmp_path):
    for data_dir in (awkward_dir, small_dir):
        runs.risk_report_job(spark, data_dir, str(tmp_path))
    for name, query in runs_sql.CHART_DATASETS.items():
        assert_same_rows(
            OutputSnapshot(spark, str(tmp_path)).table(name), run_sql(query, small_dir)
        )


def test_export_preserves_extra_columns_and_signs(spark, tmp_path):
    special_header = 'a.`b`, "c"\nd'
    sheet = [
        ["Calls"],
        [
            "Contract Name",
            " Delta\xa0",
            "Chg",
            "RISK",
            "",
            None,
            "Delta",
            "delta",
            special_header,
        ],
        ["T1", "hidden", "-0.5", "own", "x", "y", " 0.4", "", 'one, "two"\nthree'],
        ["T2", "hidden", "-"],
        ["Puts"],
        ["Contract Name", "Change", "Note", "extras"],
        ["T3", "-2", "late", "more"],
    ]
    rows = [
        dict(source="s", ticker="T", row_no=n, cells=row)
        for n, row in enumerate(sheet, 1)
    ]
    market = spark.createDataFrame(
        [], "ticker string, val_dt date, s double, hist_vol double"
    )
    options = SheetOptions(CHAIN_HEADERS | {"chg": ("Change", "Chg")}, True, True)
    grid = made_up.table(spark, "chain_sheets", rows)
    exported = run_chain_scoring(grid, market, str(tmp_path), options=options)
    assert to_sorted_tuples(exported, "name", "chg", "risk", "extras") == [
        (
            "T1",
            -0.5,
            "review",
            [("Delta", " 0.4"), ("RISK", "own"), (special_header, sheet[2][-1])],
        ),
        ("T2", None, "review", []),
        ("T3", -2.0, "review", [("Note", "late"), ("extras", "more")]),
    ]
    snapshot = OutputSnapshot(spark, str(tmp_path))
    with next(Path(snapshot.locate("scores")).glob("*.csv")).open(newline="") as file:
        assert next(csv.reader(file))[-7:] == [
            "risk",
            "Delta_2",
            "Note",
            "RISK_2",
            special_header,
            "delta_3",
            "extras",
        ]
    assert to_sorted_tuples(snapshot.table("found")) == [
        ("T", "call", 2),
        ("T", "put", 1),
    ]


@pytest.mark.parametrize("export", [runs.scored_chain_export, runs.chain_scoring_job])
def test_exported_scores_compress_to_under_half_size(
    spark, small_dir, medium_dir, tmp_path, export
):
    for data_dir in (small_dir, medium_dir):
        exported = export(spark, data_dir, str(tmp_path))
    files = list(
        Path(OutputSnapshot(spark, str(tmp_path)).locate("scores")).glob("part-*")
    )
    texts = [gzip.decompress(file.read_bytes()).decode() for file in files]
    assert sum(file.stat().st_size for file in files) < sum(map(len, texts)) / 2
    rows = [row for text in texts for row in csv.DictReader(text.splitlines())]
    assert sorted(row["risk"] for row in rows) == sorted(
        row.risk for row in exported.collect()
    )


def test_load_ledger_matches_sql_on_sample_workbooks(spark, medium_dir, decoded_dir):
    query = f"""
    SELECT source AS path, count(*) AS n_rows
    FROM (
        SELECT source FROM price_bars UNION ALL SELECT source FROM ({ingest_sql.PARSED_CONTRACTS})
    )
    GROUP BY source"""
    ledger = loads.workbook_load_ledger(spark, medium_dir)
    assert to_sorted_tuples(ledger, "path") == to_sorted_tuples(
        read_table(spark, medium_dir, "workbooks"), "path"
    )
    loaded = ledger.filter("status = 'loaded'").select("path", "n_rows")
    assert_same_rows(loaded, run_sql(query, decoded_dir))


def test_capacity_test_times_each_scale_factor(spark, small_dir, tmp_path):
    enriched_quotes = MarketData(spark, small_dir).attached_quotes()
    timings = run_capacity_test(enriched_quotes, str(tmp_path), (1, 2, 5))
    assert to_sorted_tuples(timings, "mult", "rows") == [
        (n, n * enriched_quotes.count()) for n in (1, 2, 5)
    ]
    assert sum(row.resid for row in timings.collect()) == pytest.approx(0, abs=1e-9)
    assert (
        spark.read.csv(OutputSnapshot(spark, str(tmp_path)).locate("fit"), header=True)
        .first()
        .n
        == "3"
    )


def test_cli_loads_each_workbook_once(spark, downloads):
    for _ in range(2):
        main(
            f"load-workbooks --workbooks {downloads}/books --output {downloads}/store".split()
        )
    ledger = WorkbookLoader(spark, f"{downloads}/store").ledger.read()
    assert to_sorted_tuples(ledger, "status", "n_rows") == [
        *[("loaded", 1)] * 3,
        ("loaded", 4),
        *[("unreadable", 0)] * 2,
    ]


def test_cli_screen_accepts_custom_thresholds(spark, downloads, capsys):
    path_args = f"--workbooks {downloads}/books --volume {downloads}/volume --output {downloads}/out"
    main(f"screen {path_args} --min-oi 2000 --avoid-from 1".split())
    assert "avoid" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "price_bar_validation" in capsys.readouterr().out
    main(
        [
            "query",
            "price_bar_validation",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--csv",
        ]
    )
    assert {entry.name for entry in tmp_path.glob("_runs/*/*")} == {
        "bar_quarantine",
        "result",
    }
