"""Builders for synthetic market data and deliberately malformed test files."""

import io
import math
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strikelens.sources.tables import SCHEMAS

TODAY = date(2024, 10, 15)
NOON = datetime(2024, 10, 15, 12, tzinfo=UTC)
PRICE_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
CHAIN_HEADER = [
    *(
        "Contract Name",
        "Last Trade Date (EDT)",
        "Strike",
        "Last Price",
        "Bid",
        "Ask",
        "Change",
    ),
    *("% Change", "Volume", "Open Interest", "Implied Volatility"),
]
VOLUME_HEADER = "Trade Date,Options Class,Underlying,Product Type,Exchange,Volume"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema from dicts; missing columns are null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return spark.createDataFrame(
        [[row.get(c) for c in schema.names] for row in rows], schema
    )


def write_tables(
    spark: SparkSession, folder: Path, tables: dict[str, list[dict]]
) -> str:
    """Write all input tables as Parquet and return the folder path; omitted tables are empty."""
    for table_name in SCHEMAS:
        df = table(spark, table_name, tables.get(table_name, []))
        df.coalesce(2).write.parquet(f"{folder}/{table_name}.parquet")
    return str(folder)


def bars(ticker: str, closes: list[float | None], first_id: int = 1) -> list[dict]:
    """Build one price bar per close, on consecutive days ending at ``TODAY``."""
    start = TODAY - timedelta(len(closes) - 1)
    return [
        dict(
            bar_id=first_id + i,
            ticker=ticker,
            dt=start + timedelta(i),
            close=close,
            loaded_at=NOON,
        )
        for i, close in enumerate(closes)
    ]


def make_volume_line(
    ticker: str | None, day: date, volume: int | None, exchange: str = "X"
) -> dict:
    return dict(
        trade_date=f"{day.month}/{day.day}/{day.year}",
        options_class=ticker,
        underlying=ticker,
        product_type="STK",
        exchange=exchange,
        volume=volume,
        loaded_at=NOON,
    )


def package(sheet_data: str, shared_strings: str = "", properties: str = "") -> bytes:
    """Build an XLSX workbook whose first tab, stored as sheet2.xml, holds the given XML rows.

    Cell style 1 is a built-in date, 2 a custom date, 3 a percentage and 4 a number with a label.
    """
    relationships = [
        ("worksheet", "worksheets/sheet2.xml"),
        ("worksheet", "worksheets/sheet1.xml"),
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    parts = {
        "workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>
            <sheet name="Data" sheetId="2" r:id="r0"/><sheet name="Notes" sheetId="1" r:id="r1"/>
            </sheets></workbook>""",
        "_rels/workbook.xml.rels": "<Relationships>{}</Relationships>".format(
            "".join(
                f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
                for i, (rel_type, target) in enumerate(relationships)
            )
        ),
        "styles.xml": f"""<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>
            <numFmt numFmtId="164" formatCode="mmm\\ d\\,\\ yyyy"/>
            <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs>
            {"".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, 164, 10, 165))}
            </cellXfs></styleSheet>""",
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "worksheets/sheet1.xml": f"""<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>
            <row r="1"><c r="A1"><v>999</v></c></row></sheetData></worksheet>""",
        "worksheets/sheet2.xml": f"""<worksheet xmlns="{_SPREADSHEET_NS}">
            <sheetData>{sheet_data}</sheetData></worksheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def make_workbook(rows: list[list]) -> bytes:
    """Build an XLSX workbook from rows of strings, numbers, dates and None."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return package(
        "".join(
            f'<row r="{row_no}">'
            + "".join(
                render_cell(f"{chr(ord('A') + i)}{row_no}", value)
                for i, value in enumerate(row)
            )
            + "</row>"
            for row_no, row in enumerate(rows, 1)
        )
    )


def _inject_invalid_values(
    rng: random.Random, row: dict, columns: str, probability: float
) -> dict:
    """Randomly set the space-separated columns to null, non-finite, zero or negative values."""
    invalid_values = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
    return row | {
        column: rng.choice(invalid_values)
        for column in columns.split()
        if rng.random() < probability
    }


def _make_edge_case_bars(rng: random.Random) -> list[dict]:
    rows = []
    for ticker, num_days in {
        "HOT": 130,
        "A.B": 110,
        "hot": 70,
        " PAD": 30,
        "UNQUOTED": 25,
    }.items():
        closes = [100.0]
        for day in range(num_days):
            split_factor = 0.5 if (ticker, day) == ("A.B", 40) else 1.0
            closes.append(
                round(closes[-1] * split_factor * math.exp(rng.gauss(0, 0.02)), 2)
            )
        for bar in bars(ticker, closes[::-1]):
            close = bar["close"]
            bar |= dict(
                open=close, high=close + 1, low=close - 1, adj=close, stk_vol=1000.0
            )
            arrival_time = NOON - (TODAY - bar["dt"])
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                dirty_bar = _inject_invalid_values(
                    rng, bar, "open high low close stk_vol", 0.03
                )
                rows.append(
                    dirty_bar
                    | dict(loaded_at=arrival_time + timedelta(rng.choice([0, 0, 3])))
                )
        rows.append(bar | dict(loaded_at=NOON + timedelta(4)))
    rows += [rows[5]] * (len(rows) // 2)
    edge_case_closes = {
        "FLAT": [5.0] * 70,
        "ONE": [9.0],
        "TWO": [9.0, 10.0],
        "NOSPOT": [9.0, 8.0, 9.5, None],
        "ZERO": [9.0, 8.0, 9.5, 0.0],
        "NEG": [-1.0, -2.0, -3.0],
    }
    for ticker, closes in edge_case_closes.items():
        rows += bars(ticker, closes)
    rows += [
        dict(ticker=ticker, close=1.0, loaded_at=NOON) for ticker in ("HOT", "UNDATED")
    ]
    return [row | dict(bar_id=i) for i, row in enumerate(rows)]


def _make_edge_case_quotes(rng: random.Random) -> list[dict]:
    tickers = (
        ["HOT"] * 6 + ["A.B"] * 3 + "hot FLAT ONE TWO NOSPOT ZERO NEG UNPRICED".split()
    )
    rows = []
    for i in range(1500):
        ticker = rng.choice(tickers)
        strike = float(rng.choice([5, 60, 80, 90, 95, 100, 105, 120, 400]))
        days_to_expiry = rng.choice([-3, 0, 1, 30, 30, 400])
        option_type = rng.choice(["call", "put"])
        if i % 3 == 0:
            ticker = "HOT"
            strike = 105.0
            days_to_expiry = 30
            option_type = "call"
        intrinsic = max(0.0, 100 - strike if option_type == "call" else strike - 100)
        bid = round(intrinsic + rng.uniform(0, 8), 2)
        quoted_at = NOON + timedelta(minutes=rng.choice([0, 14, 15, 16, 45, -1500]))
        row = dict(
            quote_id=7 * i - 100,
            ticker=ticker,
            name=f"{ticker}{days_to_expiry}{option_type[0]}{strike}{rng.choice(['', '', '', 'x'])}",
            type=rng.choice([option_type] * 30 + [option_type.title(), "", None]),
            exp=rng.choice([TODAY + timedelta(days_to_expiry)] * 30 + [None]),
            last_trade=rng.choice(
                [TODAY - timedelta(rng.randrange(-2, 150))] * 9 + [None]
            ),
            **dict(
                k=strike,
                bid=bid,
                ask=bid + rng.choice([-0.5, 0.0, 0.1, 0.4, 3.0]),
                last_px=bid,
            ),
            **dict(chg=0.1, pct_chg=-2.0, iv=rng.uniform(0.1, 0.7)),
            **dict(opt_vol=float(rng.randrange(20)), oi=float(rng.randrange(60))),
            quoted_at=quoted_at,
            loaded_at=quoted_at + timedelta(minutes=rng.choice([0, 15, 16, 2000])),
        )
        rows.append(
            _inject_invalid_values(
                rng, row, "k last_px bid ask chg pct_chg opt_vol oi iv", 0.03
            )
        )
    return rows


def _make_edge_case_volume(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        ticker = rng.choice(
            ["HOT", "HOT", "A.B", "hot", "HOT ", "ONE", "UNLISTED", "", None]
        )
        volume = rng.choice([rng.randrange(50)] * 12 + [2000, 900, 0, -40, None])
        row = make_volume_line(
            ticker, TODAY - timedelta(rng.randrange(140)), volume, rng.choice("XYZ")
        )
        if rng.random() < 0.04:
            row["trade_date"] = rng.choice(
                ["2/30/2024", "2024-01-02", " 1/2/2024", "1/2/2024\n", None]
            )
        if rng.random() < 0.04:
            row[rng.choice(["exchange", "product_type"])] = None
        rows += [row | dict(loaded_at=NOON - timedelta(rng.randrange(9)))] * rng.choice(
            [1, 1, 2]
        )
    invalid_date_row = make_volume_line("UNDATED", TODAY, 3) | dict(trade_date="n/a")
    return [
        *rows,
        invalid_date_row,
        *[make_volume_line("HOT", TODAY - timedelta(9), 1)] * (len(rows) // 2),
    ]


def make_edge_case_sheet(rng: random.Random, ticker: str, num_rows: int) -> list[list]:
    """Build a chain sheet with shuffled or partial headers, random section markers and bad cells."""
    numeric_cells = [
        "1,250",
        "41.2%",
        "-0.25",
        "+3",
        " 100 ",
        "95.",
        ".5",
        "1e2",
        "3",
        "105",
        "1.56%",
    ]
    malformed_cells = [
        "-",
        "",
        None,
        "nan",
        "$4.10",
        "1.2K",
        "\N{MINUS SIGN}2",
        "7\xa0",
        "1e999",
        "1d",
        "0x1p3",
    ]
    date_cells = [
        "10/15/2024 2:54 PM",
        "\xa001/02/2024",
        "2024-10-01 09:30:00",
        "2/30/2024",
        "2024-1-2",
    ]
    rows = [[f"{ticker} option chain"], [], [None, "delayed"]]
    while len(rows) < num_rows:
        draw = rng.random()
        if draw < 0.05:
            rows.append([rng.choice(["Calls", "Puts", " Puts\xa0", "CALLS"])])
        elif draw < 0.09:
            headers = rng.sample(
                [*CHAIN_HEADER[1:], "\tVolume ", "Last Trade Date", None], 11
            )
            rows.append(
                [rng.choice(["Contract Name", "\tContract Name\xa0"]), *headers]
            )
        else:
            expiry = rng.choice(
                ["241115", "241115", "250117", "241015", "241340", "690101", "2411"]
            )
            prefix = rng.choice(
                [ticker] * 12 + [f" {ticker}", ticker.lower(), f"{ticker} AxB"]
            )
            cells = rng.choices(
                numeric_cells * 4 + malformed_cells + date_cells * 2,
                k=rng.choice([11, 11, 13, 4]),
            )
            rows.append([f"{prefix}{expiry}C00100000", *cells])
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small, skewed tables of edge cases, where a hot key holds about a third of the rows."""
    rng = random.Random(7)
    sheet_rows = [
        dict(
            source=f"{ticker}/{num_rows}.xlsx",
            ticker=ticker,
            row_no=20_000 * i,
            cells=cells,
        )
        for ticker, num_rows in [
            ("HOT", 300),
            ("A.B", 200),
            ("C+(", 150),
            ("UNPRICED", 150),
            ("HOT", 3),
        ]
        for i, cells in enumerate(make_edge_case_sheet(rng, ticker, num_rows), 1)
    ]
    stress_factors = [
        (1.0, 1.0),
        (0.8, 1.25),
        (0.0, 1.0),
        (1.1, -1.0),
        (math.nan, 1.0),
        (1.0, math.inf),
    ]
    threshold_columns = "max_spr min_oi min_opt_vol max_be_dist min_itm_prob max_prem max_iv_ratio".split()
    tables = {
        "price_bars": _make_edge_case_bars(rng),
        "option_quotes": _make_edge_case_quotes(rng),
        "exchange_volume": _make_edge_case_volume(rng),
        "chain_sheets": sheet_rows,
        "stress_scenarios": [
            dict(scenario=f"{s}/{v}", spot_factor=s, vol_factor=v)
            for s, v in stress_factors
        ],
        "rule_sets": [
            dict.fromkeys(threshold_columns, threshold)
            | dict(rule_set=str(threshold), caution_from=1, avoid_from=3)
            for threshold in (0.2, 10.0, math.nan, math.inf, -math.inf)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
