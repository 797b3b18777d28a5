"""Test parsing of numbers, dates and fields from text. All malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, split, transform

from strikelens.functions import parsing


@pytest.fixture
def check(spark):
    def assert_parses(parser, cases: dict) -> None:
        df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert dict(df.select("text", parser(col("text"))).collect()) == cases

    return assert_parses


def test_clean_numeric_parses_numbers_and_nulls_invalid_values(check):
    valid = {
        "1,250": 1250,
        "41.2%": 41.2,
        "-0.25": 0.25,
        " +.5\t": 0.5,
        "7.": 7,
        "1e-2": 100,
    }
    invalid = [
        "-",
        "",
        None,
        "nan",
        "Infinity",
        "$4.10",
        "1.2K",
        "1d",
        "1e999",
        "4\xa0",
        "\N{MINUS SIGN}1",
    ]
    check(parsing.clean_numeric, valid | dict.fromkeys(invalid))


def test_clean_numeric_can_keep_sign(check):
    cases = {"-5.75%": -5.75, "1e-2": 0.01, "-": None, "--": None}
    check(lambda cell: parsing.clean_numeric(cell, keep_sign=True), cases)


def test_normalize_iv_treats_values_above_three_as_percentages(check):
    cases = {"50%": 0.5, "3": 3.0, "1.56%": 1.56, "45000": 450.0, "-": None}
    check(lambda cell: parsing.normalize_iv(parsing.clean_numeric(cell)), cases)


def test_parse_us_date_accepts_only_month_day_year(check):
    invalid = [
        "2/30/2026",
        "2026-01-02",
        "6/3/25",
        " 6/3/2025",
        "6/3/2025\n",
        "13/1/2025",
        "1/1/0000",
    ]
    valid = {"6/3/2025": date(2025, 6, 3), "02/29/2024": date(2024, 2, 29)}
    check(parsing.parse_us_date, valid | dict.fromkeys(invalid))


def test_parse_last_trade_ignores_time_of_day(check):
    valid = ["6/23/2026 3:59 PM", "\xa02026-06-23 23:59:59", "06/23/2026"]
    invalid = ["yesterday", "2026-6-23", "2026-06-23T10:00", "2026-02-30", None]
    cases = dict.fromkeys(valid, date(2026, 6, 23)) | dict.fromkeys(invalid)
    check(parsing.parse_last_trade, cases)


def test_parse_expiry_reads_date_after_literal_ticker(check):
    cases = {
        "A.B260717C00100000": date(2026, 7, 17),
        "A.B1 A.B681231P": date(2068, 12, 31),
        "A.B690101C": date(1969, 1, 1),
        "A.B261340C A.B260717C": None,
        "AxB260717C": None,
        "a.b260717C": None,
        "A.B26071C": None,
    }
    check(lambda symbol: parsing.parse_expiry(symbol, lit("A.B")), cases)


def test_normalize_header_removes_non_breaking_spaces(check):
    check(
        parsing.normalize_header,
        {"\tAdj Close\xa0 ": "Adj Close", "Adj\xa0Close": "AdjClose"},
    )


def test_duplicate_headers_resolve_to_leftmost_or_rightmost(check):
    header_aliases = [["a"], ["b", "B"], ["z"]]
    check(
        lambda text: parsing.find_header_positions(split(text, ";"), header_aliases),
        {"a;b;a;B": [0, 1, None]},
    )
    check(
        lambda text: parsing.find_header_positions(
            split(text, ";"), header_aliases, rightmost=True
        ),
        {"a;b;a;B": [2, 3, None]},
    )


def test_csv_parsing_handles_quoted_and_empty_fields(check):
    cases = {
        ",a, b ,": [None, "a", " b ", None],
        '"1,204","","say ""hi""",x': ["1,204", None, 'say "hi"', "x"],
        ',"a",5" disk': [None, "a", '5" disk'],
        f'"{"x," * 50_000}",1': ["x," * 50_000, "1"],
    }
    check(
        lambda line: transform(parsing.split_csv_line(line), parsing.csv_field_value),
        cases,
    )
