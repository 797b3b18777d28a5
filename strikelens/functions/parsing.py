"""Parsers for numbers, dates and headers in raw text. Malformed input gives null, not an error."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from strikelens.functions.numbers import finite_or_null

_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)?"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_US_DATE = rf"\A\d\d?/\d\d?/{_YEAR}\z"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'

# Two-digit years at or above the pivot map to 19xx, as in POSIX.
_TWO_DIGIT_YEAR_PIVOT = "69"


def strip(text: Column) -> Column:
    """Trim all leading and trailing whitespace, including tabs and non-breaking spaces."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def normalize_header(name: Column) -> Column:
    """Remove all non-breaking spaces from a column name and trim surrounding whitespace."""
    return strip(replace(name, lit("\xa0")))


def find_header_positions(
    header: Column, alias_groups: Iterable[Sequence[str]], *, rightmost: bool = False
) -> Column:
    """Return the zero-based index in ``header`` for each alias group, or null if none matches.

    If several columns match, the leftmost is used unless ``rightmost`` is set.
    """
    select_index = array_max if rightmost else array_min

    def find_position(aliases: Column) -> Column:
        return select_index(
            transform(header, lambda cell, i: when(array_contains(aliases, cell), i))
        )

    return transform(
        array(*(lit(list(aliases)) for aliases in alias_groups)), find_position
    )


def is_decimal(text: Column, *, exponent: bool = True) -> Column:
    """Check whether all of ``text`` is an optionally signed decimal number in ASCII digits."""
    return text.rlike(rf"\A{_DECIMAL}{_EXPONENT if exponent else ''}\z")


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double. Unlike a cast, this rejects ``nan`` and ``1d``."""
    number = regexp_extract(text, rf"\A\s*+({_DECIMAL}{_EXPONENT})\s*+\z", 1)
    return finite_or_null(number.try_cast("double"))


def clean_numeric(cell: Column, *, keep_sign: bool = False) -> Column:
    """Parse a formatted numeric cell such as ``1,250`` or ``41.2%``.

    Sheets use a dash for missing values, so all dashes, including minus signs, are removed unless
    ``keep_sign`` is set. Only the daily change columns can be negative, and no measure uses them.
    """
    for char in ",%" if keep_sign else ",%-":
        cell = replace(cell, lit(char))
    return parse_decimal(cell)


def normalize_iv(iv: Column, percent_threshold: float = 3.0) -> Column:
    """Convert IV to a ratio, treating values above ``percent_threshold`` as percentages."""
    return when(iv > percent_threshold, iv / 100).otherwise(iv)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_ISO_DATE), text).try_cast("date")


def parse_us_date(text: Column) -> Column:
    """Parse a date in strict ``M/d/yyyy`` format, with or without leading zeros."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    reordered = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    return when(text.rlike(_US_DATE), reordered).try_cast("date")


def parse_last_trade(cell: Column) -> Column:
    """Parse the US or ISO date at the start of a cell, ignoring any trailing time."""
    date_text = substring_index(strip(cell), " ", 1)
    return coalesce(parse_us_date(date_text), parse_iso_date(date_text))


def parse_expiry(symbol: Column, ticker: Column) -> Column:
    """Parse a contract symbol's expiry: the first six digits right after the ticker, as yyMMdd."""
    escaped_ticker = regexp_replace(ticker, r"\p{Punct}", r"\\$0")
    digits = get(regexp_extract_all(symbol, concat(escaped_ticker, lit(r"(\d{6})"))), 0)
    year, month, day = (substring(digits, start, 2) for start in (1, 3, 5))
    century = when(year >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    return concat(century, year, lit("-"), month, lit("-"), day).try_cast("date")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array, preserving quotes."""
    field_pattern = lit(rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)")
    quote_aware_split = regexp_extract_all(concat(lit(","), line), field_pattern, 1)
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def csv_field_value(field: Column) -> Column:
    """Unquote a field from ``split_csv_line``. Empty fields, quoted or not, become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )
