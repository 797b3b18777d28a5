"""Parse spreadsheet grids into typed contracts and price bars.

A grid has one row per sheet row, with the ``source`` file, the file's ``ticker``, the row number
``row_no`` and the ``cells`` as an array of strings.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    col,
    count,
    count_if,
    create_map,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    reverse,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from strikelens.functions import parsing
from strikelens.operators.joins import lookup_join
from strikelens.operators.ordering import with_running_extreme
from strikelens.operators.prices import BAR_NUMERIC_COLUMNS
from strikelens.operators.projection import with_isolated_expressions
from strikelens.operators.quotes import QUOTE_NUMERIC_COLUMNS
from strikelens.operators.validation import ValidationResult, as_rejects
from strikelens.workspace import materialize

# Maps each column name to its accepted header aliases.
Headers = Mapping[str, Sequence[str]]

SHEET_ROW_KEY = ("source", "row_no")

# First-cell values that mark a chain sheet's section and header rows, and its header aliases.
SECTION_TYPES = {"Calls": "call", "Puts": "put"}
HEADER_MARKER = "Contract Name"
CHAIN_HEADERS = {
    "last_trade": ("Last Trade Date", "Last Trade Date (EDT)"),
    "k": ("Strike",),
    "last_px": ("Last Price",),
    "bid": ("Bid",),
    "ask": ("Ask",),
    "chg": ("Change",),
    "pct_chg": ("% Change",),
    "opt_vol": ("Volume",),
    "oi": ("Open Interest",),
    "iv": ("Implied Volatility",),
}
# Price sheet headers. All are required.
PRICE_HEADERS = {
    "dt": ("Date",),
    "open": ("Open",),
    "high": ("High",),
    "low": ("Low",),
    "close": ("Close",),
    "adj": ("Adj Close",),
    "stk_vol": ("Volume",),
}

# Columns that the risk flags depend on.
_SCORING_INPUTS = ("k", "bid", "ask", "opt_vol", "oi", "iv")
_ROWS_PER_SLICE = 4096


@dataclass(frozen=True)
class SheetOptions:
    """Options for parsing chain sheets.

    ``headers`` can add aliases for the standard columns. ``keep_sign`` preserves minus signs.
    ``keep_extras`` adds the map column ``extras``, holding the cells under unrecognised headers.
    """

    headers: Headers = field(default_factory=CHAIN_HEADERS.copy)
    keep_sign: bool = False
    keep_extras: bool = False


def _map_cells_to_columns(headers: Headers, positions: Column) -> dict[str, Column]:
    return {name: get("cells", positions[i]) for i, name in enumerate(headers)}


def _find_extra_positions(header_names: Column, headers: Headers) -> Column:
    """Return each unrecognised, non-empty header name with its rightmost position."""
    known_names = [
        HEADER_MARKER,
        "",
        *(name for aliases in headers.values() for name in aliases),
    ]
    extra_names = array_except(array_compact(header_names), lit(known_names))

    def with_position(name: Column) -> Column:
        position = size(header_names) - array_position(
            reverse(header_names), name
        ).cast("int")
        return struct(name.alias("name"), position.alias("position"))

    return transform(extra_names, with_position)


def _classify_rows(grid: DataFrame) -> DataFrame:
    """Add the stripped first cell as ``lead``, and the row's ``role`` derived from it."""
    first_cell = col("lead")
    role = (
        when(first_cell.isin(*SECTION_TYPES), "marker")
        .when(first_cell == HEADER_MARKER, "header")
        .when(first_cell.startswith(col("ticker")), "contract")
        .otherwise("other")
    )
    return grid.withColumn("lead", parsing.strip(get("cells", 0))).withColumn(
        "role", role
    )


def label_chain_rows(
    grid: DataFrame, headers: Headers = CHAIN_HEADERS, *, keep_extras: bool = False
) -> DataFrame:
    """Assign a ``role`` to every chain sheet row, and map its cells to the standard columns.

    The option type is forward-filled from ``marker`` rows and the column layout from ``header``
    rows. A row that starts with the ticker is a ``contract`` if it follows both, otherwise an
    ``orphan``; the rest are ``other``. Long sheets are split into slices and processed in parallel.
    """
    role = col("role")
    type_map = create_map(
        *(lit(text) for pair in SECTION_TYPES.items() for text in pair)
    )
    section_type = type_map[col("lead")].alias("type")
    header_names = col("names")
    layout = [
        parsing.find_header_positions(
            header_names, headers.values(), rightmost=True
        ).alias("positions")
    ]
    if keep_extras:
        layout.append(_find_extra_positions(header_names, headers).alias("extras"))
    stripped_header = when(role == "header", transform("cells", parsing.strip))
    classified_df = (
        _classify_rows(grid)
        .withColumn("names", stripped_header)
        .select(
            *grid.columns,
            role,
            when(role == "marker", struct("row_no", section_type)).alias("new_section"),
            when(role == "header", struct("row_no", *layout)).alias("new_header"),
        )
    )
    fill_cols = {"section": col("new_section"), "header": col("new_header")}
    slice_id = floor(col("row_no") / _ROWS_PER_SLICE)
    filled_df = with_running_extreme(
        classified_df, ["source"], ["row_no"], fill_cols, greatest=True, slices=slice_id
    )

    is_orphan = (role == "contract") & (
        col("section").isNull() | col("header").isNull()
    )
    cells = _map_cells_to_columns(headers, col("header.positions"))
    if keep_extras:
        extra_values = transform(
            "header.extras.position", lambda position: get("cells", position)
        )
        cells["extras"] = map_from_arrays("header.extras.name", extra_values)
    return filled_df.select(
        "source",
        "row_no",
        "ticker",
        when(is_orphan, "orphan").otherwise(role).alias("role"),
        "section.type",
        get("cells", 0).alias("name"),
        *(cell.alias(name) for name, cell in cells.items()),
    )


def parse_chain_sections(
    grid: DataFrame, headers: Headers = CHAIN_HEADERS
) -> DataFrame:
    """Extract contract rows with their cells as strings. Extend ``headers`` for more columns."""
    return (
        label_chain_rows(grid, headers).filter(col("role") == "contract").drop("role")
    )


def clean_chain_numbers(parsed_df: DataFrame, *, keep_sign: bool = False) -> DataFrame:
    """Convert the numeric columns from strings to numbers, and normalise ``iv`` to a ratio."""
    numeric_exprs = {
        name: parsing.clean_numeric(col(name), keep_sign=keep_sign)
        for name in QUOTE_NUMERIC_COLUMNS
    }
    return with_isolated_expressions(parsed_df, numeric_exprs).withColumn(
        "iv", parsing.normalize_iv(col("iv"))
    )


def parse_chain_dates(parsed_df: DataFrame) -> DataFrame:
    """Add the expiry ``exp`` from each contract's symbol, and parse ``last_trade`` as a date."""
    date_exprs = {
        "exp": parsing.parse_expiry(col("name"), col("ticker")),
        "last_trade": parsing.parse_last_trade(col("last_trade")),
    }
    return with_isolated_expressions(parsed_df, date_exprs)


def parse_chain_contracts(
    grid: DataFrame, options: SheetOptions = SheetOptions()
) -> ValidationResult:
    """Parse chain sheets into typed contracts ready for scoring. Orphan rows are rejected."""
    role = col("role")
    labelled_df = label_chain_rows(
        grid, options.headers, keep_extras=options.keep_extras
    )
    candidates = labelled_df.filter(role.isin("contract", "orphan"))
    cleaned_df = clean_chain_numbers(candidates, keep_sign=options.keep_sign)
    typed_df = materialize(parse_chain_dates(cleaned_df))
    return ValidationResult(
        typed_df.filter(role == "contract").drop("role"),
        as_rejects(
            typed_df.filter(role == "orphan"), lit("no_section_or_header"), col("name")
        ),
    )


def audit_chain_sheets(grid: DataFrame) -> DataFrame:
    """Count each sheet's rows by role and parse issue, to reveal dropped or malformed contracts."""
    typed_df = parse_chain_dates(clean_chain_numbers(label_chain_rows(grid)))
    role = col("role")
    is_contract = role == "contract"
    has_null_input = greatest(*map(isnull, _SCORING_INPUTS))
    return typed_df.groupBy("source").agg(
        count("*").alias("n_rows"),
        count_if(role == "marker").alias("n_markers"),
        count_if(role == "header").alias("n_headers"),
        count_if(is_contract).alias("n_contracts"),
        count_if(role == "orphan").alias("n_orphans"),
        count_if(role == "other").alias("n_other"),
        count_if(is_contract & isnull("exp")).alias("n_no_expiry"),
        count_if(is_contract & has_null_input).alias("n_incomplete"),
    )


def parse_price_sheets(grid: DataFrame) -> ValidationResult:
    """Parse price sheets into typed bars. The first row is the header; column order may vary.

    A sheet with a missing column is rejected entirely. A row is rejected if it has no valid date or
    has text in a numeric column, such as a dividend note. Other columns of ``grid`` are preserved.
    ``grid`` is scanned more than once, so materialize it if it is expensive to compute.
    """
    header_names = transform("header", parsing.normalize_header)
    layouts = (
        grid.groupBy("source")
        .agg(
            F.min("row_no").alias("header_row"),
            min_by("cells", "row_no").alias("header"),
        )
        .withColumn(
            "positions",
            parsing.find_header_positions(header_names, PRICE_HEADERS.values()),
        )
        .withColumn("complete", forall("positions", isnotnull))
        .drop("header")
    )
    # Validate complete sheets row by row; reject an incomplete sheet once, via its header row.
    is_header = col("row_no") == col("header_row")
    joined_df = lookup_join(grid, layouts, ["source"]).filter(
        col("complete") != is_header
    )
    cells = _map_cells_to_columns(PRICE_HEADERS, col("positions"))
    stripped_df = with_isolated_expressions(
        joined_df, {name: parsing.strip(cell) for name, cell in cells.items()}
    )

    non_numeric_checks = [
        (col(name) != "") & ~parsing.is_decimal(col(name))
        for name in BAR_NUMERIC_COLUMNS
    ]
    parse_exprs = {
        "dt": parsing.parse_iso_date(substring("dt", 1, len("yyyy-MM-dd"))),
        **{name: parsing.parse_decimal(col(name)) for name in BAR_NUMERIC_COLUMNS},
        "holds_text": greatest(*non_numeric_checks),
    }
    typed_df = with_isolated_expressions(stripped_df, parse_exprs)
    reason = (
        when(~col("complete"), "missing_column")
        .when(isnull("dt"), "bad_date")
        .when(col("holds_text"), "bad_number")
    )
    output_cols = (*grid.drop("cells").columns, *PRICE_HEADERS)
    detail = when(reason.isNotNull(), to_json("cells"))
    validated_df = materialize(
        typed_df.select(*output_cols, reason.alias("reason"), detail.alias("detail"))
    )
    return ValidationResult(
        validated_df.filter(isnull("reason")).select(*output_cols),
        as_rejects(
            validated_df.filter(isnotnull("reason")), col("reason"), col("detail")
        ),
    )
