"""DuckDB reference SQL for the chain sheet queries in ``ingest``."""

from strikelens.plans.formulas_sql import strip, parse_us_date


def _cell_by_header(*headers: str) -> str:
    matching_indices = f"list_transform(header, lambda title, i: if(title IN {list(headers)}, i, NULL))"
    return f"cells[list_max({matching_indices})]"


def _parse_number(name: str) -> str:
    cleaned = rf"regexp_replace({name}, '[,%-]', '', 'g')"
    pattern = r"'^[\s\x0b]*(\+?(\d+\.?\d*|\.\d+)([eE]\+?\d+)?)[\s\x0b]*$'"
    return f"nullif(try_cast(regexp_extract({cleaned}, {pattern}, 1) AS DOUBLE), 'inf') AS {name}"


_NUMERIC_COLUMNS = (
    "k",
    "last_px",
    "bid",
    "ask",
    "chg",
    "pct_chg",
    "opt_vol",
    "oi",
    "iv",
)

_SHEET_ROWS = f"""
SELECT source, row_no, ticker,
       CASE WHEN opening IN ('Calls', 'Puts') THEN 'marker'
            WHEN opening = 'Contract Name' THEN 'header'
            WHEN NOT coalesce(starts_with(opening, ticker), false) THEN 'other'
            WHEN type IS NULL OR header IS NULL THEN 'orphan' ELSE 'contract' END AS role,
       header, cells, type, cells[1] AS name,
       {_cell_by_header("Last Trade Date", "Last Trade Date (EDT)")} AS last_trade,
       {_cell_by_header("Strike")} AS k, {_cell_by_header("Last Price")} AS last_px,
       {_cell_by_header("Bid")} AS bid, {_cell_by_header("Ask")} AS ask, {_cell_by_header("Change")} AS chg,
       {_cell_by_header("% Change")} AS pct_chg, {_cell_by_header("Volume")} AS opt_vol,
       {_cell_by_header("Open Interest")} AS oi, {_cell_by_header("Implied Volatility")} AS iv
FROM (
    SELECT *,
           last_value(CASE opening WHEN 'Calls' THEN 'call' WHEN 'Puts' THEN 'put' END IGNORE NULLS)
               OVER so_far AS type,
           last_value(if(opening = 'Contract Name', stripped, NULL) IGNORE NULLS)
               OVER so_far AS header
    FROM (
        SELECT *, list_transform(cells, lambda cell: {strip("cell")}) AS stripped,
               stripped[1] AS opening
        FROM chain_sheets
    ) WINDOW so_far AS (PARTITION BY source ORDER BY row_no)
)"""

PARSED_CONTRACTS = f"""
SELECT * EXCLUDE (role, header, cells) FROM ({_SHEET_ROWS}) WHERE role = 'contract'"""

EXTRA_CELLS = f"""
SELECT source, row_no, title, any_value(cells)[max(place)] AS cell
FROM (
    SELECT *, unnest(header) AS title, generate_subscripts(header, 1) AS place
    FROM ({_SHEET_ROWS}) WHERE role = 'contract'
)
WHERE title NOT IN (
    '', 'Contract Name', 'Last Trade Date', 'Last Trade Date (EDT)', 'Strike', 'Last Price', 'Bid',
    'Ask', 'Change', '% Change', 'Volume', 'Open Interest', 'Implied Volatility'
)
GROUP BY source, row_no, title HAVING cell <> ''"""

TYPED_CONTRACTS = rf"""
SELECT * EXCLUDE (digits, day) REPLACE (
           if(iv > 3, iv / 100, iv) AS iv,
           CASE WHEN regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') THEN try_cast(day AS DATE)
                ELSE {parse_us_date("day")} END AS last_trade
       ),
       try_strptime(if(digits >= '69', '19', '20') || nullif(digits, ''), '%Y%m%d')::DATE AS exp
FROM (
    SELECT * REPLACE ({", ".join(map(_parse_number, _NUMERIC_COLUMNS))}),
           regexp_extract(name, regexp_escape(ticker) || '(\d\d\d\d\d\d)', 1) AS digits,
           split_part({strip("last_trade")}, ' ', 1) AS day
    FROM ({PARSED_CONTRACTS})
)"""

CONTRACT_NUMBERS = (
    f"SELECT source, row_no, {', '.join(_NUMERIC_COLUMNS)} FROM ({TYPED_CONTRACTS})"
)

CONTRACT_DATES = (
    f"SELECT source, row_no, name, exp, last_trade FROM ({TYPED_CONTRACTS})"
)

SHEET_AUDIT = f"""
SELECT source, count(*) AS n_rows, count(*) FILTER (role = 'marker') AS n_markers,
       count(*) FILTER (role = 'header') AS n_headers,
       count(*) FILTER (role = 'contract') AS n_contracts,
       count(*) FILTER (role = 'orphan') AS n_orphans, count(*) FILTER (role = 'other') AS n_other,
       count(name) FILTER (exp IS NULL) AS n_no_expiry,
       count(name) FILTER (k + bid + ask + opt_vol + oi + iv IS NULL) AS n_incomplete
FROM (SELECT source, row_no, role FROM ({_SHEET_ROWS}))
LEFT JOIN ({TYPED_CONTRACTS}) USING (source, row_no) GROUP BY source"""
