"""DuckDB SQL expressions shared by the reference queries."""


def select_finite(*columns: str) -> str:
    """Build a select list of the given columns, replacing non-finite values with null."""
    return ", ".join(
        f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
        for column in columns
    )


def strip(expr: str) -> str:
    """Build an expression that trims leading and trailing whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g')"


def parse_us_date(expr: str) -> str:
    """Build an expression that parses ``expr`` as an M/d/yyyy date, or is null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d\d\d\d')
        AND NOT ends_with({expr}, '0000') THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"""


def normal_cdf(x: str) -> str:
    """Build an independent implementation of the normal CDF from a series or continued fraction."""
    z = f"least(abs({x}), 40)"
    series = f"list_reduce(range(81, 1, -2)::DOUBLE[], lambda a, i: 1 + a * {z} * {z} / i, 1e0)"
    continued_fraction = (
        f"list_reduce(range(90, 0, -1)::DOUBLE[], lambda a, i: {z} + i / a, {z})"
    )
    density = f"exp(-{z} * {z} / 2) / sqrt(2 * pi())"
    central_prob = f"""CASE WHEN {z} < 2.5 THEN 2 * {density} * {z} * {series}
        ELSE 1 - 2 * {density} / {continued_fraction} END"""
    return f"(0.5 * (1 + sign({x}) * {central_prob}))"


def with_model_values(
    contracts_sql: str, spot: str = "s", vol: str = "hist_vol"
) -> str:
    """Add the Black-Scholes price, delta and in-the-money probability to ``contracts_sql``."""
    return f"""
    SELECT * EXCLUDE (x1, x2, n1, n2),
           CASE type WHEN 'call' THEN {spot} * n1 - k * exp(-rf * t) * n2
                     WHEN 'put' THEN k * exp(-rf * t) * n2 - {spot} * n1 END AS bs,
           CASE type WHEN 'call' THEN n1 WHEN 'put' THEN -n1 END AS delta,
           n2 AS itm_prob
    FROM (
        SELECT *, {normal_cdf("x1")} AS n1, {normal_cdf("x2")} AS n2
        FROM (
            SELECT *,
                   CASE WHEN {spot} > 0 AND k > 0 AND t > 0 AND {vol} > 0 THEN
                       (ln({spot} / k) + (rf + {vol} * {vol} / 2) * t) / ({vol} * sqrt(t))
                   END AS d1,
                   d1 - {vol} * sqrt(greatest(t, 0)) AS d2,
                   CASE type WHEN 'call' THEN d1 WHEN 'put' THEN -d1 END AS x1,
                   CASE type WHEN 'call' THEN d2 WHEN 'put' THEN -d2 END AS x2
            FROM ({contracts_sql})
        )
    )"""


def fit_line(source_sql: str, x: str, y: str, group_keys: str) -> str:
    """Build a per-group OLS regression over ``source_sql``, using centred sums of squares."""
    return f"""
    SELECT {group_keys}, count(*) AS n,
           CASE WHEN min({x}) = max({x}) THEN NULL WHEN min({y}) = max({y}) THEN 0
                ELSE sum(dx * dy) / sum(dx * dx) END AS slope,
           avg({y}) - slope * avg({x}) AS intercept,
           CASE WHEN min({y}) < max({y}) THEN slope * sum(dx * dy) / sum(dy * dy) END AS r2
    FROM (
        SELECT *, {x} - avg({x}) OVER peers AS dx, {y} - avg({y}) OVER peers AS dy
        FROM ({source_sql}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL
        WINDOW peers AS (PARTITION BY {group_keys})
    )
    GROUP BY {group_keys}"""
