"""Schemas and reader for the input tables, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "option_quotes": """
        quote_id bigint, ticker string, name string, type string, exp date, k double,
        last_trade date, last_px double, bid double, ask double, chg double, pct_chg double,
        opt_vol double, oi double, iv double, quoted_at timestamp, loaded_at timestamp""",
    "price_bars": """
        bar_id bigint, ticker string, dt date, open double, high double, low double, close double,
        adj double, stk_vol double, loaded_at timestamp""",
    "exchange_volume": """
        trade_date string, options_class string, underlying string, product_type string,
        exchange string, volume bigint, loaded_at timestamp""",
    "chain_sheets": "source string, ticker string, row_no bigint, cells array<string>",
    "workbooks": "path string, kind string, ticker string, modified_at timestamp, content binary",
    "volume_files": "path string, modified_at timestamp, content string",
    "stress_scenarios": "scenario string, spot_factor double, vol_factor double",
    "rule_sets": """
        rule_set string, max_spr double, min_oi double, min_opt_vol double, max_be_dist double,
        min_itm_prob double, max_prem double, max_iv_ratio double, caution_from int,
        avoid_from int""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
