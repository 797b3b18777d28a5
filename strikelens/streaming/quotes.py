"""Streaming jobs on option quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    window,
)

from strikelens.functions.measures import mid_price, relative_spread
from strikelens.operators.quotes import (
    CONTRACT_KEY,
    QUOTE_PRECEDENCE,
    clean_quotes,
    get_latest_quotes,
    with_previous_quote,
)
from strikelens.operators.scoring import score_chain
from strikelens.settings import STANDARD_RULES, RiskRules
from strikelens.sources.stored_table import StoredTable
from strikelens.streaming.job import StreamingJob
from strikelens.workspace import materialize

# Labels are sharded by the UTC day of their quote.
_QUOTE_DAY_EXPR = "floor(unix_seconds(quoted_at) / 86400)"
_LABEL_COLUMNS = (*QUOTE_PRECEDENCE, "risk")


class QuoteScoring(StreamingJob):
    """Price and risk-label each incoming quote against a static ``market`` snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        market: DataFrame,
        rules: RiskRules = STANDARD_RULES,
    ):
        super().__init__(store_path)
        self.market = materialize(market)
        self.rules = rules
        schema = """quote_id bigint, ticker string, name string, mid double, bs double, score int,
            risk string"""
        self.result = StoredTable(spark, f"{store_path}/scored_quotes", schema)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self.result.upsert(
            score_chain(clean_quotes(batch_df), self.market, self.rules), load_id
        )


class QuoteWindows(StreamingJob):
    """Aggregate spreads and feed delay per ticker over tumbling windows of download time.

    A quote is late if its delay exceeds the window duration. Windows stay open indefinitely unless
    ``close_after`` sets a watermark such as ``"2 days"``, which bounds the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        minutes: int = 15,
        close_after: str | None = None,
    ):
        super().__init__(store_path)
        self.minutes = minutes
        self.close_after = close_after
        schema = """ticker string, window_start timestamp, n bigint, n_late bigint, n_wide bigint,
            avg_spr double"""
        self.result = StoredTable(
            spark, f"{store_path}/quote_windows", schema, ["ticker", "window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        if self.close_after:
            stream = stream.withWatermark("quoted_at", self.close_after)
        bid, ask = col("bid"), col("ask")
        delay_micros = unix_micros("loaded_at") - unix_micros("quoted_at")
        return (
            clean_quotes(stream)
            .withColumn("spr", relative_spread(bid, ask, mid_price(bid, ask)))
            .groupBy("ticker", window("quoted_at", f"{self.minutes} minutes"))
            .agg(
                count("*").alias("n"),
                count_if(delay_micros > self.minutes * 60_000_000).alias("n_late"),
                count_if(col("spr") > STANDARD_RULES.max_spr).alias("n_wide"),
                avg("spr").alias("avg_spr"),
            )
            .withColumn("window_start", col("window.start"))
        )


class RiskChangeAlerts(StreamingJob):
    """Emit an alert when a quote's risk label differs from that of the contract's previous quote.

    Most quotes arrive in order and only need the contract's latest quote from ``newest``. A late
    quote is inserted into the ``labels`` history. Each label references its predecessor, so only
    shards from the late quote's day onward are read. A late quote affects at most two alerts: its
    own and its successor's.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        market: DataFrame,
        rules: RiskRules = STANDARD_RULES,
    ):
        super().__init__(store_path)
        self.market = materialize(market)
        self.rules = rules
        quote_schema = "quote_id bigint, ticker string, name string"
        label_schema = f"{quote_schema}, quoted_at timestamp, risk string"
        history_schema = f"""{label_schema}, prev_quoted_at timestamp, prev_quote_id bigint, prev_risk string,
            is_new boolean"""
        alert_schema = (
            f"{quote_schema}, prev_quote_id bigint, prev_risk string, risk string"
        )
        self.labels = StoredTable(
            spark,
            f"{store_path}/labels",
            history_schema,
            ["quote_id"],
            sorted_by=CONTRACT_KEY,
            shard=_QUOTE_DAY_EXPR,
        )
        self.newest = StoredTable(
            spark,
            f"{store_path}/newest",
            label_schema,
            CONTRACT_KEY,
            QUOTE_PRECEDENCE,
            CONTRACT_KEY,
        )
        self.result = StoredTable(
            spark, f"{store_path}/risk_changes", alert_schema, ["quote_id"]
        )

    def neighbours(self, quotes_df: DataFrame) -> DataFrame:
        """Return each contract's stored labels, starting at the last one before ``quotes_df``.

        Hot keys are detected from ``quotes_df``, so each stored table is scanned only once. Keys
        that were hot only in earlier batches are left to Spark's built-in skew join handling.
        """
        sort_key = struct(*QUOTE_PRECEDENCE)
        earliest_df = quotes_df.groupBy(*CONTRACT_KEY).agg(
            F.min(sort_key).alias("earliest")
        )
        stored_df = self.newest.read(
            within=earliest_df.select("ticker"), skewed_like=quotes_df
        )
        latest_df = materialize(stored_df.join(earliest_df, list(CONTRACT_KEY)))
        late_contracts_df = latest_df.filter(sort_key > col("earliest"))
        bounds_df = late_contracts_df.selectExpr(
            "explode(array(quoted_at, earliest.quoted_at)) AS quoted_at"
        )
        first_day, last_day = bounds_df.selectExpr(
            f"min({_QUOTE_DAY_EXPR})", f"max({_QUOTE_DAY_EXPR})"
        ).first()
        latest_labels_df = latest_df.select(*CONTRACT_KEY, *_LABEL_COLUMNS)
        if first_day is None:
            return latest_labels_df
        days = range(first_day, last_day + 1)
        history_df = self.labels.read(
            late_contracts_df.select(*CONTRACT_KEY), days, skewed_like=quotes_df
        )
        current_label, previous_label = (
            struct(*(col(prefix + name).alias(name) for name in _LABEL_COLUMNS))
            for prefix in ("", "prev_")
        )
        exploded_df = history_df.select(
            *CONTRACT_KEY, inline(array(current_label, previous_label))
        )
        return latest_labels_df.union(
            exploded_df.dropna(subset=["quote_id"])
        ).distinct()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        if self.labels.holds(load_id):
            new_df = self.labels.read_load(load_id).filter("is_new")
        else:
            scored_df = score_chain(clean_quotes(batch_df), self.market, self.rules)
            new_df = materialize(
                scored_df.select(
                    *CONTRACT_KEY, *_LABEL_COLUMNS, lit(True).alias("is_new")
                )
            )
            timeline_df = new_df.union(
                self.neighbours(new_df).withColumn("is_new", lit(False))
            )
            with_previous_df = with_previous_quote(timeline_df, "risk", "is_new")
            self.labels.upsert(
                with_previous_df.filter("is_new OR prev_is_new"), load_id
            )
        self.newest.upsert(get_latest_quotes(new_df), load_id)
        changed_df = self.labels.read_load(load_id)
        is_alert = col("risk") != col("prev_risk")
        self.result.upsert(
            changed_df.filter(is_alert | ~col("is_new")), load_id, withdraw=~is_alert
        )
