"""Data quality reports for a dataset."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickmart.functions.clock import TimestampLike
from tickmart.marts.ohlcv import ohlcv_mart
from tickmart.operators.stacking import union_by_name
from tickmart.quality import checks, monitors, plausibility
from tickmart.session import run_concurrently
from tickmart.sources.dataset import load
from tickmart.sources.scratch import scratch_scope

_PROFILED_TABLES = (
    "raw_trades",
    "feed_frames",
    "target_responses",
    "rating_responses",
    "assets",
)
_UNIQUE_KEYS = {
    "raw_trades": "trade_id",
    "assets": "symbol",
    "advisor_requests": "request_id",
}


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null check on every column of the raw trades, landed inputs and asset list."""
    return checks.null_counts(
        {name: load(spark, data_dir, name) for name in _PROFILED_TABLES}
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in trades, assets and advisor requests."""

    def find_duplicates(table: str, key: str) -> DataFrame:
        duplicates = checks.find_duplicate_values(load(spark, data_dir, table), key)
        return duplicates.select(
            lit(table).alias("table_name"), lit(key).alias("column_name"), "*"
        )

    reports = run_concurrently(
        spark,
        *[partial(find_duplicates, table, key) for table, key in _UNIQUE_KEYS.items()]
    )
    return union_by_name(reports)


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per symbol, flagging those without trades, an asset list entry or analyst data."""
    table_names = ("raw_trades", "raw_price_targets", "raw_recommendations", "assets")
    return monitors.symbol_coverage(
        *[load(spark, data_dir, name) for name in table_names]
    )


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag, with counts of late and out-of-order trades."""
    return monitors.ingest_lag(load(spark, data_dir, "raw_trades"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five minutes or more in trade ingestion."""
    return monitors.feed_outages(load(spark, data_dir, "raw_trades"))


def ohlcv_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars revised by late-arriving trades after their first nightly build."""
    return monitors.late_revisions(load(spark, data_dir, "raw_trades"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price deviates from the rolling median by more than 20%."""
    with scratch_scope(spark) as materialize_result:
        return materialize_result(
            plausibility.price_spikes(load(spark, data_dir, "raw_trades"))
        )


def dq_value_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible values per day in the three raw tables."""
    table_names = ("raw_trades", "raw_price_targets", "raw_recommendations")
    return plausibility.count_daily_violations(
        *[load(spark, data_dir, name) for name in table_names]
    )


def advice_freshness(
    spark: SparkSession, data_dir: str, as_of: TimestampLike | None = None
) -> DataFrame:
    """Report whether each symbol's advice is based on a stale price or price target."""
    ticks = load(spark, data_dir, "raw_trades")
    targets = load(spark, data_dir, "raw_price_targets")
    return plausibility.advice_freshness(ticks, targets, as_of)


def ohlcv_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars excluding duplicates, invalid ticks and price spikes, which would distort charts."""
    with scratch_scope(spark) as materialize_result:
        ticks = plausibility.clean_ticks(load(spark, data_dir, "raw_trades"))
        return materialize_result(ohlcv_mart(ticks, load(spark, data_dir, "assets")))
