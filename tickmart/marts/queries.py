"""Queries that compute the models and dashboard metrics from a dataset's raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickmart.functions.clock import HOUR_MS, TimestampLike, epoch_ms, is_traded_between
from tickmart.marts import advisor, dashboard, ohlcv, staging
from tickmart.operators.bars import hourly_bars
from tickmart.sources.dataset import load
from tickmart.sources.scratch import create_scratch_folder

_ADVICE_INPUTS = ("raw_trades", "raw_price_targets", "raw_recommendations")


def stg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of trades, with trade time as a timestamp."""
    return staging.stage_trades(load(spark, data_dir, "raw_trades"))


def stg_price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of price-target snapshots."""
    return staging.stage_price_targets(load(spark, data_dir, "raw_price_targets"))


def stg_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of recommendation snapshots."""
    return staging.stage_recommendations(load(spark, data_dir, "raw_recommendations"))


def mart_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the hourly open, high, low, close and volume (OHLCV) mart."""
    table = ohlcv.ohlcv_table(spark, create_scratch_folder(spark, "mart_ohlcv"))
    table.replace(
        ohlcv.ohlcv_mart(
            load(spark, data_dir, "raw_trades"), load(spark, data_dir, "assets")
        )
    )
    return table.read()


def mart_investment_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the advisor mart."""
    inputs = [load(spark, data_dir, name) for name in (*_ADVICE_INPUTS, "assets")]
    table = advisor.advisor_table(
        spark, create_scratch_folder(spark, "mart_investment_advisor")
    )
    table.replace(advisor.advisor_mart(*inputs), audit=advisor.MART_CHECKS.enforce)
    return table.read()


def advisor_what_if(
    spark: SparkSession,
    data_dir: str,
    budget: float = 10_000,
    target_profit: float = 10,
) -> DataFrame:
    """Rank all assets for a budget and a target three-month return in percent."""
    inputs = [load(spark, data_dir, name) for name in _ADVICE_INPUTS]
    return dashboard.what_if(advisor.current_advice(*inputs), budget, target_profit)


def asset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total volume, trade count and hourly bar count for each traded asset."""
    mart = ohlcv.ohlcv_mart(
        load(spark, data_dir, "raw_trades"), load(spark, data_dir, "assets")
    )
    return dashboard.asset_totals(mart)


def trend_series(
    spark: SparkSession,
    data_dir: str,
    symbols: DataFrame | Iterable[str] | None = None,
    start: TimestampLike = "2025-03-01",
    end: TimestampLike = "2025-04-01",
) -> DataFrame:
    """Return hourly chart series over a time range for ``symbols`` (default: all crypto pairs)."""
    if symbols is None:
        symbols = load(spark, data_dir, "assets").filter(col("category") == "Crypto")
    # The last bar that starts in the range may extend up to an hour past its end.
    ticks = load(spark, data_dir, "raw_trades").filter(
        is_traded_between(epoch_ms(start), epoch_ms(end) + HOUR_MS)
    )
    symbols = symbols if isinstance(symbols, DataFrame) else list(symbols)
    return dashboard.trend_series(
        hourly_bars(dashboard.filter_by_symbols(ticks, symbols)), symbols, start, end
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote board: latest price and change since the previous trading day."""
    return dashboard.quote_board(load(spark, data_dir, "raw_trades"))


def latest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest analyst price target for each symbol."""
    return advisor.latest_targets(load(spark, data_dir, "raw_price_targets"))


def latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest analyst rating counts for each symbol."""
    return advisor.latest_recommendations(load(spark, data_dir, "raw_recommendations"))


def consensus_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus rating for each symbol and period."""
    return advisor.consensus_ratings(load(spark, data_dir, "raw_recommendations"))


def watchlist_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading activity that matches each watchlist."""
    return dashboard.watchlist_activity(
        load(spark, data_dir, "watchlists"), load(spark, data_dir, "raw_trades")
    )


def recent_trades_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently stored trades, to confirm that data is arriving."""
    return dashboard.recent_trades(load(spark, data_dir, "raw_trades"))
