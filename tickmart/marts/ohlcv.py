"""The hourly OHLCV mart used by the price and volatility charts."""

from pyspark.sql import DataFrame, SparkSession

from tickmart.marts.staging import with_asset_labels
from tickmart.operators.bars import hourly_bars
from tickmart.sources.table import Table

MART_COLUMNS = (
    "symbol",
    "asset_name",
    "asset_category",
    "window_start",
    "open",
    "high",
    "low",
    "close",
    "price_spread",
    "relative_spread",
    "volume",
    "trade_count",
    "avg_price",
)


def ohlcv_mart(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Build one bar, with asset labels, per symbol and UTC hour that has trades. Late and anomalous ticks are included.

    Ticks are aggregated into bars first, so only partial aggregates are shuffled and only bars are joined.
    """
    return with_asset_labels(hourly_bars(ticks), assets).select(*MART_COLUMNS)


def ohlcv_table(spark: SparkSession, path: str) -> Table:
    """Return the OHLCV mart table, sorted for data skipping on category, symbol and time filters."""
    return Table(
        spark,
        path,
        sort_by=("asset_category", "symbol", "window_start"),
        clustered=True,
    )
