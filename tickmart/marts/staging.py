"""Staging views, the trade fact table and the asset dimension. Each has exactly one row per input row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    min_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tickmart.functions.clock import has_valid_trade_time
from tickmart.sources.schemas import (
    TIMESTAMP_TO_DATE_COLUMN,
    RATING_COUNT_COLUMNS,
    TARGET_VALUE_COLUMNS,
)


def stage_trades(ticks: DataFrame) -> DataFrame:
    """Stage raw ticks, converting epoch milliseconds to ``trade_timestamp``.

    Out-of-range timestamps become null, so the build's data quality checks report them instead of crashing.
    ``stored_at`` and date partition columns are passed through when present, for incremental loads.
    """
    trade_timestamp = when(has_valid_trade_time(), timestamp_millis("timestamp")).alias(
        "trade_timestamp"
    )
    metadata_columns = [
        name
        for name in ("stored_at", *TIMESTAMP_TO_DATE_COLUMN.values())
        if name in ticks.columns
    ]
    return ticks.select(
        "trade_id",
        "symbol",
        "price",
        "volume",
        trade_timestamp,
        "conditions",
        "ingested_at",
        *metadata_columns
    )


def stage_price_targets(targets: DataFrame) -> DataFrame:
    """Return price-target snapshots without the ingestion metadata columns, except ``ingested_at``."""
    return targets.select(
        "symbol", *TARGET_VALUE_COLUMNS, "last_updated", "ingested_at"
    )


def stage_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return recommendation snapshots without the ingestion metadata columns, except ``ingested_at``."""
    return recommendations.select(
        "symbol", "period", *RATING_COUNT_COLUMNS, "ingested_at"
    )


def trade_facts(staged_trades: DataFrame) -> DataFrame:
    """Convert staged trades to fact table rows keyed by ``trade_key``."""
    return staged_trades.withColumnRenamed("trade_id", "trade_key").drop(
        *TIMESTAMP_TO_DATE_COLUMN.values()
    )


def as_ticks(trades: DataFrame) -> DataFrame:
    """Convert staged trades or fact rows to the raw tick schema that all analytics expect."""
    ticks = trades.withColumnRenamed("trade_key", "trade_id")
    return ticks.withColumn("timestamp", unix_millis("trade_timestamp")).drop(
        "trade_timestamp"
    )


def deduplicate_trades(trades: DataFrame, key: str = "trade_id") -> DataFrame:
    """Keep the earliest-ingested row per trade. Partial aggregation reduces duplicates before the shuffle."""
    payload = struct(*[name for name in trades.columns if name != key])
    earliest = trades.groupBy(key).agg(min_by(payload, "ingested_at").alias("first"))
    return earliest.select(key, "first.*").select(trades.columns)


def asset_dimension(assets: DataFrame) -> DataFrame:
    """Return the asset name and category for each symbol."""
    return assets.select("symbol", "asset_name", "category")


def with_asset_labels(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``asset_name`` and ``asset_category``, using empty strings for unmatched symbols.

    Apply this after aggregating. Spark broadcasts the dimension automatically if it is small enough.
    """
    blank = lit("")
    return (
        df.join(asset_dimension(assets), "symbol", "left")
        .withColumns(
            {
                "asset_name": coalesce("asset_name", blank),
                "asset_category": coalesce("category", blank),
            }
        )
        .drop("category")
    )
