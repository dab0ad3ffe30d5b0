"""Open, high, low, close and volume as one mergeable aggregate.

A *summary* keeps the first and last trade whole, so summaries of any split of the ticks, in any
order, combine into the summary of all of them. That is what lets map tasks reduce a busy symbol
before the shuffle, and lets incremental and streaming jobs correct a bar with late trades.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    when,
)

from tickmart.functions.clock import trade_date, trade_window

# Many trades share a millisecond. The other two columns make first and last repeatable.
TRADE_ORDER = ("timestamp", "trade_id", "ingested_at")


def ordered_trade() -> Column:
    """A tick as a struct that sorts in trade order and carries its price."""
    return struct(*TRADE_ORDER, "price")


def summary() -> list[Column]:
    """Aggregates that reduce a group of ticks to its summary."""
    return [
        F.min(ordered_trade()).alias("first_trade"),
        F.max(ordered_trade()).alias("last_trade"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
        count("*").alias("trade_count"),
        F.sum("price").alias("price_sum"),
    ]


def summarize_ticks(ticks: DataFrame, *keys: Column | str) -> DataFrame:
    """One summary per group of ticks."""
    return ticks.groupBy(*keys).agg(*summary())


def summary_merge_aggregates() -> list[Column]:
    """Aggregates that combine a group of summaries into one."""
    return [
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        *_totals_merge_aggregates(),
    ]


def finalize_bars(summaries: DataFrame) -> DataFrame:
    """Turn summaries into bars by adding open, close, mean price and spreads."""
    return _with_derived_metrics(
        summaries.withColumns(
            {"open": col("first_trade.price"), "close": col("last_trade.price")}
        )
    )


def bars(ticks: DataFrame, *keys: Column | str) -> DataFrame:
    """One bar per group of ticks. Catalyst drops the aggregates that a caller does not select."""
    return finalize_bars(summarize_ticks(ticks, *keys))


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """One bar per ``symbol`` and UTC hour with trades, starting at ``window_start``."""
    return bars(ticks, "symbol", trade_window())


def daily_bars(ticks: DataFrame) -> DataFrame:
    """One bar per ``symbol`` and UTC ``trade_date`` with trades."""
    return bars(ticks, "symbol", trade_date())


def closing_prices(ticks: DataFrame, period: Column) -> DataFrame:
    """Per ``symbol`` and ``period``, the last trade's price as ``close`` and its time as ``closed_at``."""
    last = F.max(ordered_trade())
    return ticks.groupBy("symbol", period).agg(
        last["price"].alias("close"),
        timestamp_millis(last["timestamp"]).alias("closed_at"),
    )


def roll_up(small_bars: DataFrame, start: str, *keys: Column | str) -> DataFrame:
    """Longer bars from shorter ones that do not overlap and begin at ``start``.

    Such bars are ordered by their start alone, which keeps this a hash aggregate.
    """
    return _with_derived_metrics(
        small_bars.groupBy(*keys).agg(
            min_by("open", start).alias("open"),
            max_by("close", start).alias("close"),
            *_totals_merge_aggregates()
        )
    )


def _totals_merge_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("volume", "trade_count", "price_sum")]
    return [F.max("high").alias("high"), F.min("low").alias("low"), *sums]


def _with_derived_metrics(rows: DataFrame) -> DataFrame:
    price_spread = col("high") - col("low")
    return rows.withColumns(
        {
            "avg_price": col("price_sum") / col("trade_count"),
            "price_spread": price_spread,
            "relative_spread": when(
                col("open") > 0, price_spread / col("open")
            ).otherwise(0.0),
        }
    )
