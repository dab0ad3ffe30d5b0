"""Tick-level metrics that depend on trade order: VWAP, TWAP and order flow."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from tickmart.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    period_index,
    trade_time,
    trade_window,
)
from tickmart.functions.prices import (
    has_valid_price,
    has_valid_price_and_volume,
    turnover,
)
from tickmart.operators.bars import TRADE_ORDER, ordered_trade
from tickmart.operators.ordering import segment, with_position


def compute_weighted_prices(ticks: DataFrame) -> DataFrame:
    """Compute the average price, VWAP and TWAP per symbol and hour.

    TWAP weights each price by the time until the next trade or the end of the hour. Ticks are
    pre-aggregated to one row per millisecond, which bounds the window partition size for busy hours.
    """
    per_timestamp = (
        ticks.filter(has_valid_price())
        .groupBy("timestamp", "symbol")
        .agg(
            count("*").alias("trades"),
            F.sum("price").alias("price_sum"),
            F.sum(_positive_volume()).alias("volume"),
            F.sum(turnover()).alias("turnover"),
            F.max(ordered_trade())["price"].alias("standing_price"),
        )
        .select("*", trade_window())
    )
    hour_window = Window.partitionBy("window_start", "symbol").orderBy("timestamp")
    valid_until = coalesce(
        lead("timestamp").over(hour_window), unix_millis("window_start") + HOUR_MS
    )
    return (
        per_timestamp.withColumn("duration", valid_until - col("timestamp"))
        .groupBy("symbol", "window_start")
        .agg(
            F.sum("trades").alias("trade_count"),
            (F.sum("price_sum") / F.sum("trades")).alias("avg_price"),
            try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
            (F.sum(col("standing_price") * col("duration")) / F.sum("duration")).alias(
                "twap"
            ),
        )
    )


def trailing_vwap(ticks: DataFrame, span_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Compute trade count, volume, VWAP, high and low over the trailing ``span_ms`` at each trade timestamp.

    A sliding window would re-aggregate the whole frame for every row. Instead, time is split into blocks
    of ``span_ms``, so each frame is a prefix of the current block plus a suffix of the previous one.
    Both are cumulative aggregates that run in linear time, need no subtraction and cover at most two blocks.
    """
    aggregations = {
        "trade_count": F.sum,
        "volume": F.sum,
        "turnover": F.sum,
        "high": F.max,
        "low": F.min,
    }
    per_timestamp = (
        ticks.filter(has_valid_price_and_volume())
        .groupBy("symbol", "timestamp")
        .agg(
            count("*").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.sum(turnover()).alias("turnover"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
    )
    # Emit two events per row: an entry at its timestamp and an expiry span_ms later.
    events = per_timestamp.withColumn("enters", explode(lit([True, False]))).withColumn(
        "time", col("timestamp") + when(col("enters"), 0).otherwise(span_ms)
    )
    block_window = Window.partitionBy("block", "symbol")
    is_entry = col("enters")

    def accumulate(
        agg_func: Callable[[Column], Column],
        name: str,
        condition: Column,
        window: WindowSpec,
    ) -> Column:
        return agg_func(when(condition, col(name))).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    asc_window = block_window.orderBy("time")
    desc_window = block_window.orderBy(desc("time"), desc("enters"))
    partial_aggs = events.withColumn(
        "block", period_index(col("time"), span_ms)
    ).select(
        "symbol",
        "timestamp",
        "enters",
        *[
            accumulate(func, name, is_entry, asc_window).alias(f"head_{name}")
            for name, func in aggregations.items()
        ],
        *[
            accumulate(func, name, ~is_entry, desc_window).alias(f"tail_{name}")
            for name, func in aggregations.items()
        ],
    )

    def sum_partials(name: str) -> Column:
        return col(f"head_{name}") + zeroifnull(f"tail_{name}")

    return partial_aggs.filter(is_entry).select(
        "symbol",
        trade_time(),
        sum_partials("trade_count").alias("trade_count"),
        sum_partials("volume").alias("volume"),
        (sum_partials("turnover") / sum_partials("volume")).alias("vwap"),
        greatest("head_high", "tail_high").alias("high"),
        least("head_low", "tail_low").alias("low"),
    )


def order_flow(ticks: DataFrame) -> DataFrame:
    """Aggregate hourly buy and sell activity per symbol using the tick rule.

    An uptick is a buy, a downtick is a sell, and an unchanged price inherits the previous side.
    The rule is applied within bounded segments of the range-sorted ticks. Trades before a segment's
    first price change are classified in a second pass, which applies the same rule to the aggregates.
    """
    trades = ticks.filter(has_valid_price()).select(
        "symbol", *TRADE_ORDER, "price", _positive_volume().alias("volume")
    )
    ordered_trades = with_position(trades, "symbol", *TRADE_ORDER).select(
        "symbol",
        "position",
        "price",
        "volume",
        segment().alias("segment"),
        trade_window(),
    )
    segment_totals = (
        _with_trade_side(ordered_trades, ["segment", "symbol"], lit(None))
        .groupBy("symbol", "segment", "window_start", "side")
        .agg(
            count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            F.max("position").alias("position"),
            max_by("price", "position").alias("price"),
        )
    )

    def sum_for_side(column: str, side: int | None) -> Column:
        return zeroifnull(F.sum(when(col("side").eqNullSafe(side), col(column))))

    return (
        _with_trade_side(segment_totals, ["symbol"], col("side"))
        .groupBy("symbol", "window_start")
        .agg(
            sum_for_side("trades", 1).alias("buy_count"),
            sum_for_side("trades", -1).alias("sell_count"),
            sum_for_side("trades", None).alias("unknown_count"),
            sum_for_side("volume", 1).alias("buy_volume"),
            sum_for_side("volume", -1).alias("sell_volume"),
        )
        .withColumn(
            "buy_share",
            try_divide("buy_volume", col("buy_volume") + col("sell_volume")),
        )
    )


def _with_trade_side(df: DataFrame, keys: list[str], known_side: Column) -> DataFrame:
    """Set ``side`` to ``known_side``, falling back to the sign of the price change, then to the previous side."""
    window = Window.partitionBy(*keys).orderBy("position")
    price_change = col("price") - lag("price").over(window)
    side = coalesce(known_side, when(col("change") > 0, 1).when(col("change") < 0, -1))
    fill_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("change", price_change).withColumn(
        "side", last(side, ignorenulls=True).over(fill_window)
    )


def _positive_volume() -> Column:
    return greatest("volume", lit(0.0))
