"""Volatility metrics: daily rankings, realized volatility and drawdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lag,
    log,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
)

from tickmart.functions.clock import MINUTE_MS, trade_window, utc_date
from tickmart.functions.prices import has_valid_price
from tickmart.marts.staging import with_asset_labels
from tickmart.operators.bars import bars, closing_prices, hourly_bars


def volatility_leaders(
    ticks: DataFrame, assets: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` symbols per day and category, ranked by maximum hourly relative spread."""
    sort_key = struct(
        -col("relative_spread"), "window_start", "relative_spread", "trade_count"
    )
    daily_peaks = (
        hourly_bars(ticks.filter(has_valid_price()))
        .filter(col("relative_spread") > 0)
        .groupBy("symbol", utc_date("window_start").alias("trade_date"))
        .agg(F.min(sort_key).alias("peak"))
    )
    by_spread_desc = Window.partitionBy("trade_date", "asset_category").orderBy(
        desc("relative_spread"), "symbol"
    )
    return (
        with_asset_labels(daily_peaks.select("symbol", "trade_date", "peak.*"), assets)
        .withColumn("spread_rank", row_number().over(by_spread_desc))
        .filter(col("spread_rank") <= top_n)
        .select(
            "trade_date",
            "asset_category",
            "spread_rank",
            "symbol",
            "window_start",
            "relative_spread",
            "trade_count",
        )
    )


def realized_volatility(
    ticks: DataFrame, interval_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute daily realized volatility from log returns between intraday bars, plus the daily relative spread."""
    by_symbol_day = Window.partitionBy("symbol", "trade_date").orderBy("window_start")
    log_return = col("move")
    return (
        bars(ticks.filter(has_valid_price()), "symbol", trade_window(interval_ms))
        .withColumn("trade_date", utc_date("window_start"))
        .withColumn("move", log(col("close") / lag("close").over(by_symbol_day)))
        .groupBy("symbol", "trade_date")
        .agg(
            count(log_return).alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
            sqrt(
                F.sum(when(log_return > 0, 0.0).otherwise(log_return * log_return))
            ).alias("downside_volatility"),
            ((F.max("high") - F.min("low")) / min_by("open", "window_start")).alias(
                "relative_spread"
            ),
        )
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp from hourly closes."""
    by_symbol = Window.partitionBy("symbol")
    # Negating the price or drawdown lets ``min`` pick the largest value, breaking ties by earliest time.
    peak = struct(
        -col("close"),
        col("window_start").alias("peak_at"),
        col("close").alias("peak_price"),
    )
    drawdown = 1 - col("close") / col("peak.peak_price")
    drawdown_struct = struct(
        drawdown.alias("max_drawdown"),
        "peak.peak_at",
        "peak.peak_price",
        col("window_start").alias("trough_at"),
        col("close").alias("trough_price"),
    )
    has_recovered = (col("window_start") > col("worst.trough_at")) & (
        col("close") >= col("worst.peak_price")
    )
    return (
        closing_prices(ticks.filter(has_valid_price()), trade_window())
        .withColumn("peak", F.min(peak).over(by_symbol.orderBy("window_start")))
        .withColumn(
            "worst",
            min_by(drawdown_struct, struct(-drawdown, "window_start")).over(by_symbol),
        )
        .groupBy("symbol")
        .agg(
            first("worst").alias("worst"),
            F.min(when(has_recovered, col("window_start"))).alias("recovered_at"),
        )
        .select("symbol", "worst.*", "recovered_at")
    )
