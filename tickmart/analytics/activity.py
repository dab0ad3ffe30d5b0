"""Trading activity aggregated by condition code, by category and month, and by hour of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    date_format,
    grouping_id,
    lit,
    median,
    posexplode_outer,
    struct,
    trunc,
    unix_millis,
    when,
    zeroifnull,
)

from tickmart.functions.clock import hour_of_day, trade_date
from tickmart.functions.prices import has_valid_price, turnover
from tickmart.marts.staging import with_asset_labels
from tickmart.operators.bars import hourly_bars

NO_CONDITION_CODE = "(none)"

# Grouping columns for each rollup level, ordered by Spark grouping ID.
ROLLUP_LEVELS = {
    "category_month": ("asset_category", "trade_month"),
    "category": ("asset_category",),
    "month": ("trade_month",),
    "total": (),
}


def condition_code_totals(ticks: DataFrame) -> DataFrame:
    """Aggregate trade count and volume by symbol and condition code. A trade counts once under each of its codes."""
    # Condition arrays have low cardinality, so aggregate before exploding them.
    totals = ticks.groupBy("symbol", "conditions").agg(
        count("*").alias("trades"), F.sum("volume").alias("volume")
    )
    codes = posexplode_outer(array_distinct(array_compact("conditions"))).alias(
        "place", "code"
    )
    symbol_trade_count = F.sum("counted_here").over(Window.partitionBy("symbol"))
    return (
        totals.select("*", codes)
        .groupBy("symbol", coalesce("code", lit(NO_CONDITION_CODE)).alias("code"))
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.sum(when(zeroifnull("place") == 0, col("trades"))).alias("counted_here"),
        )
        .withColumn("trade_share", col("trade_count") / symbol_trade_count)
        .drop("counted_here")
    )


def compute_category_turnover(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate trading activity by asset category and month, with subtotals and a grand total.

    Ticks are pre-aggregated to one row per symbol and month before computing the cube.
    """
    monthly = ticks.groupBy("symbol", trunc(trade_date(), "month").alias("month")).agg(
        count("*").alias("trades"), F.sum(turnover()).alias("turnover")
    )
    levels = lit(list(ROLLUP_LEVELS))
    per_symbol = (
        with_asset_labels(monthly, assets)
        .withColumn("trade_month", date_format("month", "yyyy-MM"))
        .groupingSets(
            [["symbol", *group_columns] for group_columns in ROLLUP_LEVELS.values()],
            "symbol",
            "asset_category",
            "trade_month",
        )
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            F.sum("trades").alias("trades"),
            F.sum("turnover").alias("turnover"),
        )
        .fillna("ALL", ["asset_category", "trade_month"])
    )
    return per_symbol.groupBy("level", "asset_category", "trade_month").agg(
        F.sum("trades").alias("trade_count"),
        count("*").alias("symbol_count"),
        F.sum("turnover").alias("turnover"),
        F.min(struct(-col("trades"), "symbol"))["symbol"].alias("busiest_symbol"),
    )


def intraday_profile(ticks: DataFrame) -> DataFrame:
    """Summarize trading activity and spread by symbol and UTC hour of day. Medians use one bar per day."""
    symbol_trade_count = F.sum(F.sum("trade_count")).over(Window.partitionBy("symbol"))
    return (
        hourly_bars(ticks.filter(has_valid_price()))
        .groupBy(
            "symbol", hour_of_day(unix_millis("window_start")).alias("hour_of_day")
        )
        .agg(
            count("*").alias("bar_count"),
            F.sum("trade_count").alias("trade_count"),
            (F.sum("trade_count") / symbol_trade_count).alias("trade_share"),
            median("volume").alias("median_volume"),
            median("relative_spread").alias("median_relative_spread"),
        )
    )
