"""Daily returns, the common input of the cross-asset analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    lag,
    sort_array,
    struct,
    unix_date,
)

from tickmart.functions.clock import trade_date
from tickmart.functions.prices import change_rate, has_valid_price
from tickmart.operators.bars import closing_prices

# Minimum number of returns required to report a statistic.
MIN_RETURNS = 20


def compute_daily_returns(ticks: DataFrame) -> DataFrame:
    """Compute ``daily_return`` per ``symbol`` and ``trade_date``, relative to the symbol's previous daily close."""
    previous_close = lag("close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return (
        closing_prices(ticks.filter(has_valid_price()), trade_date())
        .select(
            "symbol",
            "trade_date",
            change_rate(previous_close, col("close")).alias("daily_return"),
        )
        .filter(isnotnull("daily_return"))
    )


def build_return_series(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Collect each symbol's returns into date-ordered ``days`` and ``returns`` arrays, with a ``return_count``.

    Symbols with fewer than ``min_returns`` returns are dropped.
    """
    point = struct(
        unix_date("trade_date").alias("days"), col("daily_return").alias("returns")
    )
    return (
        returns.groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            sort_array(collect_list(point)).alias("points"),
        )
        .filter(col("return_count") >= min_returns)
        .select("symbol", "return_count", "points.days", "points.returns")
    )
