"""Dashboard queries: the what-if ranking, summary metrics, chart series and the quote board."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode_outer,
    lead,
    lit,
    row_number,
    timestamp_millis,
    when,
    zeroifnull,
)

from tickmart.functions.advice import position_columns
from tickmart.functions.clock import TimestampLike, at, trade_date
from tickmart.functions.prices import percent_change, turnover
from tickmart.functions.symbols import parse_symbol_list
from tickmart.operators.bars import closing_prices
from tickmart.operators.ordering import with_position, with_row_no
from tickmart.operators.stacking import union_by_name
from tickmart.sources.table import Table

# Display labels for the dashboard's ``meets_target`` column.
MEETS_TARGET = "✅ Pass"
MISSES_TARGET = "❌ Fail"

CHART_VALUES = (
    "open",
    "high",
    "low",
    "close",
    "avg_price",
    "price_spread",
    "relative_spread",
)


def with_gain_rank(advice: DataFrame) -> DataFrame:
    """Prepend a ``gain_rank`` column: 1 for the highest estimated gain, with ties broken by symbol."""
    ranked = with_row_no(
        with_position(advice, desc("estimated_gain_3m_percent"), "symbol"), "gain_rank"
    )
    return ranked.select(col("gain_rank").cast("int"), *advice.columns)


def what_if(advice: DataFrame, budget: float, target_profit: float) -> DataFrame:
    """Rank all assets as if each got the whole ``budget``, and flag those that reach ``target_profit`` percent."""
    gain = col("estimated_gain_3m_percent")
    return (
        with_gain_rank(
            advice.select("symbol", "current_price", gain, "consensus_rating")
        )
        .withColumns(position_columns(lit(float(budget)), col("current_price"), gain))
        .withColumn(
            "meets_target",
            when(gain >= target_profit, MEETS_TARGET).otherwise(MISSES_TARGET),
        )
    )


def asset_totals(mart: DataFrame) -> DataFrame:
    """Aggregate each asset's volume, trade count and bar count over the whole hourly mart."""
    return mart.groupBy("symbol", "asset_name", "asset_category").agg(
        F.sum("volume").alias("total_volume"),
        F.sum("trade_count").alias("trade_count"),
        count("*").alias("bar_count"),
    )


def overview(advisor_mart: DataFrame, ohlcv_mart: DataFrame) -> DataFrame:
    """Build the overview page: each asset's advice joined to its trading totals, ranked by estimated gain."""
    advice = advisor_mart.select(
        "symbol",
        "asset_category",
        "current_price",
        "target_median",
        "estimated_gain_3m_percent",
        "consensus_rating",
    )
    totals = asset_totals(ohlcv_mart).select(
        "symbol", "bar_count", "trade_count", "total_volume"
    )
    return with_gain_rank(advice.join(totals, "symbol", "left"))


def filter_by_symbols(df: DataFrame, symbols: DataFrame | Iterable[str]) -> DataFrame:
    """Filter rows to ``symbols``, given as an iterable or as a DataFrame with a ``symbol`` column."""
    if isinstance(symbols, DataFrame):
        return df.join(symbols, "symbol", "left_semi")
    return df.filter(col("symbol").isin(list(symbols)))


def trend_series(
    bars: DataFrame,
    symbols: DataFrame | Iterable[str],
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Return chart points: the hourly bars of ``symbols`` that start in ``[start, end)``, numbered in time order."""
    point_no = row_number().over(Window.partitionBy("symbol").orderBy("window_start"))
    filtered_bars = filter_by_symbols(bars, symbols).filter(_starts_between(start, end))
    return filtered_bars.select(
        "symbol", "window_start", point_no.alias("point_no"), *CHART_VALUES
    )


def build_panels(
    mart: Table,
    symbols: DataFrame | Iterable[str],
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Build the dashboard panels using only the stored hourly mart, as of its last build.

    The ``series`` panel has the bars of ``symbols`` that start in ``[start, end)``. The ``total`` panel has
    each symbol's volume and trade count over those bars, with ``window_start`` set to ``start``.
    """
    sum_columns = ("volume", "trade_count")
    filtered_bars = filter_by_symbols(mart.read(), symbols).filter(
        _starts_between(start, end)
    )
    series = filtered_bars.select(
        lit("series").alias("panel"),
        "symbol",
        "asset_name",
        "window_start",
        *CHART_VALUES,
        *sum_columns
    )
    totals = filtered_bars.groupBy("symbol", "asset_name").agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )
    return union_by_name(
        [series, totals.withColumns({"panel": lit("total"), "window_start": at(start)})]
    )


def quote_board(ticks: DataFrame) -> DataFrame:
    """Return each symbol's last price and its percent change from its previous trading day's close."""
    newest_first = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    return (
        closing_prices(ticks, trade_date())
        .select(
            "symbol",
            col("close").alias("current_price"),
            col("closed_at").alias("last_trade_at"),
            lead("close").over(newest_first).alias("previous_close"),
            row_number().over(newest_first).alias("age"),
        )
        .filter(col("age") == 1)
        .withColumn(
            "change_percent",
            percent_change(col("previous_close"), col("current_price")),
        )
        .drop("age")
    )


def watchlist_activity(watchlists: DataFrame, ticks: DataFrame) -> DataFrame:
    """Aggregate trading activity per watchlist, including empty watchlists.

    Ticks are aggregated per symbol before the join, so a popular symbol's ticks never fan out across watchlists.
    """
    totals = ticks.groupBy("symbol").agg(
        count("*").alias("trades"),
        F.sum(turnover()).alias("turnover"),
        F.max("timestamp").alias("last_trade"),
    )
    entries = watchlists.select(
        "watchlist_id", explode_outer(parse_symbol_list(col("symbols"))).alias("symbol")
    )
    return (
        entries.join(totals, "symbol", "left")
        .groupBy("watchlist_id")
        .agg(
            count("symbol").cast("int").alias("symbol_count"),
            count("trades").cast("int").alias("traded_symbols"),
            zeroifnull(F.sum("trades")).alias("trade_count"),
            zeroifnull(F.sum("turnover")).alias("turnover"),
            timestamp_millis(F.max("last_trade")).alias("last_trade_at"),
        )
    )


def recent_trades(ticks: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recently ingested ticks, newest first. Each task emits only its local top N."""
    sort_keys = [desc("ingested_at"), desc("timestamp"), desc("trade_id")]
    return (
        ticks.orderBy(*sort_keys)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*")
    )


def _starts_between(start: TimestampLike, end: TimestampLike) -> Column:
    return (col("window_start") >= at(start)) & (col("window_start") < at(end))
