"""Bootstrap estimates of gain probability and backtests of trend-following strategies."""

from collections.abc import Iterator, Sequence
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    pandas_udf,
    posexplode,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tickmart.analytics.returns import build_return_series
from tickmart.functions.prices import has_valid_price
from tickmart.functions.symbols import is_equity
from tickmart.operators.bars import hourly_bars
from tickmart.operators.ordering import spread

# Trading days per quarter for stocks and for pairs, which trade every day.
STOCK_QUARTER_DAYS, PAIR_QUARTER_DAYS = 63, 90

# With this many simulations, an estimated probability has a standard error of at most 0.0036.
NUM_SIMULATIONS = 20_000


def bootstrap_gain_probability(
    returns: DataFrame, target_profit: float, num_paths: int = NUM_SIMULATIONS
) -> DataFrame:
    """Estimate each asset's three-month gain percentiles and probability of reaching ``target_profit`` percent.

    Each simulated path samples the asset's own daily returns with replacement. The random generator
    is seeded by symbol, so results are deterministic regardless of partitioning.
    """

    def simulate_gains(
        symbol: str, daily_returns: np.ndarray, days: int
    ) -> list[float]:
        growth_factors = np.random.default_rng(crc32(symbol.encode())).choice(
            daily_returns + 1, (days, num_paths)
        )
        gains = (growth_factors.prod(axis=0) - 1) * 100
        return [
            np.mean(gains >= target_profit),
            *np.quantile(gains, [0.05, 0.5, 0.95], method="inverted_cdf"),
        ]

    @pandas_udf(
        "pass_probability double, gain_p05 double, gain_p50 double, gain_p95 double"
    )
    def simulate_gains_udf(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        for columns in batches:
            yield pd.DataFrame(map(simulate_gains, *columns))

    horizon_days = when(is_equity("symbol"), STOCK_QUARTER_DAYS).otherwise(
        PAIR_QUARTER_DAYS
    )
    return (
        build_return_series(spread(returns, "symbol"))
        .withColumn("horizon_days", horizon_days)
        .withColumn("odds", simulate_gains_udf("symbol", "returns", "horizon_days"))
        .select(
            "symbol",
            col("return_count").alias("factor_count"),
            "horizon_days",
            "odds.*",
        )
    )


def backtest_trend_rules(
    ticks: DataFrame,
    fast: Sequence[int] = (5, 10, 20),
    slow: Sequence[int] = (50, 100, 200),
    capital: float = 10_000,
    threshold: float = 1.001,
    fee_rate: float = 0.001,
) -> DataFrame:
    """Backtest a long-only moving average crossover for each symbol and pair of fast and slow window lengths.

    A position is held while the fast average of hourly closes exceeds ``threshold`` times the slow one.
    Signals execute at the next bar's open. ``hold_value`` is the buy-and-hold benchmark, entered at the
    first eligible bar. A rule's final value is a product of one factor per order, so no portfolio state
    is needed between bars, and all rules share a single sort.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    bar_no = col("bar_no")
    moving_averages = {
        f"mean_{n}": avg("close").over(by_symbol.rowsBetween(1 - n, 0))
        for n in (*fast, *slow)
    }
    rules = list(product(fast, slow))
    signals = array(
        *[
            (bar_no >= b) & (col(f"mean_{a}") > threshold * col(f"mean_{b}"))
            for a, b in rules
        ]
    )
    rule_params = array(
        *[
            struct(lit(a).alias("fast_bars"), lit(b).alias("slow_bars"))
            for a, b in rules
        ]
    )
    index_columns = {
        "bar_no": row_number().over(by_symbol),
        "is_last": lead("close").over(by_symbol).isNull(),
    }

    def get_lagged_signal(bars_ago: int) -> Column:
        return coalesce(col(f"signals_{bars_ago}")[col("rule_no")], lit(False))

    is_long = get_lagged_signal(1)
    was_long = get_lagged_signal(2)
    order_count = count_if(is_long != was_long)
    signed_log_price = when(is_long & ~was_long, -log("open")).when(
        was_long & ~is_long, log("open")
    )
    log_mark_price = when(is_long & col("is_last"), log("close"))
    growth_factor = exp(
        zeroifnull(F.sum(signed_log_price)) + zeroifnull(F.sum(log_mark_price))
    )
    return (
        spread(
            hourly_bars(ticks.where(has_valid_price())).select(
                "symbol", "window_start", "open", "close"
            ),
            "symbol",
        )
        .withColumns(index_columns | moving_averages)
        .withColumns(
            {
                f"signals_{bars_ago}": lag(signals, bars_ago).over(by_symbol)
                for bars_ago in (1, 2)
            }
        )
        .select("*", posexplode(rule_params).alias("rule_no", "rule"))
        .where(bar_no > col("rule.slow_bars"))
        .groupBy("symbol", "rule.fast_bars", "rule.slow_bars")
        .agg(
            order_count.alias("order_count"),
            count_if(is_long).alias("held_bars"),
            (capital * growth_factor * F.pow(1 - fee_rate, order_count)).alias(
                "final_value"
            ),
            (
                capital
                * (1 - fee_rate)
                * max_by("close", bar_no)
                / min_by("open", bar_no)
            ).alias("hold_value"),
        )
    )
