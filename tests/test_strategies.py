"""Tests for gain probabilities against an exact distribution, and trend backtests against a bar-by-bar simulation."""

import random
from itertools import accumulate, product
from math import comb
from operator import mul
from statistics import fmean

import pytest

from tests.support import assert_rows_equal, create_df, tick
from tickmart.analytics.strategies import (
    bootstrap_gain_probability,
    backtest_trend_rules,
)
from tickmart.functions.clock import HOUR_MS


def test_bootstrap_of_two_valued_returns_matches_binomial_distribution(spark):
    rows = [
        (symbol, day, 0.03 if day % 2 else -0.02)
        for symbol in ("ACME", "V:AB")
        for day in range(20)
    ]
    returns_df = create_df(
        spark,
        "symbol string, trade_date date, daily_return double",
        [*rows, ("YOUNG", 0, 0.1)],
    )
    estimates_df = bootstrap_gain_probability(returns_df, target_profit=30)
    assert_rows_equal(
        estimates_df.select("symbol", "factor_count", "horizon_days"),
        [("ACME", 20, 63), ("V:AB", 20, 90)],
    )
    for _, _, days, probability, *percentiles in estimates_df.collect():
        gain_pmf = {
            (1.03**up_days * 0.98 ** (days - up_days) - 1)
            * 100: comb(days, up_days)
            / 2**days
            for up_days in range(days + 1)
        }
        assert probability == pytest.approx(
            sum(p for gain, p in gain_pmf.items() if gain >= 30), abs=0.015
        )
        for level, value in zip((0.05, 0.5, 0.95), percentiles, strict=True):
            assert (
                sum(p for gain, p in gain_pmf.items() if gain < value - 1e-6)
                < level + 0.015
            )
            assert (
                sum(p for gain, p in gain_pmf.items() if gain < value + 1e-6)
                > level - 0.015
            )
    assert_rows_equal(
        bootstrap_gain_probability(
            returns_df.orderBy(returns_df.trade_date.desc()).repartition(5), 30
        ),
        estimates_df,
        tolerance=0,
    )


def simulate_account(
    bars: list[tuple[float, float]], signals: list[bool]
) -> tuple[int, int, float]:
    cash = 10_000.0
    shares = 0.0
    order_count = 0
    bars_held = 0
    for (open_price, _), should_hold in zip(bars[1:], signals, strict=False):
        if should_hold != (shares > 0):
            cash, shares = (
                (0.0, 0.999 * cash / open_price)
                if should_hold
                else (0.999 * shares * open_price, 0.0)
            )
            order_count += 1
        bars_held += should_hold
    return order_count, bars_held, cash + shares * bars[-1][1]


def test_trend_backtest_matches_bar_by_bar_simulation(spark):
    rng = random.Random(0)
    ticks = [tick("no price", "50 bars", 0, at=-HOUR_MS)]
    expected = []
    for length in 50, 51, 101, 400:
        prices = list(
            accumulate((rng.uniform(0.98, 1.021) for _ in range(2 * length)), mul)
        )
        ticks += [
            tick(n, f"{length} bars", price, at=n // 2 * 3 * HOUR_MS + n % 2)
            for n, price in enumerate(prices)
        ]
        bars, closes = list(zip(prices[::2], prices[1::2], strict=True)), prices[1::2]
        for fast, slow in product(
            (5, 10, 20), (slow for slow in (50, 100, 200) if slow < length)
        ):
            close_histories = [closes[:count] for count in range(1, length + 1)]
            signals = [
                len(history) >= slow
                and fmean(history[-fast:]) > 1.001 * fmean(history[-slow:])
                for history in close_histories
            ]
            buy_and_hold_value = simulate_account(
                bars, [len(history) >= slow for history in close_histories]
            )[2]
            expected.append(
                (
                    f"{length} bars",
                    fast,
                    slow,
                    *simulate_account(bars, signals),
                    buy_and_hold_value,
                )
            )
    assert_rows_equal(
        backtest_trend_rules(create_df(spark, "raw_trades", ticks)), expected
    )
