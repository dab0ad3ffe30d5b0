"""Test analytics that have no SQL equivalent against brute-force implementations and invariants."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import translate

from tests.support import assert_rows_equal, create_df, collect_rows, run_sql, tick
from tickmart.analytics import candles, queries, sketches
from tickmart.analytics.plain_sql import DAILY_RETURNS
from tickmart.analytics.portfolio import solve_risk_parity_weights
from tickmart.functions.clock import epoch_ms
from tickmart.operators.plain_sql import PRICED_HOURLY_BARS, TICKS, WATCHLIST_ENTRIES
from tickmart.sources.dataset import load


def group_rows(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


@pytest.fixture
def histories(data_dir) -> dict:
    bars = run_sql(
        data_dir,
        f"SELECT symbol, window_start, close, high, low FROM {PRICED_HOURLY_BARS} ORDER BY 2",
    )
    return group_rows(collect_rows(bars))


@pytest.fixture
def returns(data_dir):
    """Return a date-by-symbol matrix of daily returns for symbols with at least 20 observations."""
    daily_returns = run_sql(data_dir, f"FROM {DAILY_RETURNS}").to_pandas()
    pivoted = daily_returns.pivot(index="trade_date", columns="symbol", values="r")
    return pivoted.loc[:, pivoted.count() >= 20]


def compute_risk_contributions(returns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    gram_matrix = returns @ returns.T
    contributions = weights * (
        (0.9 * gram_matrix + 0.1 * np.diag(np.diag(gram_matrix))) @ weights
    )
    return contributions / contributions.sum()


def test_macd_matches_reference(spark, data_dir, histories):
    def compute_ema(values, span):
        return list(
            accumulate(values, lambda acc, value: acc + 2 / (span + 1) * (value - acc))
        )

    expected = []
    for symbol, bars in histories.items():
        closes = [bar[1] for bar in bars]
        fast_ema, slow_ema = compute_ema(closes, 12), compute_ema(closes, 26)
        macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema, strict=True)]
        for bar, fast, slow, *macd_and_signal in zip(
            bars, fast_ema, slow_ema, macd, compute_ema(macd, 9), strict=True
        ):
            expected.append(
                (
                    symbol,
                    *bar[:2],
                    fast,
                    slow,
                    *[0.0 if abs(x) < bar[1] / 1e6 else x for x in macd_and_signal],
                )
            )
    assert_rows_equal(queries.ema_macd(spark, data_dir), expected)


def test_rsi_and_atr_match_reference(spark, data_dir, histories):
    expected = []
    for symbol, bars in histories.items():
        price_moves = [
            np.array(
                [
                    max(close - prev_close, 0),
                    max(prev_close - close, 0),
                    max(high, prev_close) - min(low, prev_close),
                ]
            )
            for (_, prev_close, _, _), (_, close, high, low) in pairwise(bars)
        ]
        smoothed = accumulate(
            price_moves[14:],
            lambda acc, move: (13 * acc + move) / 14,
            initial=sum(price_moves[:14]) / 14,
        )
        for bar, (gain, loss, true_range) in zip(bars[14:], smoothed, strict=False):
            expected.append(
                (
                    symbol,
                    *bar[:2],
                    100 * gain / (gain + loss) if gain + loss else 50.0,
                    true_range,
                )
            )
    assert_rows_equal(queries.rsi_atr(spark, data_dir), expected)


def test_price_swings_match_reference(spark, data_dir, histories):
    expected = []
    for symbol, bars in histories.items():
        trend, swing_number = [], 1
        for window_start, close, *_ in bars:
            trend.append((window_start, close))
            pivot_time, price = (max if swing_number % 2 else min)(
                trend, key=lambda bar: bar[1]
            )
            if close <= price * 0.95 if swing_number % 2 else close >= price * 1.05:
                expected.append(
                    (
                        symbol,
                        swing_number,
                        "peak" if swing_number % 2 else "trough",
                        pivot_time,
                        price,
                        window_start,
                    )
                )
                trend, swing_number = trend[-1:], swing_number + 1
    assert_rows_equal(queries.price_swings(spark, data_dir), expected)


def test_market_factor_matches_first_principal_component(spark, data_dir, returns):
    non_constant = returns.loc[:, returns.nunique() > 1]
    z_scores = (
        ((non_constant - non_constant.mean()) / non_constant.std()).fillna(0).to_numpy()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    variance_ratio = eigenvalues[-1] / eigenvalues.sum()
    expected = [
        (*symbol_and_count, loading, variance_ratio)
        for symbol_and_count, loading in zip(
            non_constant.count().items(), loadings, strict=True
        )
    ]
    assert_rows_equal(queries.market_factor(spark, data_dir), expected)


def test_risk_parity_gives_equal_risk_contributions(spark, data_dir, returns):
    valid_returns = returns.fillna(0).loc[:, lambda df: df.any()]
    rows = collect_rows(queries.risk_parity_budget(spark, data_dir))
    expected_entries = [
        entry
        for entry in collect_rows(run_sql(data_dir, f"FROM {WATCHLIST_ENTRIES}"))
        if entry[1] in valid_returns
    ]
    assert_rows_equal([row[:2] for row in rows], expected_entries)
    for positions in group_rows(rows).values():
        symbols, weights, amounts = map(np.array, zip(*positions, strict=True))
        assert (
            weights.min() > 0
            and weights.sum() == pytest.approx(1)
            and amounts == pytest.approx(10_000 * weights)
        )
        assert compute_risk_contributions(
            valid_returns[symbols].to_numpy().T, weights
        ) == pytest.approx(1 / len(symbols), rel=1e-9)


def test_risk_parity_with_hedges_and_more_assets_than_days():
    rng = np.random.default_rng(0)
    base = rng.normal(size=(150, 20)) + 5 * rng.normal(size=20)
    returns = np.vstack([base, -base[:3], base[:3]]) * 10.0 ** rng.integers(
        -6, 6, size=(156, 1)
    )
    assert compute_risk_contributions(
        returns, solve_risk_parity_weights(returns[None])[0]
    ) == pytest.approx(1 / 156, rel=1e-9)


def test_sessions_respect_daylight_saving_time(spark):
    cases = {
        "2025-03-07T14:29:59.999": "pre",
        "2025-03-07T14:30": "regular",
        "2025-03-08T00:59": "post",
        "2025-03-08T15:00": "closed",
        "2025-03-10T13:30": "regular",
        "2025-03-11T00:00": "closed",
    }
    ticks = [
        tick(1, timestamp, at=epoch_ms(timestamp) - epoch_ms("2025-01-06"))
        for timestamp in cases
    ]
    stock_trades = create_df(spark, "raw_trades", ticks).withColumn(
        "symbol", translate("symbol", ":", "_")
    )
    expected = [
        (timestamp.replace(":", "_"), session) for timestamp, session in cases.items()
    ]
    assert_rows_equal(
        candles.build_session_bars(stock_trades).select("symbol", "session"), expected
    )


def test_quantile_estimates_are_observed_values_within_rank_error(spark, data_dir):
    ticks = run_sql(
        data_dir,
        "SELECT symbol, price, volume FROM raw_trades WHERE price > 0 AND volume >= 0",
    )
    columns_by_symbol = {
        symbol: np.array(rows).T
        for symbol, rows in group_rows(collect_rows(ticks)).items()
    }
    estimates = collect_rows(
        sketches.estimate_trade_quantiles(
            load(spark, data_dir, "raw_trades").repartition(16)
        )
    )
    assert len(estimates) == 5 * len(columns_by_symbol)
    for symbol, percentile, count, *values in estimates:
        for value, column in zip(values, columns_by_symbol[symbol], strict=True):
            assert count == len(column) and value in column
            assert (column < value).sum() <= (percentile / 100 + 0.002) * count + 1
            assert (column <= value).sum() >= (percentile / 100 - 0.002) * count - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT grain, label, count(*), count(DISTINCT trade_id), count(DISTINCT (symbol, price)) FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                   unnest([ingest_date::TEXT, strftime(ingest_date, '%Y-%m'), 'ALL']) AS label FROM {TICKS}
        ) GROUP BY ALL
    """
    estimates = sorted(collect_rows(queries.approx_distinct_activity(spark, data_dir)))
    for estimate, expected in zip(
        estimates, sorted(collect_rows(run_sql(data_dir, exact_sql))), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_common_trade_sizes_are_unaffected_by_hash_collisions(
    spark, sample_dir, monkeypatch
):
    expected = collect_rows(queries.approx_common_trade_sizes(spark, sample_dir))
    monkeypatch.setattr(sketches, "HASH_COUNTERS", 50)
    assert expected
    assert_rows_equal(queries.approx_common_trade_sizes(spark, sample_dir), expected)


def test_sample_is_uniform_weighted_and_deterministic(spark, data_dir):
    columns = "symbol, trade_id, ingested_at, price, volume, timestamp"
    population = group_rows(
        collect_rows(
            run_sql(
                data_dir,
                f"SELECT DISTINCT {columns} FROM raw_trades ORDER BY timestamp",
            )
        )
    )
    sample = queries.sample_trades_per_symbol(spark, data_dir)
    sample_by_symbol = group_rows(
        collect_rows(sample.select(*columns.split(", "), "weight"))
    )
    counts_by_half = Counter()
    for symbol, rows in population.items():
        indices = {rows.index(row[:-1]) for row in sample_by_symbol[symbol]}
        assert len(indices) == len(sample_by_symbol[symbol]) == min(100, len(rows))
        assert sum(row[-1] for row in sample_by_symbol[symbol]) == pytest.approx(
            len(rows)
        )
        counts_by_half.update(
            index < len(rows) / 2 for index in indices if len(rows) > 100
        )
    assert counts_by_half[True] / counts_by_half.total() == pytest.approx(0.5, abs=0.05)

    ticks = load(spark, data_dir, "raw_trades")
    assert_rows_equal(
        sketches.sample_per_symbol(ticks.union(ticks).repartition(5)), sample
    )


def test_risk_parity_solver_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr("tickmart.analytics.portfolio.MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        solve_risk_parity_weights(np.random.default_rng(0).normal(size=(1, 5, 30)))
