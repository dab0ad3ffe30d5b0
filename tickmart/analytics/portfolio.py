"""Watchlist portfolio risk and risk parity allocation. Both take the output of ``compute_daily_returns``."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    exists,
    sort_array,
    stddev_samp,
    struct,
)

from tickmart.analytics.returns import MIN_RETURNS, build_return_series
from tickmart.ingest.watchlists import explode_watchlists
from tickmart.operators.ordering import spread
from tickmart.operators.series import to_matrix
from tickmart.sources.scratch import materialize

# Shrink off-diagonal correlations by this factor to keep the risk matrix positive definite for any watchlist.
CORRELATION_WEIGHT = 0.9

# Watchlists of equal size are solved together, in batches of about this many members.
MEMBERS_PER_SOLVE = 4096
MAX_NEWTON_STEPS = 1000


def compute_watchlist_risk(
    watchlists: DataFrame,
    returns: DataFrame,
    budget: float = 10_000,
    tail_percent: int = 5,
) -> DataFrame:
    """Compute volatility, worst daily return and historical value at risk for each equal-weighted watchlist."""
    portfolio_returns = (
        _join_watchlist_entries(watchlists, returns)
        .groupBy("watchlist_id", "trade_date")
        .agg(avg("daily_return").alias("list_return"))
    )
    tail_rank = ceil(count("*") * tail_percent / 100).cast("int")
    tail_return = element_at(sort_array(collect_list("list_return")), tail_rank)
    return (
        portfolio_returns.groupBy("watchlist_id")
        .agg(
            count("*").alias("day_count"),
            stddev_samp("list_return").alias("volatility"),
            F.min("list_return").alias("worst_return"),
            (0.0 - budget * tail_return).alias("value_at_risk"),
        )
        .where(col("day_count") >= MIN_RETURNS)
    )


def allocate_risk_parity(
    watchlists: DataFrame, returns: DataFrame, budget: float = 10_000
) -> DataFrame:
    """Allocate the budget within each watchlist so that every symbol contributes equal risk."""
    return_series = build_return_series(returns).where(
        exists("returns", lambda value: value != 0)
    )
    # Each watchlist was a single input row, so collect its members back into one row for the solver.
    watchlist_series = (
        _join_watchlist_entries(watchlists, return_series)
        .groupBy("watchlist_id")
        .agg(collect_list(struct("symbol", "days", "returns")).alias("members"))
        .select("watchlist_id", "members.symbol", "members.days", "members.returns")
    )
    weights = watchlist_series.mapInPandas(
        _compute_watchlist_weights, "watchlist_id bigint, symbol string, weight double"
    )
    return weights.withColumn("amount", col("weight") * budget)


def _join_watchlist_entries(watchlists: DataFrame, symbol_data: DataFrame) -> DataFrame:
    """Join watchlist entries to ``symbol_data`` on symbol.

    When ``symbol_data`` is broadcast, grouping the result by watchlist needs no further shuffle.
    """
    return explode_watchlists(spread(watchlists, "watchlist_id")).join(
        materialize(symbol_data), "symbol"
    )


def _compute_watchlist_weights(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for member_count, watchlists in batch.groupby(batch["symbol"].map(len)):
            chunk_size = max(1, MEMBERS_PER_SOLVE // member_count)
            for start in range(0, len(watchlists), chunk_size):
                members = watchlists.iloc[start : start + chunk_size].explode(
                    ["symbol", "days", "returns"]
                )
                return_matrix = to_matrix(members["days"], members["returns"], 0.0)
                weights = solve_risk_parity_weights(
                    return_matrix.reshape(-1, member_count, return_matrix.shape[1])
                )
                yield members[["watchlist_id", "symbol"]].assign(weight=weights.ravel())


def solve_risk_parity_weights(returns: np.ndarray) -> np.ndarray:
    """Solve for risk parity weights of shape (watchlist, member) from returns of shape (watchlist, member, day).

    Damped Newton steps minimize ``x'Cx / 2 - sum(log x)``, whose minimum has equal risk contributions
    (Spinu, 2013). C is a diagonal plus a low-rank matrix, so the Woodbury identity makes the cost of a
    step linear in the number of members for large watchlists.
    """
    norms = np.linalg.norm(returns, axis=2, keepdims=True)
    factors = (
        np.sqrt(CORRELATION_WEIGHT) * np.linalg.qr((returns / norms).mT, mode="r").mT
    )

    def apply_risk_matrix(x: np.ndarray) -> np.ndarray:
        return (1 - CORRELATION_WEIGHT) * x + factors @ (factors.mT @ x)

    x = np.ones_like(norms)
    x /= np.sqrt(apply_risk_matrix(x).mean(axis=1, keepdims=True))
    for _ in range(MAX_NEWTON_STEPS):
        gradient = apply_risk_matrix(x) - 1 / x
        diagonal = 1 - CORRELATION_WEIGHT + 1 / x**2
        scaled_factors = factors / diagonal
        capacitance_matrix = np.eye(factors.shape[2]) + factors.mT @ scaled_factors
        step = gradient / diagonal - scaled_factors @ np.linalg.solve(
            capacitance_matrix, scaled_factors.mT @ gradient
        )
        decrement = np.sqrt(abs(gradient.mT @ step))
        x -= step / (1 + decrement)
        if not np.any(decrement > 1e-9):
            weights = (x / norms)[:, :, 0]
            return weights / weights.sum(axis=1, keepdims=True)
    raise ArithmeticError(
        f"equal-risk weights did not settle in {MAX_NEWTON_STEPS} steps"
    )
