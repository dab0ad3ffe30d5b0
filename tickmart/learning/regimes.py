"""Detect calm and turbulent volatility regimes with a hidden Markov model of daily returns.

Returns are normalized per symbol so that one model can be trained on all symbols, while each symbol
has its own state sequence. Emissions follow Student's t-distribution, which prevents a single bad
tick from being mistaken for a regime change.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    date_from_unix_date,
    exists,
    get,
    lit,
    shiftright,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from tickmart.analytics.returns import build_return_series
from tickmart.sources import files

DEGREES_OF_FREEDOM = 5
MIN_VARIANCE = 0.01

# Prior state probabilities for a symbol's first return. The turbulent state is assumed to be less common.
INITIAL_STATE_PROBS = (2 / 3, 1 / 3)


class RegimeModel(NamedTuple):
    """Squared return scale and self-transition probability per state, ordered as (calm, turbulent)."""

    variances: tuple[float, float] = (1.0, 4.0)
    persistence: tuple[float, float] = (0.9, 0.8)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file."""
        files.create_text_atomically(spark, path, json.dumps(self._asdict()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RegimeModel":
        """Load a saved model."""
        return cls(
            **{
                name: tuple(values)
                for name, values in json.loads(files.read_text(spark, path)).items()
            }
        )


def build_scaled_series(returns: DataFrame) -> DataFrame:
    """Build each symbol's return series and its ``scale``, the median absolute non-zero return."""
    abs_returns = sort_array(array_remove(transform("returns", F.abs), 0.0))
    scale = coalesce(get(abs_returns, shiftright(array_size(abs_returns), 1)), lit(1.0))
    return build_return_series(returns, min_returns=1).withColumn("scale", scale)


def fit_regimes(
    series: DataFrame, max_passes: int = 500, tolerance: float = 1e-4
) -> RegimeModel:
    """Fit the model with Baum-Welch until the log-likelihood per return converges.

    ``series`` is the materialized output of :func:`build_scaled_series`. Each pass is one Spark job that
    sums nine expected counts over all symbols. Symbols with a constant price carry no regime information
    and are excluded. Raises ``ArithmeticError`` if the fit does not converge within ``max_passes``.
    """
    nonzero_series = series.where(exists("returns", lambda value: value != 0)).select(
        "returns", "scale"
    )
    model = RegimeModel()
    prev_log_likelihood = -np.inf
    for _ in range(max_passes):
        (
            occupancy,
            weighted_squares,
            self_transitions,
            total_transitions,
            (log_likelihood,),
        ) = np.split(_compute_expected_counts(nonzero_series, model), [2, 4, 6, 8])
        if not occupancy.all():
            return model
        variances = np.maximum(weighted_squares / occupancy, MIN_VARIANCE)
        persistence = (self_transitions + 1) / (total_transitions + 2)
        state_order = np.argsort(variances)
        model = RegimeModel(
            tuple(variances[state_order].tolist()),
            tuple(persistence[state_order].tolist()),
        )
        if log_likelihood - prev_log_likelihood < tolerance * occupancy.sum():
            return model
        prev_log_likelihood = log_likelihood
    raise ArithmeticError(f"the regime model did not settle in {max_passes} passes")


def label_regimes(series: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each return with its smoothed regime and the filtered ``live_probability``, which has no lookahead."""

    def infer_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            squared_returns, mask = _pad_squared_returns(batch)
            filtered, smoothed, _, _ = _forward_backward(squared_returns, mask, model)
            yield batch[["symbol", "days", "returns"]].explode(
                ["days", "returns"]
            ).assign(
                turbulent_probability=smoothed[mask, 1],
                live_probability=filtered[mask, 1],
            )

    schema = "symbol string, days int, returns double, turbulent_probability double, live_probability double"
    return series.mapInPandas(infer_states, schema).select(
        "symbol",
        date_from_unix_date("days").alias("trade_date"),
        col("returns").alias("daily_return"),
        when(col("turbulent_probability") > 0.5, "turbulent")
        .otherwise("calm")
        .alias("regime"),
        "turbulent_probability",
        "live_probability",
    )


def _compute_expected_counts(series: DataFrame, model: RegimeModel) -> np.ndarray:
    def compute_batch_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            squared_returns, mask = _pad_squared_returns(batch)
            _, smoothed, self_transitions, log_likelihood = _forward_backward(
                squared_returns, mask, model
            )
            posteriors = smoothed[mask]
            observed_squares = squared_returns[mask, None]
            tail_weights = (DEGREES_OF_FREEDOM + 1) / (
                DEGREES_OF_FREEDOM + observed_squares / model.variances
            )
            total_transitions = smoothed[:, :-1][mask[:, 1:]].sum(axis=0)
            counts = [
                posteriors.sum(axis=0),
                (posteriors * tail_weights * observed_squares).sum(axis=0),
                self_transitions,
                total_transitions,
                [log_likelihood],
            ]
            yield pd.DataFrame({"counts": [np.concatenate(counts)]})

    totals = [zeroifnull(F.sum(col("counts")[i])) for i in range(9)]
    return np.array(
        series.mapInPandas(compute_batch_counts, "counts array<double>")
        .agg(*totals)
        .first()
    )


def _pad_squared_returns(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded (symbol, step) matrix of squared scaled returns and its validity mask."""
    lengths = batch["returns"].map(len).to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(mask.shape)
    padded[mask] = np.concatenate(batch["returns"].tolist())
    return (padded / batch["scale"].to_numpy()[:, None]) ** 2, mask


def _forward_backward(
    squared_returns: np.ndarray, mask: np.ndarray, model: RegimeModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return filtered and smoothed state probabilities, expected self-transitions per state, and the log-likelihood."""
    variances, (p_stay_calm, p_stay_turbulent) = (
        np.array(model.variances),
        model.persistence,
    )
    transition = np.array(
        [[p_stay_calm, 1 - p_stay_calm], [1 - p_stay_turbulent, p_stay_turbulent]]
    )
    density = (1 + squared_returns[..., None] / (DEGREES_OF_FREEDOM * variances)) ** (
        -(DEGREES_OF_FREEDOM + 1) / 2
    )
    density = np.where(mask[..., None], density / np.sqrt(variances), 1.0)

    filtered = np.empty_like(density)
    log_likelihood = 0.0
    prior = np.array(INITIAL_STATE_PROBS)
    for step in range(density.shape[1]):
        joint = prior * density[:, step]
        evidence = joint.sum(axis=1, keepdims=True)
        filtered[:, step] = joint / evidence
        log_likelihood += np.log(evidence).sum()
        prior = filtered[:, step] @ transition

    smoothed = filtered.copy()
    self_transitions = np.zeros(2)
    for step in reversed(range(density.shape[1] - 1)):
        smoothing_ratio = smoothed[:, step + 1] / (filtered[:, step] @ transition)
        smoothed[:, step] = filtered[:, step] * (smoothing_ratio @ transition.T)
        self_transitions += (filtered[:, step] * model.persistence * smoothing_ratio)[
            mask[:, step + 1]
        ].sum(axis=0)
    return filtered, smoothed, self_transitions, log_likelihood
