"""Linear algebra on daily time series.

A *series* is a row with ``symbol`` and two arrays of equal length: ``days`` (days since the epoch,
ascending) and ``returns``. Its size is bounded by the number of calendar days, regardless of tick count.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickmart.operators.ordering import spread

BLOCK_SYMBOLS = 256
SUBSPACE_WIDTH = 128
MAX_SUBSPACE_PASSES = 500

# A variance below this fraction of the sum of squares has lost too much precision to catastrophic cancellation.
CANCELLATION_LIMIT = 1e-6


class CorrelationTile(NamedTuple):
    """Correlations between two blocks of symbols. ``left`` and ``right`` index into ``symbols``."""

    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    common_days: np.ndarray
    correlation: np.ndarray


def to_matrix(
    days: Sequence,
    values: Sequence,
    fill_value: float,
    calendar: np.ndarray | None = None,
) -> np.ndarray:
    """Build a matrix with one row per series and one column per ``calendar`` day (default: all observed days)."""
    all_days = np.concatenate(list(days))
    if calendar is None:
        calendar = np.unique(all_days)
    matrix = np.full((len(days), len(calendar)), fill_value)
    row_indices = np.repeat(
        np.arange(len(days)), [len(series_days) for series_days in days]
    )
    matrix[row_indices, np.searchsorted(calendar, all_days)] = np.concatenate(
        list(values)
    )
    return matrix


def map_correlations(
    series: DataFrame,
    min_days: int,
    map_tile: Callable[[CorrelationTile], pd.DataFrame],
    schema: str,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Apply ``map_tile`` to every tile of the correlation matrix. Each symbol pair is in exactly one tile.

    This is a block matrix multiplication that shuffles series rather than pairs. Each task multiplies two
    blocks of about ``block_symbols`` series and outputs only the result of ``map_tile``. Pairs are excluded
    if they have fewer than ``min_days`` common days or either series is constant over those days.
    """
    num_blocks = max(1, math.ceil(series.count() / block_symbols))
    replicated_series = (
        series.select(
            "symbol",
            "days",
            "returns",
            pmod(xxhash64("symbol"), num_blocks).alias("block"),
        )
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {
                "left_block": least("block", "other"),
                "right_block": greatest("block", "other"),
            }
        )
    )

    def correlate_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = to_matrix(pdf["days"], pdf["returns"], np.nan)
        left = np.flatnonzero(pdf["block"] == pdf["left_block"])
        right = np.flatnonzero(pdf["block"] == pdf["right_block"])
        common_days, correlation = _pairwise_pearson(
            matrix[left], matrix[right], min_days
        )
        is_defined = ~np.isnan(correlation)
        i, j = np.nonzero(
            np.triu(is_defined, 1) if np.array_equal(left, right) else is_defined
        )
        return map_tile(
            CorrelationTile(
                pdf["symbol"].to_numpy(),
                left[i],
                right[j],
                common_days[i, j],
                correlation[i, j],
            )
        )

    tile_keys = ("left_block", "right_block")
    return (
        spread(replicated_series, *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(correlate_tile, schema)
    )


def _pairwise_pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common-day count and Pearson correlation over those days for each ``left``/``right`` row pair."""

    def center_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        medians = np.array([np.nanmedian(row) for row in matrix])
        is_present = ~np.isnan(matrix)
        return np.where(is_present, matrix - medians[:, None], 0.0), is_present.astype(
            float
        )

    (x, has_x), (y, has_y) = center_rows(left), center_rows(right)
    common_days = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )

    is_eligible = (common_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation[~is_eligible] = np.nan
    is_unstable = (sum_sq_dev_x <= CANCELLATION_LIMIT * sum_sq_x) | (
        sum_sq_dev_y <= CANCELLATION_LIMIT * sum_sq_y
    )
    for i, j in np.argwhere(is_eligible & is_unstable):
        common_mask = (has_x[i] * has_y[j]) > 0
        a, b = left[i, common_mask], right[j, common_mask]
        correlation[i, j] = (
            np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
        )
    return common_days.astype(np.int64), np.clip(correlation, -1.0, 1.0)


def leading_eigenpair(
    series: DataFrame, calendar: np.ndarray, width: int = SUBSPACE_WIDTH
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of ``Z @ Z.T`` and its unit eigenvector, where Z is ``calendar`` days by series.

    Uses subspace iteration: each pass multiplies a block of ``width`` basis vectors by all series on the
    executors. Only that block is collected, so driver memory does not grow with the number of symbols.
    A single pass is exact when the calendar has at most ``width`` days.
    """
    subspace = np.random.default_rng(0).standard_normal(
        (len(calendar), min(width, len(calendar)))
    )
    for _ in range(MAX_SUBSPACE_PASSES):
        basis = np.linalg.qr(subspace).Q
        subspace = _gram_product(series, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
        leading_value = eigenvalues[-1]
        leading_vector = basis @ eigenvectors[:, -1]
        if (
            not np.linalg.norm(
                subspace @ eigenvectors[:, -1] - leading_value * leading_vector
            )
            > 1e-11 * leading_value
        ):
            return float(leading_value), leading_vector
    raise ArithmeticError(
        f"the leading direction did not settle in {MAX_SUBSPACE_PASSES} passes; use a wider block"
    )


def _gram_product(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(basis.shape)
        for batch in batches:
            matrix = to_matrix(batch["days"], batch["returns"], 0.0, calendar)
            total += matrix.T @ (matrix @ basis)
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = series.select("days", "returns").mapInPandas(
        multiply_partition, "cell bigint, value double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["value"].to_numpy().reshape(basis.shape)
