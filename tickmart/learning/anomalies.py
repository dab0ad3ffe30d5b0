"""Score hourly bars by their Mahalanobis distance from a per-symbol baseline."""

from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log,
    pandas_udf,
    sqrt,
    stddev_pop,
    struct,
    unix_millis,
    zeroifnull,
)

from tickmart.functions.clock import HOUR_MS
from tickmart.functions.prices import has_valid_price
from tickmart.operators.bars import hourly_bars
from tickmart.sources.scratch import materialize

# Standard deviation floor per feature, for symbols where the feature has zero variance.
MEASURES = {"return": 1e-4, "spread": 0.05, "volume": 0.05, "trade_count": 0.05}
MIN_BARS = 20

# Distances that 0.1% and 0.001% of normally distributed bars would exceed, respectively.
TRIM_DISTANCE = 4.3
ANOMALY_DISTANCE = 5.34

# Shrink correlations by this factor to keep the correlation matrix invertible.
CORRELATION_WEIGHT = 0.95


def build_bar_features(ticks: DataFrame) -> DataFrame:
    """Build hourly bars with a ``measures`` feature vector.

    The features are return, spread, volume and trade count, transformed to be roughly symmetric.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("window_start")
    start_ms = unix_millis("window_start")
    gap_hours = least((start_ms - lag(start_ms).over(symbol_window)) / HOUR_MS, lit(24))
    features = array(
        zeroifnull("log_return") / sqrt("hours"),
        log(col("relative_spread") + 0.002),
        asinh("volume"),
        log("trade_count"),
    )
    return (
        hourly_bars(ticks.where(has_valid_price()))
        .withColumns(
            {
                "log_return": log(col("close") / lag("close").over(symbol_window)),
                "hours": gap_hours,
            }
        )
        .withColumn("measures", features)
        .select(
            "symbol",
            "window_start",
            "log_return",
            "relative_spread",
            "volume",
            "trade_count",
            "measures",
        )
    )


def fit_baselines(bars: DataFrame) -> DataFrame:
    """Fit a baseline per symbol, then refit without outliers so that they do not inflate the variance.

    Symbols with too few bars get no row. They fall back to the pooled baseline, which has a null symbol.
    """
    initial_fit = materialize(
        _estimate_baselines(bars).where(
            (col("bar_count") >= MIN_BARS) | isnull("symbol")
        )
    )
    inliers = score_bars(bars, initial_fit).where(col("anomaly_score") <= TRIM_DISTANCE)
    fitted_symbols = initial_fit.select(col("symbol").alias("fitted"))
    return _estimate_baselines(inliers).join(
        fitted_symbols, col("symbol").eqNullSafe(col("fitted")), "left_semi"
    )


def score_bars(bars: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly``, ``most_unusual`` and ``is_pooled`` to each bar.

    ``most_unusual`` names the feature with the largest absolute z-score. ``is_pooled`` is true if the bar
    was scored against the pooled baseline.
    """
    baseline = struct("means", "scales", "precision").alias("norm")
    pooled_baseline = baselines.where(isnull("symbol")).select(baseline).scalar()
    indices = range(len(MEASURES))
    z_scores = array(
        *[(col("measures")[i] - col("means")[i]) / col("scales")[i] for i in indices]
    )
    z = [col("z")[i] for i in indices]
    precision = col("precision")
    sq_distance = reduce(
        add,
        [
            z[i] * z[j] * precision[i * len(indices) + j]
            for i in indices
            for j in indices
        ],
    )
    max_z = greatest(
        *[
            struct(F.abs(z[i]), lit(name).alias("name"))
            for i, name in enumerate(MEASURES)
        ]
    )
    return (
        bars.join(baselines.select("symbol", baseline), "symbol", "left")
        .withColumns(
            {"is_pooled": isnull("norm"), "norm": coalesce("norm", pooled_baseline)}
        )
        .select(*bars.columns, "is_pooled", "norm.*")
        .withColumn("z", z_scores)
        .select(
            *bars.columns,
            sqrt(sq_distance).alias("anomaly_score"),
            max_z["name"].alias("most_unusual"),
            "is_pooled"
        )
        .withColumn("is_anomaly", col("anomaly_score") > ANOMALY_DISTANCE)
    )


def _estimate_baselines(bars: DataFrame) -> DataFrame:
    features = [col("measures")[i] for i in range(len(MEASURES))]
    scales = [
        greatest(stddev_pop(features[i]), lit(min_std))
        for i, min_std in enumerate(MEASURES.values())
    ]

    def correlation(i: int, j: int) -> Column:
        return covar_pop(features[i], features[j]) / (scales[i] * scales[j])

    moments = bars.rollup("symbol").agg(
        count("*").alias("bar_count"),
        array(*map(avg, features)).alias("means"),
        array(*scales).alias("scales"),
        array(
            *[correlation(i, j) for i, j in combinations(range(len(features)), 2)]
        ).alias("correlations"),
    )
    precision_udf = pandas_udf(_compute_precision_matrices, "array<double>")
    return moments.withColumn("precision", precision_udf("correlations"))


def _compute_precision_matrices(correlations: pd.Series) -> pd.Series:
    """Build correlation matrices from their upper triangles, apply shrinkage, and return the flattened inverses."""
    num_features = len(MEASURES)
    matrices = np.tile(np.eye(num_features), (len(correlations), 1, 1))
    i, j = np.triu_indices(num_features, 1)
    matrices[:, i, j] = matrices[:, j, i] = CORRELATION_WEIGHT * np.stack(
        correlations.tolist()
    )
    return pd.Series(list(np.linalg.inv(matrices).reshape(len(matrices), -1)))
