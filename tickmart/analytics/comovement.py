"""Correlation and factor analysis of asset returns. Public functions take the output of ``compute_daily_returns``."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    median,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickmart.analytics.returns import MIN_RETURNS, build_return_series
from tickmart.operators.components import connected_components
from tickmart.operators.series import (
    BLOCK_SYMBOLS,
    CorrelationTile,
    leading_eigenpair,
    map_correlations,
)
from tickmart.sources.scratch import materialize


def return_correlations(
    returns: DataFrame, min_days: int = MIN_RETURNS, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Compute pairwise return correlations over the days on which both symbols have a return."""

    def extract_pairs(tile: CorrelationTile) -> pd.DataFrame:
        symbol_columns = {
            "one": tile.symbols[tile.left],
            "other": tile.symbols[tile.right],
        }
        return pd.DataFrame(
            {
                **symbol_columns,
                "common_days": tile.common_days,
                "correlation": tile.correlation,
            }
        )

    series = materialize(build_return_series(returns, min_days))
    schema = "one string, other string, common_days bigint, correlation double"
    return map_correlations(
        series, min_days, extract_pairs, schema, block_symbols
    ).select(
        least("one", "other").alias("symbol_a"),
        greatest("one", "other").alias("symbol_b"),
        "common_days",
        "correlation",
    )


def correlation_clusters(
    returns: DataFrame,
    threshold: float = 0.7,
    min_days: int = MIN_RETURNS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Cluster symbols into connected components, with an edge for each correlation of at least ``threshold``.

    The full edge list is never materialized. Each tile emits only a symbol's degree and the root of
    its component within that tile, so a dense cluster costs no more than a sparse one.
    """

    def find_local_components(tile: CorrelationTile) -> pd.DataFrame:
        is_edge = tile.correlation >= threshold
        src = np.concatenate([tile.left[is_edge], tile.right[is_edge]])
        dst = np.concatenate([tile.right[is_edge], tile.left[is_edge]])
        roots = np.arange(len(tile.symbols))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        nodes, degrees = np.unique(src, return_counts=True)
        return pd.DataFrame(
            {
                "symbol": tile.symbols[nodes],
                "leader": tile.symbols[roots[nodes]],
                "links": degrees,
            }
        )

    series = materialize(build_return_series(returns, min_days))
    schema = "symbol string, leader string, links bigint"
    local_components = materialize(
        map_correlations(series, min_days, find_local_components, schema, block_symbols)
    )
    components = connected_components(
        local_components.select("symbol", "leader")
    ).withColumnRenamed("node", "symbol")
    members = (
        series.join(components, "symbol", "left")
        .join(
            local_components.groupBy("symbol").agg(F.sum("links").alias("links")),
            "symbol",
            "left",
        )
        .withColumns(
            {
                "cluster_id": coalesce("component", "symbol"),
                "link_count": zeroifnull("links"),
            }
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return members.join(cluster_sizes, "cluster_id").select(
        "symbol", "cluster_id", "cluster_size", "link_count"
    )


def compute_market_beta(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each symbol's market beta and correlation. The market return is the daily median across symbols."""
    returns = materialize(returns)
    market_returns = returns.groupBy("trade_date").agg(
        median("daily_return").alias("market_return")
    )
    both_non_constant = _is_non_constant("daily_return") & _is_non_constant(
        "market_return"
    )
    covariance = when(both_non_constant, covar_pop("daily_return", "market_return"))
    return (
        returns.join(market_returns, "trade_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            try_divide(covariance, var_pop("market_return")).alias("beta"),
            try_divide(
                covariance, stddev_pop("daily_return") * stddev_pop("market_return")
            ).alias("correlation"),
        )
        .where(col("return_count") >= min_returns)
    )


def compute_factor_loadings(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each symbol's loading on the first principal component of the standardized returns.

    The eigenvector is computed along the day dimension to avoid building a symbol-by-symbol matrix.
    """
    window = Window.partitionBy("symbol")
    value = col("daily_return")
    is_eligible = (count("*").over(window) >= min_returns) & (
        F.max(value).over(window) > F.min(value).over(window)
    )
    z_score = when(
        is_eligible,
        try_divide(value - avg(value).over(window), stddev_samp(value).over(window)),
    )
    series = materialize(
        build_return_series(
            returns.withColumn("daily_return", z_score).dropna(), min_returns
        )
    )
    z_scores = series.select(
        "symbol",
        "return_count",
        inline(arrays_zip("days", "returns")).alias("day", "score"),
    )

    daily_stats = z_scores.groupBy("day").agg(
        F.sum("score").alias("total"), F.sum(col("score") ** 2).alias("squares")
    )
    days, score_sums, sums_of_squares = (
        column.to_numpy() for column in daily_stats.toArrow().sort_by("day").columns
    )
    weights = np.empty(0)
    explained_variance_ratio = 0.0
    if len(days):
        eigenvalue, eigenvector = leading_eigenpair(series, days)
        weights = eigenvector / np.copysign(
            np.sqrt(eigenvalue), eigenvector @ score_sums
        )
        explained_variance_ratio = eigenvalue / float(sums_of_squares.sum())

    day_weights = returns.sparkSession.createDataFrame(
        pa.table({"day": days, "weight": weights})
    )
    return (
        z_scores.join(day_weights, "day")
        .groupBy("symbol", "return_count")
        .agg(F.sum(col("score") * col("weight")).alias("loading"))
        .withColumn("explained_share", lit(explained_variance_ratio))
    )


def _is_non_constant(column: str) -> Column:
    return F.max(column) > F.min(column)
