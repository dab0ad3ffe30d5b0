"""The investment advisor mart: last price, current analyst target, upside and consensus per symbol.

Each input is aggregated with ``max`` over a struct that sorts the latest row last. Most of that work happens
map-side, and the daily mart, the live stream and the point-in-time history share the same structs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from tickmart.functions.advice import consensus_columns, outlook_columns
from tickmart.marts.staging import with_asset_labels
from tickmart.operators.bars import ordered_trade
from tickmart.operators.stacking import union_by_name
from tickmart.quality.checks import Checks
from tickmart.sources.schemas import RATING_COUNT_COLUMNS, TARGET_VALUE_COLUMNS
from tickmart.sources.table import Table

MART_COLUMNS = (
    "symbol",
    "asset_name",
    "asset_category",
    "current_price",
    "target_median",
    "target_mean",
    "target_high",
    "target_low",
    "number_of_analyst",
    "upside_potential_percent",
    "estimated_gain_3m_percent",
    *RATING_COUNT_COLUMNS,
    "total_analyst_ratings",
    "consensus_rating",
)
MART_CHECKS = Checks(unique="symbol", not_null=("symbol",))

SNAPSHOT_COLUMNS = ("trade", "target", "rating")


def target_snapshot() -> Column:
    """Build a price target struct that sorts by vendor update time (as a string), ingestion time, then values."""
    return struct("last_updated", "ingested_at", *TARGET_VALUE_COLUMNS)


def rating_snapshot() -> Column:
    """Build a recommendation struct that sorts by period (as a string), ingestion time, then rating counts."""
    return struct("period", "ingested_at", *RATING_COUNT_COLUMNS)


def union_advisor_inputs(
    ticks: DataFrame, targets: DataFrame, recommendations: DataFrame | None = None
) -> DataFrame:
    """Union the inputs into rows of ``symbol``, ``ingested_at`` and one of ``trade``, ``target`` or ``rating``."""
    inputs = [
        ticks.select("symbol", "ingested_at", ordered_trade().alias("trade")),
        targets.select("symbol", "ingested_at", target_snapshot().alias("target")),
    ]
    if recommendations is not None:
        inputs.append(
            recommendations.select(
                "symbol", "ingested_at", rating_snapshot().alias("rating")
            )
        )
    return union_by_name(inputs)


def newest(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the latest trade, target and rating per group from the output of :func:`union_advisor_inputs`."""
    return df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in SNAPSHOT_COLUMNS if name in df.columns]
    )


def compute_advice(snapshots: DataFrame) -> DataFrame:
    """Compute advice for the rows of :func:`newest` that have a trade. Missing analyst data defaults to zero."""
    advice = (
        snapshots.filter(col("trade").isNotNull())
        .withColumn("current_price", col("trade.price"))
        .withColumns(
            {name: zeroifnull(f"target.{name}") for name in TARGET_VALUE_COLUMNS}
        )
        .withColumns(outlook_columns())
    )
    if "rating" not in snapshots.columns:
        return advice
    rating_counts = {
        name: zeroifnull(f"rating.{name}") for name in RATING_COUNT_COLUMNS
    }
    return advice.withColumns(rating_counts).withColumns(consensus_columns())


def current_advice(
    ticks: DataFrame, targets: DataFrame, recommendations: DataFrame | None = None
) -> DataFrame:
    """Return one row of advice per traded symbol. The inputs are unioned and aggregated once to avoid joins."""
    return compute_advice(
        newest(union_advisor_inputs(ticks, targets, recommendations), "symbol")
    )


def advisor_mart(
    ticks: DataFrame, targets: DataFrame, recommendations: DataFrame, assets: DataFrame
) -> DataFrame:
    """Add asset labels to the current advice and select the mart's columns."""
    return with_asset_labels(
        current_advice(ticks, targets, recommendations), assets
    ).select(*MART_COLUMNS)


def advisor_table(spark: SparkSession, path: str) -> Table:
    """Return the advisor mart table at ``path``."""
    return Table(spark, path, sort_by=("symbol",))


def latest_targets(targets: DataFrame) -> DataFrame:
    """Return each symbol's latest price target and the number of snapshots stored across restarts."""
    return (
        targets.groupBy("symbol")
        .agg(
            F.max(target_snapshot()).alias("target"), count("*").alias("snapshot_count")
        )
        .select("symbol", "target.*", "snapshot_count")
        .select(
            "symbol",
            *TARGET_VALUE_COLUMNS,
            "last_updated",
            "ingested_at",
            "snapshot_count",
        )
    )


def latest_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return the latest snapshot of each symbol's most recent period."""
    return (
        recommendations.groupBy("symbol")
        .agg(F.max(rating_snapshot()).alias("rating"))
        .select("symbol", "rating.*")
    )


def consensus_ratings(recommendations: DataFrame) -> DataFrame:
    """Compute the consensus per symbol and period from the period's latest snapshot."""
    return (
        recommendations.groupBy("symbol", "period")
        .agg(F.max(rating_snapshot()).alias("rating"))
        .select(
            "symbol", "period", *[f"rating.{name}" for name in RATING_COUNT_COLUMNS]
        )
        .withColumns(consensus_columns())
        .withColumn(
            "is_latest",
            col("period") == F.max("period").over(Window.partitionBy("symbol")),
        )
    )
