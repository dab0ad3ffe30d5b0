"""Analyst price target and rating history, and its relationship to trading activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    count,
    date_add,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from tickmart.functions.advice import RATING_SCALE, upside_percent
from tickmart.functions.clock import (
    DAY_MS,
    parse_date_prefix,
    period_index,
    trade_date,
    trade_time,
)
from tickmart.functions.prices import (
    change_rate,
    has_valid_price,
    has_valid_price_and_volume,
    turnover,
)
from tickmart.marts.advisor import consensus_ratings, target_snapshot
from tickmart.operators.asof import asof_join
from tickmart.operators.crossing import find_first_crossing
from tickmart.operators.ordering import with_position, with_row_no
from tickmart.sources.schemas import TARGET_VALUE_COLUMNS


def target_history(targets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from target snapshots, with one row per revision that changed a value."""
    by_date = Window.partitionBy("symbol").orderBy("valid_from")
    revisions = (
        targets.withColumn("valid_from", parse_date_prefix("last_updated"))
        .filter(isnotnull("valid_from"))
        .groupBy("symbol", "valid_from")
        .agg(
            F.max(struct("ingested_at", struct(*TARGET_VALUE_COLUMNS).alias("target")))[
                "target"
            ].alias("target")
        )
    )
    median = col("target.target_median")
    return (
        revisions.withColumn(
            "is_repeat", col("target").eqNullSafe(lag("target").over(by_date))
        )
        .filter(~col("is_repeat"))
        .select(
            "symbol",
            row_number().over(by_date).alias("version"),
            "valid_from",
            lead("valid_from").over(by_date).alias("valid_to"),
            "target.*",
            change_rate(lag(median).over(by_date), median).alias("median_change"),
        )
    )


def join_targets_asof(ticks: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each trade to the target known at trade time and compute the upside from the trade price.

    A refetched older revision does not override a newer one.
    """
    known_from = unix_millis(
        col("ingested_at") + expr("INTERVAL 999 MICROSECONDS")
    ).alias("known_from")
    snapshots = targets.groupBy("symbol", known_from).agg(
        F.max(target_snapshot()).alias("target")
    )
    # Filter within each day first, so the window over a symbol's full history only processes candidate changes.
    changes = _filter_target_changes(
        _filter_target_changes(
            snapshots, "symbol", period_index(col("known_from"), DAY_MS)
        ),
        "symbol",
    )
    known_targets = changes.select(
        "symbol", "known_from", "target.target_median", "target.last_updated"
    )
    return asof_join(ticks, known_targets, "symbol", "timestamp", "known_from").select(
        "trade_id",
        "symbol",
        trade_time(),
        "price",
        "target_median",
        "last_updated",
        upside_percent(col("price"), col("target_median")).alias("upside_percent"),
    )


def _filter_target_changes(snapshots: DataFrame, *keys: Column | str) -> DataFrame:
    """Keep snapshots that introduce a newer revision or change the latest revision's median."""
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy("known_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    target, prior = col("target"), col("best")
    is_changed = (target["last_updated"] != prior["last_updated"]) | (
        target["target_median"] != prior["target_median"]
    )
    with_prior = snapshots.withColumn("best", F.max(target).over(preceding_rows))
    return with_prior.filter(prior.isNull() | ((target > prior) & is_changed)).drop(
        "best"
    )


def target_first_hit(
    ticks: DataFrame, targets: DataFrame, horizon_days: int = 365
) -> DataFrame:
    """Find when, if at all, the price first reached each median target after the target became known.

    The direction is ``up`` or ``down`` relative to the first subsequent trade. Both directions are
    searched at once: that trade satisfies one of them, so the earlier crossing also gives the start price.
    """
    distinct_targets = (
        targets.filter(col("target_median") > 0)
        .groupBy("symbol", "last_updated", "target_median")
        .agg(F.min("ingested_at").alias("known_at"))
    )
    indexed_targets = with_row_no(
        with_position(
            distinct_targets, "symbol", "known_at", "last_updated", "target_median"
        ),
        "target_id",
    )
    probes = indexed_targets.select(
        "target_id",
        "symbol",
        unix_millis("known_at").alias("after"),
        (unix_millis("known_at") + horizon_days * DAY_MS).alias("until"),
        col("target_median").alias("level"),
        explode(lit([True, False])).alias("upward"),
    )
    crossed_at = timestamp_millis("crossed_at")
    crossings = (
        find_first_crossing(ticks.filter(has_valid_price()), probes)
        .groupBy("target_id")
        .agg(
            min_by("first_price", "crossed_at").alias("start_price"),
            F.min(when(col("upward"), crossed_at)).alias("above_at"),
            F.min(when(~col("upward"), crossed_at)).alias("below_at"),
        )
    )
    first_ids = indexed_targets.groupBy("symbol").agg(
        F.min("target_id").alias("first_id")
    )
    is_up = col("target_median") >= col("start_price")
    return (
        indexed_targets.join(first_ids, "symbol")
        .join(crossings, "target_id", "left")
        .select(
            "symbol",
            (col("target_id") - col("first_id") + 1).cast("int").alias("target_no"),
            "last_updated",
            "target_median",
            "known_at",
            "start_price",
            when(is_up, "up").when(~is_up, "down").alias("direction"),
            when(is_up, col("above_at")).otherwise(col("below_at")).alias("hit_at"),
        )
    )


def compute_revision_impact(
    ticks: DataFrame, targets: DataFrame, window_days: int = 3
) -> DataFrame:
    """Compare trading activity in the ``window_days`` before and after each target revision.

    Revisions are joined to daily aggregates rather than individual ticks.
    """
    daily_totals = (
        ticks.filter(has_valid_price_and_volume())
        .groupBy("symbol", trade_date())
        .agg(
            count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            F.sum(turnover()).alias("turnover"),
        )
    )
    revision_days = (
        targets.select(
            "symbol", parse_date_prefix("last_updated").alias("revision_date")
        )
        .filter(isnotnull("revision_date"))
        .distinct()
        .withColumn("offset", explode(lit(list(range(-window_days, window_days)))))
        .withColumn("trade_date", date_add("revision_date", "offset"))
    )
    periods = {"before": col("offset") < 0, "after": col("offset") >= 0}

    def sum_over(column: str, period: str) -> Column:
        return F.sum(when(periods[period], col(column)))

    return (
        revision_days.join(daily_totals, ["symbol", "trade_date"], "left")
        .groupBy("symbol", "revision_date")
        .agg(
            *[
                zeroifnull(sum_over("trades", period)).alias(f"trades_{period}")
                for period in periods
            ],
            *[
                zeroifnull(sum_over("volume", period)).alias(f"volume_{period}")
                for period in periods
            ],
            *[
                (sum_over("turnover", period) / sum_over("volume", period)).alias(
                    f"vwap_{period}"
                )
                for period in periods
            ],
        )
        .withColumn("price_ratio", try_divide("vwap_after", "vwap_before"))
    )


def rating_transitions(recommendations: DataFrame) -> DataFrame:
    """Count symbols per consensus rating transition between consecutive calendar months."""
    monthly_ratings = consensus_ratings(
        recommendations.filter(col("period").rlike(r"^\d{4}-\d{2}-01\z"))
    ).select(
        "symbol",
        parse_date_prefix("period").alias("to_month"),
        col("consensus_rating").alias("to_rating"),
    )
    by_month = Window.partitionBy("symbol").orderBy("to_month")
    is_consecutive = add_months(lag("to_month").over(by_month), 1) == col("to_month")
    scale = lit(list(RATING_SCALE))
    rating_delta = array_position(scale, col("to_rating")) - array_position(
        scale, col("from_rating")
    )
    direction = (
        when(rating_delta > 0, "upgrade")
        .when(rating_delta < 0, "downgrade")
        .otherwise("same")
    )
    from_rating_total = F.sum("symbol_count").over(
        Window.partitionBy("to_month", "from_rating")
    )
    return (
        monthly_ratings.withColumn(
            "from_rating", when(is_consecutive, lag("to_rating").over(by_month))
        )
        .filter(isnotnull("from_rating"))
        .groupBy("to_month", "from_rating", "to_rating", direction.alias("direction"))
        .agg(count("*").alias("symbol_count"))
        .withColumn("share", col("symbol_count") / from_rating_total)
    )
