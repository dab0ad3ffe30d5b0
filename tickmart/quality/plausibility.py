"""Plausibility checks for issues the build's checks miss: implausible values, stale advice and price spikes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    sort_array,
    timestamp_millis,
    unix_millis,
    when,
)

from tickmart.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    TimestampLike,
    date_from_millis,
    epoch_ms,
    ingest_date,
    parse_date_prefix,
    trade_time,
)
from tickmart.functions.prices import has_valid_price
from tickmart.functions.symbols import is_equity
from tickmart.marts.advisor import current_advice
from tickmart.marts.staging import deduplicate_trades
from tickmart.operators.bars import TRADE_ORDER
from tickmart.operators.ordering import with_position, with_row_no
from tickmart.operators.stacking import union_by_name
from tickmart.sources.schemas import RATING_COUNT_COLUMNS
from tickmart.sources.scratch import materialize, scratch_scope

# Epoch seconds misread as milliseconds fall in 1970, long before any feed existed.
EARLIEST_TRADE_MS = epoch_ms("1971-01-01")


def tick_faults() -> dict[str, Column]:
    """Return the row-level violation conditions for ticks, keyed by rule name."""
    symbol = col("symbol")
    timestamp = col("timestamp")
    return {
        "price_not_positive": ~has_valid_price(),
        "volume_negative": col("volume") < 0,
        "time_in_seconds": timestamp < EARLIEST_TRADE_MS,
        "time_ahead_of_arrival": timestamp > unix_millis("ingested_at") + MINUTE_MS,
        "symbol_untidy": symbol.rlike(r"^\s|\s\z|[a-z]"),
    }


def price_target_violation_conditions() -> dict[str, Column]:
    """Return the violation conditions for price target snapshots, keyed by rule name."""
    median = col("target_median")
    return {
        "median_not_positive": median <= 0,
        "median_outside_range": ~median.between(col("target_low"), col("target_high")),
        "revision_undated": parse_date_prefix("last_updated").isNull(),
    }


def rating_violation_conditions() -> dict[str, Column]:
    """Return the violation conditions for recommendation snapshots, keyed by rule name."""
    return {
        "no_ratings": greatest(*RATING_COUNT_COLUMNS) <= 0,
        "period_undated": parse_date_prefix("period").isNull(),
    }


def count_daily_violations(
    ticks: DataFrame, targets: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count violations per raw table, ingestion date and rule. Each table is scanned once."""

    def count_violations(
        table_name: str, df: DataFrame, rules: Mapping[str, Column]
    ) -> DataFrame:
        return (
            df.groupBy(lit(table_name).alias("table_name"), ingest_date())
            .agg(
                count("*").alias("row_count"),
                *[count_if(cond).alias(name) for name, cond in rules.items()],
            )
            .unpivot(
                ["table_name", "ingest_date", "row_count"],
                list(rules),
                "fault",
                "fault_count",
            )
        )

    counts = [
        count_violations("raw_trades", ticks, tick_faults()),
        count_violations(
            "raw_price_targets", targets, price_target_violation_conditions()
        ),
        count_violations(
            "raw_recommendations", recommendations, rating_violation_conditions()
        ),
    ]
    return union_by_name(counts)


def advice_freshness(
    ticks: DataFrame,
    targets: DataFrame,
    as_of: TimestampLike | None = None,
    max_price_hours: int = 96,
    max_target_days: int = 45,
) -> DataFrame:
    """Report the age of the price and target behind each symbol's advice, using rows ingested by ``as_of``.

    ``as_of`` defaults to the latest trade ingestion time. The advisor uses the latest values regardless
    of age, so a halted stock can top the ranking. The default ``max_price_hours`` allows for a long
    weekend. Values dated after ``as_of`` have their age clamped to 0.
    """
    cutoff = (
        ticks.agg(unix_millis(F.max("ingested_at"))).first()[0]
        if as_of is None
        else epoch_ms(as_of)
    )
    cutoff_ms = lit(cutoff).cast("long")
    is_ingested = col("ingested_at") <= timestamp_millis(cutoff_ms)
    status = (
        when(col("price_age_hours") > max_price_hours, "stale_price")
        .when(
            ~is_equity("symbol") | (col("target_age_days") <= max_target_days), "fresh"
        )
        .when(isnull("target"), "no_target")
        .otherwise("stale_target")
    )
    ages = {
        "price_age_hours": (cutoff_ms - col("trade.timestamp")) / HOUR_MS,
        "target_age_days": datediff(
            date_from_millis(cutoff_ms), parse_date_prefix("target.last_updated")
        ),
    }
    advice = current_advice(ticks.filter(is_ingested), targets.filter(is_ingested))
    advice = advice.withColumns(
        {name: when(age < 0, 0).otherwise(age) for name, age in ages.items()}
    )
    return advice.select(
        "symbol", "estimated_gain_3m_percent", *ages, status.alias("status")
    )


def price_spikes(
    ticks: DataFrame,
    radius: int = 5,
    max_ratio: float = 1.2,
    min_ratio: float = 0.8,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find trades priced above ``max_ratio`` or below ``min_ratio`` times their symbol's rolling median.

    The window covers the trade itself and ``radius`` trades on each side. Trades are numbered globally
    and split into overlapping blocks, so each block can be processed independently regardless of
    symbol skew.
    """
    priced = ticks.filter(has_valid_price()).select("symbol", *TRADE_ORDER, "price")
    numbered = with_row_no(
        with_position(priced, "symbol", *TRADE_ORDER).drop("ingested_at"), "row_no"
    )

    def block_index(offset: int) -> Column:
        return floor((col("row_no") + offset) / block_rows)

    window = (
        Window.partitionBy("block", "symbol")
        .orderBy("row_no")
        .rowsBetween(-radius, radius)
    )
    price = col("price")
    median = col("local_median")
    window_size = array_size("neighbours")
    spikes = (
        numbered.withColumn(
            "block", explode(sequence(block_index(-radius), block_index(radius)))
        )
        .withColumn("neighbours", collect_list("price").over(window))
        .filter((col("block") == block_index(0)) & (window_size >= radius))
        # Prefilter on the window's min and max, which avoids the array sort for nearly all trades.
        .filter(
            (price > array_min("neighbours") * max_ratio)
            | (price < array_max("neighbours") * min_ratio)
        )
        .withColumn(
            "local_median", sort_array("neighbours")[shiftright(window_size - 1, 1)]
        )
        .withColumn(
            "direction",
            when(price > median * max_ratio, "up").when(
                price < median * min_ratio, "down"
            ),
        )
        .filter(isnotnull("direction"))
    )
    first_rows = numbered.groupBy("symbol").agg(F.min("row_no").alias("first_row_no"))
    seq_no = (col("row_no") - col("first_row_no") + 1).alias("seq_no")
    return spikes.join(first_rows, "symbol").select(
        "symbol", seq_no, "trade_id", trade_time(), "price", "local_median", "direction"
    )


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate trades, drop those with row-level violations, then remove price spikes from the rest."""
    valid_ticks = materialize(
        deduplicate_trades(ticks).filter(~greatest(*tick_faults().values()))
    )
    with scratch_scope(ticks.sparkSession) as materialize_result:
        spikes = materialize_result(price_spikes(valid_ticks).select("trade_id"))
    return valid_ticks.join(spikes, "trade_id", "left_anti")
