"""Find the first crossing of many price levels without joining the levels to every tick."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    min_by,
    sequence,
    when,
)

from tickmart.functions.clock import DAY_MS, MINUTE_MS, period_index
from tickmart.operators.bars import bars
from tickmart.operators.ordering import spread
from tickmart.sources.scratch import materialize

COARSE_SLOT_MS = 32 * DAY_MS
SLOT_MS = 5 * MINUTE_MS


def find_first_crossing(ticks: DataFrame, probes: DataFrame) -> DataFrame:
    """Return matched probes with the first crossing's millisecond (``crossed_at``) and its ``first_price``.

    A probe is a distinct row with ``symbol``, a time range from ``after`` (exclusive) to ``until``
    (inclusive) in epoch milliseconds, a ``level`` and an ``upward`` flag. It matches a trade in that
    range priced at or above the level if upward, or at or below it otherwise.

    The search narrows from daily highs and lows to five-minute ones and then to milliseconds, keeping
    at most two candidate periods per probe at each step.
    """
    slots = materialize(
        _aggregate_high_low(ticks, "timestamp", SLOT_MS, "price", "price")
    )
    days = _aggregate_high_low(slots, "start", DAY_MS, "high", "low")

    coarse_slots = sequence(
        period_index(col("after"), COARSE_SLOT_MS),
        period_index(col("until"), COARSE_SLOT_MS),
    )
    coarse_searches = spread(probes, *probes.columns).withColumn(
        "parent", explode(coarse_slots)
    )
    day_searches = _narrow_searches(coarse_searches, days, COARSE_SLOT_MS, DAY_MS)
    slot_searches = materialize(_narrow_searches(day_searches, slots, DAY_MS, SLOT_MS))

    candidate_ticks = ticks.withColumn(
        "parent", period_index(col("timestamp"), SLOT_MS)
    ).join(
        slot_searches.select("symbol", "parent").distinct(),
        ["symbol", "parent"],
        "left_semi",
    )
    millisecond_bars = bars(candidate_ticks, "symbol", col("timestamp").alias("start"))
    return (
        _join_candidate_periods(
            slot_searches,
            millisecond_bars.select("symbol", "start", "open", "high", "low"),
            SLOT_MS,
            1,
        )
        .groupBy(*probes.columns)
        .agg(
            F.min("start").alias("crossed_at"),
            min_by("open", "start").alias("first_price"),
        )
    )


def _aggregate_high_low(
    df: DataFrame, time_col: str, period_ms: int, high_col: str, low_col: str
) -> DataFrame:
    start = (period_index(col(time_col), period_ms) * period_ms).alias("start")
    return df.groupBy("symbol", start).agg(
        F.max(high_col).alias("high"), F.min(low_col).alias("low")
    )


def _join_candidate_periods(
    searches: DataFrame, periods: DataFrame, parent_ms: int, period_ms: int
) -> DataFrame:
    """Join each search to the periods within its ``parent`` that overlap its time range and reach its level."""
    start, level = col("start"), col("level")
    overlaps_range = (start + (period_ms - 1) > col("after")) & (start <= col("until"))
    reaches_level = when(col("upward"), col("high") >= level).otherwise(
        col("low") <= level
    )
    child_periods = periods.withColumn("parent", period_index(start, parent_ms))
    return searches.join(child_periods, ["symbol", "parent"]).filter(
        overlaps_range & reaches_level
    )


def _narrow_searches(
    searches: DataFrame, periods: DataFrame, parent_ms: int, period_ms: int
) -> DataFrame:
    """Narrow each search to its first candidate period and the first one that starts within its time range.

    These differ only when the first straddles the range start, so its high or low may precede the range.
    """

    def first_period_index(start: Column) -> Column:
        return period_index(F.min(start), period_ms)

    probe_columns = [name for name in searches.columns if name != "parent"]
    start = col("start")
    candidates = array(
        first_period_index(start), first_period_index(when(start > col("after"), start))
    )
    return (
        _join_candidate_periods(searches, periods, parent_ms, period_ms)
        .groupBy(*probe_columns)
        .agg(array_distinct(array_compact(candidates)).alias("leads"))
        .select(*probe_columns, explode("leads").alias("parent"))
    )
