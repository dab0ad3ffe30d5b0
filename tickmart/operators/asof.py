"""As-of join between a large table and the small change history of a slowly changing value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickmart.functions.clock import DAY_MS
from tickmart.operators.joins import broadcast_if_small
from tickmart.sources.scratch import materialize

LONGEST_SLOT_MS = 7 * DAY_MS


def asof_join(
    df: DataFrame, changes: DataFrame, key: str, time_col: str, changed_at_col: str
) -> DataFrame:
    """Join each row to its key's latest change at or before ``time_col``, or to nulls if there is none.

    Both time columns are epoch milliseconds. Each key must have at most one change per timestamp.

    Each key's timeline is bucketed into slots of about the mean interval between its changes, and each
    change is exploded across the slots it covers. This gives an equi-join with about two candidates
    per row. ``df`` is never sorted, and is not shuffled if the changes are small enough to broadcast.

    Rows outside their key's timeline need no slot: they match the latest change, or none. Their slot is
    salted so that, in a shuffle join, a hot key with few or no changes does not overload one task.
    """
    key_window = Window.partitionBy(key)
    origin = F.min(changed_at_col).over(key_window)
    mean_interval = (
        floor(
            (F.max(changed_at_col).over(key_window) - origin)
            / count("*").over(key_window)
        )
        + 1
    )

    def to_slot(millis: Column) -> Column:
        return floor((millis - col("_origin")) / col("_width"))

    valid_from = col(changed_at_col)
    valid_to = col("_until")
    versions = changes.withColumns(
        {
            "_origin": origin,
            "_width": least(mean_interval, lit(LONGEST_SLOT_MS)),
            "_until": lead(changed_at_col).over(key_window.orderBy(changed_at_col)),
        }
    )
    slots = sequence(to_slot(valid_from), to_slot(coalesce(valid_to - 1, valid_from)))
    version_slots = materialize(versions.withColumn("_slot", explode(slots)))
    value_columns = [name for name in changes.columns if name != key]
    latest_changes = version_slots.filter(valid_to.isNull()).select(
        key, "_origin", "_width", struct(*value_columns).alias("_last")
    )

    event_time = col(time_col)
    last_changed_at = col("_last")[changed_at_col]
    salted_slot = -1 - pmod(xxhash64(*df.columns), lit(2**32))
    slot = when(
        (event_time >= col("_origin")) & (event_time < last_changed_at),
        to_slot(event_time),
    ).otherwise(salted_slot)
    candidates = (
        version_slots.filter(valid_to.isNotNull())
        .drop("_origin", "_width")
        .withColumnRenamed(key, "_key")
    )
    join_condition = (
        (col(key) == col("_key"))
        & (slot == col("_slot"))
        & (event_time >= valid_from)
        & (event_time < valid_to)
    )
    joined = df.join(broadcast_if_small(materialize(latest_changes)), key, "left").join(
        candidates, join_condition, "left"
    )
    asof_values = [
        when(event_time >= last_changed_at, col("_last")[name])
        .otherwise(col(name))
        .alias(name)
        for name in value_columns
    ]
    return joined.select(*df.columns, *asof_values)
