"""Two-level running aggregates that limit each window partition to one segment of a key's rows.

A running aggregate within each segment is combined with the aggregate of the key's preceding segments.
``segment`` must be non-decreasing in ``order``, and ``order`` must be unique within a key.
The input is read twice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, zeroifnull


def preceding_rows_window(
    keys: Sequence[Column | str], *order: Column | str
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    segment: Column,
    order: Column | str,
    value: str,
    aggregate: Callable[[str], Column],
) -> DataFrame:
    rows = rows.withColumn("_segment", segment)
    segment_keys = [*keys, "_segment"]
    preceding_totals = (
        rows.groupBy(*segment_keys)
        .agg(aggregate(value).alias("_total"))
        .select(
            *segment_keys,
            aggregate("_total")
            .over(preceding_rows_window(keys, "_segment"))
            .alias("_carried")
        )
    )
    local_aggregates = rows.withColumn(
        "_local", aggregate(value).over(preceding_rows_window(segment_keys, order))
    )
    return local_aggregates.join(preceding_totals, segment_keys).drop("_segment")


def with_preceding_sum(
    rows: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    segment: Column,
    order: Column | str,
    value: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows with the same non-null keys (0 for the first row)."""
    partial_sums = _with_preceding_aggregate(rows, keys, segment, order, value, F.sum)
    return partial_sums.withColumn(
        name, zeroifnull("_carried") + zeroifnull("_local")
    ).drop("_carried", "_local")


def with_preceding_max(
    rows: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    segment: Column,
    order: Column | str,
    value: str
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows with the same non-null keys (null for the first row)."""
    partial_maxima = _with_preceding_aggregate(rows, keys, segment, order, value, F.max)
    return partial_maxima.withColumn(name, greatest("_carried", "_local")).drop(
        "_carried", "_local"
    )
