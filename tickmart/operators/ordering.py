"""Global ordering without a single-partition sort.

A window partitioned by symbol would send all of a hot symbol's ticks to one task. These operators use
range partitioning instead, which splits a hot symbol, hour or millisecond across as many partitions as needed.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tickmart.session import get_shuffle_partitions
from tickmart.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
ROW_BITS = 33
SEGMENT_BITS = 16


def sort_by_range(
    df: DataFrame, *order: Column | str, partitions: int | None = None
) -> DataFrame:
    """Sort globally by ``order`` into range partitions of roughly equal size.

    The input partition ID breaks ties on the full sort key, so even large numbers of duplicates are
    distributed across tasks. If ``partitions`` is omitted, partitions are sized by bytes.
    """
    partition_args = [partitions] if partitions else []
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args, *order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def with_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``position``, a bigint that increases with ``order`` and has gaps between partitions.

    Range boundaries are resampled on each evaluation, so materialize the result before reading it twice.
    """
    sorted_df = sort_by_range(
        df, *order, partitions=get_shuffle_partitions(df.sparkSession)
    )
    return sorted_df.withColumn("position", monotonically_increasing_id())


def segment() -> Column:
    """Return an increasing segment ID. Each segment covers at most 65,536 consecutive positions."""
    return shiftright("position", SEGMENT_BITS)


def with_row_no(positioned: DataFrame, name: str) -> DataFrame:
    """Replace ``position`` with a consecutive, 1-based row number. Collects only one count per partition."""
    materialized = materialize(positioned)
    partition_id = shiftright("position", ROW_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_array = from_json(lit(str(list(offsets))), "array<bigint>")
    return materialized.withColumn(
        name, offset_array[partition_id] + col("position") % 2**ROW_BITS
    ).drop("position")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` before a step that fans out rows or is compute-heavy.

    The partition count is explicit because adaptive query execution sizes partitions by their bytes before that step.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
