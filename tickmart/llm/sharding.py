"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Splitters are computed from keys and sizes only. Each pass builds an exact histogram of the bytes
between candidate boundaries across all partitions. The next pass refines only the bins where a
splitter is still too far from its target. The full documents are shuffled only once.
"""

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    from_json,
    lit,
    lpad,
    octet_length,
    row_number,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from tickmart.llm import arrays
from tickmart.llm.steps import drop_null_ids, text_or_empty, workspace
from tickmart.session import get_shuffle_partitions
from tickmart.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16
TOLERANCE = 0.002
PROBES_PER_GAP = 32

_KEY_BYTES = 16
# Splitters within a shard only affect task balance, so they may be off by this fraction of a range.
_INNER_TOLERANCE = 0.2


class _Splitter(NamedTuple):
    key: int
    rows_below: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Sort documents by a bigint ``key``, then ``doc_id``, and split them into shards balanced by byte size.

    The default key is a hash of the text, which interleaves the sources. Rows with equal keys stay together
    unless balancing requires splitting them. Returns all input columns plus ``size`` (UTF-8 bytes of the
    text, 0 for null, plus 16), ``shard``, and ``slot`` (the consecutive, zero-based position in the shard).
    Existing columns with these names are replaced.

    A shard's size differs from the mean by at most the fraction ``tolerance`` or the size of the largest
    document, so a very long text can leave a shard empty. Duplicate rows stay together and each get a slot.
    A null key is treated as 0, and rows with a null ``doc_id`` are dropped.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    sort_key = concat(
        _to_sortable_bytes(xxhash64(text_or_empty()) if key is None else key),
        _to_sortable_bytes(col("doc_id")),
    )
    size = octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    keyed = drop_null_ids(docs).select(
        struct("*").alias("row"), sort_key.alias("key"), size.alias("size")
    )
    # Sort each shard as several range partitions so that task size does not grow with shard size.
    ranges_per_shard = -(-get_shuffle_partitions(spark) // num_shards)
    with workspace(spark):
        splitters = _find_splitters(
            materialize(keyed.select("key", "size")),
            num_shards,
            ranges_per_shard,
            tolerance,
        )

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        offset - row_offsets[index - index % ranges_per_shard]
        for index, offset in enumerate(row_offsets)
    ]
    first_slot = from_json(lit(str(first_slots)), "array<bigint>")[col("range")]
    assigned = (
        keyed.withColumn(
            "range", _range_index([splitter.key for splitter in splitters])
        )
        .repartitionById(len(row_offsets), "range")
        .withColumn(
            "slot",
            first_slot
            + row_number().over(Window.partitionBy("range").orderBy("key"))
            - 1,
        )
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.drop("size", "shard", "slot").columns
    ]
    return assigned.select(
        *input_cols,
        "size",
        (col("range") / ranges_per_shard).cast("int").alias("shard"),
        "slot",
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard with each file sorted by slot."""
    assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _find_splitters(
    keys: DataFrame, num_shards: int, ranges_per_shard: int, tolerance: float
) -> list[_Splitter]:
    """Find the start key of every range except the first. Collected data scales with ranges, not rows."""
    num_ranges = num_shards * ranges_per_shard
    probes = _evenly_spaced_keys(0, 256**_KEY_BYTES - 1, num_ranges * PROBES_PER_GAP)
    while True:
        bins = _collect_histogram(keys, sorted(probes))
        if not bins:
            return []
        bytes_below = list(accumulate((stats.bytes for stats in bins), initial=0))
        rows_below = list(accumulate((stats.rows for stats in bins), initial=0))
        edges = [
            *(int.from_bytes(stats.least) for stats in bins),
            int.from_bytes(bins[-1].greatest) + 1,
        ]
        total = bytes_below[-1]
        splitters = []
        probes = set()
        converged = True
        max_doc_size = max(stats.largest for stats in bins)
        for range_index in range(1, num_ranges):
            target = total * range_index / num_ranges
            max_error = total * (
                _INNER_TOLERANCE / num_ranges
                if range_index % ranges_per_shard
                else tolerance / 2 / num_shards
            )
            bin_id = bisect_right(bytes_below, target) - 1
            if (
                bins[bin_id].least[: _KEY_BYTES // 2]
                == bins[bin_id].greatest[: _KEY_BYTES // 2]
            ):
                max_error = max(max_error, max_doc_size / 2)
            nearest = (
                bin_id
                if target - bytes_below[bin_id] <= bytes_below[bin_id + 1] - target
                else bin_id + 1
            )
            splitters.append(_Splitter(edges[nearest], rows_below[nearest]))
            probes.update(edges[bin_id : bin_id + 2])
            if (
                abs(bytes_below[nearest] - target) > max_error
                and bins[bin_id].least != bins[bin_id].greatest
            ):
                probes |= _evenly_spaced_keys(
                    edges[bin_id], int.from_bytes(bins[bin_id].greatest), PROBES_PER_GAP
                )
                converged = False
        if converged:
            return splitters


def _collect_histogram(keys: DataFrame, probes: list[int]) -> list:
    """Collect byte sizes, row counts and min/max keys for each non-empty bin between ``probes``, in key order."""
    bins = keys.withColumn("gap", _range_index(probes)).groupBy("gap")
    aggregates = (
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
    )
    return sorted(
        bins.agg(
            *aggregates, F.min("key").alias("least"), F.max("key").alias("greatest")
        ).collect()
    )


def _evenly_spaced_keys(min_key: int, max_key: int, count: int) -> set[int]:
    return {
        min_key + (max_key - min_key) * step // count for step in range(1, count + 1)
    }


def _range_index(boundaries: list[int]) -> Column:
    """Return the number of sorted ``boundaries`` less than or equal to the ``key`` column."""
    key_type = f"S{_KEY_BYTES}"
    boundary_keys = np.array(
        [value.to_bytes(_KEY_BYTES) for value in boundaries if value < 256**_KEY_BYTES],
        key_type,
    )

    @arrow_udf("int")
    def search_boundaries(keys: pa.Array) -> pa.Array:
        data, _ = arrays.flatten_bytes(keys)
        return pa.array(
            np.searchsorted(boundary_keys, np.frombuffer(data, key_type), "right"),
            pa.int32(),
        )

    return search_boundaries("key")


def _to_sortable_bytes(value: Column) -> Column:
    """Encode a signed integer as eight bytes that preserve its sort order."""
    return unhex(
        lpad(F.hex(zeroifnull(value.cast("bigint")).bitwiseXOR(-(2**63))), 16, "0")
    )
