"""Joins that handle skew and limit broadcast size without relying on adaptive query execution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickmart.session import get_shuffle_partitions
from tickmart.sources.scratch import materialize

MAX_BROADCAST_ROWS = 2_000_000
MAX_SALTED_KEYS = 50_000
ROWS_PER_SALT = 128


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast one narrow, fixed-width key per row."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized table of narrow, fixed-width rows and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the other side of the join. Larger tables use a regular shuffle join.
    """
    return broadcast(keys) if is_broadcastable(keys) else keys


def semi_join_by_hash(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``lookup`` on the hash of ``key``. Null-safe; collisions may add rare false positives."""
    hashes = materialize(lookup.select(xxhash64(key).alias("_key_hash")).distinct())
    return rows.join(
        broadcast_if_small(hashes), xxhash64(key) == col("_key_hash"), "left_semi"
    )


def broadcast_or_salted_join(
    rows: DataFrame, summary: DataFrame, key: str, *, size: str, spread_by: Column | str
) -> DataFrame:
    """Broadcast-join a narrow ``summary`` if its row count allows, otherwise use :func:`salted_join`."""
    if summary.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(summary), key)
    return salted_join(rows, summary, key, size=size, spread_by=spread_by)


def salted_join(
    rows: DataFrame, summary: DataFrame, key: str, *, size: str, spread_by: Column | str
) -> DataFrame:
    """Inner-join ``rows`` to a materialized ``summary`` with one row per key, salting hot keys.

    ``size`` names the summary column with each key's row count. The most frequent keys are salted by a
    hash of ``spread_by``, and their summary row is replicated per salt. Any key beyond the top
    ``MAX_SALTED_KEYS`` has less than ``1 / MAX_SALTED_KEYS`` of the rows. That limit also bounds the only broadcast.
    """
    num_salts = least(
        ceil(col(size) / ROWS_PER_SALT),
        lit(4 * get_shuffle_partitions(rows.sparkSession)),
    )
    hot_keys = broadcast(
        summary.filter(col(size) > ROWS_PER_SALT)
        .select(key, size)
        .orderBy(desc(size), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, num_salts.alias("_salts"))
    )
    salts_per_key = coalesce("_salts", lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), salts_per_key)
    )
    replicated_summary = summary.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_summary.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )
