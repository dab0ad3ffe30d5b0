"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickmart.llm import arrays
from tickmart.operators.joins import broadcast_if_small
from tickmart.session import configure, settings, get_shuffle_partitions
from tickmart.sources.scratch import materialize, scratch_scope

VECTOR_PARTS = 64
VECTOR_SCHEMA = "part int, values binary"
BATCH_BYTES = 2 * 2**20

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once it is materialized to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    configure(docs.sparkSession)
    return docs.filter(isnotnull("doc_id"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select non-null ``doc_id``, ``text`` (empty if null) and ``extra_cols`` only, to avoid name collisions."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row with the maximum text for each ``doc_id``. Only texts with duplicate ids are shuffled."""
    valid_docs = drop_null_ids(docs)
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.count():
        return valid_docs
    ids = broadcast_if_small(materialize(duplicate_ids))
    deduped = (
        valid_docs.join(ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(struct("*"), text_or_empty()))
    )
    return valid_docs.join(ids, "doc_id", "left_anti").unionByName(
        deduped.toDF("id", "row").select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample at most ``max_docs`` labelled documents by id hash and return their texts and labels."""
    matched_labels = labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return select_texts(docs).join(
        broadcast(matched_labels.orderBy(xxhash64("doc_id")).limit(max_docs)), "doc_id"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope for an operator, with shuffle files cleaned up after each step."""
    with settings(configure(spark), _STEP_SETTINGS), scratch_scope(
        spark
    ) as persist_result:
        yield persist_result


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` for jobs run in this context. Rows are never split.

    The default allows 64 MB per batch, and several copies of each batch are held outside the executor heap.
    """
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def frees_memory(task: Task) -> Task:
    """Decorate a ``mapInArrow`` function to release its working memory to the OS when it finishes.

    Workers are reused, so the NumPy and Arrow allocators would otherwise each retain memory from earlier
    steps. Both use the system allocator during the task, so either can reuse memory freed by the other.
    """

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        original_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        original_pool.release_unused()
        pa.set_memory_pool(system_pool)
        try:
            yield from task(batches)
        finally:
            # release_unused() acts on the current default pool, so call it before restoring the original.
            system_pool.release_unused()
            pa.set_memory_pool(original_pool)

    return wrapper


def bucket_count(spark: SparkSession, total_size: int | None, bucket_size: int) -> int:
    """Return the number of hash buckets needed for ``total_size``, with at least one per shuffle partition."""
    return max(-(-(total_size or 0) // bucket_size), get_shuffle_partitions(spark))


def apply_per_bucket(
    df: DataFrame, num_buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Repartition by the zero-based ``bucket`` column and apply ``func`` to each bucket in its own task."""

    @frees_memory
    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket_batches := list(batches):
            yield from func(pa.Table.from_batches(bucket_batches)).to_batches()

    return (
        df.repartitionById(num_buckets, "bucket")
        .drop("bucket")
        .mapInArrow(process_bucket, schema)
    )


def split_vector(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's vector into ``VECTOR_SCHEMA`` rows for :func:`sum_vectors`."""
    bounds = np.linspace(0, len(vector), VECTOR_PARTS + 1).astype(np.int64)
    values = arrays.to_binary_array(vector.astype(np.float32), 4 * bounds)
    return pa.record_batch(
        {"part": np.arange(VECTOR_PARTS, dtype=np.int32), "values": values}
    )


def sum_vectors(parts: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task vectors on the executors and collect only the result, a vector of fixed ``length``.

    Uses two-level aggregation when there are more partitions than vector parts, to keep full parallelism.
    """

    def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(
                batch["part"].to_pylist(), batch["values"], strict=True
            ):
                sums[part] = sums.get(part, 0) + np.frombuffer(
                    values.as_buffer(), np.float32
                ).astype(np.float64)
        for part, total in sums.items():
            yield pa.record_batch(
                {
                    "part": np.int32([part]),
                    "values": [total.astype(np.float32).tobytes()],
                }
            )

    num_salts = -(-get_shuffle_partitions(parts.sparkSession) // VECTOR_PARTS)
    if num_salts > 1:
        salted = parts.withColumn("lane", spark_partition_id() % num_salts)
        parts = salted.repartition("part", "lane").mapInArrow(sum_parts, VECTOR_SCHEMA)
    sums = sorted(
        parts.repartition("part").mapInArrow(sum_parts, VECTOR_SCHEMA).collect()
    )
    return np.frombuffer(
        b"".join(values for _, values in sums) or bytes(4 * length), np.float32
    )
