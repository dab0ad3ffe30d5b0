"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickmart.session import is_local
from tickmart.sources import files

_scope_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory.

    If neither is set, use a temporary directory in local mode and raise ``ValueError`` otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory on shared storage.

    It is deleted when the current :func:`scratch_scope` exits, or on application exit if no scope is active.
    """
    return files.make_temporary_folder(spark, _get_scratch_root(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates the lineage and gives the planner an accurate size. It can then broadcast a table
    below ``spark.sql.autoBroadcastJoinThreshold`` before the other side of a join has been shuffled,
    and fall back to a shuffle join for a larger one.
    """
    return _materialize_to_parquet(
        rows.sparkSession, _get_scratch_root(rows.sparkSession), rows
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose scratch tables are deleted on exit. Scopes can be nested.

    Consume results inside the block, or pass them to the yielded function, which
    materializes them outside the scope::

        with scratch_scope(spark) as materialize_result:
            spikes = materialize_result(price_spikes(ticks))
    """
    parent_dir = _get_scratch_root(spark)
    with files.temporary_folder(spark, parent_dir, "scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield partial(_materialize_to_parquet, spark, parent_dir)
        finally:
            _scope_folder.reset(token)


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame in a new scratch scope and reads it back with ``spark``.

    This moves a micro-batch out of the streaming query's session, where adaptive query execution is disabled.
    """
    with scratch_scope(spark):
        yield partial(_materialize_to_parquet, spark, _get_scratch_root(spark))


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for the duration of the block, unless already cached. Lost partitions are recomputed."""
    if rows.is_cached:
        yield
        return
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    return _scope_folder.get() or get_checkpoint_folder(spark)


def _materialize_to_parquet(
    spark: SparkSession, parent: str, rows: DataFrame
) -> DataFrame:
    if parent == get_checkpoint_folder(spark):
        parent = files.make_temporary_folder(spark, parent, "step")
    path = f"{parent}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
