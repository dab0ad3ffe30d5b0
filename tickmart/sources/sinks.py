"""Exactly-once streaming sinks.

``interval`` is the trigger interval in seconds. With ``None``, the query processes all available
input and then stops. The checkpoint is stored inside the output directory, so a table always stays
together with its progress metadata.
"""

import json
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickmart.sources import files
from tickmart.sources.scratch import cached
from tickmart.sources.table import NUMBERED_RUNS_WRITER_ID, Batch, Table

STOP_POLL_SECONDS = 0.25

StreamStarter = Callable[[float | None], StreamingQuery]


def append_stream(
    df: DataFrame, path: str, interval: float | None, *, partition_by: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet directory. Readers see a micro-batch only after it is committed."""
    return _build_stream_writer(df, path, interval).start(
        path, "parquet", "append", partition_by
    )


def for_each_batch(
    df: DataFrame,
    path: str,
    interval: float | None,
    write_batch: Callable[[DataFrame, Batch], None],
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, which must be idempotent and skip batches it has already written.

    The batch's writer ID is the streaming query ID, which is stable for the lifetime of the checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_metadata = json.loads(
            files.read_text(df.sparkSession, f"{path}/_checkpoint/metadata")
        )
        write_batch(batch_df, Batch(batch_id, query_metadata["id"]))

    return (
        _build_stream_writer(df, path, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def has_started(spark: SparkSession, path: str) -> bool:
    """Return whether a streaming query writing to ``path`` has ever been started."""
    return files.is_file(spark, f"{path}/_checkpoint/metadata")


def require_single_stream_writer(table: Table, batch: Batch) -> None:
    """Raise ``RuntimeError`` if another stream has written to ``table``.

    A second stream, such as one restarted after losing its checkpoint, would write duplicate rows.
    """
    if other_ids := table.writers() - {batch.writer, NUMBERED_RUNS_WRITER_ID}:
        raise RuntimeError(
            f"{table.path} was written by another stream ({', '.join(other_ids)}); build a new table"
        )


def upsert_stream(
    aggregates: DataFrame, table: Table, key: str, interval: float | None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting each micro-batch's updated rows."""

    def upsert_batch(updates: DataFrame, batch: Batch) -> None:
        with cached(updates):
            # Force evaluation even for a replayed batch: aggregation state is only saved if the batch is computed.
            updates.count()
            table.upsert(updates, [key], batch)

    return for_each_batch(aggregates, table.path, interval, upsert_batch)


def run_streams_until_stopped(
    starters: Sequence[StreamStarter], interval: float, stop: Event | None
) -> None:
    """Run streams concurrently until ``stop`` is set, then drain pending input. If ``stop`` is ``None``, only drain.

    Streams are drained in the given order, so one can feed the next. Draining uses the ``availableNow``
    trigger, which terminates even while input keeps arriving, unlike waiting for the stream to become idle.
    """
    if stop is not None:
        with ExitStack() as stack:
            queries = []
            for start_stream in starters:
                queries.append(start_stream(interval))
                stack.callback(queries[-1].stop)
            while all(query.isActive for query in queries) and not stop.is_set():
                time.sleep(STOP_POLL_SECONDS)
            for query in queries:
                if not query.isActive:
                    query.awaitTermination()
    for start_stream in starters:
        start_stream(None).awaitTermination()


def _build_stream_writer(
    df: DataFrame, path: str, interval: float | None
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{int(interval * 1000)} milliseconds")
