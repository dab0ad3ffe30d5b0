"""Split frames into micro-batches by tick count, in arrival order.

Spark can limit a file stream's micro-batches only by file count or bytes. The queue therefore rewrites
incoming frames as one folder per batch in a single parallel job, and publishes each folder once its
readers have committed the previous one.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, struct, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tickmart.functions.clock import MINUTE_MS, period_index
from tickmart.ingest.frames import valid_ticks
from tickmart.operators.ordering import sort_by_range, spread
from tickmart.operators.running import with_preceding_sum
from tickmart.session import get_shuffle_partitions
from tickmart.sources import files
from tickmart.sources.dataset import read_file_stream
from tickmart.sources.schemas import SCHEMAS
from tickmart.sources.scratch import short_lived_tables
from tickmart.sources.sinks import StreamStarter, for_each_batch
from tickmart.sources.table import Batch

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class FrameQueue:
    """File-backed queue that batches frames by tick count.

    Frames are never split, and a batch ends no later than the frame that brings it to ``batch_ticks`` ticks.
    Only valid ticks are counted, filtered to the ``watched`` symbols if provided.
    """

    spark: SparkSession
    path: str
    batch_ticks: int
    watched: DataFrame | None = None

    def fill(
        self,
        frames: DataFrame,
        readers: Sequence[StreamStarter],
        interval: float | None,
    ) -> StreamingQuery:
        """Start a streaming query that splits incoming frames into batches. Each frame is enqueued exactly once.

        ``readers`` start the queries that consume :meth:`follow`. They run while there are batches to publish.
        """
        return for_each_batch(
            frames, self.path, interval, partial(self._enqueue, readers)
        )

    def follow(self) -> DataFrame:
        """Stream the queued frames one batch at a time, with ``batch_no`` starting at 1."""
        files.make_folder(self.spark, self.path)
        queued = read_file_stream(
            self.spark,
            self.path,
            f"{SCHEMAS['feed_frames']}, batch_no bigint",
            batch_bytes=None,
        )
        return spread(queued, "frame_id")

    def _enqueue(
        self, readers: Sequence[StreamStarter], frames: DataFrame, source_batch: Batch
    ) -> None:
        """Split a source micro-batch into queue batches and publish them one at a time.

        Folders are named by source and queue batch number, so a retry publishes only the missing ones.
        """
        prefix = f"{source_batch.number:010d}-"
        published = files.list_matching_names(
            self.spark, f"{self.path}/{prefix}*.parquet"
        )
        latest = files.get_max_matching_name(self.spark, f"{self.path}/*.parquet")
        first_batch_no = (
            int(latest.removesuffix(".parquet")[len(prefix) :]) + 1 - len(published)
            if latest
            else 1
        )
        with files.temporary_folder(self.spark, self.path, "_draft") as staging_path:
            batch_numbers = self._write_batches(frames, first_batch_no, staging_path)
            with _run_streams(readers) as wait_for_readers:
                for batch_no in batch_numbers:
                    if (name := f"{prefix}{batch_no:010d}.parquet") not in published:
                        wait_for_readers()
                        files.publish_folder(
                            self.spark,
                            f"{staging_path}/batch={batch_no}",
                            f"{self.path}/{name}",
                        )
                wait_for_readers()

    def _write_batches(
        self, frames: DataFrame, first_batch_no: int, staging_path: str
    ) -> range:
        """Write one folder per batch and return the batch numbers.

        Frames are distributed across all tasks regardless of batch size.
        """
        with short_lived_tables(self.spark) as materialize:
            bucketed = materialize(self._with_range(materialize(frames)))
            buckets = bucketed.select("range").distinct().toArrow().sort_by("range")
            batch_numbers = range(first_batch_no, first_batch_no + len(buckets))
            lookup = self.spark.createDataFrame(
                buckets.append_column("batch_no", pa.array(batch_numbers, pa.int64()))
            )
            batched = bucketed.join(lookup, "range").select(
                *frames.columns, "batch_no", col("batch_no").alias("batch")
            )
            partitioned = sort_by_range(
                batched,
                "batch",
                "frame_id",
                partitions=get_shuffle_partitions(self.spark),
            )
            partitioned.write.mode("append").partitionBy("batch").parquet(staging_path)
        return batch_numbers

    def _with_range(self, frames: DataFrame) -> DataFrame:
        ticks = valid_ticks(frames)
        if self.watched is not None:
            ticks = ticks.join(self.watched, "symbol", "left_semi")
        with_counts = frames.join(ticks.groupBy("frame_id").count(), "frame_id", "left")
        minute = period_index(unix_millis("received_at"), MINUTE_MS)
        sort_key = struct("received_at", "frame_id")
        with_offsets = with_preceding_sum(
            with_counts,
            "ticks_before",
            keys=[],
            segment=minute,
            order=sort_key,
            value="count",
        )
        return with_offsets.withColumn(
            "range", floor(col("ticks_before") / self.batch_ticks)
        )


@contextmanager
def _run_streams(readers: Sequence[StreamStarter]) -> Iterator[Callable[[], None]]:
    """Run the queries within the context and yield a function that blocks until they process all available data."""
    queries = []

    def wait_for_readers() -> None:
        for query in queries:
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError("a reader of the queue was stopped")

    with ExitStack() as stack:
        for start_query in readers:
            queries.append(start_query(_POLL_SECONDS))
            stack.callback(queries[-1].stop)
        yield wait_for_readers
