"""Append-only raw tables, written by ingestion and read by the warehouse."""

from time import time_ns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tickmart.functions.clock import utc_date
from tickmart.ingest import analyst
from tickmart.ingest.frames import (
    QUARANTINE_SCHEMA,
    TICK_SCHEMA,
    rejected_frames,
    valid_ticks,
)
from tickmart.session import configure
from tickmart.sources import files
from tickmart.sources.schemas import SCHEMAS
from tickmart.sources.sinks import append_stream, has_started
from tickmart.sources.table import Table

BATCH_INTERVAL_SECONDS = 2.0
FILE_SORT_COLUMNS = ("symbol", "timestamp")
STORED_TRADES_SCHEMA = (
    f"{TICK_SCHEMA}, batch_no bigint, stored_at timestamp, store_date date"
)


class RawStore:
    """Raw trades, price targets, recommendations and rejected frames under one root folder.

    Rows keep the ID of their source frame or response. Nothing is merged or deduplicated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.trades_path = f"{root}/trades"
        self.quarantine_path = f"{root}/quarantine"
        self.price_targets = Table(
            spark, f"{root}/price_targets", sort_by=("symbol", "last_updated")
        )
        self.recommendations = Table(
            spark, f"{root}/recommendations", sort_by=("symbol", "period")
        )
        # This table's batch number is the compaction watermark: its latest ``stored_at``, in microseconds.
        self._compacted = Table(
            spark,
            f"{root}/compacted_trades",
            "store_date",
            FILE_SORT_COLUMNS,
            clustered=True,
        )

    def create_tables(self) -> None:
        """Create any missing tables, preserving existing rows."""
        files.make_folder(self.spark, self.trades_path)
        files.make_folder(self.spark, self.quarantine_path)
        self.price_targets.create(f"response_id bigint, {SCHEMAS['raw_price_targets']}")
        self.recommendations.create(
            f"response_id bigint, element_pos int, {SCHEMAS['raw_recommendations']}"
        )

    def load_price_targets(self, responses: DataFrame) -> None:
        """Append valid price target responses, skipping response IDs that are already stored."""
        self.price_targets.append(
            analyst.price_targets(_filter_new_responses(self.price_targets, responses))
        )

    def load_recommendations(self, responses: DataFrame) -> None:
        """Append valid recommendation responses, skipping response IDs that are already stored."""
        self.recommendations.append(
            analyst.recommendations(
                _filter_new_responses(self.recommendations, responses)
            )
        )

    def ingest_trades(
        self,
        frames: DataFrame,
        interval: float | None = BATCH_INTERVAL_SECONDS,
        watched: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that appends valid ticks, filtered to the ``watched`` symbols if provided.

        The query resumes where the previous run ended, even after a failure, and writes each tick exactly
        once. ``stored_at`` is the micro-batch timestamp, and batches commit atomically in that order. Warehouse
        builds rely on this ordering, so ``RuntimeError`` is raised if the system clock is behind the latest
        ``stored_at``.
        """
        if (
            has_started(self.spark, self.trades_path)
            and not self._streamed_after(time_ns() // 1000).isEmpty()
        ):
            raise RuntimeError(
                f"the clock is behind the ticks in {self.trades_path}: builds would miss new ones"
            )
        files.make_folder(self.spark, self.trades_path)
        ticks = valid_ticks(_ensure_batch_no(frames), "batch_no")
        if watched is not None:
            ticks = ticks.join(watched, "symbol", "left_semi").select(ticks.columns)
        timestamped = ticks.withColumn("stored_at", current_timestamp()).withColumn(
            "store_date", utc_date("stored_at")
        )
        return append_stream(
            timestamped, self.trades_path, interval, partition_by="store_date"
        )

    def quarantine_rejects(
        self, frames: DataFrame, interval: float | None = BATCH_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start a query that quarantines each fully or partially rejected frame exactly once, with its reasons."""
        files.make_folder(self.spark, self.quarantine_path)
        rejects = rejected_frames(_ensure_batch_no(frames), "batch_no").withColumn(
            "received_date", utc_date("received_at")
        )
        return append_stream(
            rejects, self.quarantine_path, interval, partition_by="received_date"
        )

    def stored_trades(self) -> DataFrame:
        """Return all committed ticks with their write metadata, combining compacted and newer uncompacted data."""
        watermark = self._compacted.last_batch()
        if watermark is None:
            return self._streamed_after(watermark)
        compacted = self._compacted.read().filter(
            col("stored_at") <= _timestamp_literal(watermark)
        )
        return compacted.unionByName(self._streamed_after(watermark))

    def trades(self) -> DataFrame:
        """Return all committed ticks without their write metadata."""
        return self.stored_trades().drop("batch_no", "stored_at", "store_date")

    def quarantine(self) -> DataFrame:
        """Return the rejected frames from all committed batches."""
        return self.spark.read.schema(f"{QUARANTINE_SCHEMA}, batch_no bigint").parquet(
            self.quarantine_path
        )

    def compact(self) -> None:
        """Copy ticks stored since the last compaction into large sorted files, which serve subsequent reads.

        Safe to run concurrently with the collector. The copy is committed only if its row count matches the source.
        """
        watermark = self._compacted.last_batch()
        ticks = self._streamed_after(watermark)
        source_count, new_watermark = ticks.agg(
            count("*"), unix_micros(F.max("stored_at"))
        ).first()

        def validate_row_count(compacted: DataFrame) -> None:
            written_count = compacted.filter(
                col("stored_at") > _timestamp_literal(watermark or 0)
            ).count()
            if written_count != source_count:
                raise RuntimeError(
                    f"compaction wrote {written_count} rows for {source_count}"
                )

        if source_count:
            self._compacted.append(ticks, audit=validate_row_count, batch=new_watermark)

    def _streamed_after(self, micros: int | None) -> DataFrame:
        ticks = self.spark.read.schema(STORED_TRADES_SCHEMA).parquet(self.trades_path)
        if micros is None:
            return ticks
        cutoff = _timestamp_literal(micros)
        return ticks.filter(
            (col("store_date") >= utc_date(cutoff)) & (col("stored_at") > cutoff)
        )


def _timestamp_literal(micros: int) -> Column:
    return timestamp_micros(lit(micros))


def _ensure_batch_no(frames: DataFrame) -> DataFrame:
    """Add a null ``batch_no`` column if it is missing. Only frames read from a ``FrameQueue`` have one."""
    return (
        frames
        if "batch_no" in frames.columns
        else frames.withColumn("batch_no", lit(None).cast("bigint"))
    )


def _filter_new_responses(table: Table, responses: DataFrame) -> DataFrame:
    return (
        responses.join(table.read(), "response_id", "left_anti")
        if table.folders()
        else responses
    )
