"""Hourly health metrics for the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickmart.functions.clock import HOUR_MS, period_start
from tickmart.ingest.frames import decode_frames
from tickmart.sources.sinks import upsert_stream
from tickmart.sources.table import RETAINED_SNAPSHOTS, Table
from tickmart.streaming.live_table import REFRESH_SECONDS

FRAME_KINDS = ("trade", "ping", "other", "malformed")


def hourly_frame_counts(frames: DataFrame) -> DataFrame:
    """Aggregate frame counts by kind, and trade frame sizes, per hour of arrival."""
    size = zeroifnull(array_size("elements")).cast("long")
    hour = period_start(unix_millis("received_at"), HOUR_MS)
    return (
        decode_frames(frames)
        .select(hour.alias("window_start"), "kind", size.alias("size"))
        .groupBy("window_start")
        .agg(
            count("*").alias("frame_count"),
            *[
                count_if(col("kind") == kind).alias(f"{kind}_frames")
                for kind in FRAME_KINDS
            ],
            F.sum("size").alias("element_count"),
            F.max("size").alias("largest_frame"),
        )
    )


class FeedHealth:
    """Runs :func:`hourly_frame_counts` as a streaming aggregation. State grows by one small row per hour."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, sort_by=("window_start",), kept_states=RETAINED_SNAPSHOTS
        )

    def start(
        self, frames: DataFrame, interval: float | None = REFRESH_SECONDS
    ) -> StreamingQuery:
        """Consume a stream of frames and upsert the hourly windows updated in each micro-batch."""
        return upsert_stream(
            hourly_frame_counts(frames), self.table, "window_start", interval
        )

    def read(self) -> DataFrame:
        """Return one row per hour with frames, including the current hour."""
        return self.table.read()
