"""Batch backfill of raw trades from archived feed frames."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tickmart.functions.clock import ingest_date, utc_date
from tickmart.ingest.frames import valid_ticks
from tickmart.session import configure
from tickmart.sources import files
from tickmart.sources.schemas import SCHEMAS
from tickmart.sources.table import Table, collect_partition_values

# JSON timestamps default to millisecond precision, which would truncate the frames' arrival times.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def archive_frames(frames: DataFrame, archive_path: str) -> None:
    """Append unmodified frames to a JSON Lines archive partitioned by ``received_date``.

    Frames already in their partition are skipped, so repeated or interrupted runs create no duplicates.
    """
    files.make_folder(frames.sparkSession, archive_path)
    incoming = frames.withColumn("received_date", utc_date("received_at"))
    partition_filter = (
        col("received_date")
        .cast("string")
        .isin(collect_partition_values(incoming, "received_date"))
    )
    archived = read_archive(frames.sparkSession, archive_path).filter(partition_filter)
    incoming = incoming.join(archived, "frame_id", "left_anti").hint(
        "rebalance", "received_date"
    )
    incoming.write.mode("append").partitionBy("received_date").json(
        archive_path, timestampFormat=ARCHIVE_TIME_FORMAT
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read archived frames, failing fast on malformed records to prevent silent data loss."""
    reader = configure(spark).read.schema(
        f"{SCHEMAS['feed_frames']}, received_date date"
    )
    return reader.json(
        archive_path, mode="FAILFAST", timestampFormat=ARCHIVE_TIME_FORMAT
    )


def backfill_trades(
    spark: SparkSession,
    archive_path: str,
    trades_path: str,
    days: Sequence[date] | None = None,
) -> Table:
    """Load the archive's valid ticks into a table partitioned by ``ingest_date``.

    If ``days`` is given, only those partitions are read and overwritten. Trade IDs are derived from the
    frames, so a replay produces the same rows as the streaming job or an earlier load.
    """
    table = Table(
        spark, trades_path, partition_by="ingest_date", sort_by=("symbol", "timestamp")
    )
    frames = read_archive(spark, archive_path)
    if days is None:
        table.replace(valid_ticks(frames).select("*", ingest_date()))
    else:
        selected_frames = frames.filter(col("received_date").isin(list(days)))
        table.replace_partitions(
            valid_ticks(selected_frames).select("*", ingest_date()), days
        )
    return table


def summarize_daily_loads(ticks: DataFrame) -> DataFrame:
    """Summarize backfilled ticks by ingest date and symbol, for reconciliation with the live table."""
    return ticks.groupBy("ingest_date", "symbol").agg(
        count("*").alias("tick_count"),
        count_distinct("frame_id").alias("frame_count"),
        F.sum("volume").alias("volume"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
