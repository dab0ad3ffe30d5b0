"""Collector job: load analyst data for the watched stocks, then ingest watched trades until stopped."""

import logging
from dataclasses import dataclass
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, zeroifnull

from tickmart.ingest.frame_queue import FrameQueue
from tickmart.ingest.raw_store import BATCH_INTERVAL_SECONDS, RawStore
from tickmart.ingest.watchlists import get_watched_symbols
from tickmart.operators.stacking import union_by_name
from tickmart.session import run_concurrently
from tickmart.sources.dataset import (
    DEFAULT_BATCH_BYTES,
    read_files,
    read_payloads,
    stream_files,
)
from tickmart.sources.scratch import materialize
from tickmart.sources.sinks import StreamStarter, has_started, run_streams_until_stopped

log = logging.getLogger(__name__)

ALL_SYMBOLS = "*"


@dataclass(frozen=True)
class CollectorSettings:
    """Paths, watched symbols and batching options for the collector.

    The watched symbols come from ``symbols`` (a comma-separated list), a watchlists table, or both;
    ``*`` selects all symbols. Incomplete settings raise ``ValueError`` before anything is created.

    By default, a micro-batch reads up to about ``batch_bytes`` of input files. If ``batch_ticks`` is set,
    frames instead go through a :class:`FrameQueue`, which sorts them and splits them into batches of that
    many ticks, at the cost of a second copy of the data and a Spark job per batch. The value of
    ``batch_ticks`` may change between runs, but it cannot be enabled or disabled after the first run.
    """

    raw_root: str
    frames_path: str
    target_responses_path: str
    rating_responses_path: str
    symbols: str | None = None
    watchlists_path: str | None = None
    batch_interval: float = BATCH_INTERVAL_SECONDS
    file_format: str = "parquet"
    batch_bytes: int = DEFAULT_BATCH_BYTES
    batch_ticks: int | None = None

    def __post_init__(self) -> None:
        required = (
            "raw_root",
            "frames_path",
            "target_responses_path",
            "rating_responses_path",
        )
        missing = [name for name in required if not (getattr(self, name) or "").strip()]
        if not (self.symbols or "").strip() and not self.watchlists_path:
            missing.append("symbols or watchlists_path")
        if missing:
            raise ValueError(f"missing collector settings: {', '.join(missing)}")
        for name in ("batch_interval", "batch_bytes", "batch_ticks"):
            if getattr(self, name) is not None and getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")


def run_collector(
    spark: SparkSession, settings: CollectorSettings, stop: Event | None = None
) -> RawStore:
    """Ingest until ``stop`` is set, drain the pending frames, and return the raw store.

    Without ``stop``, only the data already available is processed. Rejected frames are quarantined.
    """
    store = RawStore(spark, settings.raw_root)
    queue_path = f"{settings.raw_root}/queue"
    has_queue = has_started(spark, queue_path)
    has_trades = has_started(spark, store.trades_path)
    if (has_queue or has_trades) and has_queue != (settings.batch_ticks is not None):
        raise ValueError(
            f"{settings.raw_root} was started {'with' if has_queue else 'without'} batch_ticks"
        )
    store.create_tables()
    watched = (
        None
        if settings.symbols == ALL_SYMBOLS
        else materialize(get_watched_symbols(_load_watchlists(spark, settings)))
    )

    def read_watched_responses(path: str, table: str) -> DataFrame:
        responses = read_payloads(spark, path, table, settings.file_format)
        if watched is None:
            return responses
        return responses.join(
            watched, col("request_symbol") == col("symbol"), "left_semi"
        )

    run_concurrently(
        spark,
        lambda: store.load_price_targets(
            read_watched_responses(settings.target_responses_path, "target_responses")
        ),
        lambda: store.load_recommendations(
            read_watched_responses(settings.rating_responses_path, "rating_responses")
        ),
    )
    log.info("analyst data is loaded; storing trades from %s", settings.frames_path)

    def build_readers(frames: DataFrame) -> list[StreamStarter]:
        return [
            partial(store.ingest_trades, frames, watched=watched),
            partial(store.quarantine_rejects, frames),
        ]

    stream_frames = partial(
        stream_files, spark, settings.frames_path, "feed_frames", settings.file_format
    )
    if settings.batch_ticks is None:
        streams = build_readers(stream_frames(settings.batch_bytes))
    else:
        queue = FrameQueue(spark, queue_path, settings.batch_ticks, watched)
        queue_readers = build_readers(queue.follow())
        if has_queue:
            # Drain batches queued by a previous run, even if no new files arrive.
            run_streams_until_stopped(queue_readers, settings.batch_interval, stop=None)
        streams = [partial(queue.fill, stream_frames(batch_bytes=None), queue_readers)]
    run_streams_until_stopped(streams, settings.batch_interval, stop)
    return store


def summarize_stored_frames(store: RawStore) -> DataFrame:
    """Return the batch number, tick count and reject count for each frame that produced a stored row."""
    ticks = store.stored_trades().select(
        "frame_id", "batch_no", lit(1).alias("tick_count")
    )
    rejects = store.quarantine().select(
        "frame_id", "batch_no", size("rejects").alias("reject_count")
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in ("tick_count", "reject_count")
    ]
    return union_by_name([ticks, rejects]).groupBy("frame_id", "batch_no").agg(*totals)


def summarize_stored_symbols(store: RawStore) -> DataFrame:
    """Return the row count and first and last ingestion times per raw table and symbol."""
    tables = {
        "trades": store.trades(),
        "price_targets": store.price_targets.read(),
        "recommendations": store.recommendations.read(),
    }
    labelled_dfs = [
        df.select(lit(name).alias("table_name"), "symbol", "ingested_at")
        for name, df in tables.items()
    ]
    return (
        union_by_name(labelled_dfs)
        .groupBy("table_name", "symbol")
        .agg(
            count("*").alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def _load_watchlists(spark: SparkSession, settings: CollectorSettings) -> DataFrame:
    watchlists = spark.range(1, numPartitions=1).select(
        col("id").alias("watchlist_id"), lit(settings.symbols or "").alias("symbols")
    )
    if settings.watchlists_path:
        watchlists = watchlists.unionByName(
            read_files(
                spark, settings.watchlists_path, "watchlists", settings.file_format
            )
        )
    return watchlists
