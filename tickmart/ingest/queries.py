"""One-off ingestion jobs over a dataset, each writing to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tickmart.ingest import analyst, assets, collector, frames
from tickmart.ingest.raw_store import RawStore
from tickmart.sources.dataset import follow, load, load_payloads, table_path
from tickmart.sources.scratch import create_scratch_folder
from tickmart.sources.table import Table

MIN_BACKLOG_BATCH_TICKS = 100


def _run_collector(spark: SparkSession, data_dir: str, **options) -> RawStore:
    paths = [
        table_path(data_dir, name)
        for name in ("feed_frames", "target_responses", "rating_responses")
    ]
    return collector.run_collector(
        spark,
        collector.CollectorSettings(
            create_scratch_folder(spark, "raw"), *paths, **options
        ),
    )


def collector_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector for every watchlist symbol and summarize the stored rows."""
    return collector.summarize_stored_symbols(
        _run_collector(
            spark, data_dir, watchlists_path=table_path(data_dir, "watchlists")
        )
    )


def collector_backlog_drain(
    spark: SparkSession, data_dir: str, batch_ticks: int | None = None
) -> DataFrame:
    """Drain the frame backlog in batches sized by tick count, and return tick and reject counts per frame."""
    if batch_ticks is None:
        batch_ticks = max(
            MIN_BACKLOG_BATCH_TICKS,
            -(-load(spark, data_dir, "feed_frames").count() // 3),
        )
    return collector.summarize_stored_frames(
        _run_collector(
            spark, data_dir, symbols=collector.ALL_SYMBOLS, batch_ticks=batch_ticks
        )
    )


def stream_ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed frames into the raw trades table and return its rows."""
    store = RawStore(spark, create_scratch_folder(spark, "raw"))
    store.ingest_trades(
        follow(spark, data_dir, "feed_frames"), interval=None
    ).awaitTermination()
    return store.trades()


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feed frames in batch mode and return the valid ticks without writing them (a dry run)."""
    return frames.valid_ticks(load_payloads(spark, data_dir, "feed_frames"))


def frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine fully or partially rejected frames and return each reject with its reason."""
    quarantine = Table(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.append(
        frames.rejected_frames(load_payloads(spark, data_dir, "feed_frames"))
    )
    return frames.list_rejects(quarantine.read())


def load_price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid price target responses to their raw table and return its rows."""
    store = RawStore(spark, create_scratch_folder(spark, "raw"))
    store.load_price_targets(load_payloads(spark, data_dir, "target_responses"))
    return store.price_targets.read()


def load_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid recommendation responses to their raw table and return its rows."""
    store = RawStore(spark, create_scratch_folder(spark, "raw"))
    store.load_recommendations(load_payloads(spark, data_dir, "rating_responses"))
    return store.recommendations.read()


def analyst_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily analyst request outcomes: loaded, rate-limited, failed or rejected."""
    return analyst.summarize_fetch_outcomes(
        load_payloads(spark, data_dir, "target_responses"),
        load_payloads(spark, data_dir, "rating_responses"),
    )


def load_dim_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV asset list into a dimension table, with the key check result for each row."""
    dimension = Table(spark, create_scratch_folder(spark, "dim_assets"))
    assets.load_asset_dimension(dimension, load(spark, data_dir, "asset_csv_lines"))
    return dimension.read()
