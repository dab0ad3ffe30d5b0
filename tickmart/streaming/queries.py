"""Run each streaming job over all available data in a dataset, writing to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tickmart.marts.staging import with_asset_labels
from tickmart.sources.dataset import follow, load
from tickmart.sources.scratch import create_scratch_folder
from tickmart.streaming.advisor import LiveAdvisor
from tickmart.streaming.alerts import TICKS_PER_RANGE, PriceAlerts, TargetBreaches
from tickmart.streaming.dedup import UniqueTrades
from tickmart.streaming.feed_health import FeedHealth
from tickmart.streaming.windows import LiveBars, SlidingActivity, TradeBursts


def _run_available_now(
    spark: SparkSession, job_type: type, *inputs: DataFrame, **options
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, job_type.__name__), **options)
    job.start(*inputs, interval=None).awaitTermination()
    return job.read()


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLCV bars incrementally, updating earlier bars when late trades arrive."""
    bars = _run_available_now(spark, LiveBars, follow(spark, data_dir, "raw_trades"))
    metrics = (
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trade_count",
        "avg_price",
        "relative_spread",
    )
    return with_asset_labels(bars, load(spark, data_dir, "assets")).select(
        "symbol", "asset_category", "window_start", *metrics
    )


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and price range over 15-minute windows that slide every 5 minutes."""
    return _run_available_now(
        spark, SlidingActivity, follow(spark, data_dir, "raw_trades")
    )


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trades into session windows separated by gaps of more than one minute."""
    return _run_available_now(spark, TradeBursts, follow(spark, data_dir, "raw_trades"))


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by retried inserts from the trade stream."""
    return _run_available_now(
        spark, UniqueTrades, follow(spark, data_dir, "raw_trades")
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, range_ticks: int = TICKS_PER_RANGE
) -> DataFrame:
    """Emit an alert whenever a symbol's price has moved 2% since its last alert."""
    backlog = follow(spark, data_dir, "raw_trades", batch_bytes=None)
    return _run_available_now(spark, PriceAlerts, backlog, range_ticks=range_ticks)


def stream_target_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect live ticks priced outside the current analyst target range."""
    frames = follow(spark, data_dir, "feed_frames")
    targets = load(spark, data_dir, "raw_price_targets")
    return _run_available_now(spark, TargetBreaches, frames, targets)


def stream_live_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest price, upside and consensus rating per symbol from three streams."""
    tables = ("raw_trades", "raw_price_targets", "raw_recommendations")
    return _run_available_now(
        spark, LiveAdvisor, *[follow(spark, data_dir, table) for table in tables]
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trade, ping, other and malformed frames per hour."""
    return _run_available_now(spark, FeedHealth, follow(spark, data_dir, "feed_frames"))
