"""A live tick table with a retention window, an archive for expired ticks, and aggregates over both."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickmart.functions.clock import ingest_date
from tickmart.ingest.raw_store import FILE_SORT_COLUMNS
from tickmart.operators.bars import ordered_trade
from tickmart.operators.stacking import union_by_name
from tickmart.plans.bar_table import BarTable
from tickmart.session import run_concurrently
from tickmart.sources.table import RETAINED_SNAPSHOTS, Table

RETENTION_DAYS = 30


class RetainedTicks:
    """Tick storage that moves ``live`` partitions to ``archive`` at ``keep_days`` behind the latest ingestion date.

    Hourly ``bars`` and latest ``prices`` are merged incrementally from each run's ticks, so late trades
    update them without reading the archive.
    """

    def __init__(self, spark: SparkSession, root: str, keep_days: int = RETENTION_DAYS):
        if keep_days < 1:
            raise ValueError("keep_days must be at least 1")
        self.spark, self.keep_days = spark, keep_days
        self.live = Table(
            spark,
            f"{root}/live",
            "ingest_date",
            FILE_SORT_COLUMNS,
            kept_states=RETAINED_SNAPSHOTS,
        )
        self.archive = Table(spark, f"{root}/archive", "ingest_date", FILE_SORT_COLUMNS)
        self.bars = BarTable(spark, f"{root}/bars")
        self.prices = Table(
            spark, f"{root}/prices", sort_by=("symbol",), kept_states=RETAINED_SNAPSHOTS
        )

    def add(self, ticks: DataFrame, run: int) -> None:
        """Load one run's ticks and archive expired partitions. Replaying a run skips completed writes."""
        # A crash can leave archived partitions in the live table; drop them before appending rows to them.
        self._expire()
        latest_trades = _get_latest_trades(
            ticks.select("symbol", ordered_trade().alias("trade"))
        )
        run_concurrently(
            self.spark,
            lambda: self.live.has_batch(run)
            or self.live.append(ticks.select("*", ingest_date()), batch=run),
            lambda: self.bars.add(ticks, run),
            lambda: self.prices.upsert(
                latest_trades, ["symbol"], run, _get_latest_trades
            ),
        )
        self._expire()

    def per_symbol(self) -> DataFrame:
        """Return live and archived tick counts, all-time totals and the latest price for each symbol."""
        dfs = [
            self.live.read().select("symbol", col("ingested_at").alias("live_at")),
            self.archive.read().select("symbol", lit(True).alias("archived")),
            self.bars.read().select("symbol", "trade_count", "volume"),
            self.prices.read().select("symbol", "trade.price"),
        ]
        return (
            union_by_name(dfs)
            .groupBy("symbol")
            .agg(
                count("live_at").alias("live_count"),
                count("archived").alias("archived_count"),
                F.min("live_at").alias("oldest_live_at"),
                count("trade_count").alias("bar_count"),
                F.sum("trade_count").alias("trade_count"),
                F.sum("volume").alias("total_volume"),
                F.max("price").alias("current_price"),
            )
        )

    def _expire(self) -> None:
        run = self.live.last_batch()
        if run is None:
            return
        live_dates = sorted(map(date.fromisoformat, self.live.partitions()))
        expired_dates = [
            day for day in live_dates if (live_dates[-1] - day).days >= self.keep_days
        ]
        if (
            not self.archive.exists()
            or expired_dates
            and not self.archive.has_batch(run)
        ):
            self.archive.append(self.live.read(expired_dates), batch=run)
        if expired_dates:
            self.live.replace_partitions(self.live.read([]), expired_dates)


def _get_latest_trades(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol").agg(F.max("trade").alias("trade"))
