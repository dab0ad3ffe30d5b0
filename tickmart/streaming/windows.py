"""Streaming tumbling, sliding and session window aggregations over trade event time."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_millis,
)

from tickmart.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    date_from_millis,
    period_index,
    trade_date,
)
from tickmart.functions.prices import has_valid_price
from tickmart.operators.running import preceding_rows_window
from tickmart.plans.bar_table import BarTable
from tickmart.sources.table import RETAINED_SNAPSHOTS, Batch, Table
from tickmart.streaming.live_table import LiveTable

ACTIVITY_COLUMNS = ("trade_count", "volume", "high", "low")


class LiveBars(BarTable, LiveTable):
    """Hourly OHLCV bars that are updated by late trades, with no limit on lateness."""


class SlidingActivity(LiveTable):
    """Volume and price range per symbol over windows of length ``steps * step_ms`` that slide every ``step_ms``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        step_ms: int = 5 * MINUTE_MS,
        steps: int = 3,
    ):
        self.table = Table(
            spark,
            path,
            "start_date",
            sort_by=("symbol", "start"),
            kept_states=RETAINED_SNAPSHOTS,
        )
        self.step_ms, self.steps = step_ms, steps

    def add(self, ticks: DataFrame, batch: Batch | int) -> None:
        """Upsert a batch, pre-aggregating per step so that only aggregates are exploded into overlapping windows."""
        step = period_index(col("timestamp"), self.step_ms).alias("step")
        per_step = (
            _add_activity_columns(ticks.filter(has_valid_price()))
            .groupBy("symbol", step)
            .agg(*_activity_aggregations())
        )
        windows = (
            per_step.withColumn(
                "first_step", explode(sequence(col("step") - (self.steps - 1), "step"))
            )
            .withColumn("start", col("first_step") * self.step_ms)
            .withColumn("start_date", date_from_millis(col("start")))
        )
        self.table.upsert(self._total(windows), ["symbol", "start"], batch, self._total)

    def read(self) -> DataFrame:
        """Return one row per symbol and non-empty window."""
        price_spread = (col("high") - col("low")).alias("price_spread")
        window_start = timestamp_millis("start").alias("window_start")
        return self.table.read().select(
            "symbol", window_start, *ACTIVITY_COLUMNS, price_spread
        )

    @staticmethod
    def _total(windows: DataFrame) -> DataFrame:
        return windows.groupBy("symbol", "start", "start_date").agg(
            *_activity_aggregations()
        )


class TradeBursts(LiveTable):
    """Session windows (bursts) per symbol, split by gaps longer than ``pause_ms``. A late trade may merge two sessions.

    Stored sessions are split at midnight, so that a batch rewrites only its own date partitions even if a
    symbol trades continuously. Partial sessions on either side of midnight are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str, pause_ms: int = MINUTE_MS):
        self.table = Table(
            spark,
            path,
            "trade_date",
            sort_by=("symbol", "first_ms"),
            kept_states=RETAINED_SNAPSHOTS,
        )
        self.pause_ms = pause_ms

    def add(self, ticks: DataFrame, batch: Batch | int) -> None:
        """Pre-aggregate ticks into ``pause_ms`` buckets, which cannot span two sessions, then merge and upsert them."""
        intervals = (
            _add_activity_columns(ticks)
            .groupBy(
                "symbol", trade_date(), period_index(col("timestamp"), self.pause_ms)
            )
            .agg(
                F.min("timestamp").alias("first_ms"),
                F.max("timestamp").alias("last_ms"),
                *_activity_aggregations(),
            )
        )
        merge_keys = ["symbol", "trade_date"]
        self.table.upsert(
            self._unite(intervals, merge_keys),
            merge_keys,
            batch,
            partial(self._unite, keys=merge_keys),
        )

    def read(self) -> DataFrame:
        """Return one row per session, including each symbol's latest session, which may still be open."""
        partials = self.table.read().drop("trade_date")
        padded_start = col("first_ms") - self.pause_ms
        padded_end = col("last_ms") + self.pause_ms
        near_midnight = period_index(padded_start, DAY_MS) != period_index(
            padded_end, DAY_MS
        )
        sessions = partials.filter(~near_midnight).unionByName(
            self._unite(partials.filter(near_midnight), ["symbol"])
        )
        return sessions.select(
            "symbol",
            timestamp_millis("first_ms").alias("first_trade_at"),
            timestamp_millis("last_ms").alias("last_trade_at"),
            *ACTIVITY_COLUMNS,
        )

    def _unite(self, intervals: DataFrame, keys: list[str]) -> DataFrame:
        """Merge the intervals in each group that overlap or are at most ``pause_ms`` apart."""
        gap_ms = col("first_ms") - F.max("last_ms").over(
            preceding_rows_window(keys, "first_ms")
        )
        burst_no = count_if("follows_pause").over(
            Window.partitionBy(*keys).orderBy("first_ms")
        )
        return (
            intervals.withColumn("follows_pause", gap_ms > self.pause_ms)
            .withColumn("burst_no", burst_no)
            .groupBy(*keys, "burst_no")
            .agg(
                F.min("first_ms").alias("first_ms"),
                F.max("last_ms").alias("last_ms"),
                *_activity_aggregations(),
            )
            .drop("burst_no")
        )


def _add_activity_columns(ticks: DataFrame) -> DataFrame:
    return ticks.withColumns(
        {"trade_count": lit(1), "high": col("price"), "low": col("price")}
    )


def _activity_aggregations() -> list[Column]:
    return [
        agg_fn(name).alias(name)
        for name, agg_fn in zip(
            ACTIVITY_COLUMNS, (F.sum, F.sum, F.max, F.min), strict=True
        )
    ]
