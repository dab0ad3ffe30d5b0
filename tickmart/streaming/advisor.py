"""Streaming advisor mart, updated from trades, price targets and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tickmart.marts.advisor import current_advice
from tickmart.sources.sinks import upsert_stream
from tickmart.sources.table import RETAINED_SNAPSHOTS, Table
from tickmart.streaming.live_table import REFRESH_SECONDS


class LiveAdvisor:
    """Runs the daily advisor mart's aggregation as a streaming query.

    The state holds the latest trade, target and rating per symbol, so arrival order does not matter and
    analyst data that arrives before a symbol's first trade is not lost.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, sort_by=("symbol",), kept_states=RETAINED_SNAPSHOTS
        )

    def start(
        self,
        ticks: DataFrame,
        targets: DataFrame,
        recommendations: DataFrame,
        interval: float | None = REFRESH_SECONDS,
    ) -> StreamingQuery:
        """Consume the three streams and upsert the symbols updated in each micro-batch."""
        advice = current_advice(ticks, targets, recommendations).select(
            "symbol",
            "current_price",
            timestamp_millis("trade.timestamp").alias("last_trade_at"),
            "target_median",
            "upside_potential_percent",
            "estimated_gain_3m_percent",
            "consensus_rating",
        )
        return upsert_stream(advice, self.table, "symbol", interval)

    def read(self) -> DataFrame:
        """Return one row per symbol that has traded."""
        return self.table.read()
