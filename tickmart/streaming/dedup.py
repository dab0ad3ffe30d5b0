"""Remove duplicates caused by retried inserts from the trade stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickmart.functions.clock import trade_date
from tickmart.operators.joins import semi_join_by_hash
from tickmart.sources.scratch import short_lived_tables
from tickmart.sources.table import RETAINED_SNAPSHOTS, Batch, Table
from tickmart.streaming.live_table import LiveTable

TRADE_COLUMNS = ["trade_id", "symbol", "price", "volume", "timestamp", "conditions"]


class UniqueTrades(LiveTable):
    """Deduplicates trades. Rows that differ only in ``ingested_at`` are duplicates, however far apart they arrive.

    ``dropDuplicates`` would grow the state store without bound and shuffle all duplicates of a trade to one
    task. Duplicates share a symbol and trade time, so each batch looks up its trade IDs only in the stored
    symbol and time ranges that it covers, and compares full rows only where an ID matches.
    """

    ignores_repeats = True

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            "trade_date",
            sort_by=("symbol", "timestamp"),
            kept_states=RETAINED_SNAPSHOTS,
        )

    def add(self, ticks: DataFrame, batch: Batch | int) -> None:
        """Append the batch's distinct trades that are not already in the table."""
        if self.table.has_batch(batch):
            return
        trades = ticks.select(TRADE_COLUMNS).distinct().select("*", trade_date())
        with short_lived_tables(self.table.spark) as materialize_temp:
            if self.table.folders():
                trades = materialize_temp(trades)
                existing_ids = self._stored_near(trades).select(
                    "trade_id", "symbol", "timestamp", "trade_date"
                )
                matched_ids = materialize_temp(
                    semi_join_by_hash(existing_ids, trades, "trade_id")
                )
                matched_trades = semi_join_by_hash(
                    self._stored_near(matched_ids), matched_ids, "trade_id"
                )
                trades = trades.join(matched_trades, TRADE_COLUMNS, "left_anti")
            self.table.append(trades, batch=batch)
        self.table.consolidate()

    def read(self) -> DataFrame:
        """Return the deduplicated trades."""
        return self.table.read().select(TRADE_COLUMNS)

    def _stored_near(self, trades: DataFrame) -> DataFrame:
        """Read stored rows in the symbol range and per-day time ranges of ``trades``, using predicate pushdown."""
        bounds = [
            agg_fn(column)
            for column in ("timestamp", "symbol")
            for agg_fn in (F.min, F.max)
        ]
        daily_bounds = (
            trades.groupBy(col("trade_date").cast("string")).agg(*bounds).collect()
        )
        if not daily_bounds:
            return self.table.read([])
        days, starts, ends, min_symbols, max_symbols = zip(*daily_bounds, strict=True)
        time_filter = " OR ".join(
            f"timestamp >= {a} AND timestamp <= {b}"
            for a, b in zip(starts, ends, strict=True)
        )
        symbol_filter = col("symbol").between(min(min_symbols), max(max_symbols))
        return self.table.read(days).filter(time_filter).filter(symbol_filter)
