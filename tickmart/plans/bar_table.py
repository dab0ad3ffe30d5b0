"""Hourly bars maintained by incremental merges instead of a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickmart.functions.clock import trade_window, utc_date
from tickmart.operators.bars import (
    summary_merge_aggregates,
    finalize_bars,
    summarize_ticks,
)
from tickmart.sources.table import RETAINED_SNAPSHOTS, Batch, Table


class BarTable:
    """Bar summaries partitioned by day, with at most 24 rows per symbol in each partition.

    New ticks are aggregated and merged into the stored summaries, so historical ticks are never
    rescanned and a late trade updates its hourly bar regardless of its age.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            "trade_date",
            sort_by=("symbol", "window_start"),
            kept_states=RETAINED_SNAPSHOTS,
        )

    def add(self, ticks: DataFrame, batch: Batch | int) -> None:
        """Idempotently merge the ticks of one run or batch. Batch numbers must increase for each writer."""
        run_id = lit(Batch.of(batch).number)
        summaries = summarize_ticks(ticks, "symbol", trade_window()).withColumns(
            {
                "first_run": run_id,
                "last_run": run_id,
                "trade_date": utc_date("window_start"),
            }
        )
        self.table.upsert(
            summaries, ["symbol", "window_start"], batch, _merge_summaries
        )

    def read(self) -> DataFrame:
        """Return the bars, with the first and last run that contributed a trade to each."""
        return finalize_bars(self.table.read())


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("symbol", "window_start", "trade_date").agg(
        *summary_merge_aggregates(),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run")
    )
