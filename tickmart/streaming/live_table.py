"""Base class for jobs that consume the trade stream."""

import logging
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickmart.functions.clock import has_valid_trade_time
from tickmart.sources.sinks import for_each_batch, require_single_stream_writer
from tickmart.sources.table import RETAINED_SNAPSHOTS, Batch, Table

log = logging.getLogger(__name__)

REFRESH_SECONDS = 60.0


class LiveTable(ABC):
    """A table that merges batches of ticks with exactly-once semantics.

    Numbered batch runs and a single stream may both write to it, e.g. to backfill it before streaming starts.
    """

    table: Table
    # Whether redelivered ticks leave the table unchanged.
    ignores_repeats = False

    @abstractmethod
    def add(self, ticks: DataFrame, batch: Batch | int) -> None:
        """Merge one batch, unless its writer has already committed it."""

    def start(
        self, ticks: DataFrame, interval: float | None = REFRESH_SECONDS
    ) -> StreamingQuery:
        """Consume raw ticks, triggering every ``interval`` seconds. With ``None``, process available data and stop.

        A tick with an invalid trade time would fail its micro-batch on every restart, so it is dropped and
        counted in :meth:`notices`.
        """
        return for_each_batch(ticks, self.table.path, interval, self._take)

    def notices(self) -> DataFrame:
        """Return the counts of ticks with data quality issues, by ``reason``."""
        self._notices.create("reason string, tick_count bigint")
        return self._notices.read()

    @cached_property
    def _notices(self) -> Table:
        return Table(
            self.table.spark,
            f"{self.table.path}/_notices",
            kept_states=RETAINED_SNAPSHOTS,
        )

    def _take(self, ticks: DataFrame, batch: Batch) -> None:
        if not self.ignores_repeats:
            require_single_stream_writer(self.table, batch)
        self._notice("outside_calendar", ticks.filter(~has_valid_trade_time()), batch)
        self.add(ticks.filter(has_valid_trade_time()), batch)

    def _notice(self, reason: str, ticks: DataFrame, batch: Batch) -> None:
        def sum_by_reason(counts: DataFrame) -> DataFrame:
            return counts.groupBy("reason").agg(F.sum("tick_count").alias("tick_count"))

        if count := ticks.count():
            log.warning(
                "%s: %d ticks of batch %d are %s",
                self.table.path,
                count,
                batch.number,
                reason,
            )
            notice = (
                self.table.spark.range(count, count + 1)
                .select(lit(reason), "id")
                .toDF("reason", "tick_count")
            )
            self._notices.upsert(
                notice,
                ["reason"],
                batch._replace(writer=f"{batch.writer} {reason}"),
                sum_by_reason,
            )
