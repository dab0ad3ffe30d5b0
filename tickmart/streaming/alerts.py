"""Streaming alerts for price moves since the last alert and for trades outside the analyst target range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    isnan,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickmart.functions.clock import ingest_date, trade_time, has_valid_trade_time
from tickmart.functions.prices import has_valid_price
from tickmart.ingest.frames import valid_ticks
from tickmart.ingest.raw_store import BATCH_INTERVAL_SECONDS
from tickmart.marts.advisor import latest_targets
from tickmart.operators.anchors import Band, anchor_moves
from tickmart.operators.ordering import with_position
from tickmart.operators.running import with_preceding_sum
from tickmart.sources.scratch import materialize, short_lived_tables
from tickmart.sources.sinks import append_stream
from tickmart.sources.table import RETAINED_SNAPSHOTS, Batch, Table
from tickmart.streaming.live_table import LiveTable

ARRIVAL_ORDER = ("ingested_at", "timestamp", "trade_id")
TICKS_PER_RANGE = 1_000_000_000

_ANCHOR_SCHEMA = (
    "symbol string, price double, alert_count bigint, timestamp bigint, "
    "last_arrival struct<ingested_at: timestamp, timestamp: bigint, trade_id: string>"
)
_BREACH_SCHEMA = (
    "frame_id bigint, tick_pos int, symbol string, trade_timestamp timestamp, price double, "
    "target_low double, target_high double, side string"
)


class PriceAlerts(LiveTable):
    """Emits an alert when a symbol's price leaves the band around its anchor, the price at its last alert.

    Ticks are processed in arrival order, and a tick with an earlier event time than one already seen is ignored.
    State between batches is one stored row per symbol. Within a batch even a single symbol is parallelised
    across tasks, which keyed streaming state does not allow.

    Landed files may be out of arrival order, so the source must deliver all available files in one micro-batch.
    It is split here into ingestion-time ranges of about ``range_ticks`` ticks, each committed separately.
    Ticks that land after later arrivals were processed are evaluated when they land, and counted in :meth:`notices`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        up: float = 1.02,
        down: float = 0.98,
        range_ticks: int = TICKS_PER_RANGE,
    ):
        self.table = Table(
            spark,
            f"{path}/alerts",
            sort_by=("symbol", "alert_no"),
            kept_states=RETAINED_SNAPSHOTS,
        )
        self.anchors = Table(spark, f"{path}/anchors", kept_states=RETAINED_SNAPSHOTS)
        self.band = Band(up, down)
        self.range_ticks = range_ticks

    def add(self, ticks: DataFrame, batch: Batch | int) -> None:
        """Process a batch one ingestion-time range at a time. A replay resumes after the last committed range."""
        self.anchors.create(_ANCHOR_SCHEMA)
        priced_ticks = ticks.filter(has_valid_price() & ~isnan("price")).select(
            "symbol", *ARRIVAL_ORDER, "price"
        )
        with short_lived_tables(self.table.spark) as materialize_temp:
            # Sorting enables data skipping, so each range avoids scanning the rest of the backlog.
            staged = materialize_temp(priced_ticks.sortWithinPartitions("ingested_at"))
            for part, bounds in enumerate(self._ranges(staged) or [(0, 0)]):
                in_range = col("ingested_at").between(
                    *[timestamp_micros(lit(bound)) for bound in bounds]
                )
                self._judge(
                    staged.filter(in_range), Batch.of(batch)._replace(part=part)
                )

    def read(self) -> DataFrame:
        """Return all alerts so far, numbered from 1 within each symbol."""
        return self.table.read()

    def _ranges(self, ticks: DataFrame) -> list[tuple[int, int]]:
        """Return each range's min and max ``ingested_at`` in microseconds. Equal timestamps share a range."""
        counts = ticks.groupBy("ingested_at").count()
        offsets = with_preceding_sum(
            counts,
            "before",
            keys=[],
            segment=ingest_date(),
            order="ingested_at",
            value="count",
        )
        bounds = [unix_micros(agg_fn("ingested_at")) for agg_fn in (F.min, F.max)]
        ranges = offsets.groupBy(floor(col("before") / self.range_ticks)).agg(*bounds)
        return sorted(row[1:] for row in ranges.collect())

    def _judge(self, ticks: DataFrame, batch: Batch) -> None:
        """Append the range's alerts, then update the anchors. A replay skips any write already committed."""
        if self.anchors.has_batch(batch):
            return
        anchors = self.anchors.read()
        ticks_with_state = ticks.join(
            anchors.select("symbol", "last_arrival"), "symbol"
        )
        self._notice(
            "behind_arrival",
            ticks_with_state.filter(struct(*ARRIVAL_ORDER) < col("last_arrival")),
            batch,
        )
        # A stored anchor acts as its symbol's first tick: its ingested_at is null, so it sorts first.
        arrivals = ticks.unionByName(
            anchors.drop("alert_count"), allowMissingColumns=True
        )
        with short_lived_tables(self.table.spark) as materialize_temp:
            ordered = materialize_temp(
                with_position(
                    arrivals.drop("last_arrival"), "symbol", *ARRIVAL_ORDER
                ).drop("ingested_at")
            )
            moves = materialize_temp(
                anchor_moves(ordered, self.band)
                .join(anchors.select("symbol", "alert_count"), "symbol", "left")
                .withColumn("alert_no", col("move_no") + zeroifnull("alert_count"))
            )
            if not self.table.has_batch(batch):
                self.table.append(_moves_to_alerts(moves), batch=batch)
            self.anchors.replace(_get_latest_anchors(moves, arrivals), batch=batch)
        self.table.consolidate()


def _moves_to_alerts(moves: DataFrame) -> DataFrame:
    direction = when(col("price") > col("anchor_price"), "up").otherwise("down")
    return moves.filter(col("move_no") > 0).select(
        "symbol",
        "alert_no",
        "trade_id",
        trade_time(),
        "price",
        "anchor_price",
        direction.alias("direction"),
    )


def _get_latest_anchors(moves: DataFrame, ticks: DataFrame) -> DataFrame:
    last_moves = moves.groupBy("symbol").agg(
        max_by("price", "alert_no").alias("price"),
        F.max("alert_no").alias("alert_count"),
    )
    last_arrival = F.max(coalesce("last_arrival", struct(*ARRIVAL_ORDER))).alias(
        "last_arrival"
    )
    return last_moves.join(
        ticks.groupBy("symbol").agg(
            F.max("timestamp").alias("timestamp"), last_arrival
        ),
        "symbol",
    )


class TargetBreaches:
    """Detects live ticks priced above the highest or below the lowest current analyst target."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def start(
        self,
        frames: DataFrame,
        targets: DataFrame,
        interval: float | None = BATCH_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        """Consume a stream of frames. ``targets`` is reduced once, at startup, to the latest row per symbol.

        Ticks with an invalid trade time are dropped and counted in the query's observed metric ``notices``.
        """
        target_ranges = materialize(
            latest_targets(targets).select("symbol", "target_low", "target_high")
        )
        price = col("price")
        side = when(price > col("target_high"), "above").when(
            price < col("target_low"), "below"
        )
        breaches = (
            valid_ticks(frames)
            .observe(
                "notices", count_if(~has_valid_trade_time()).alias("outside_calendar")
            )
            .filter(has_valid_price() & has_valid_trade_time())
            .join(target_ranges, "symbol")
            .withColumn("side", side)
            .filter(isnotnull("side"))
            .select(
                "frame_id",
                "tick_pos",
                "symbol",
                trade_time(),
                "price",
                "target_low",
                "target_high",
                "side",
            )
        )
        return append_stream(breaches, self.path, interval)

    def read(self) -> DataFrame:
        """Return all breaches so far."""
        return self.spark.read.schema(_BREACH_SCHEMA).parquet(self.path)
