"""Reconcile the warehouse against the raw trades and repair any mismatches.

The full history is compared by row count and checksum per symbol and hour, using map-side aggregation.
Individual rows are shuffled only for the hours that do not match.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickmart.functions.clock import trade_date, trade_window, utc_date
from tickmart.marts.ohlcv import MART_COLUMNS
from tickmart.marts.staging import (
    as_ticks,
    stage_trades,
    trade_facts,
    with_asset_labels,
)
from tickmart.operators.bars import finalize_bars, summary
from tickmart.operators.stacking import union_by_name
from tickmart.plans.fact import watermark_column
from tickmart.plans.warehouse import Warehouse
from tickmart.sources.scratch import materialize
from tickmart.sources.table import collect_partition_values

_TRADE_COLUMNS = [
    "trade_id",
    "symbol",
    "price",
    "volume",
    "timestamp",
    "conditions",
    "ingested_at",
]
_BAR_KEYS = ["symbol", "window_start"]
_BAR_COLUMNS = ["open", "high", "low", "close", "trade_count"]
_MISMATCH_COLUMNS = ["missing_count", "surplus_count", "wrong_bars"]


@dataclass(frozen=True)
class AuditResult:
    """The expected bars (``hours``) and the trades whose counts differ between the raw and fact tables (``rows``)."""

    hours: DataFrame
    rows: DataFrame

    def per_day(self) -> DataFrame:
        """Count raw rows, missing and surplus fact rows, and mismatched bars per symbol and trade date."""
        count_diff = col("raw_copies") - col("fact_copies")
        bar_metrics = self.hours.select(
            "symbol",
            utc_date("window_start").alias("trade_date"),
            col("trade_count").alias("raw_count"),
            col("bar_differs").cast("int").alias("wrong_bars"),
        )
        row_metrics = self.rows.select(
            "symbol",
            trade_date(),
            greatest(count_diff, lit(0)).alias("missing_count"),
            greatest(-count_diff, lit(0)).alias("surplus_count"),
        )
        totals = [
            zeroifnull(F.sum(name)).alias(name)
            for name in ("raw_count", *_MISMATCH_COLUMNS)
        ]
        return (
            union_by_name([bar_metrics, row_metrics])
            .groupBy("symbol", "trade_date")
            .agg(*totals)
        )

    def faulty_days(self) -> DataFrame:
        """Return the rows of :meth:`per_day` with at least one mismatch."""
        return self.per_day().filter(greatest(*_MISMATCH_COLUMNS) > 0)


def ticks_as_of_last_load(warehouse: Warehouse, ticks: DataFrame) -> DataFrame:
    """Return the raw ticks stored at or before the fact table's watermark."""
    watermark = warehouse.fact.high_water_mark(ticks)
    return (
        ticks.limit(0)
        if watermark is None
        else ticks.filter(col(watermark_column(ticks)) <= watermark)
    )


def audit(warehouse: Warehouse, ticks: DataFrame) -> AuditResult:
    """Compare the fact table and bars with raw ``ticks``. Rows match one to one if all their values are equal."""
    checksum = F.sum(xxhash64(*_TRADE_COLUMNS).cast("decimal(20)")).alias("checksum")
    fact = as_ticks(warehouse.read("fct_trades"))
    mart = warehouse.read("mart_ohlcv")
    expected_bars = finalize_bars(
        ticks.groupBy("symbol", trade_window()).agg(*summary(), checksum)
    )
    fact_checksums = fact.groupBy("symbol", trade_window()).agg(
        struct(count("*"), checksum).alias("loaded")
    )
    stored_bars = mart.groupBy(*_BAR_KEYS).agg(
        F.max(struct(*_BAR_COLUMNS)).alias("bar"), count("*").alias("n")
    )
    mismatch_flags = {
        "rows_differ": ~struct("trade_count", "checksum").eqNullSafe(col("loaded")),
        "bar_differs": ~struct(*_BAR_COLUMNS).eqNullSafe(
            when(col("n") == 1, col("bar"))
        ),
    }
    hourly_audit = (
        expected_bars.join(fact_checksums, _BAR_KEYS, "full")
        .join(stored_bars, _BAR_KEYS, "full")
        .withColumns(mismatch_flags)
    )
    hourly_audit = hourly_audit.withColumn(
        "bar_differs", col("bar_differs") & isnotnull(coalesce("trade_count", "n"))
    )
    hourly_audit = materialize(hourly_audit.drop("checksum", "loaded", "bar", "n"))

    mismatched_hours = materialize(
        hourly_audit.filter("rows_differ").select(*_BAR_KEYS)
    )
    combined = union_by_name(
        [
            ticks.select(
                *_TRADE_COLUMNS, col(watermark_column(ticks)).alias("raw_stamp")
            ),
            fact.select(*_TRADE_COLUMNS),
        ]
    )
    row_counts = (
        combined.select("*", trade_window())
        .join(mismatched_hours, _BAR_KEYS, "left_semi")
        .groupBy(*_TRADE_COLUMNS)
        .agg(
            count("raw_stamp").alias("raw_copies"),
            count_if(isnull("raw_stamp")).alias("fact_copies"),
            F.min("raw_stamp").alias("stored_at"),
        )
    )
    return AuditResult(
        hourly_audit,
        materialize(row_counts.filter(col("raw_copies") != col("fact_copies"))),
    )


def repair(warehouse: Warehouse, audit_result: AuditResult) -> None:
    """Repair the mismatches found by an audit. Must run before any other write to the warehouse.

    Missing trades are written as a new load, only loads with surplus rows are rewritten, and only
    mismatched bars are updated. After a crash, rerun both the audit and the repair.
    """
    if not audit_result.rows.isEmpty():
        _repair_fact(warehouse, audit_result.rows)
    mismatched_bars = audit_result.hours.filter("bar_differs")
    if not mismatched_bars.isEmpty():
        mart = warehouse.tables["mart_ohlcv"]
        corrected_bars = with_asset_labels(
            mismatched_bars.filter(isnotnull("trade_count")),
            warehouse.read("dim_assets"),
        )
        mart.replace(
            corrected_bars.select(*MART_COLUMNS).unionByName(
                mart.read().join(mismatched_bars, _BAR_KEYS, "left_anti")
            )
        )


def _repair_fact(warehouse: Warehouse, mismatches: DataFrame) -> None:
    """Insert missing trades. Delete and reload those with surplus rows, as exact duplicates are indistinguishable."""
    table = warehouse.fact.table
    run = warehouse.fact.next_run()
    has_surplus = col("fact_copies") > col("raw_copies")
    surplus = trade_facts(stage_trades(mismatches.filter(has_surplus))).drop(
        "stored_at"
    )
    affected_runs = collect_partition_values(
        table.read().join(surplus, surplus.columns, "left_semi"), "load_run"
    )
    existing = table.read(affected_runs)

    insert_count = col("raw_copies") - when(has_surplus, 0).otherwise(
        col("fact_copies")
    )
    replicated = mismatches.withColumn(
        "copy", explode(array_repeat(lit(True), insert_count.cast("int")))
    )
    inserts = (
        trade_facts(stage_trades(replicated))
        .withColumn("load_run", lit(run))
        .select(existing.columns)
    )
    table.replace_partitions(
        inserts.unionByName(existing.join(surplus, surplus.columns, "left_anti")),
        affected_runs,
        batch=run,
    )
