"""Data quality monitors for symbol coverage, ingestion lag, feed outages and late-arriving trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    pmod,
    unix_micros,
    unix_millis,
    when,
)

from tickmart.functions.clock import (
    MINUTE_MS,
    ingest_date,
    trade_date,
    trade_window,
    utc_date,
)
from tickmart.functions.symbols import is_equity
from tickmart.operators.bars import bars, summary_merge_aggregates, finalize_bars
from tickmart.operators.quantiles import exact_percentiles
from tickmart.operators.running import with_preceding_max
from tickmart.operators.stacking import union_by_name
from tickmart.sources.scratch import materialize

LATE_AFTER_MS = MINUTE_MS
MICROS_PER_SECOND = 1_000_000


def symbol_coverage(
    ticks: DataFrame, targets: DataFrame, recommendations: DataFrame, assets: DataFrame
) -> DataFrame:
    """Report which tables contain each symbol, exposing gaps that the marts mask with blanks and zeros."""

    def ingested_at_column(name: str) -> Column:
        return col("ingested_at").alias(f"last_{name}_ingested_at")

    symbol_records = union_by_name(
        [
            assets.select("symbol", lit(True).alias("listed")),
            ticks.select("symbol", ingested_at_column("trade")),
            targets.select("symbol", ingested_at_column("target")),
            recommendations.select("symbol", ingested_at_column("rating")),
        ]
    )
    timestamp_columns = [
        f"last_{name}_ingested_at" for name in ("trade", "target", "rating")
    ]
    lacks_analyst_data = isnull("last_target_ingested_at") | isnull(
        "last_rating_ingested_at"
    )
    status = (
        when(col("trade_count") == 0, "not_traded")
        .when(~col("in_assets"), "unlisted")
        .when(is_equity("symbol") & lacks_analyst_data, "no_analyst_data")
        .otherwise("ok")
    )
    return (
        symbol_records.groupBy("symbol")
        .agg(
            (count("listed") > 0).alias("in_assets"),
            count("last_trade_ingested_at").alias("trade_count"),
            *[F.max(column).alias(column) for column in timestamp_columns],
        )
        .withColumn("status", status)
    )


def ingest_lag(ticks: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Compute lag statistics and counts of late, early and out-of-order trades per ingestion date."""
    lags = ticks.select(
        "*", ingest_date(), (unix_millis("ingested_at") - col("timestamp")).alias("lag")
    )
    percentiles = (
        exact_percentiles(lags, "ingest_date", "lag", (50, 99))
        .groupBy("ingest_date")
        .agg(
            *[
                F.max(when(col("percent") == p, col("lag"))).alias(f"p{p}_lag_ms")
                for p in (50, 99)
            ]
        )
    )
    totals = (
        lags.join(
            materialize(_find_out_of_order_inserts(ticks)),
            ["symbol", "ingested_at"],
            "left",
        )
        .groupBy("ingest_date")
        .agg(
            count("*").alias("row_count"),
            F.max("lag").alias("max_lag_ms"),
            count_if(col("lag") > late_after_ms).alias("late_count"),
            count_if(col("lag") < 0).alias("early_count"),
            count_if(col("timestamp") < col("newest_before")).alias(
                "out_of_order_count"
            ),
        )
    )
    count_columns = ("late_count", "early_count", "out_of_order_count")
    return totals.join(percentiles, "ingest_date").select(
        "ingest_date",
        "row_count",
        "p50_lag_ms",
        "p99_lag_ms",
        "max_lag_ms",
        *count_columns,
    )


def _find_out_of_order_inserts(ticks: DataFrame) -> DataFrame:
    """Return the inserts, keyed by symbol and ingestion time, that contain a trade older than ``newest_before``.

    ``newest_before`` is the maximum trade timestamp across the symbol's earlier inserts.
    """
    inserts = ticks.groupBy("symbol", "ingested_at").agg(
        F.min("timestamp").alias("oldest"), F.max("timestamp").alias("newest")
    )
    with_max = with_preceding_max(
        inserts,
        "newest_before",
        keys=["symbol"],
        segment=utc_date("ingested_at"),
        order="ingested_at",
        value="newest",
    )
    return with_max.filter(col("oldest") < col("newest_before")).select(
        "symbol", "ingested_at", "newest_before"
    )


def feed_outages(
    ticks: DataFrame, min_gap_seconds: int = 300, late_after_ms: int = LATE_AFTER_MS
) -> DataFrame:
    """Find periods with no ingested trades and count the backlog that arrived at the end of each.

    Ingestion times are grouped into buckets of ``min_gap_seconds``. A qualifying gap cannot fit inside
    one bucket, so only each bucket's first and last ingestion times need to be compared.
    """
    ingested_us = unix_micros("ingested_at")
    min_gap_us = min_gap_seconds * MICROS_PER_SECOND
    buckets = ticks.groupBy(
        (ingested_us - pmod(ingested_us, min_gap_us)).alias("slot")
    ).agg(
        F.min("ingested_at").alias("gap_end"), F.max("ingested_at").alias("last_stored")
    )
    gap_bounds = with_preceding_max(
        buckets,
        "gap_start",
        keys=[],
        segment=utc_date("gap_end"),
        order="slot",
        value="last_stored",
    )
    gap_seconds = floor(
        (unix_micros("gap_end") - unix_micros("gap_start")) / MICROS_PER_SECOND
    )
    gaps = gap_bounds.select(
        "gap_start", "gap_end", gap_seconds.alias("gap_seconds")
    ).filter(col("gap_seconds") >= min_gap_seconds)

    traded_us = col("timestamp") * 1000
    is_backlog = (traded_us > unix_micros("gap_start")) & (
        ingested_us - traded_us > late_after_ms * 1000
    )
    return (
        ticks.join(materialize(gaps), col("ingested_at") == col("gap_end"))
        .groupBy(*gaps.columns)
        .agg(
            count("*").alias("rows_at_end"), count_if(is_backlog).alias("backlog_rows")
        )
    )


def late_revisions(ticks: DataFrame) -> DataFrame:
    """Return the old and new values of hourly bars revised by trades ingested after their trade date."""
    ohlcv_columns = ("open", "high", "low", "close", "volume")
    partial_bars = bars(
        ticks, "symbol", trade_window(), (ingest_date() > trade_date()).alias("is_late")
    )
    merged_bars = partial_bars.groupBy("symbol", "window_start").agg(
        *summary_merge_aggregates(),
        F.sum(when(col("is_late"), col("trade_count"))).alias("late_count"),
        *[
            F.max(when(~col("is_late"), col(name))).alias(f"old_{name}")
            for name in ohlcv_columns
        ],
    )
    return finalize_bars(merged_bars.filter(col("late_count") > 0)).select(
        "symbol",
        "window_start",
        "late_count",
        "trade_count",
        *ohlcv_columns,
        *[f"old_{c}" for c in ohlcv_columns],
    )
