"""Bounded-size summaries: quantiles, distinct counts, heavy hitters and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from tickmart.functions.clock import ingest_date
from tickmart.functions.prices import has_valid_price
from tickmart.sources.scratch import materialize

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error below 1%.
REGISTER_BITS = 14

HASH_COUNTERS = 2**16


def estimate_trade_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate price and trade size percentiles per symbol, using sketches merged across tasks."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        ticks.filter(has_valid_price() & (col("volume") >= 0))
        .groupBy("symbol")
        .agg(
            count("*").alias("trade_count"),
            *[
                percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
                for name in ("price", "volume")
            ],
        )
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "symbol", "trade_count", inline(arrays_zip("percent", "price", "volume"))
        )
        .select("symbol", "percent", "trade_count", "price", "volume")
    )


def daily_sketches(ticks: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of trade ids and price levels per ingestion date."""
    return ticks.groupBy(ingest_date()).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("trade_id"), REGISTER_BITS).alias("trades"),
        hll_sketch_agg(xxhash64("symbol", "price"), REGISTER_BITS).alias(
            "price_levels"
        ),
    )


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades and price levels per day, per month and overall from :func:`daily_sketches`."""
    sketches_by_grain = sketches.withColumns(
        {
            "day": date_format("ingest_date", "yyyy-MM-dd"),
            "month": date_format("ingest_date", "yyyy-MM"),
            "all": lit("ALL"),
        }
    ).unpivot(sketches.columns, ["day", "month", "all"], "grain", "period_label")
    return sketches_by_grain.groupBy("grain", "period_label").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("trades")).alias("distinct_trades"),
        hll_sketch_estimate(hll_union_agg("price_levels")).alias(
            "distinct_price_levels"
        ),
    )


def find_frequent_trade_sizes(
    ticks: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find the (symbol, trade size) pairs that account for at least ``min_support`` of all trades.

    The first pass counts trades in a fixed number of hash buckets. A frequent pair must fall in a
    bucket that meets the threshold, and at most ``1 / min_support`` buckets can, so the second pass
    counts only the pairs in those buckets. There are no false negatives and the counts are exact.
    """
    hashed_trades = ticks.filter(col("volume") > 0).select(
        "symbol",
        "volume",
        pmod(xxhash64("symbol", "volume"), HASH_COUNTERS).alias("counter"),
    )
    bucket_counts = materialize(hashed_trades.groupBy("counter").count())
    total_count = bucket_counts.agg(F.sum("count")).first()[0] or 0
    return (
        hashed_trades.join(
            bucket_counts.filter(col("count") >= total_count * min_support),
            "counter",
            "left_semi",
        )
        .groupBy("symbol", "volume")
        .agg(count("*").alias("estimated_count"))
        .filter(col("estimated_count") >= total_count * min_support)
        .withColumn("total_count", lit(total_count).cast("long"))
    )


def sample_per_symbol(ticks: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample each symbol's distinct rows uniformly and add inverse-probability weights.

    The rows with the smallest hashes are selected, so the sample does not depend on row order or
    task retries. Each task emits only its ``size`` lowest-hash rows per symbol.
    """
    columns = ("trade_id", "ingested_at", "symbol", "price", "volume", "timestamp")
    population = ticks.select(*columns).distinct()
    row_hash = xxhash64(lit(seed), "trade_id", "ingested_at")
    sample_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(row_hash, "trade_id", "ingested_at")
    )
    return (
        population.withColumn("draw", sample_rank)
        .filter(col("draw") <= size)
        .join(population.groupBy("symbol").count(), "symbol")
        .select(*columns, (col("count") / least("count", lit(size))).alias("weight"))
    )
