"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    shiftright,
    zeroifnull,
)

from tickmart.operators.running import preceding_rows_window

BAND_BITS = 20


def exact_percentiles(
    df: DataFrame, key: str, value: str, percents: Sequence[int]
) -> DataFrame:
    """Return the integer ``value`` at ascending rank ``ceil(n * percent / 100)`` per ``key`` and ``percent``.

    Spark's ``percentile`` buffers a group's values in one task. This function instead counts each value,
    uses a coarse histogram to find the bucket containing each rank, and sorts only that bucket (at most
    about a million distinct values). The result also includes the group's ``row_count``.
    """
    value_counts = (
        df.filter(isnotnull(key) & isnotnull(value))
        .groupBy(key, value)
        .agg(count("*").alias("rows"))
        .withColumn("band", shiftright(value, BAND_BITS))
    )
    target_buckets = (
        value_counts.groupBy(key, "band")
        .agg(F.sum("rows").alias("band_rows"))
        .withColumn("row_count", F.sum("band_rows").over(Window.partitionBy(key)))
        .withColumn(
            "rows_below",
            zeroifnull(F.sum("band_rows").over(preceding_rows_window([key], "band"))),
        )
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("place", expr("(row_count * percent + 99) div 100 - rows_below"))
        .filter(col("place").between(1, col("band_rows")))
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(key, "percent").orderBy(value)
    )
    return (
        value_counts.join(target_buckets, [key, "band"])
        .withColumn("reached", cumulative_count >= col("place"))
        .filter("reached")
        .groupBy(key, "percent", "row_count")
        .agg(F.min(value).alias(value))
    )
