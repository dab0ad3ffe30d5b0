"""Compact trades stored in arrival order into a few large, sorted files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    sequence,
    struct,
    xxhash64,
)

from tickmart.functions.clock import ingest_date
from tickmart.ingest.raw_store import FILE_SORT_COLUMNS
from tickmart.sources.table import Table


def compact_trades(ticks: DataFrame, path: str) -> Table:
    """Write ticks partitioned by ingestion date, sorted so that symbol and time filters skip most row groups.

    Range partitioning splits a high-volume day or symbol across as many files as needed. The table is
    published only if its row count matches the input. The input is not modified.
    """
    expected_count = ticks.count()

    def validate_row_count(compacted: DataFrame) -> None:
        written_count = compacted.count()
        if written_count != expected_count:
            raise RuntimeError(
                f"compaction wrote {written_count} rows for {expected_count}"
            )

    table = Table(
        ticks.sparkSession,
        path,
        partition_by="ingest_date",
        sort_by=FILE_SORT_COLUMNS,
        clustered=True,
    )
    table.replace(
        ticks.withColumn("ingest_date", ingest_date()), audit=validate_row_count
    )
    return table


def layout_report(table: Table, block_rows: int = 262_144) -> DataFrame:
    """Return summary statistics, file count and out-of-order row count per ingestion date of a trades table.

    Files are checked in blocks that overlap by one row, so that a large file is spread across tasks.
    """
    trades = table.read()
    metadata = trades.metadataColumn("_metadata")
    indexed_rows = trades.select(
        "ingest_date",
        *FILE_SORT_COLUMNS,
        "volume",
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    )
    row_block = floor(col("row") / block_rows)
    next_row_block = floor((col("row") + 1) / block_rows)
    sort_key = struct(*FILE_SORT_COLUMNS)
    file_stats = (
        indexed_rows.withColumn("block", explode(sequence(row_block, next_row_block)))
        .withColumn(
            "is_unsorted",
            sort_key
            < lag(sort_key).over(Window.partitionBy("file", "block").orderBy("row")),
        )
        .groupBy("ingest_date")
        .agg(
            count_if("is_unsorted").alias("unsorted_rows"),
            count_distinct("file").alias("file_count"),
        )
    )
    trade_stats = indexed_rows.groupBy("ingest_date").agg(
        count("*").alias("row_count"),
        count_distinct("symbol").alias("symbol_count"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.sum("volume").alias("volume"),
    )
    return trade_stats.join(file_stats, "ingest_date")
