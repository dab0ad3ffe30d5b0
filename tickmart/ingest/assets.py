"""Load the asset dimension from a manually maintained CSV file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from tickmart.functions.json_values import expand_struct
from tickmart.sources.schemas import SCHEMAS
from tickmart.sources.table import Table

log = logging.getLogger(__name__)

ASSET_COLUMNS = ("symbol", "asset_name", "category")

_RECORD_SCHEMA = f"{SCHEMAS['assets']}, misfit string"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "misfit",
}


def read_asset_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as text lines, with a ``line_no`` that increases monotonically in file order."""
    line_no = monotonically_increasing_id() + 1
    return spark.read.text(path).select(
        line_no.alias("line_no"), col("value").alias("line_text")
    )


def parse_asset_lines(lines: DataFrame) -> DataFrame:
    """Parse three-field CSV records, skipping headers and malformed lines.

    Empty fields become null. Whitespace is not trimmed.
    """
    records = lines.filter(col("line_text") != ",".join(ASSET_COLUMNS)).select(
        "line_no",
        "line_text",
        expand_struct(from_csv("line_text", _RECORD_SCHEMA, _CSV_OPTIONS)),
    )
    return records.filter(
        col("misfit").isNull() & col("line_text").contains(",")
    ).select(
        "line_no", *[nullif(col(name), lit("")).alias(name) for name in ASSET_COLUMNS]
    )


def with_key_check(records: DataFrame) -> DataFrame:
    """Add ``check_result``: ok, null_symbol or repeated_symbol."""
    symbol_counts = records.groupBy("symbol").agg(count("*").alias("uses"))
    result = (
        when(col("symbol").isNull(), "null_symbol")
        .when(col("uses") > 1, "repeated_symbol")
        .otherwise("ok")
    )
    return records.join(symbol_counts, "symbol", "left").select(
        *records.columns, result.alias("check_result")
    )


def load_asset_dimension(dimension: Table, lines: DataFrame) -> int:
    """Overwrite the dimension with the asset list and return the number of rows that fail the key check.

    Failing rows are flagged and written too, so that the list's maintainer can find them.
    """
    dimension.replace(with_key_check(parse_asset_lines(lines)))
    failure_count = dimension.read().filter(col("check_result") != "ok").count()
    if failure_count:
        log.warning(
            "%d lines of the asset list have a missing or repeated symbol",
            failure_count,
        )
    return failure_count
