"""Symbol classification and parsing of manually entered symbol lists."""

from string import whitespace

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    split,
    transform,
)


def is_equity(symbol_column: str) -> Column:
    """Check whether a symbol is a plain ticker. Pairs, written ``VENUE:PAIR``, have no analyst coverage."""
    return ~col(symbol_column).contains(":")


def parse_symbol_list(symbols: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty symbols.

    Case is preserved. Null input returns an empty array.
    """
    entries = split(coalesce(symbols, lit("")), ",")
    trimmed = transform(entries, lambda entry: btrim(entry, lit(whitespace)))
    return array_distinct(array_remove(trimmed, ""))
