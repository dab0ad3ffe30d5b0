"""Strict JSON parsing using Spark's variant type.

``from_json`` with a fixed schema is unsuitable for a feed whose field types vary: it nulls quoted
numbers, discards a whole array if one element has the wrong type, and accepts single quotes. These
accessors extract each value independently and return null if it is missing or has the wrong type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

NUMERIC_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+$"


def with_parsed_json(df: DataFrame, text_column: str) -> DataFrame:
    """Parse ``text_column`` into ``document``, which is null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in a two-element array with its own checksum. The checksum is only parsed as the second element
    if there is no trailing content.
    """
    checksum = xxhash64(text_column)
    wrapped_json = concat(
        lit("["), col(text_column), lit(","), checksum.cast("string"), lit("]")
    )
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == checksum
    return (
        df.withColumn("_sealed", try_parse_json(wrapped_json))
        .withColumn(
            "document",
            when(is_single_value, try_variant_get("_sealed", "$[0]", "variant")),
        )
        .drop("_sealed")
    )


def expand_struct(record: Column) -> Column:
    """Expand a struct into columns that are computed once.

    Catalyst pushes filters through a plain projection by inlining the projected expressions, which
    would decode every value again for each predicate. Using a generator blocks this pushdown.
    """
    return inline(array(record))


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def elements(value: Column, path: str = "$", element_type: str = "variant") -> Column:
    """Extract the JSON array at ``path``."""
    return try_variant_get(value, path, f"array<{element_type}>")


def text(value: Column, key: str) -> Column:
    """Extract a JSON string. It is read as binary because no other JSON type can be cast to binary."""
    return try_variant_get(value, f"$.{key}", "binary").cast("string")


def number(value: Column, key: str, data_type: str = "double") -> Column:
    """Extract a number or numeric string as ``data_type``.

    For integer types, numbers are truncated and strings must be integer literals.
    """
    path = f"$.{key}"
    is_numeric = try_variant_get(value, path, "string").rlike(NUMERIC_PATTERN)
    return when(is_numeric, try_variant_get(value, path, data_type))
