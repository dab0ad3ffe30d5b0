"""Price arithmetic. The feed contains zero and negative values, so every division is guarded."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when


def has_valid_price() -> Column:
    """Check whether a tick has a positive price."""
    return col("price") > 0


def has_valid_price_and_volume() -> Column:
    """Check whether a tick has both a positive price and a positive volume."""
    return has_valid_price() & (col("volume") > 0)


def turnover() -> Column:
    """Return a tick's notional value (price times volume), or 0 unless both are positive."""
    return when(has_valid_price_and_volume(), col("price") * col("volume")).otherwise(
        0.0
    )


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change from ``start`` to ``end``, or null unless ``start`` is positive."""
    return when(start > 0, ((end - start) / start) * 100)


def change_rate(start: Column, end: Column) -> Column:
    """Return the fractional change from ``start`` to ``end``, or null unless ``start`` is positive."""
    return when(start > 0, end / start - 1)


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimals using half-even rounding on the scaled double. Never returns ``-0.0``.

    ``round`` and ``bround`` use the decimal representation instead and differ on values like 1.015.
    """
    return rint(value * 100) / 100 + 0.0
