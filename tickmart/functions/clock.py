"""UTC calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    timestamp_millis,
    unix_millis,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

TimestampLike = str | datetime


def epoch_ms(timestamp: TimestampLike) -> int:
    """Convert a datetime or ISO 8601 string to epoch milliseconds. Naive values are treated as UTC."""
    dt = datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def at(timestamp: TimestampLike) -> Column:
    """Return a timestamp literal."""
    return timestamp_millis(lit(epoch_ms(timestamp)))


def period_index(millis: Column, length_ms: int | Column) -> Column:
    """Return the index of the period containing ``millis``, counted from the epoch."""
    return floor(millis / length_ms)


def period_start(millis: Column, length_ms: int | Column) -> Column:
    """Return the start timestamp of the period containing ``millis``."""
    return timestamp_millis(period_index(millis, length_ms) * length_ms)


def date_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_index(millis, DAY_MS).cast("int"))


def hour_of_day(millis: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return pmod(period_index(millis, HOUR_MS), 24).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_millis(unix_millis(timestamp))


def trade_time() -> Column:
    """Return a tick's trade time as ``trade_timestamp``."""
    return timestamp_millis("timestamp").alias("trade_timestamp")


def trade_window(length_ms: int = HOUR_MS) -> Column:
    """Return the start of the tumbling window containing a tick's trade time as ``window_start``."""
    return period_start(col("timestamp"), length_ms).alias("window_start")


def trade_date() -> Column:
    """Return a tick's UTC trade date as ``trade_date``."""
    return date_from_millis(col("timestamp")).alias("trade_date")


def is_traded_between(start_ms: int, end_ms: int) -> Column:
    """Check whether the trade time is in ``[start_ms, end_ms)``. Supports Parquet predicate pushdown."""
    return (col("timestamp") >= start_ms) & (col("timestamp") < end_ms)


def has_valid_trade_time() -> Column:
    """Check whether the trade time is in years 1 to 9999. A value sent in nanoseconds would overflow a timestamp."""
    return is_traded_between(epoch_ms(datetime.min), epoch_ms(datetime.max) + 1)


def ingest_date() -> Column:
    """Return a row's UTC ingestion date as ``ingest_date``."""
    return utc_date("ingested_at").alias("ingest_date")


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading YYYY-MM-DD date of ``text``, returning null if it is missing or invalid."""
    return regexp_extract(text, r"^\d{4}-\d{2}-\d{2}", 0).try_cast("date")
