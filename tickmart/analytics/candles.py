"""Chart bars at intervals and sampling schemes beyond the mart's hourly bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    from_utc_timestamp,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    trunc,
    unix_millis,
    weekday,
    when,
    zeroifnull,
)

from tickmart.functions import clock
from tickmart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, TimestampLike
from tickmart.functions.prices import (
    change_rate,
    has_valid_price,
    has_valid_price_and_volume,
)
from tickmart.functions.symbols import is_equity
from tickmart.operators.bars import (
    TRADE_ORDER,
    bars,
    daily_bars,
    hourly_bars,
    ordered_trade,
    roll_up,
)
from tickmart.operators.ordering import segment, with_position
from tickmart.operators.running import with_preceding_sum
from tickmart.sources.scratch import materialize

OHLC_COLUMNS = ("open", "high", "low", "close")
CANDLE_COLUMNS = (*OHLC_COLUMNS, "volume", "trade_count")

# Weekday sessions of the New York exchanges, in local hours from midnight.
EXCHANGE_TIMEZONE = "America/New_York"
SESSION_HOURS = {"pre": (4, 9.5), "regular": (9.5, 16), "post": (16, 20)}


def build_minute_bars(
    ticks: DataFrame, interval_minutes: Sequence[int] = (1, 5, 15)
) -> DataFrame:
    """Build bars at several intervals for chart zooming. One-minute bars are rolled up, so ticks are read once."""
    minute_bars = bars(
        ticks, "symbol", clock.period_index(col("timestamp"), MINUTE_MS).alias("minute")
    )
    exploded_bars = minute_bars.withColumn(
        "bar_minutes", explode(lit(list(interval_minutes)))
    )
    window_start = clock.period_start(
        col("minute") * MINUTE_MS, col("bar_minutes") * MINUTE_MS
    )
    return roll_up(
        exploded_bars,
        "minute",
        "bar_minutes",
        "symbol",
        window_start.alias("window_start"),
    ).select(
        "bar_minutes", "symbol", "window_start", *CANDLE_COLUMNS, "relative_spread"
    )


def build_calendar_bars(ticks: DataFrame) -> DataFrame:
    """Build daily, weekly (from Monday) and monthly bars, each with its change from the symbol's previous close."""
    day = col("trade_date")
    periods = map_from_arrays(
        lit(["day", "week", "month"]),
        array(day, trunc(day, "week"), trunc(day, "month")),
    )
    exploded_bars = daily_bars(ticks).select(
        "*", explode(periods).alias("grain", "period_start")
    )
    previous_close = lag("close").over(
        Window.partitionBy("symbol", "grain").orderBy("period_start")
    )
    group_columns = ("grain", "symbol", "period_start")
    return roll_up(exploded_bars, "trade_date", *group_columns).select(
        *group_columns,
        *CANDLE_COLUMNS,
        "avg_price",
        change_rate(previous_close, col("close")).alias("change_rate"),
    )


def build_gap_filled_bars(ticks: DataFrame, max_stale_hours: int = 72) -> DataFrame:
    """Build hourly bars, forward-filling the last close into gaps between bars for up to ``max_stale_hours``."""
    next_start = lead("window_start").over(
        Window.partitionBy("symbol").orderBy("window_start")
    )
    gap_hours = zeroifnull(
        (unix_millis(next_start) - unix_millis("window_start")) / HOUR_MS - 1
    )
    is_observed = col("stale_hours") == 0
    return (
        hourly_bars(ticks)
        .withColumn("filled_hours", least(gap_hours, lit(max_stale_hours)).cast("long"))
        .withColumn("stale_hours", explode(sequence(lit(0), "filled_hours")))
        .select(
            "symbol",
            timestamp_millis(
                unix_millis("window_start") + col("stale_hours") * HOUR_MS
            ).alias("window_start"),
            *[
                when(is_observed, col(name)).otherwise(col("close")).alias(name)
                for name in OHLC_COLUMNS
            ],
            *[
                when(is_observed, col(name)).otherwise(0).alias(name)
                for name in ("volume", "trade_count")
            ],
            col("stale_hours").cast("int"),
        )
    )


def build_session_bars(
    ticks: DataFrame, timezone: str = EXCHANGE_TIMEZONE
) -> DataFrame:
    """Build equity bars per local date and trading session. Nights and weekends fall in the ``closed`` session."""
    local_ms = unix_millis(from_utc_timestamp(timestamp_millis("timestamp"), timezone))
    session_date = clock.date_from_millis(local_ms)
    time_of_day = pmod(local_ms, DAY_MS)
    session = when(weekday(session_date) >= 5, "closed")
    for name, (open_hour, close_hour) in SESSION_HOURS.items():
        session = session.when(
            (time_of_day >= open_hour * HOUR_MS) & (time_of_day < close_hour * HOUR_MS),
            name,
        )
    session_keys = (
        session_date.alias("session_date"),
        session.otherwise("closed").alias("session"),
    )
    equity_ticks = ticks.filter(is_equity("symbol"))
    return bars(equity_ticks, "symbol", *session_keys).select(
        "symbol", "session_date", "session", *CANDLE_COLUMNS
    )


def turnover_bars(ticks: DataFrame, bar_turnover: int = 50_000) -> DataFrame:
    """Build fixed-turnover bars (dollar bars), which make high- and low-activity periods comparable.

    A trade belongs to the bar in which it starts, so large trades leave gaps in the bar numbers. Cumulative
    turnover is computed with a two-level prefix sum over range-sorted ticks.
    """
    amount = floor(col("price") * col("volume")).alias("amount")
    trades = ticks.filter(has_valid_price_and_volume()).select(
        "symbol", *TRADE_ORDER, "price", "volume"
    )
    ordered = materialize(
        with_position(trades, "symbol", *TRADE_ORDER).drop("trade_id", "ingested_at")
    )
    cumulative = with_preceding_sum(
        ordered.select("*", amount),
        "before",
        keys=["symbol"],
        segment=segment(),
        order="position",
        value="amount",
    )
    bar_no = call_function("div", col("before"), lit(bar_turnover))
    return cumulative.groupBy("symbol", bar_no.alias("bar_no")).agg(
        timestamp_millis(F.min("timestamp")).alias("first_trade_at"),
        timestamp_millis(F.max("timestamp")).alias("last_trade_at"),
        min_by("price", "position").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", "position").alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("trade_count"),
        F.sum("amount").alias("turnover"),
    )


def downsample(
    ticks: DataFrame, start: TimestampLike, end: TimestampLike, num_buckets: int
) -> DataFrame:
    """Downsample for line charts (M4): keep the first, last, lowest and highest trade per symbol and pixel column."""
    start_ms = clock.epoch_ms(start)
    span_ms = clock.epoch_ms(end) - clock.epoch_ms(start)
    bucket_no = call_function(
        "div", (col("timestamp") - start_ms) * num_buckets, lit(span_ms)
    ).cast("int")

    def to_point(trade: Column) -> Column:
        return struct(
            timestamp_millis(trade["timestamp"]).alias("trade_timestamp"),
            trade["price"].alias("price"),
        )

    points = {
        "first": F.min(ordered_trade()),
        "last": F.max(ordered_trade()),
        "low": F.min(struct("price", "timestamp")),
        "high": F.min(struct(-col("price"), "timestamp", "price")),
    }
    return (
        ticks.filter(
            has_valid_price() & clock.is_traded_between(start_ms, start_ms + span_ms)
        )
        .groupBy("symbol", bucket_no.alias("bucket_no"))
        .agg(*[to_point(trade).alias(kind) for kind, trade in points.items()])
        .unpivot(["symbol", "bucket_no"], list(points), "point_kind", "point")
        .select("symbol", "bucket_no", "point_kind", "point.*")
    )
