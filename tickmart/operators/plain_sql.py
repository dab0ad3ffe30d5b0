"""Shared DuckDB SQL fragments for the reference implementations of each package's queries.

The SQL is used only by tests and deliberately favors simplicity over scale. Timestamps are timezone-naive UTC.
"""

TICKS = """(
    SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at),
           epoch_ms(timestamp) AS trade_timestamp,
           date_trunc('hour', epoch_ms(timestamp)) AS window_start,
           epoch_ms(timestamp)::DATE AS trade_date,
           timezone('UTC', ingested_at)::DATE AS ingest_date,
           row_number() OVER (ORDER BY timestamp, trade_id, ingested_at) AS seq
    FROM raw_trades
)"""
PRICED_TICKS = f"(SELECT * FROM {TICKS} WHERE price > 0)"
PAID_TICKS = f"(SELECT * FROM {TICKS} WHERE price > 0 AND volume > 0)"

CANDLE = "open, high, low, close, volume, trade_count"
TURNOVER = "coalesce(sum(price * volume) FILTER (price > 0 AND volume > 0), 0)"

WATCHLIST_ENTRIES = r"""(
    SELECT DISTINCT watchlist_id, regexp_replace(entry, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS symbol
    FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS entry FROM watchlists)
    WHERE symbol <> ''
)"""


def bars_sql(ticks: str, keys: str) -> str:
    """Build a subquery that aggregates ``ticks`` into one bar per group."""
    return f"""(
        SELECT *, high - low AS price_spread, if(open > 0, (high - low) / open, 0) AS relative_spread
        FROM (
            SELECT {keys}, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
                   arg_max(price, seq) AS close, sum(volume) AS volume, count(*) AS trade_count,
                   avg(price) AS avg_price
            FROM {ticks} GROUP BY ALL
        )
    )"""


HOURLY_BARS = bars_sql(TICKS, "symbol, window_start")
PRICED_HOURLY_BARS = bars_sql(PRICED_TICKS, "symbol, window_start")
