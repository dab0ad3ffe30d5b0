"""The quality reports as plain DuckDB SQL, which the tests compare them with."""

from tickmart.marts.plain_sql import (
    LATEST_PRICES,
    LATEST_TARGETS,
    MART_INVESTMENT_ADVISOR,
    MART_OHLCV,
)
from tickmart.operators.plain_sql import HOURLY_BARS, PRICED_TICKS, TICKS, bars_sql

DQ_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS null_count,
           filled = row_count AS passed
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    """
    for table in (
        "raw_trades",
        "feed_frames",
        "target_responses",
        "rating_responses",
        "assets",
    )
)

DQ_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, {key}::VARCHAR AS key_value,
           count(*) AS occurrences, count(DISTINCT t) AS distinct_rows
    FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """
    for table, key in (
        ("raw_trades", "trade_id"),
        ("assets", "symbol"),
        ("advisor_requests", "request_id"),
    )
)

SYMBOL_COVERAGE = """
SELECT *, CASE WHEN trade_count = 0 THEN 'not_traded'
               WHEN NOT in_assets THEN 'unlisted'
               WHEN NOT contains(symbol, ':') AND (last_target_ingested_at IS NULL OR last_rating_ingested_at IS NULL)
                   THEN 'no_analyst_data'
               ELSE 'ok' END AS status
FROM (
    SELECT symbol, symbol IN (SELECT symbol FROM assets) AS in_assets,
           (SELECT count(*) FROM raw_trades WHERE symbol = s.symbol) AS trade_count,
           (SELECT timezone('UTC', max(ingested_at)) FROM raw_trades WHERE symbol = s.symbol)
               AS last_trade_ingested_at,
           (SELECT timezone('UTC', max(ingested_at)) FROM raw_price_targets WHERE symbol = s.symbol)
               AS last_target_ingested_at,
           (SELECT timezone('UTC', max(ingested_at)) FROM raw_recommendations WHERE symbol = s.symbol)
               AS last_rating_ingested_at
    FROM (
        SELECT symbol FROM raw_trades UNION SELECT symbol FROM raw_price_targets
        UNION SELECT symbol FROM raw_recommendations UNION SELECT symbol FROM assets
    ) s
)
"""

INGEST_LAG_DAILY = f"""
SELECT ingest_date, count(*) AS row_count,
       list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS p50_lag_ms,
       list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag_ms,
       max(lag) AS max_lag_ms, count(*) FILTER (lag > 60000) AS late_count, count(*) FILTER (lag < 0) AS early_count,
       count(*) FILTER (timestamp < newest_before) AS out_of_order_count
FROM (
    SELECT *, epoch_us(ingested_at) // 1000 - timestamp AS lag,
           max(timestamp) OVER (
               PARTITION BY symbol ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM {TICKS}
) GROUP BY ingest_date
"""

FEED_OUTAGES = f"""
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds, count(*) AS rows_at_end,
       count(*) FILTER (trade_timestamp > gap_start AND trade_timestamp < gap_end - INTERVAL 60 SECOND) AS backlog_rows
FROM (
    SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS gap_start, ingested_at AS gap_end
    FROM (SELECT DISTINCT ingested_at FROM {TICKS})
) JOIN {TICKS} ON ingested_at = gap_end
WHERE gap_seconds >= 300 GROUP BY gap_start, gap_end
"""

OHLCV_LATE_DATA = f"""
SELECT symbol, window_start, b.trade_count - coalesce(o.trade_count, 0) AS late_count, b.trade_count,
       b.open, b.high, b.low, b.close, b.volume,
       o.open AS old_open, o.high AS old_high, o.low AS old_low, o.close AS old_close, o.volume AS old_volume
FROM {HOURLY_BARS} b
LEFT JOIN {bars_sql(f"{TICKS} WHERE ingested_at < trade_date + 1", "symbol, window_start")} o
    USING (symbol, window_start)
WHERE late_count > 0
"""

PRICE_SPIKES = f"""
SELECT * EXCLUDE (neighbours), if(price > local_median, 'up', 'down') AS direction
FROM (
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS seq_no, trade_id, trade_timestamp, price,
           quantile_disc(price, 0.5) OVER nearby AS local_median, count(*) OVER nearby AS neighbours
    FROM {PRICED_TICKS}
    WINDOW nearby AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
) WHERE neighbours >= 5 AND (price > local_median * 1.2 OR price < local_median * 0.8)
"""


def _leading_date(text: str) -> str:
    return rf"if(regexp_matches({text}, '^\d\d\d\d-\d\d-\d\d'), try_cast({text}[:10] AS DATE), NULL)"


_FAULT_CONDITIONS = {
    "raw_trades": {
        "price_not_positive": "price <= 0",
        "volume_negative": "volume < 0",
        "time_in_seconds": "year(epoch_ms(timestamp)) <= 1970",
        "time_ahead_of_arrival": "timestamp - epoch_ms(ingested_at) > 60000",
        "symbol_untidy": r"regexp_matches(symbol, '^\s|\s$|[a-z]')",
    },
    "raw_price_targets": {
        "median_not_positive": "target_median <= 0",
        "median_outside_range": "target_median NOT BETWEEN target_low AND target_high",
        "revision_undated": f"{_leading_date('last_updated')} IS NULL",
    },
    "raw_recommendations": {
        "no_ratings": "strong_buy + buy + hold + sell + strong_sell = 0",
        "period_undated": f"{_leading_date('period')} IS NULL",
    },
}

DQ_VALUE_FAULTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, timezone('UTC', ingested_at)::DATE AS ingest_date, count(*) AS row_count,
           '{fault}' AS fault, count(*) FILTER ({test}) AS fault_count
    FROM {table} GROUP BY ingest_date
    """ for table, faults in _FAULT_CONDITIONS.items() for fault, test in faults.items()
)

_ADVICE_AND_DATES = f"""
({MART_INVESTMENT_ADVISOR}) JOIN ({LATEST_PRICES}) USING (symbol) LEFT JOIN ({LATEST_TARGETS}) USING (symbol)
"""

ADVICE_FRESHNESS = f"""
WITH known_targets AS (FROM raw_price_targets WHERE ingested_at <= (SELECT max(ingested_at) FROM raw_trades))
SELECT symbol, estimated_gain_3m_percent,
       greatest(epoch_ms(now) - epoch_ms(last_trade_at), 0) / 3600000 AS price_age_hours,
       if(revised > now::DATE, 0, now::DATE - revised)::INT AS target_age_days,
       CASE WHEN price_age_hours > 96 THEN 'stale_price'
            WHEN contains(symbol, ':') OR target_age_days <= 45 THEN 'fresh'
            WHEN last_updated IS NULL THEN 'no_target' ELSE 'stale_target' END AS status
FROM (
    SELECT *, (SELECT max(ingested_at) FROM {TICKS}) AS now, {_leading_date("last_updated")} AS revised
    FROM {_ADVICE_AND_DATES.replace("raw_price_targets", "known_targets")}
)
"""

OHLCV_CLEAN_BARS = f"""
WITH sound_trades AS (
    SELECT * FROM (SELECT DISTINCT ON (trade_id) * FROM raw_trades ORDER BY ingested_at)
    WHERE NOT ({" OR ".join(_FAULT_CONDITIONS["raw_trades"].values())})
), clean_trades AS (
    SELECT * FROM sound_trades ANTI JOIN ({PRICE_SPIKES.replace("raw_trades", "sound_trades")}) USING (trade_id)
)
{MART_OHLCV.replace("raw_trades", "clean_trades")}
"""
