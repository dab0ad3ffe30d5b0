"""DuckDB reference queries that tests use to verify the final state of the streaming tables."""

from tickmart.ingest.plain_sql import FRAMES, INGEST_TRADES
from tickmart.marts.plain_sql import (
    LATEST_PRICES,
    LATEST_TARGETS,
    MART_INVESTMENT_ADVISOR,
    MART_OHLCV,
)
from tickmart.operators.plain_sql import CANDLE, PRICED_TICKS, TICKS

_ACTIVITY = "count(*) AS trade_count, sum(volume) AS volume, max(price) AS high, min(price) AS low"

STREAM_HOURLY_BARS = f"""
SELECT symbol, asset_category, window_start, {CANDLE}, avg_price, relative_spread FROM ({MART_OHLCV})
"""

STREAM_SLIDING_ACTIVITY = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) - to_minutes(back) AS window_start,
       {_ACTIVITY}, max(price) - min(price) AS price_spread
FROM (SELECT * EXCLUDE (window_start), unnest([0, 5, 10]) AS back FROM {PRICED_TICKS}) GROUP BY ALL
"""

STREAM_TRADE_BURSTS = f"""
SELECT symbol, min(trade_timestamp) AS first_trade_at, max(trade_timestamp) AS last_trade_at, {_ACTIVITY}
FROM (
    SELECT *, count(*) FILTER (pause > 60000) OVER (PARTITION BY symbol ORDER BY seq) AS burst
    FROM (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY symbol ORDER BY seq) AS pause FROM {TICKS})
) GROUP BY symbol, burst
"""

STREAM_DEDUP_TRADES = "SELECT DISTINCT * EXCLUDE (ingested_at) FROM raw_trades"

STREAM_TARGET_BREACHES = f"""
SELECT frame_id, tick_pos, symbol, epoch_ms(timestamp) AS trade_timestamp, price, target_low, target_high,
       if(price > target_high, 'above', 'below') AS side
FROM ({INGEST_TRADES}) JOIN ({LATEST_TARGETS}) USING (symbol)
WHERE price > 0 AND (price > target_high OR price < target_low)
"""

STREAM_LIVE_ADVISOR = f"""
SELECT symbol, a.current_price, last_trade_at, target_median, upside_potential_percent, estimated_gain_3m_percent,
       consensus_rating
FROM ({MART_INVESTMENT_ADVISOR}) a JOIN ({LATEST_PRICES}) USING (symbol)
"""

STREAM_FEED_HEALTH = f"""
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS frame_count,
       count(*) FILTER (kind = 'trade') AS trade_frames, count(*) FILTER (kind = 'ping') AS ping_frames,
       count(*) FILTER (kind = 'other') AS other_frames, count(*) FILTER (kind = 'malformed') AS malformed_frames,
       sum(len(elements))::BIGINT AS element_count, max(len(elements)) AS largest_frame
FROM {FRAMES} GROUP BY ALL
"""
