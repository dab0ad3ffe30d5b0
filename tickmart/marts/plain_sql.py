"""Reference DuckDB SQL for the models and dashboard queries, used by the tests to verify their results."""

from tickmart.operators.plain_sql import (
    HOURLY_BARS,
    TICKS,
    TURNOVER,
    WATCHLIST_ENTRIES,
    bars_sql,
)

TARGET_VALUES = "target_high, target_low, target_mean, target_median, number_of_analyst"
RATING_COUNTS = "strong_buy, buy, hold, sell, strong_sell"
ASSET_LABELS = (
    "coalesce(asset_name, '') AS asset_name, coalesce(category, '') AS asset_category"
)

_TOTAL_RATINGS = "(strong_buy::BIGINT + buy + hold + sell + strong_sell)"

CONSENSUS = f"""
CASE WHEN strong_buy + buy > {_TOTAL_RATINGS} * 0.70::DOUBLE THEN 'Strong Buy'
     WHEN strong_buy + buy > {_TOTAL_RATINGS} * 0.50::DOUBLE THEN 'Buy'
     WHEN sell + strong_sell > {_TOTAL_RATINGS} * 0.30::DOUBLE THEN 'Sell'
     ELSE 'Hold' END AS consensus_rating
"""

_UPSIDE = "if(least(current_price, target_median) > 0, (target_median - current_price) / current_price * 100, 0)"


def _round_to_hundredths(value: str) -> str:
    scaled = f"({value} * 100)"
    return f"if({scaled} - floor({scaled}) = 0.5, 2 * floor({scaled} / 2 + 0.5), floor({scaled} + 0.5)) / 100"


OUTLOOK = f"""
{_round_to_hundredths(_UPSIDE)} AS upside_potential_percent, {_round_to_hundredths(f"{_UPSIDE} / 4")} AS estimated_gain_3m_percent
"""

STG_TRADES = f"SELECT trade_id, symbol, price, volume, trade_timestamp, conditions, ingested_at FROM {TICKS}"

STG_PRICE_TARGETS = "SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM raw_price_targets"

STG_RECOMMENDATIONS = "SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM raw_recommendations"

LATEST_TARGETS = f"""
SELECT DISTINCT ON (symbol) *, count(*) OVER (PARTITION BY symbol) AS snapshot_count
FROM ({STG_PRICE_TARGETS}) ORDER BY (last_updated, ingested_at, {TARGET_VALUES}) DESC
"""

LATEST_RECOMMENDATIONS = f"""
SELECT DISTINCT ON (symbol) symbol, period, ingested_at, {RATING_COUNTS}
FROM ({STG_RECOMMENDATIONS}) ORDER BY (period, ingested_at, {RATING_COUNTS}) DESC
"""

CONSENSUS_RATINGS = f"""
SELECT DISTINCT ON (symbol, period) symbol, period, {RATING_COUNTS}, {_TOTAL_RATINGS} AS total_analyst_ratings,
       {CONSENSUS}, period = max(period) OVER (PARTITION BY symbol) AS is_latest
FROM raw_recommendations ORDER BY (ingested_at, {RATING_COUNTS}) DESC
"""

LATEST_PRICES = f"""
SELECT symbol, arg_max(price, seq) AS current_price, max(trade_timestamp) AS last_trade_at,
       arg_max(price, seq) FILTER (trade_date < last_date) AS previous_close,
       if(previous_close > 0, (current_price - previous_close) / previous_close * 100, NULL) AS change_percent
FROM (SELECT *, max(trade_date) OVER (PARTITION BY symbol) AS last_date FROM {TICKS}) GROUP BY symbol
"""

MART_OHLCV = f"""
SELECT * EXCLUDE (volume, trade_count, avg_price), volume, trade_count, avg_price
FROM {bars_sql(f"{TICKS} LEFT JOIN assets USING (symbol)", f"symbol, {ASSET_LABELS}, window_start")}
"""

MART_INVESTMENT_ADVISOR = f"""
SELECT symbol, {ASSET_LABELS}, current_price, target_median, target_mean, target_high, target_low, number_of_analyst,
       {OUTLOOK}, {RATING_COUNTS}, {_TOTAL_RATINGS} AS total_analyst_ratings, {CONSENSUS}
FROM (
    SELECT symbol, current_price, coalesce(COLUMNS('^(target_.*|number_of_analyst|.*buy|hold|.*sell)$'), 0) AS '\\1'
    FROM ({LATEST_PRICES})
    LEFT JOIN ({LATEST_TARGETS}) USING (symbol)
    LEFT JOIN ({LATEST_RECOMMENDATIONS}) USING (symbol)
) LEFT JOIN assets USING (symbol)
"""

GAIN_RANK = "row_number() OVER (ORDER BY estimated_gain_3m_percent DESC, symbol)::INT AS gain_rank"

ADVISOR_WHAT_IF = f"""
SELECT {GAIN_RANK}, symbol, current_price, estimated_gain_3m_percent, consensus_rating,
       10000 / nullif(current_price, 0) AS shares_to_buy, 100 * estimated_gain_3m_percent AS expected_profit,
       if(estimated_gain_3m_percent >= 10, '✅ Pass', '❌ Fail') AS meets_target
FROM ({MART_INVESTMENT_ADVISOR})
"""

ASSET_TOTALS = f"""
SELECT symbol, {ASSET_LABELS}, sum(volume) AS total_volume, count(*) AS trade_count,
       count(DISTINCT window_start) AS bar_count
FROM {TICKS} LEFT JOIN assets USING (symbol) GROUP BY ALL
"""

TREND_SERIES = f"""
SELECT symbol, window_start, row_number() OVER (PARTITION BY symbol ORDER BY window_start)::INT AS point_no,
       open, high, low, close, avg_price, price_spread, relative_spread
FROM {HOURLY_BARS} JOIN assets USING (symbol)
WHERE category = 'Crypto' AND window_start >= '2025-03-01' AND window_start < '2025-04-01'
"""

WATCHLIST_TRADES = f"""
SELECT watchlist_id, count(DISTINCT e.symbol)::INT AS symbol_count, count(DISTINCT t.symbol)::INT AS traded_symbols,
       count(t.symbol) AS trade_count, {TURNOVER} AS turnover, epoch_ms(max(timestamp)) AS last_trade_at
FROM watchlists LEFT JOIN {WATCHLIST_ENTRIES} e USING (watchlist_id) LEFT JOIN raw_trades t ON t.symbol = e.symbol
GROUP BY watchlist_id
"""

RECENT_TRADES_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY ingested_at DESC, timestamp DESC, trade_id DESC)::INT AS row_no,
       trade_id, symbol, price, volume, timestamp, conditions, ingested_at
FROM {TICKS} QUALIFY row_no <= 10
"""
