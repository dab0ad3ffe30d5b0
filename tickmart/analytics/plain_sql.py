"""DuckDB reference queries used by the tests to validate the analytics that can be expressed in SQL."""

from tickmart.marts.plain_sql import (
    CONSENSUS,
    CONSENSUS_RATINGS,
    MART_INVESTMENT_ADVISOR,
    OUTLOOK,
    RATING_COUNTS,
    STG_PRICE_TARGETS,
    STG_RECOMMENDATIONS,
    TARGET_VALUES,
)
from tickmart.operators.plain_sql import (
    CANDLE,
    HOURLY_BARS,
    PAID_TICKS,
    PRICED_HOURLY_BARS,
    PRICED_TICKS,
    TICKS,
    TURNOVER,
    WATCHLIST_ENTRIES,
    bars_sql,
)

_TICKS_BY_LENGTH = f"(SELECT *, unnest([1, 5, 15]) AS bar_minutes FROM {TICKS})"
_BAR_START = "time_bucket(to_minutes(bar_minutes), trade_timestamp) AS bar_start"

OHLCV_MINUTE_BARS = f"""
SELECT bar_minutes, symbol, bar_start AS window_start, {CANDLE}, relative_spread
FROM {bars_sql(_TICKS_BY_LENGTH, f"bar_minutes, symbol, {_BAR_START}")}
"""

_TICKS_BY_GRAIN = f"(SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {TICKS})"

OHLCV_CALENDAR_ROLLUP = f"""
SELECT grain, symbol, period_start, {CANDLE}, avg_price,
       if(lag(close) OVER periods > 0, close / lag(close) OVER periods - 1, NULL) AS change_rate
FROM {bars_sql(_TICKS_BY_GRAIN, "grain, symbol, date_trunc(grain, trade_date)::DATE AS period_start")}
WINDOW periods AS (PARTITION BY grain, symbol ORDER BY period_start)
"""

OHLCV_GAP_FILLED = f"""
SELECT symbol, window_start, {CANDLE}, 0 AS stale_hours FROM {HOURLY_BARS}
UNION ALL
SELECT symbol, window_start + to_hours(hours), close, close, close, close, 0, 0, hours::INT
FROM (
    SELECT *, unnest(range(1, 73)) AS hours, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next
    FROM {HOURLY_BARS}
) WHERE window_start + to_hours(hours) < next
"""

_TICKS_BY_SESSION = f"""(
    SELECT *, timezone('America/New_York', timezone('UTC', trade_timestamp)) AS wall, wall::DATE AS session_date,
           CASE WHEN isodow(wall) > 5 OR wall::TIME < '04:00' OR wall::TIME >= '20:00' THEN 'closed'
                WHEN wall::TIME < '09:30' THEN 'pre' WHEN wall::TIME < '16:00' THEN 'regular' ELSE 'post' END AS session
    FROM {TICKS} WHERE NOT contains(symbol, ':')
)"""

EXCHANGE_SESSION_BARS = f"""
SELECT symbol, session_date, session, {CANDLE} FROM {bars_sql(_TICKS_BY_SESSION, "symbol, session_date, session")}
"""

TURNOVER_BARS = f"""
SELECT symbol, bar_no, min(trade_timestamp) AS first_trade_at, max(trade_timestamp) AS last_trade_at,
       arg_min(price, seq) AS open, max(price) AS high, min(price) AS low, arg_max(price, seq) AS close,
       sum(volume) AS volume, count(*) AS trade_count, sum(amount)::BIGINT AS turnover
FROM (
    SELECT *, floor(price * volume)::BIGINT AS amount,
           ((sum(amount) OVER (PARTITION BY symbol ORDER BY seq) - amount) // 50000)::BIGINT AS bar_no
    FROM {PAID_TICKS}
) GROUP BY symbol, bar_no
"""

CHART_DOWNSAMPLE = f"""
SELECT DISTINCT ON (symbol, bucket_no, point_kind) symbol, bucket_no, point_kind, trade_timestamp, price
FROM (
    SELECT *, (date_diff('hour', TIMESTAMP '2025-01-01', window_start) // 12)::INT AS bucket_no,
           unnest(['first', 'last', 'low', 'high']) AS point_kind, unnest([seq, -seq, price, -price]) AS precedence
    FROM {PRICED_TICKS} WHERE trade_date >= '2025-01-01' AND trade_date < '2025-05-01'
) ORDER BY precedence, seq
"""

VWAP_TWAP_HOURLY = f"""
SELECT symbol, window_start, count(*) AS trade_count, avg(price) AS avg_price,
       sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap,
       sum(price * duration) / sum(duration) AS twap
FROM (
    SELECT *, coalesce(lead(timestamp) OVER (PARTITION BY symbol, window_start ORDER BY seq),
                       epoch_ms(window_start) + 3600000) - timestamp AS duration
    FROM {PRICED_TICKS}
) GROUP BY symbol, window_start
"""

TRAILING_VWAP = f"""
SELECT DISTINCT ON (symbol, trade_timestamp) symbol, trade_timestamp, count(*) OVER span AS trade_count,
       sum(volume) OVER span AS volume, sum(price * volume) OVER span / sum(volume) OVER span AS vwap,
       max(price) OVER span AS high, min(price) OVER span AS low
FROM {PAID_TICKS}
WINDOW span AS (PARTITION BY symbol ORDER BY timestamp RANGE BETWEEN 299999 PRECEDING AND CURRENT ROW)
"""

ORDER_FLOW = f"""
SELECT symbol, window_start, count(*) FILTER (side = 1) AS buy_count, count(*) FILTER (side = -1) AS sell_count,
       count(*) FILTER (side IS NULL) AS unknown_count,
       coalesce(sum(volume) FILTER (side = 1 AND volume > 0), 0) AS buy_volume,
       coalesce(sum(volume) FILTER (side = -1 AND volume > 0), 0) AS sell_volume,
       buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share
FROM (
    SELECT *, last_value(tick IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY seq) AS side
    FROM (
        SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY seq)), 0) AS tick
        FROM {PRICED_TICKS}
    )
) GROUP BY symbol, window_start
"""

CONDITION_CODE_TOTALS = """
SELECT symbol, code, count(*) AS trade_count, sum(volume) AS volume, count(*) / any_value(all_trades) AS trade_share
FROM (
    SELECT *, unnest(if(len(codes) = 0, ['(none)'], codes)) AS code
    FROM (
        SELECT *, list_distinct(conditions) AS codes, count(*) OVER (PARTITION BY symbol) AS all_trades FROM raw_trades
    )
) GROUP BY symbol, code
"""

CATEGORY_TURNOVER_ROLLUP = f"""
SELECT level, asset_category, trade_month, sum(trades)::BIGINT AS trade_count, count(*) AS symbol_count,
       sum(turnover) AS turnover, first(symbol ORDER BY trades DESC, symbol) AS busiest_symbol
FROM (
    SELECT level, if(level LIKE 'category%', coalesce(category, ''), 'ALL') AS asset_category,
           if(level LIKE '%month', strftime(trade_date, '%Y-%m'), 'ALL') AS trade_month, symbol,
           count(*) AS trades, {TURNOVER} AS turnover
    FROM (SELECT *, unnest(['category_month', 'category', 'month', 'total']) AS level FROM {TICKS})
    LEFT JOIN assets USING (symbol) GROUP BY ALL
) GROUP BY ALL
"""

INTRADAY_PROFILE = f"""
SELECT symbol, hour(window_start)::INT AS hour_of_day, count(*) AS bar_count, sum(trade_count)::BIGINT AS trade_count,
       sum(trade_count) / sum(sum(trade_count)) OVER (PARTITION BY symbol) AS trade_share,
       median(volume) AS median_volume, median(relative_spread) AS median_relative_spread
FROM {PRICED_HOURLY_BARS} GROUP BY symbol, hour_of_day
"""

VOLATILITY_LEADERS = f"""
SELECT trade_date, coalesce(category, '') AS asset_category,
       row_number() OVER (PARTITION BY trade_date, asset_category ORDER BY relative_spread DESC, symbol)::INT
           AS spread_rank,
       symbol, window_start, relative_spread, trade_count
FROM (
    SELECT DISTINCT ON (symbol, trade_date) *, window_start::DATE AS trade_date
    FROM {PRICED_HOURLY_BARS} ORDER BY relative_spread DESC, window_start
) LEFT JOIN assets USING (symbol)
WHERE relative_spread > 0 QUALIFY spread_rank <= 5
"""

REALIZED_VOLATILITY = f"""
SELECT symbol, trade_date, count(move) AS return_count, sqrt(sum(move * move)) AS realized_volatility,
       sqrt(sum(move * move * (move < 0)::INT)) AS downside_volatility,
       (max(high) - min(low)) / arg_min(open, slot) AS relative_spread
FROM (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY slot)) AS move
    FROM {bars_sql(PRICED_TICKS, "symbol, trade_date, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) AS slot")}
) GROUP BY symbol, trade_date
"""

MAX_DRAWDOWN = f"""
WITH bars AS {PRICED_HOURLY_BARS}
SELECT symbol, max_drawdown,
       (SELECT min(window_start) FROM bars WHERE symbol = w.symbol AND close = w.peak) AS peak_at,
       peak AS peak_price, window_start AS trough_at, close AS trough_price,
       (SELECT min(window_start) FROM bars
        WHERE symbol = w.symbol AND window_start > w.window_start AND close >= w.peak)
           AS recovered_at
FROM (
    SELECT DISTINCT ON (symbol) *, 1 - close / peak AS max_drawdown
    FROM (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY window_start) AS peak FROM bars)
    ORDER BY max_drawdown DESC, window_start
) w
"""

MOVING_AVERAGE_BANDS = f"""
SELECT * EXCLUDE (deviation), sma_20 + 2 * deviation AS upper_band, sma_20 - 2 * deviation AS lower_band
FROM (
    SELECT symbol, window_start, close, stddev_pop(close) OVER short AS deviation,
           if(count(*) OVER short = 20, avg(close) OVER short, NULL) AS sma_20,
           if(count(*) OVER long = 50, avg(close) OVER long, NULL) AS sma_50
    FROM {PRICED_HOURLY_BARS}
    WINDOW short AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING),
           long AS (PARTITION BY symbol ORDER BY window_start ROWS 49 PRECEDING)
)
"""

DAILY_RETURNS = f"""(
    SELECT * FROM (
        SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r
        FROM {bars_sql(PRICED_TICKS, "symbol, trade_date")}
    ) WHERE r IS NOT NULL
)"""

RETURN_CORRELATIONS = f"""
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days, corr(a.r, b.r) AS correlation
FROM {DAILY_RETURNS} a JOIN {DAILY_RETURNS} b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM ({RETURN_CORRELATIONS}) WHERE correlation >= 0.7
), reach(symbol, reached) AS (
    SELECT symbol, symbol FROM {DAILY_RETURNS} GROUP BY symbol HAVING count(*) >= 20
    UNION SELECT symbol, other FROM reach JOIN links ON one = reached
)
SELECT symbol, min(reached) AS cluster_id, count(*) OVER (PARTITION BY min(reached)) AS cluster_size,
       (SELECT count(*) FROM links WHERE one = symbol) AS link_count
FROM reach GROUP BY symbol
"""

MARKET_BETA = f"""
SELECT symbol, count(*) AS return_count,
       if(min(r) < max(r) AND min(market) < max(market), regr_slope(r, market), NULL) AS beta,
       if(min(r) < max(r) AND min(market) < max(market), corr(r, market), NULL) AS correlation
FROM (SELECT *, median(r) OVER (PARTITION BY trade_date) AS market FROM {DAILY_RETURNS})
GROUP BY symbol HAVING count(*) >= 20
"""

WATCHLIST_RISK = f"""
SELECT watchlist_id, count(*) AS day_count, stddev_samp(r) AS volatility, min(r) AS worst_return,
       -10000 * list(r ORDER BY r)[(count(*) + 19) // 20] AS value_at_risk
FROM (
    SELECT watchlist_id, avg(r) AS r FROM {WATCHLIST_ENTRIES} JOIN {DAILY_RETURNS} USING (symbol)
    GROUP BY watchlist_id, trade_date
) GROUP BY watchlist_id HAVING count(*) >= 20
"""

_DATED_TARGETS = r"""(
    SELECT *, try_cast(last_updated[:10] AS DATE) AS revision_date FROM raw_price_targets
    WHERE regexp_matches(last_updated, '^\d{4}-\d\d-\d\d') AND revision_date IS NOT NULL
)"""

TARGET_HISTORY = f"""
SELECT symbol, row_number() OVER versions::INT AS version, revision_date AS valid_from,
       lead(revision_date) OVER versions AS valid_to, {TARGET_VALUES},
       if(lag(target_median) OVER versions > 0, target_median / lag(target_median) OVER versions - 1, NULL)
           AS median_change
FROM (
    SELECT * FROM (
        SELECT DISTINCT ON (symbol, revision_date) * FROM {_DATED_TARGETS} ORDER BY (ingested_at, {TARGET_VALUES}) DESC
    )
    QUALIFY [{TARGET_VALUES}] IS DISTINCT FROM lag([{TARGET_VALUES}]) OVER (PARTITION BY symbol ORDER BY revision_date)
) WINDOW versions AS (PARTITION BY symbol ORDER BY revision_date)
"""

TRADES_ASOF_TARGETS = f"""
SELECT DISTINCT ON (seq) trade_id, t.symbol, trade_timestamp, price, target_median, last_updated,
       if(price > 0 AND target_median > 0, (target_median - price) / price * 100, NULL) AS upside_percent
FROM {TICKS} t LEFT JOIN ({STG_PRICE_TARGETS}) g ON g.symbol = t.symbol AND g.ingested_at <= trade_timestamp
ORDER BY (last_updated, g.ingested_at, {TARGET_VALUES}) DESC
"""

TARGET_FIRST_HIT = f"""
SELECT g.symbol, row_number() OVER (PARTITION BY g.symbol ORDER BY known_at, last_updated, target_median)::INT
           AS target_no,
       last_updated, target_median, known_at, arg_min(price, seq) AS start_price,
       CASE WHEN target_median >= start_price THEN 'up' WHEN target_median < start_price THEN 'down' END AS direction,
       if(direction = 'up', min(trade_timestamp) FILTER (price >= target_median),
                            min(trade_timestamp) FILTER (price <= target_median)) AS hit_at
FROM (
    SELECT symbol, last_updated, target_median, min(ingested_at) AS known_at
    FROM ({STG_PRICE_TARGETS}) WHERE target_median > 0 GROUP BY ALL
) g LEFT JOIN {PRICED_TICKS} t
    ON t.symbol = g.symbol AND trade_timestamp > known_at AND trade_timestamp <= known_at + INTERVAL 365 DAY
GROUP BY g.symbol, last_updated, target_median, known_at
"""

TARGET_EVENT_IMPACT = f"""
SELECT g.symbol, revision_date,
       count(*) FILTER (trade_date < revision_date) AS trades_before,
       count(*) FILTER (trade_date >= revision_date) AS trades_after,
       coalesce(sum(volume) FILTER (trade_date < revision_date), 0) AS volume_before,
       coalesce(sum(volume) FILTER (trade_date >= revision_date), 0) AS volume_after,
       sum(price * volume) FILTER (trade_date < revision_date) / volume_before AS vwap_before,
       sum(price * volume) FILTER (trade_date >= revision_date) / volume_after AS vwap_after,
       vwap_after / vwap_before AS price_ratio
FROM (SELECT DISTINCT symbol, revision_date FROM {_DATED_TARGETS}) g
LEFT JOIN {PAID_TICKS} t ON t.symbol = g.symbol AND trade_date BETWEEN revision_date - 3 AND revision_date + 2
GROUP BY g.symbol, revision_date
"""

RATING_TRANSITIONS = rf"""
WITH monthly AS (
    SELECT symbol, try_cast(period AS DATE) AS month, consensus_rating AS rating,
           list_position(['Sell', 'Hold', 'Buy', 'Strong Buy'], consensus_rating) AS grade
    FROM ({CONSENSUS_RATINGS}) WHERE regexp_full_match(period, '\d\d\d\d-\d\d-01')
)
SELECT *, symbol_count / sum(symbol_count) OVER (PARTITION BY to_month, from_rating) AS share
FROM (
    SELECT b.month AS to_month, a.rating AS from_rating, b.rating AS to_rating,
           ['downgrade', 'same', 'upgrade'][sign(b.grade - a.grade) + 2] AS direction, count(*) AS symbol_count
    FROM monthly a JOIN monthly b ON a.symbol = b.symbol AND b.month = a.month + INTERVAL 1 MONTH GROUP BY ALL
)
"""


def _daily_asof_sql(rows: str, columns: str, order: str) -> str:
    return f"""(
        SELECT DISTINCT ON (symbol, as_of_date) symbol, as_of_date, {columns}
        FROM (SELECT DISTINCT symbol, ingest_date AS as_of_date FROM {TICKS}) JOIN {rows} USING (symbol)
        WHERE ingested_at < as_of_date + 1 ORDER BY ({order}) DESC
    )"""


_TARGET_ORDER = f"last_updated, ingested_at, {TARGET_VALUES}"

ADVISOR_DAILY_HISTORY = f"""
SELECT symbol, as_of_date, current_price, target_median, {OUTLOOK}, {CONSENSUS}
FROM (
    SELECT * REPLACE (coalesce(target_median, 0) AS target_median)
    FROM {_daily_asof_sql(TICKS, "price AS current_price", "seq")}
    LEFT JOIN {_daily_asof_sql(f"({STG_PRICE_TARGETS})", "target_median", _TARGET_ORDER)}
        USING (symbol, as_of_date)
    LEFT JOIN {_daily_asof_sql(f"({STG_RECOMMENDATIONS})", RATING_COUNTS, f"period, ingested_at, {RATING_COUNTS}")}
        USING (symbol, as_of_date)
)
"""

_SETTLED_CALLS = f"""(
    WITH history AS (SELECT * FROM ({ADVISOR_DAILY_HISTORY}) WHERE current_price > 0)
    SELECT DISTINCT ON (symbol, c.as_of_date, horizon_days) c.*,
           (o.current_price - c.current_price) / c.current_price * 100 AS realized
    FROM (SELECT *, unnest([30, 60, 90]) AS horizon_days FROM history WHERE target_median > 0) c
    JOIN history o USING (symbol)
    WHERE o.as_of_date - c.as_of_date BETWEEN horizon_days AND horizon_days + 7 ORDER BY o.as_of_date
)"""

ADVISOR_BACKTEST = f"""
SELECT consensus_rating, count(*) AS call_count, count(DISTINCT symbol) AS symbol_count,
       avg(estimated_gain_3m_percent) AS mean_estimated_gain, avg(realized) AS mean_realized_gain,
       avg(abs(estimated_gain_3m_percent - realized)) AS mean_absolute_error,
       avg((sign(estimated_gain_3m_percent) * sign(realized) = 1)::INT) AS direction_hit_rate
FROM {_SETTLED_CALLS} WHERE horizon_days = 90 GROUP BY consensus_rating
"""

ADVISOR_RANKING_BACKTEST = f"""
WITH mondays AS (
    SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAYS))::DATE AS week_start
    FROM (SELECT date_trunc('week', ingest_date)::DATE + 7 AS monday FROM {TICKS})
), weekly AS (
    SELECT *, {OUTLOOK}
    FROM (
        SELECT symbol, week_start, arg_max(price, seq) AS current_price
        FROM {TICKS} JOIN mondays ON ingested_at < week_start GROUP BY ALL
    ) JOIN (
        SELECT symbol, week_start, last(target_median ORDER BY {_TARGET_ORDER}) AS target_median
        FROM ({STG_PRICE_TARGETS}) JOIN mondays ON ingested_at < week_start GROUP BY ALL
    ) USING (symbol, week_start)
    WHERE current_price > 0
)
SELECT week_start, count(*) AS asset_count, avg(coalesce(gain, 0)) AS all_gain_percent,
       count(*) FILTER (place <= 10) AS pick_count, avg(coalesce(gain, 0)) FILTER (place <= 10) AS picks_gain_percent
FROM (
    SELECT a.week_start, (b.current_price / a.current_price - 1) * 100 AS gain,
           row_number() OVER (PARTITION BY a.week_start ORDER BY a.estimated_gain_3m_percent DESC, a.symbol) AS place
    FROM weekly a LEFT JOIN weekly b ON a.symbol = b.symbol AND b.week_start = a.week_start + 7
    WHERE a.target_median > 0
) GROUP BY week_start HAVING count(gain) > 0
"""

FIT_GAIN_FACTOR = f"""
SELECT horizon_days, count(*) AS call_count, any_value(f) AS fitted_factor, sqrt(avg((y - f * x) ** 2)) AS fitted_rmse,
       sqrt(avg((y - horizon_days / 360 * x) ** 2)) AS default_rmse
FROM (
    SELECT *, sum(x * y) OVER (PARTITION BY horizon_days) / nullif(sum(x * x) OVER (PARTITION BY horizon_days), 0) AS f
    FROM (SELECT horizon_days, upside_potential_percent AS x, realized AS y FROM {_SETTLED_CALLS})
) WHERE f IS NOT NULL GROUP BY horizon_days
"""

ADVISOR_BULK_WHAT_IF = f"""
WITH priced AS (
    SELECT symbol, current_price, estimated_gain_3m_percent AS gain
    FROM ({MART_INVESTMENT_ADVISOR}) WHERE current_price > 0
), candidates AS (
    SELECT * FROM {WATCHLIST_ENTRIES} JOIN priced USING (symbol) UNION ALL BY NAME SELECT * FROM priced
)
SELECT request_id, count(symbol)::INT AS candidate_count, count(*) FILTER (gain >= target_profit)::INT AS pass_count,
       first(symbol ORDER BY gain DESC, symbol) AS best_symbol, max(gain) AS best_gain,
       if(budget > 0, budget / first(current_price ORDER BY gain DESC, symbol), NULL) AS shares_to_buy,
       if(budget > 0, budget * max(gain) / 100, NULL) AS expected_profit
FROM (SELECT DISTINCT * FROM advisor_requests) r
LEFT JOIN candidates c ON r.watchlist_id IS NOT DISTINCT FROM c.watchlist_id
GROUP BY request_id, budget
"""

APPROX_COMMON_TRADE_SIZES = """
SELECT symbol, volume, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_count
FROM raw_trades WHERE volume > 0 GROUP BY symbol, volume QUALIFY estimated_count >= total_count * 0.002::DOUBLE
"""
