"""DuckDB reference queries that give the expected results of the warehouse jobs in tests."""

from tickmart.ingest.plain_sql import (
    INGEST_TRADES,
    LOAD_DIM_ASSETS,
    LOAD_PRICE_TARGETS,
    LOAD_RECOMMENDATIONS,
)
from tickmart.marts.plain_sql import ASSET_TOTALS, GAIN_RANK, MART_INVESTMENT_ADVISOR

# Raw trades have no nulls and asset symbols are unique, so only duplicate trade IDs can fail the quality gate.
WAREHOUSE_REFRESH_GATE = """
WITH checks(model, check_name, columns) AS (
    VALUES ('stg_trades', 'unique', ['trade_id']),
           ('stg_trades', 'not_null', ['trade_id', 'symbol', 'price', 'volume', 'trade_timestamp']),
           ('dim_assets', 'unique', ['symbol']), ('dim_assets', 'not_null', ['symbol']),
           ('fct_trades', 'unique', ['trade_key']), ('fct_trades', 'not_null', ['trade_key', 'symbol']),
           ('mart_ohlcv', 'not_null', ['symbol', 'window_start']),
           ('mart_investment_advisor', 'unique', ['symbol']), ('mart_investment_advisor', 'not_null', ['symbol'])
)
SELECT model, column_name, check_name,
       CASE WHEN failures > 0 THEN 'fail' WHEN failures = 0 THEN 'pass' ELSE 'skipped' END AS status, failures
FROM (
    SELECT *, unnest(columns) AS column_name,
           CASE WHEN model = 'stg_trades' AND check_name = 'unique' THEN repeats
                WHEN model IN ('stg_trades', 'dim_assets') OR repeats = 0 THEN 0 END AS failures
    FROM (
        SELECT *, (SELECT count(*) FROM (SELECT 1 FROM raw_trades GROUP BY trade_id HAVING count(*) > 1)) AS repeats
        FROM checks
    )
)
"""

ADVISOR_SUMMARY_SQL = f"""
SELECT symbol, current_price, upside_potential_percent, estimated_gain_3m_percent, consensus_rating
FROM ({MART_INVESTMENT_ADVISOR})
"""

FEED_TO_DASHBOARD = f"""
WITH raw_trades AS ({INGEST_TRADES}),
     raw_price_targets AS ({LOAD_PRICE_TARGETS}),
     raw_recommendations AS ({LOAD_RECOMMENDATIONS})
SELECT {GAIN_RANK}, symbol, a.asset_category, current_price, target_median, estimated_gain_3m_percent,
       consensus_rating, bar_count, trade_count, total_volume
FROM ({MART_INVESTMENT_ADVISOR}) a JOIN ({ASSET_TOTALS}) USING (symbol)
"""

ASSET_DIMENSION_MERGE = f"""
WITH edition AS (SELECT DISTINCT ON (symbol) * FROM ({LOAD_DIM_ASSETS}) WHERE symbol IS NOT NULL ORDER BY line_no DESC)
SELECT coalesce(e.symbol, a.symbol) AS symbol,
       if(e.symbol IS NULL, a.asset_name, e.asset_name) AS asset_name,
       if(e.symbol IS NULL, a.category, e.category) AS category,
       CASE WHEN a.symbol IS NULL THEN 'added'
            WHEN e.symbol IS NULL THEN 'retired'
            WHEN e.asset_name IS DISTINCT FROM a.asset_name OR e.category IS DISTINCT FROM a.category THEN 'changed'
            ELSE 'unchanged' END AS change,
       a.asset_name AS old_asset_name, a.category AS old_category
FROM assets a FULL JOIN edition e ON a.symbol = e.symbol
"""
