"""DuckDB SQL reference implementations of the ingestion queries, used to verify them in tests."""

from tickmart.operators.plain_sql import WATCHLIST_ENTRIES

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _text(value: str, key: str) -> str:
    return f"if(json_type({value}, '$.{key}') = 'VARCHAR', json_extract_string({value}, '$.{key}'), NULL)"


def _json_number_sql(value: str, key: str) -> str:
    return f"try_cast(json_extract_string({value}, '$.{key}') AS DOUBLE)"


def _json_integer_sql(value: str, key: str) -> str:
    is_castable = f"json_type({value}, '$.{key}') IN {_NUMBER_TYPES} OR {_text(value, key)} SIMILAR TO '[+-]?[0-9]+'"
    return f"if({is_castable}, try_cast(trunc({_json_number_sql(value, key)}) AS BIGINT), NULL)"


def _responses(table: str) -> str:
    return f"""(
        SELECT *, if(json_valid(body), body, NULL)::JSON AS document,
               date_trunc('second', timezone('UTC', fetched_at)) AS ingested_at
        FROM {table} WHERE status = 200 AND NOT contains(request_symbol, ':')
    )"""


FRAMES = f"""(
    SELECT frame_id, timezone('UTC', received_at) AS received_at,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN {_text("document", "type")} IN ('trade', 'ping') THEN {_text("document", "type")}
                ELSE 'other' END AS kind,
           if(kind = 'trade' AND json_type(document, '$.data') = 'ARRAY', json_extract(document, '$.data[*]'), [])
               AS elements
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM feed_frames)
)"""

_ELEMENTS = f"""(
    SELECT frame_id, tick_pos::INT AS tick_pos, received_at,
           {_text("e", "s")} AS symbol, {_json_number_sql("e", "p")} AS price, {_json_number_sql("e", "v")} AS volume,
           {_json_integer_sql("e", "t")} AS timestamp,
           if(json_type(e, '$.c') = 'ARRAY', json_extract_string(e, '$.c[*]'), []) AS conditions,
           CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN coalesce(symbol, '') = '' THEN 'bad_symbol'
                WHEN price IS NULL THEN 'bad_price'
                WHEN volume IS NULL THEN 'bad_volume'
                WHEN coalesce(timestamp, 0) = 0 THEN 'bad_time' END AS reason
    FROM (SELECT *, unnest(elements) AS e, unnest(range(len(elements))) AS tick_pos FROM {FRAMES})
)"""

INGEST_TRADES = f"""
SELECT frame_id, tick_pos,
       printf('%016X-%08X', (frame_id::HUGEINT + 9223372036854775808)::UBIGINT, tick_pos) AS trade_id,
       symbol, price, volume, timestamp, conditions, date_trunc('second', received_at) AS ingested_at
FROM {_ELEMENTS} WHERE reason IS NULL
"""

STREAM_INGEST_TRADES = INGEST_TRADES

FRAME_QUARANTINE = f"""
SELECT frame_id, tick_pos, reason, received_at FROM {_ELEMENTS} WHERE reason IS NOT NULL
UNION ALL
SELECT frame_id, -1, CASE kind WHEN 'other' THEN 'other_type' WHEN 'trade' THEN 'no_data' ELSE kind END, received_at
FROM {FRAMES} WHERE kind <> 'ping' AND len(elements) = 0
"""

LOAD_PRICE_TARGETS = f"""
SELECT * FROM (
    SELECT response_id, {_text("document", "symbol")} AS symbol,
           {_json_number_sql("document", "targetHigh")} AS target_high, {_json_number_sql("document", "targetLow")} AS target_low,
           {_json_number_sql("document", "targetMean")} AS target_mean, {_json_number_sql("document", "targetMedian")} AS target_median,
           {_json_integer_sql("document", "numberOfAnalyst")}::INT AS number_of_analyst,
           {_text("document", "lastUpdated")} AS last_updated, ingested_at
    FROM {_responses("target_responses")}
    WHERE target_mean <> 0 OR json_type(document, '$.targetMean') = 'VARCHAR'
) WHERE COLUMNS(*) IS NOT NULL
"""

LOAD_RECOMMENDATIONS = f"""
SELECT * FROM (
    SELECT response_id, element_pos::INT AS element_pos,
           {_text("e", "symbol")} AS symbol, {_text("e", "period")} AS period,
           {_json_integer_sql("e", "strongBuy")}::INT AS strong_buy, {_json_integer_sql("e", "buy")}::INT AS buy,
           {_json_integer_sql("e", "hold")}::INT AS hold, {_json_integer_sql("e", "sell")}::INT AS sell,
           {_json_integer_sql("e", "strongSell")}::INT AS strong_sell, ingested_at
    FROM (
        SELECT *, unnest(firsts) AS e, unnest(range(len(firsts))) AS element_pos
        FROM (SELECT *, json_extract(document, '$[*]')[:3] AS firsts FROM {_responses("rating_responses")})
    )
)
QUALIFY bool_and(symbol || period || (strong_buy + buy + hold + sell + strong_sell) IS NOT NULL)
    OVER (PARTITION BY response_id)
"""


def _fetch_outcomes_sql(endpoint: str, table: str, load_sql: str) -> str:
    return f"""
        SELECT '{endpoint}' AS endpoint, timezone('UTC', fetched_at)::DATE AS fetch_date, request_symbol,
               CASE WHEN contains(request_symbol, ':') THEN 'not_equity'
                    WHEN status IS NULL THEN 'no_answer'
                    WHEN status = 429 THEN 'rate_limited'
                    WHEN status <> 200 THEN 'http_error'
                    WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
                    WHEN response_id IN (SELECT response_id FROM ({load_sql})) THEN 'loaded'
                    ELSE 'rejected' END AS outcome
        FROM {table}
    """


ANALYST_FETCH_HEALTH = f"""
SELECT endpoint, fetch_date, outcome, count(*) AS response_count, count(DISTINCT request_symbol) AS symbol_count,
       count(*) / sum(count(*)) OVER (PARTITION BY endpoint, fetch_date) AS share
FROM (
    {_fetch_outcomes_sql("targets", "target_responses", LOAD_PRICE_TARGETS)}
    UNION ALL {_fetch_outcomes_sql("ratings", "rating_responses", LOAD_RECOMMENDATIONS)}
) GROUP BY endpoint, fetch_date, outcome
"""

COLLECTOR_RUN = f"""
WITH watched AS (SELECT symbol FROM {WATCHLIST_ENTRIES})
SELECT table_name, symbol, count(*) AS row_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (
    SELECT 'trades' AS table_name, symbol, ingested_at FROM ({INGEST_TRADES}) WHERE symbol IN (FROM watched)
    UNION ALL
    SELECT 'price_targets', symbol, ingested_at FROM ({LOAD_PRICE_TARGETS}) JOIN target_responses USING (response_id)
    WHERE request_symbol IN (FROM watched)
    UNION ALL
    SELECT 'recommendations', symbol, ingested_at
    FROM ({LOAD_RECOMMENDATIONS}) JOIN rating_responses USING (response_id)
    WHERE request_symbol IN (FROM watched)
) GROUP BY ALL
"""

_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 3)

LOAD_DIM_ASSETS = f"""
SELECT line_no, fields[1] AS symbol, fields[2] AS asset_name, fields[3] AS category,
       CASE WHEN fields[1] IS NULL THEN 'null_symbol'
            WHEN count(*) OVER (PARTITION BY fields[1]) > 1 THEN 'repeated_symbol' ELSE 'ok' END AS check_result
FROM (
    SELECT line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [regexp_extract(line_text, '^{_CSV_RECORD_PATTERN}$', 1),
                          regexp_extract(line_text, '^{_CSV_RECORD_PATTERN}$', 2),
                          regexp_extract(line_text, '^{_CSV_RECORD_PATTERN}$', 3)]] AS fields
    FROM asset_csv_lines
    WHERE regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}') AND line_text <> 'symbol,asset_name,category'
)
"""
