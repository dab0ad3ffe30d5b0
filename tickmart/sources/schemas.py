"""Explicit schemas for the input tables. Schema inference is never used."""

TARGET_VALUE_COLUMNS = (
    "target_high",
    "target_low",
    "target_mean",
    "target_median",
    "number_of_analyst",
)
RATING_COUNT_COLUMNS = ("strong_buy", "buy", "hold", "sell", "strong_sell")

# Maps each timestamp column that can record when a trade was stored to its date partition column.
TIMESTAMP_TO_DATE_COLUMN = {"stored_at": "store_date", "ingested_at": "ingest_date"}

_RESPONSE_SCHEMA = "response_id bigint, request_symbol string, status int, body string, fetched_at timestamp"

SCHEMAS = {
    "feed_frames": "frame_id bigint, payload string, received_at timestamp",
    "target_responses": _RESPONSE_SCHEMA,
    "rating_responses": _RESPONSE_SCHEMA,
    "raw_trades": (
        "trade_id string, symbol string, price double, volume double, timestamp bigint, "
        "conditions array<string>, ingested_at timestamp"
    ),
    "raw_price_targets": (
        "symbol string, target_high double, target_low double, target_mean double, target_median double, "
        "number_of_analyst int, last_updated string, ingested_at timestamp"
    ),
    "raw_recommendations": (
        "symbol string, period string, strong_buy int, buy int, hold int, sell int, strong_sell int, "
        "ingested_at timestamp"
    ),
    "assets": "symbol string, asset_name string, category string",
    "asset_csv_lines": "line_no bigint, line_text string",
    "watchlists": "watchlist_id bigint, symbols string",
    "advisor_requests": (
        "request_id bigint, watchlist_id bigint, budget double, target_profit double, requested_at timestamp"
    ),
}
