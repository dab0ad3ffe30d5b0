"""Validate raw price target and recommendation responses.

Each response is accepted or rejected as a whole, independently of the others. The stored symbol comes
from the response body, where the vendor may spell it differently than in the request.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    date_trunc,
    forall,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tickmart.functions import json_values as js
from tickmart.functions.clock import utc_date
from tickmart.functions.symbols import is_equity

# Mappings from output column name to vendor field name.
TARGET_PRICE_FIELDS = {
    "target_high": "targetHigh",
    "target_low": "targetLow",
    "target_mean": "targetMean",
    "target_median": "targetMedian",
}
RATING_COUNT_FIELDS = {
    "strong_buy": "strongBuy",
    "buy": "buy",
    "hold": "hold",
    "sell": "sell",
    "strong_sell": "strongSell",
}

# The vendor lists months newest first, so this limit keeps the most recent ones.
MAX_RATING_PERIODS = 3


def price_targets(responses: DataFrame) -> DataFrame:
    """Return one typed row per valid price target response."""
    return _extract_valid_records(responses, _with_target_records).drop("element_pos")


def recommendations(responses: DataFrame) -> DataFrame:
    """Return the first three periods, by array position, of each valid recommendation response."""
    return _extract_valid_records(responses, _with_rating_records)


def summarize_fetch_outcomes(
    target_responses: DataFrame, rating_responses: DataFrame
) -> DataFrame:
    """Count requests by endpoint, day and outcome (``loaded`` or the failure reason)."""
    outcomes = _select_outcomes(
        _with_target_records(target_responses), "targets"
    ).unionByName(_select_outcomes(_with_rating_records(rating_responses), "ratings"))
    daily_total = F.sum("response_count").over(
        Window.partitionBy("endpoint", "fetch_date")
    )
    return (
        outcomes.groupBy("endpoint", "fetch_date", "outcome")
        .agg(
            count("*").alias("response_count"),
            count_distinct("request_symbol").alias("symbol_count"),
        )
        .withColumn("share", col("response_count") / daily_total)
    )


def _with_target_records(responses: DataFrame) -> DataFrame:
    body = col("document")
    record = struct(
        js.text(body, "symbol").alias("symbol"),
        *[
            js.number(body, key).alias(name)
            for name, key in TARGET_PRICE_FIELDS.items()
        ],
        js.number(body, "numberOfAnalyst", "int").alias("number_of_analyst"),
        js.text(body, "lastUpdated").alias("last_updated"),
    )
    # The vendor returns a numeric 0 as the mean target when the symbol has no analyst coverage.
    has_coverage = (js.number(body, "targetMean") != 0) | js.text(
        body, "targetMean"
    ).isNotNull()
    return _with_outcome(responses, when(has_coverage, array(record)))


def _with_rating_records(responses: DataFrame) -> DataFrame:
    def parse_record(element: Column) -> Column:
        return struct(
            js.text(element, "symbol").alias("symbol"),
            js.text(element, "period").alias("period"),
            *[
                js.number(element, key, "int").alias(name)
                for name, key in RATING_COUNT_FIELDS.items()
            ],
        )

    return _with_outcome(
        responses,
        transform(
            F.slice(js.elements(col("document")), 1, MAX_RATING_PERIODS), parse_record
        ),
    )


def _with_outcome(responses: DataFrame, records: Column) -> DataFrame:
    """Add typed ``records`` and an ``outcome`` to each response. Any null record field prevents loading."""
    parsed = js.with_parsed_json(responses, "body").withColumn("records", records)
    fields = parsed.schema["records"].dataType.elementType.names
    is_complete = forall(
        "records",
        lambda record: reduce(and_, [record[name].isNotNull() for name in fields]),
    )
    status = col("status")
    return parsed.withColumn(
        "outcome",
        when(~is_equity("request_symbol"), "not_equity")
        .when(status.isNull(), "no_answer")
        .when(status == 429, "rate_limited")
        .when(status != 200, "http_error")
        .when(col("document").isNull(), "malformed")
        .when((array_size("records") > 0) & is_complete, "loaded")
        .otherwise("rejected"),
    )


def _extract_valid_records(
    responses: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    successful_responses = responses.filter(
        (col("status") == 200) & is_equity("request_symbol")
    )
    valid_records = when(col("outcome") == "loaded", col("records"))
    return (
        parse(successful_responses)
        .select(
            "response_id",
            posexplode(valid_records).alias("element_pos", "record"),
            "fetched_at",
        )
        .select(
            "response_id",
            "element_pos",
            "record.*",
            date_trunc("second", "fetched_at").alias("ingested_at"),
        )
    )


def _select_outcomes(parsed: DataFrame, endpoint: str) -> DataFrame:
    return parsed.select(
        lit(endpoint).alias("endpoint"),
        utc_date("fetched_at").alias("fetch_date"),
        "outcome",
        "request_symbol",
    )
