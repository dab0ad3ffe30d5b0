"""Decode the trade feed.

A trade frame is ``{"type": "trade", "data": [{"s": symbol, "p": price, "v": volume, "t": epoch ms,
"c": [condition codes]}, ...]}``. All transformations here are stateless and row-wise, need no shuffle,
and work on both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    date_trunc,
    inline,
    lit,
    lpad,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)

from tickmart.functions import json_values as js
from tickmart.sources.schemas import SCHEMAS

TICK_SCHEMA = f"frame_id bigint, tick_pos int, {SCHEMAS['raw_trades']}"
QUARANTINE_SCHEMA = (
    f"{SCHEMAS['feed_frames']}, rejects array<struct<tick_pos: int, reason: string>>"
)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's ``kind`` (trade, ping, other or malformed) and, for trade frames, its ``elements``."""
    document = col("document")
    frame_type = col("frame_type")
    kind = (
        when(frame_type.isin("trade", "ping"), frame_type)
        .when(js.is_object(document), "other")
        .otherwise("malformed")
    )
    return (
        js.with_parsed_json(frames, "payload")
        .withColumn("frame_type", js.text(document, "type"))
        .withColumns(
            {
                "kind": kind,
                "elements": when(
                    frame_type == "trade", js.elements(document, "$.data")
                ),
            }
        )
        .drop("document", "frame_type")
    )


def valid_ticks(frames: DataFrame, *carried: str) -> DataFrame:
    """Return one typed row per valid tick, passing through the ``carried`` columns of its frame.

    Invalid elements are dropped without affecting the rest of the frame. Zero and negative prices and
    volumes are valid. Identical ticks are separate trades and are not deduplicated.
    """
    elements = decode_frames(frames).select(
        "frame_id",
        *carried,
        date_trunc("second", "received_at").alias("ingested_at"),
        # Use posexplode_outer so Catalyst does not infer a filter that would parse each frame again.
        posexplode_outer("elements").alias("tick_pos", "element"),
    )
    ticks = elements.select(
        "*", js.expand_struct(struct(_parse_tick(col("element")).alias("tick")))
    )
    return ticks.filter(_tick_reject_reason(col("tick")).isNull()).select(
        "frame_id",
        "tick_pos",
        _trade_id().alias("trade_id"),
        "tick.*",
        "ingested_at",
        *carried,
    )


def rejected_frames(frames: DataFrame, *carried: str) -> DataFrame:
    """Return one row per fully or partially rejected frame, including its payload for replay.

    ``rejects`` lists the position and reject reason of each invalid element, or position -1 if the whole
    frame is rejected. Pings are expected traffic and are excluded.
    """

    def build_result(position: Column, reason: Column) -> Column:
        return struct(position.alias("tick_pos"), reason.alias("reason"))

    def validate_element(element: Column, position: Column) -> Column:
        return build_result(
            position,
            when(
                js.is_object(element), _tick_reject_reason(_parse_tick(element))
            ).otherwise("not_object"),
        )

    kind = col("kind")
    frame_reject_reason = (
        when(kind == "malformed", "malformed")
        .when(kind == "other", "other_type")
        .when(kind == "trade", "no_data")
    )
    validation_results = when(
        array_size("elements") > 0, transform("elements", validate_element)
    ).otherwise(array(build_result(lit(-1), frame_reject_reason)))
    rejects = F.filter(validation_results, lambda result: result["reason"].isNotNull())
    return (
        decode_frames(frames)
        .select(
            "frame_id",
            "payload",
            "received_at",
            *carried,
            js.expand_struct(struct(rejects.alias("rejects"))),
        )
        .filter(array_size("rejects") > 0)
    )


def list_rejects(quarantine: DataFrame) -> DataFrame:
    """Explode the output of :func:`rejected_frames` into one row per rejected frame or tick."""
    return quarantine.select("frame_id", inline("rejects"), "received_at")


def _parse_tick(element: Column) -> Column:
    return struct(
        js.text(element, "s").alias("symbol"),
        js.number(element, "p").alias("price"),
        js.number(element, "v").alias("volume"),
        js.number(element, "t", "bigint").alias("timestamp"),
        coalesce(js.elements(element, "$.c", "string"), array()).alias("conditions"),
    )


def _tick_reject_reason(tick: Column) -> Column:
    """Return the first validation failure for a parsed tick, or null if it is valid."""
    return (
        when(coalesce(tick["symbol"], lit("")) == "", "bad_symbol")
        .when(tick["price"].isNull(), "bad_price")
        .when(tick["volume"].isNull(), "bad_volume")
        .when(zeroifnull(tick["timestamp"]) == 0, "bad_time")
    )


def _trade_id() -> Column:
    """Build an ID that is stable across replays and sorts by frame, then by position in the frame."""
    # Flip the sign bit so that negative frame IDs sort first lexicographically.
    frame_hex = F.hex(col("frame_id").bitwiseXOR(-(2**63)))
    return concat_ws("-", lpad(frame_hex, 16, "0"), lpad(F.hex("tick_pos"), 8, "0"))
