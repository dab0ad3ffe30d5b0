"""Exact, parallel tracking of a moving anchor price for each symbol.

A price far enough from the anchor is a *move* and becomes the new anchor. Although this looks strictly
sequential, a segment's first move must be one of its running highs or lows, and later moves are
independent of the incoming anchor. This allows three phases: summarize the segments in parallel, scan
the summaries sequentially to find each segment's entry anchor, then find the moves within each segment
in parallel.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lead

from tickmart.operators.ordering import segment
from tickmart.operators.running import preceding_rows_window

_SUMMARY_SCHEMA = "symbol string, segment bigint, extremes array<double>, exits array<double>, moves array<bigint>"
_ENTRY_STATE_SCHEMA = (
    "symbol string, segment bigint, anchor double, moves_before bigint"
)
_MOVE_SCHEMA = "symbol string, trade_id string, timestamp bigint, price double, move_no bigint, anchor_price double"


@dataclass(frozen=True)
class Band:
    """Upper and lower thresholds as multiples of the anchor. A price at or beyond either is a move."""

    up: float
    down: float

    def is_left(self, anchor, high, low):
        """Return whether ``high`` or ``low`` reaches its threshold. Accepts scalars or arrays."""
        return (high >= anchor * self.up) | (low <= anchor * self.down)


def anchor_moves(ticks: DataFrame, band: Band) -> DataFrame:
    """Return each symbol's first tick (``move_no`` 0) and its moves, with the prior anchor as ``anchor_price``.

    ``ticks`` must be materialized, with positive prices and a ``position`` ordered by symbol, then by
    arrival. Out-of-order ticks (older than an earlier arrival) are ignored.
    """
    segment_keys = ["symbol", "segment"]
    ticks = ticks.select(
        "symbol",
        "position",
        "trade_id",
        "timestamp",
        "price",
        segment().alias("segment"),
    )
    # Segments with only out-of-order ticks are dropped, so the anchor must carry over to the next remaining one.
    valid_segments = (
        ticks.groupBy(*segment_keys)
        .agg(F.max("timestamp").alias("newest"))
        .withColumn(
            "newest_before",
            F.max("newest").over(preceding_rows_window(["symbol"], "segment")),
        )
        .filter(_is_in_order("newest"))
        .withColumn(
            "next_segment",
            lead("segment").over(Window.partitionBy("symbol").orderBy("segment")),
        )
    )
    segment_ticks = (
        ticks.join(valid_segments, segment_keys)
        .filter(_is_in_order("timestamp"))
        .drop("newest", "newest_before")
    )

    def summarize(segment_table: pa.Table) -> pa.Table:
        return _summarize_segment(_drop_out_of_order(segment_table), band)

    def scan_summaries(summaries: pa.Table) -> pa.Table:
        return _compute_entry_states(summaries.sort_by("segment"), band)

    def find_moves(segment_table: pa.Table) -> pa.Table:
        return _find_segment_moves(_drop_out_of_order(segment_table), band)

    summary_input = segment_ticks.filter(isnotnull("next_segment")).drop("trade_id")
    entry_states = (
        summary_input.groupBy(*segment_keys)
        .applyInArrow(summarize, _SUMMARY_SCHEMA)
        .groupBy("symbol")
        .applyInArrow(scan_summaries, _ENTRY_STATE_SCHEMA)
    )
    return (
        segment_ticks.drop("next_segment")
        .join(entry_states, segment_keys, "left")
        .groupBy(*segment_keys)
        .applyInArrow(find_moves, _MOVE_SCHEMA)
    )


def _is_in_order(time_col: str) -> Column:
    return isnull("newest_before") | (col(time_col) >= col("newest_before"))


def _drop_out_of_order(ticks: pa.Table) -> pa.Table:
    order = ticks["position"].to_numpy().argsort()
    timestamps = ticks["timestamp"].to_numpy()[order]
    return ticks.take(order[timestamps == np.maximum.accumulate(timestamps)])


def _next_move_indices(prices: np.ndarray, band: Band) -> np.ndarray:
    """Return the index of the next move with each price as the anchor, or ``len(prices)`` if there is none."""
    # Sparse tables of the max and min over 1, 2, 4, ... prices from each index. An infinite sentinel ends every search.
    highs = [np.append(prices, np.inf)]
    lows = [np.append(prices, np.inf)]
    indices = np.arange(len(prices) + 1)
    for level in range(len(prices).bit_length() - 1):
        shifted_idx = np.minimum(indices + 2**level, len(prices))
        highs.append(np.maximum(highs[-1], highs[-1][shifted_idx]))
        lows.append(np.minimum(lows[-1], lows[-1][shifted_idx]))
    next_idx = indices[1:]
    for level in reversed(range(len(highs))):
        next_idx = np.where(
            band.is_left(prices, highs[level][next_idx], lows[level][next_idx]),
            next_idx,
            next_idx + 2**level,
        )
    return next_idx


def _summarize_segment(ticks: pa.Table, band: Band) -> pa.Table:
    """Return the running extremes and, with each as the anchor, the final anchor and subsequent move count.

    The summary is keyed by the next segment, whose entry state depends on it.
    """
    prices = ticks["price"].to_numpy()
    next_idx = _next_move_indices(prices, band)
    has_next = next_idx < len(prices)
    last_idx = np.where(has_next, next_idx, np.arange(len(prices)))
    move_counts = has_next.astype(np.int64)
    while move_counts[last_idx].any():
        last_idx, move_counts = last_idx[last_idx], move_counts + move_counts[last_idx]
    is_new_extreme = (prices[1:] > np.maximum.accumulate(prices)[:-1]) | (
        prices[1:] < np.minimum.accumulate(prices)[:-1]
    )
    extreme_mask = np.append(True, is_new_extreme)
    return pa.table(
        {
            "symbol": ticks["symbol"][:1],
            "segment": ticks["next_segment"][:1],
            "extremes": [prices[extreme_mask]],
            "exits": [prices[last_idx[extreme_mask]]],
            "moves": [move_counts[extreme_mask]],
        }
    )


def _compute_entry_states(summaries: pa.Table, band: Band) -> pa.Table:
    """Compute the anchor and cumulative move count at the start of each segment."""
    anchor, count, anchors, counts = None, -1, [], []
    for i in range(len(summaries)):
        extremes, exit_anchors, move_counts = (
            summaries[name][i].values.to_numpy()
            for name in ("extremes", "exits", "moves")
        )
        move_indices = (
            [0]
            if anchor is None
            else np.flatnonzero(band.is_left(anchor, extremes, extremes))
        )
        if len(move_indices):
            anchor = exit_anchors[move_indices[0]]
            count = count + 1 + move_counts[move_indices[0]]
        anchors.append(anchor)
        counts.append(count)
    return pa.table(
        {
            "symbol": summaries["symbol"],
            "segment": summaries["segment"],
            "anchor": anchors,
            "moves_before": counts,
        }
    )


def _find_segment_moves(ticks: pa.Table, band: Band) -> pa.Table:
    anchor = ticks["anchor"][0].as_py()
    move_indices = []
    anchors = []
    first_move_no = 0 if anchor is None else ticks["moves_before"][0].as_py() + 1
    for i, price in enumerate(ticks["price"].to_numpy().tolist()):
        if anchor is None or band.is_left(anchor, price, price):
            move_indices.append(i)
            anchors.append(anchor)
            anchor = price
    return (
        ticks.select(["symbol", "trade_id", "timestamp", "price"])
        .take(pa.array(move_indices, pa.int64()))
        .append_column(
            "move_no", pa.array(first_move_no + np.arange(len(move_indices)))
        )
        .append_column("anchor_price", pa.array(anchors, pa.float64()))
    )
