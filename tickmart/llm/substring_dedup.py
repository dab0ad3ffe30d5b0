"""Exact substring deduplication using longest-previous-factor (LPF) arrays over sharded suffixes.

Suffixes with the same first ``length`` bytes must be colocated in one shard. Each such window is
therefore keyed by its *anchor* (minimizer), the minimum hash of its fixed-size substrings. Adjacent
windows usually share an anchor and are shuffled together as one *fragment* of text.

1. Shuffle only the anchors, and filter out text whose anchors occur in no other document.
2. Split the candidate passages into fragments and deduplicate them, keeping those of the earliest document.
3. Sort the suffixes in each shard. A suffix whose LPF is shorter than a window is a first occurrence.
4. All other candidate windows are duplicates; remove their bytes from the documents.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tickmart.llm import arrays
from tickmart.llm.steps import (
    bucket_count,
    deduplicate_by_id,
    apply_per_bucket,
    select_texts,
    workspace,
)
from tickmart.llm.suffixes import longest_previous_factors
from tickmart.llm.words import text_slices
from tickmart.operators.joins import broadcast_if_small
from tickmart.sources.scratch import materialize

MATCH_BYTES = 50
BUCKET_TEXT_BYTES = 8 * 2**20
SHARD_SUFFIXES = 400_000
MAX_ANCHOR_FRAGMENTS = 4096

_ANCHOR_BYTES = 20
_MAX_FRAGMENT_WINDOWS = 127
_MAX_PASSAGE_WINDOWS = 2**16
_ANCHOR_SLICE_BYTES = 8 * 2**20
_HASHED_AT_ONCE = 2**15
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_ANCHORS_SCHEMA = "bucket int, anchor array<int>, doc_id array<bigint>, start array<int>, windows array<tinyint>"
_FRAGMENT_SCHEMA = "doc_id bigint, start int, anchor bigint, bytes binary"
# Ranges of window offsets in a document, packed with the start in the high 32 bits and the end in the low 32.
_RANGES_SCHEMA = "doc_id bigint, range bigint"
_SPAN = "struct<start: bigint, end: bigint>"


class _Fragments(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def deduplicate_substrings(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns, per ``doc_id``, ``n_bytes`` of the UTF-8 text, the maximal removed ``spans`` ``[start, end)``, and
    the ``kept`` bytes, which are binary because a span boundary may split a character. Matches are computed on
    the original text and never cross documents. Repeats within a substring's first document are retained.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Rows with the same ``doc_id``
    are deduplicated to the maximum text, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    if length < 8:
        raise ValueError("matches must have at least 8 bytes")
    corpus = deduplicate_by_id(select_texts(docs)).withColumn(
        "text", col("text").cast("binary")
    )
    with workspace(docs.sparkSession) as persist_result:
        candidates = materialize(
            _merge_overlapping_ranges(_find_candidate_ranges(corpus, length))
        )
        passages = materialize(
            _extract_passages(corpus.join(candidates, "doc_id"), length)
        )
        fragments = materialize(
            _deduplicate_fragments(_build_fragments(passages, length))
        )
        first_occurrences = _group_ranges_by_document(
            _find_first_occurrences(fragments, length), "firsts"
        )
        removals = persist_result(
            _find_duplicate_spans(
                candidates.join(first_occurrences, "doc_id", "left"), length
            )
        )
    result_schema = f"doc_id bigint, n_bytes bigint, spans array<{_SPAN}>, kept binary"
    return corpus.join(removals, "doc_id", "left").mapInArrow(
        _remove_spans, result_schema
    )


def _compute_anchors(data: bytes, length: int) -> np.ndarray:
    """Compute the anchor of every window in ``data``."""
    anchor_size = max(8, min(_ANCHOR_BYTES, length // 2))
    blocks = np.ascontiguousarray(arrays.sliding_uint64(data))
    num_hashes = len(data) - anchor_size + 1
    hashes = np.zeros(num_hashes, np.uint64)
    for offset, multiplier in zip(
        (0, (anchor_size - 8) // 2, anchor_size - 8), _MULTIPLIERS, strict=True
    ):
        hashes ^= hashes >> 32
        hashes += blocks[offset : offset + num_hashes]
        hashes *= multiplier
    covered = 1
    hashes_per_window = length - anchor_size + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _split_by_anchor(data: bytes, offsets: np.ndarray, length: int) -> _Fragments:
    """Return runs of windows with the same anchor, by start offset in ``data``. Runs never cross text boundaries."""
    edges = [np.zeros(1, np.int64)]
    values = [np.zeros(1, np.uint64)]
    for chunk_start in range(0, len(data) - length + 1, _HASHED_AT_ONCE):
        anchors = _compute_anchors(
            data[chunk_start : chunk_start + _HASHED_AT_ONCE + length - 1], length
        )
        changes = np.flatnonzero(arrays.run_start_mask(anchors))
        edges.append(chunk_start + changes)
        values.append(anchors[changes])
    edges = np.concatenate(edges)
    values = np.concatenate(values)
    run_starts = np.flatnonzero(arrays.run_start_mask(values))
    edges = np.append(edges[run_starts], len(data))
    values = values[run_starts]

    text_start = offsets[:-1]
    text_end = offsets[1:] - length + 1
    first_run = np.searchsorted(edges, text_start, "right") - 1
    run_counts = np.where(
        text_end > text_start, np.searchsorted(edges, text_end) - first_run, 0
    )
    row = arrays.lengths_to_row_indices(run_counts)
    run = arrays.ranges(first_run, run_counts)
    start = np.maximum(edges[run], text_start[row])
    end = np.minimum(edges[run + 1], text_end[row])
    range_index, start, window_counts = _split_ranges(start, end, _MAX_FRAGMENT_WINDOWS)
    return _Fragments(
        row[range_index], start, window_counts, arrays.mix64(values[run[range_index]])
    )


def _split_ranges(
    start: np.ndarray, end: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_size`` and return each chunk's range index, start and size."""
    chunk_counts = -((start - end) // max_size)
    range_index = arrays.lengths_to_row_indices(chunk_counts)
    start = start[range_index] + max_size * arrays.ranges(0, chunk_counts)
    return range_index, start, np.minimum(end[range_index] - start, max_size)


def _shared(
    anchor: np.ndarray, doc_id: np.ndarray, known: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks marking one representative occurrence per anchor and all occurrences of shared anchors.

    An anchor is shared if it occurs in multiple documents or any of its occurrences is flagged in ``known``.
    """
    codes, uniques = pd.factorize(anchor)
    representative = np.empty(len(uniques), np.int64)
    is_shared = np.zeros(len(uniques), bool)
    representative[codes] = np.arange(len(anchor))
    is_shared[codes[known | (doc_id != doc_id[representative[codes]])]] = True
    return representative[codes] == np.arange(len(anchor)), is_shared[codes]


def _ranges(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": doc_id, "range": start.astype(np.int64) << 32 | end})


def _unpack_ranges(ranges: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(
        ranges.values.to_numpy() if ranges.is_valid else np.empty(0, np.int64), 2**32
    )


def _group_ranges_by_document(ranges: DataFrame, name: str) -> DataFrame:
    return (
        ranges.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("range").alias(name))
    )


def _find_candidate_ranges(corpus: DataFrame, length: int) -> DataFrame:
    """Find ranges covering every duplicated window. Anchors are shuffled as arrays, one row per slice and bucket.

    An anchor that occurs in multiple documents of a slice is already known to be shared. To avoid skew from
    frequent passages, only one occurrence goes to the anchor's bucket and the rest are distributed evenly.
    All of them are flagged with a negative window count.
    """
    total_bytes = corpus.agg(F.sum(F.length("text"))).first()[0]
    num_buckets = bucket_count(corpus.sparkSession, total_bytes, BUCKET_TEXT_BYTES)

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _ANCHOR_SLICE_BYTES):
            data, offsets = arrays.flatten_bytes(batch["text"])
            fragments = _split_by_anchor(data, offsets, length)
            doc_id = batch["doc_id"].to_numpy()[fragments.row]
            start = fragments.start - offsets[fragments.row]
            is_representative, is_shared = _shared(fragments.anchor, doc_id)
            position_hash = arrays.mix64((doc_id + (start >> 16 << 40)).view(np.uint64))
            partition_key = np.where(
                is_shared & ~is_representative, position_hash, fragments.anchor
            )
            bucket = ((partition_key >> 32) * np.uint64(num_buckets) >> 32).view(
                np.int64
            )
            order = np.sort(bucket << 32 | np.arange(len(bucket))) & 2**32 - 1
            bucket_starts = np.flatnonzero(arrays.run_start_mask(bucket[order]))
            columns = {
                "anchor": fragments.anchor.astype(np.int32),
                "doc_id": doc_id,
                "start": start.astype(np.int32),
                "windows": np.where(
                    is_shared, -fragments.windows, fragments.windows
                ).astype(np.int8),
            }
            bounds = np.append(bucket_starts, len(order))
            list_columns = {
                name: arrays.to_list_array(values[order], bounds)
                for name, values in columns.items()
            }
            yield pa.record_batch(
                {"bucket": bucket[order[bucket_starts]].astype(np.int32)} | list_columns
            )

    def find_shared_ranges(bucket: pa.Table) -> pa.Table:
        names = "anchor", "doc_id", "start", "windows"
        anchor, doc_id, start, window_counts = (
            bucket[name].combine_chunks().flatten().to_numpy() for name in names
        )
        _, is_shared = _shared(anchor, doc_id, known=window_counts < 0)
        doc_id, start, end = (
            doc_id[is_shared],
            start[is_shared],
            (start + np.abs(window_counts))[is_shared],
        )
        is_range_start = arrays.run_start_mask(doc_id) | (start != np.roll(end, 1))
        return _ranges(
            doc_id[is_range_start],
            start[is_range_start],
            end[np.roll(is_range_start, -1)],
        )

    return apply_per_bucket(
        corpus.mapInArrow(partition_anchors, _ANCHORS_SCHEMA),
        num_buckets,
        find_shared_ranges,
        _RANGES_SCHEMA,
    )


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping candidate ranges into the ``suspected`` column."""

    @arrow_udf("array<bigint>")
    def merge_ranges(ranges_by_doc: pa.Array) -> pa.Array:
        merged = (
            arrays.merge_spans(*_unpack_ranges(ranges)) for ranges in ranges_by_doc
        )
        return pa.array(
            [start << 32 | end for start, end in merged], pa.list_(pa.int64())
        )

    return _group_ranges_by_document(ranges, "ranges").select(
        "doc_id", merge_ranges("ranges").alias("suspected")
    )


def _extract_passages(docs: DataFrame, length: int) -> DataFrame:
    """Extract the ``text`` covered by each candidate range."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = arrays.flatten_bytes(batch["text"])
            row = arrays.lengths_to_row_indices(
                batch["suspected"].value_lengths().to_numpy()
            )
            bounds = np.divmod(batch["suspected"].flatten().to_numpy(), 2**32)
            range_index, start, window_counts = _split_ranges(
                *bounds, _MAX_PASSAGE_WINDOWS
            )
            row = row[range_index]
            text = _slice_bytes(data, offsets[row] + start, window_counts + length - 1)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(row), "start": start, "text": text}
            )

    return docs.mapInArrow(extract, "doc_id bigint, start bigint, text binary")


def _slice_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return pa.array([data[start:end] for start, end in spans], pa.binary())


def _build_fragments(passages: DataFrame, length: int) -> DataFrame:
    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = arrays.flatten_bytes(batch["text"])
            fragments = _split_by_anchor(data, offsets, length)
            start = (
                fragments.start
                + (batch["start"].to_numpy() - offsets[:-1])[fragments.row]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(fragments.row),
                    "start": start.astype(np.int32),
                    "anchor": fragments.anchor.view(np.int64),
                    "bytes": _slice_bytes(
                        data, fragments.start, fragments.windows + length - 1
                    ),
                }
            )

    return passages.mapInArrow(split_passages, _FRAGMENT_SCHEMA)


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep only the earliest document's copies of each fragment. Spark drops most duplicates before the shuffle."""
    rank = F.rank().over(Window.partitionBy("anchor", "bytes").orderBy("doc_id"))
    return fragments.withColumn("place", rank).where(col("place") == 1).drop("place")


def _split_skewed_anchors(fragments: DataFrame, length: int) -> DataFrame:
    """Split fragments with skewed anchors into single windows, rekeyed by a hash of the full window.

    Skew arises because a frequent phrase anchors a distinct fragment for every context it appears in.
    """
    skewed_anchors = (
        fragments.groupBy("anchor")
        .count()
        .where(col("count") > MAX_ANCHOR_FRAGMENTS)
        .select("anchor")
    )
    skewed_anchors = broadcast_if_small(materialize(skewed_anchors))
    window_bytes = col("bytes").substr(col("skip") + 1, lit(length))
    single_windows = (
        fragments.join(skewed_anchors, "anchor", "left_semi")
        .withColumn("skip", explode(sequence(lit(0), F.length("bytes") - length)))
        .select(
            "doc_id",
            (col("start") + col("skip")).alias("start"),
            window_bytes.alias("bytes"),
        )
        .withColumn("anchor", xxhash64("bytes"))
    )
    return fragments.join(skewed_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_fragments(single_windows)
    )


def _find_first_occurrences(fragments: DataFrame, length: int) -> DataFrame:
    """Find ranges of windows that occur in no earlier document, using ``doc_id`` as the suffix position for LPF."""

    def search_shard(shard: pa.Table) -> pa.Table:
        data, offsets = arrays.flatten_bytes(shard["bytes"])
        window_counts = np.diff(offsets) - length + 1
        doc_id = shard["doc_id"].to_numpy()
        starts = arrays.ranges(offsets[:-1], window_counts)
        first_occurrences = starts[
            longest_previous_factors(
                data, starts, np.repeat(doc_id, window_counts), length
            )
            < length
        ]
        start, end = arrays.merge_spans(first_occurrences, first_occurrences + 1)
        row = np.searchsorted(offsets, start, "right") - 1
        shift = (shard["start"].to_numpy() - offsets[:-1])[row]
        return _ranges(doc_id[row], start + shift, end + shift)

    num_suffixes = fragments.agg(F.sum(F.length("bytes") - length + 1)).first()[0]
    num_shards = bucket_count(fragments.sparkSession, num_suffixes, SHARD_SUFFIXES)
    shard_id = pmod("anchor", lit(num_shards)).cast("int").alias("bucket")
    sharded = _split_skewed_anchors(fragments, length).select(
        "doc_id", "start", "bytes", shard_id
    )
    return apply_per_bucket(sharded, num_shards, search_shard, _RANGES_SCHEMA)


def _find_duplicate_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not first occurrences."""

    def subtract_ranges(
        candidates: pa.ListScalar, first_occurrences: pa.ListScalar
    ) -> list[tuple[int, int]]:
        (candidate_start, candidate_end), (first_start, first_end) = _unpack_ranges(
            candidates
        ), arrays.merge_spans(*_unpack_ranges(first_occurrences))
        start = np.sort(np.append(candidate_start, first_end))
        end = np.sort(np.append(first_start, candidate_end))
        start, end = arrays.merge_spans(
            start[start < end], end[start < end] + length - 1
        )
        return list(zip(start.tolist(), end.tolist(), strict=True))

    def compute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        for batch in batches:
            spans = pa.array(
                map(subtract_ranges, batch["suspected"], batch["firsts"]), spans_type
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return docs.mapInArrow(compute_spans, f"doc_id bigint, spans array<{_SPAN}>").where(
        size("spans") > 0
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        span_counts, spans = (
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
            batch["spans"].flatten(),
        )
        start, end = (
            spans.field(name).to_numpy() + np.repeat(offsets[:-1], span_counts)
            for name in ("start", "end")
        )
        run_lengths = np.diff(
            np.stack([start, end], axis=1).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = np.frombuffer(data, np.uint8)[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = arrays.lengths_to_offsets(span_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(
                    retained_bytes,
                    offsets - arrays.lengths_to_offsets(end - start)[span_offsets],
                ),
            }
        )
