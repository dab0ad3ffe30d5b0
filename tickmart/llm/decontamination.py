"""Remove benchmark passages from training documents, using one FM-index per corpus shard.

A shard is a few megabytes of one task's documents. Each shard is indexed by the task that reads it, so the
corpus is never shuffled and duplicates or frequent passages cannot cause data skew.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tickmart.llm import arrays
from tickmart.llm.fm_index import TERMINATOR, FMIndex
from tickmart.llm.steps import frees_memory, drop_null_ids
from tickmart.llm.words import ALPHANUMERIC, Words
from tickmart.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 4 * 2**20

# Marks the end of a document or a run of words outside the benchmark vocabulary.
_SEPARATOR_ID = 1
_FIRST_WORD_ID = 2


class _BenchmarkNgrams(NamedTuple):
    """Distinct n-grams of a benchmark block, as rows of word ids, with the ids of the items containing each."""

    vocabulary: pa.Array
    windows: np.ndarray
    item_ids: pa.ListArray


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Remove every occurrence of a benchmark n-gram (``window`` consecutive words) from the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter
    than ``window`` is a single n-gram, and an item with no words matches nothing. The result has all columns
    of ``docs``, with ``text`` cleaned, plus the following, which overwrite any columns of the same name:

    - ``n_words``: the word count before cleaning;
    - ``spans``: the merged ``[start, end)`` ranges of removed words;
    - ``item_ids``: the distinct ids of matched items, sorted as strings; a null id becomes the empty string.

    Null or empty text has no words and is unchanged. Rows are processed independently, including duplicates,
    and a text larger than ``shard_bytes`` gets its own shard. Rows with a null ``doc_id`` are dropped. The
    benchmark is sized and then broadcast in blocks of about ``block_bytes``, with one corpus pass per block.
    """
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    ).dropna()
    benchmark_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("item_id"))
    ).first()[0]
    num_blocks = -(-(benchmark_bytes or 1) // block_bytes)
    annotated = drop_null_ids(docs).select(
        struct("*").dropFields("text").alias("row"),
        col("text").cast("string"),
        lit(0).cast("bigint").alias("n_words"),
        array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).distinct()
        ngrams = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_ngrams(block_items.toArrow(), window)
        )
        annotated = _mark_contamination(
            materialize(annotated) if block else annotated,
            ngrams,
            shard_bytes,
            cut=block == num_blocks - 1,
        )
    columns = {name: col("row")[name] for name in docs.columns} | {
        name: col(name) for name in annotated.columns[1:]
    }
    return annotated.select(*(column.alias(name) for name, column in columns.items()))


def _build_benchmark_ngrams(items: pa.Table, window: int) -> _BenchmarkNgrams:
    words = Words(items["text"], ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    padded_ids, starts = words.padded(
        encoded.indices.to_numpy() + _FIRST_WORD_ID, window, TERMINATOR
    )
    ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    all_ngrams = np.lib.stride_tricks.sliding_window_view(padded_ids, window)[
        arrays.ranges(starts, ngram_counts)
    ]
    unique_ngrams, ngram_ids, frequencies = np.unique(
        all_ngrams, axis=0, return_inverse=True, return_counts=True
    )
    item_ids = (
        items["item_id"]
        .combine_chunks()
        .take(
            arrays.lengths_to_row_indices(ngram_counts)[np.argsort(ngram_ids.ravel())]
        )
    )
    return _BenchmarkNgrams(
        encoded.dictionary,
        unique_ngrams,
        arrays.to_list_array(item_ids, arrays.lengths_to_offsets(frequencies)),
    )


def _mark_contamination(
    docs: DataFrame, ngrams: Broadcast, shard_bytes: int, cut: bool
) -> DataFrame:
    @frees_memory
    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_chunks(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), shard_bytes
            ):
                yield _mark_shard(batch[row_slice], ngrams.value, cut)

    return docs.mapInArrow(mark_batches, docs.schema)


def _mark_shard(
    shard: pa.RecordBatch, ngrams: _BenchmarkNgrams, cut: bool
) -> pa.RecordBatch:
    """Merge one benchmark block's matches with those of earlier blocks, and remove them from the text if ``cut``."""
    words = Words(shard["text"].fill_null(""), ALPHANUMERIC)
    ngram_ids, starts = _find_matches(words, ngrams)
    ends = starts + np.count_nonzero(ngrams.windows[ngram_ids], axis=1)
    match_offsets = np.searchsorted(starts, words.offsets)
    spans = shard["spans"].to_pylist()
    item_ids = shard["item_ids"].to_pylist()
    for doc_index in np.flatnonzero(np.diff(match_offsets)):
        match_slice = slice(match_offsets[doc_index], match_offsets[doc_index + 1])
        existing_spans = np.array(
            [[span["start"], span["end"]] for span in spans[doc_index]], np.int64
        ).reshape(-1, 2)
        all_spans = np.hstack(
            [
                existing_spans.T,
                np.stack([starts[match_slice], ends[match_slice]])
                - words.offsets[doc_index],
            ]
        )
        spans[doc_index] = [
            {"start": start, "end": end}
            for start, end in zip(*arrays.merge_spans(*all_spans), strict=True)
        ]
        matched_item_ids = (
            ngrams.item_ids.take(np.unique(ngram_ids[match_slice])).flatten().unique()
        )
        item_ids[doc_index] = sorted(
            {*item_ids[doc_index], *matched_item_ids.to_pylist()}
        )
    updated_columns = {"n_words": words.counts, "spans": spans, "item_ids": item_ids}
    if cut:
        updated_columns["text"] = _remove_spans(shard["text"], words, spans)
    return pa.record_batch(
        [updated_columns.get(name, shard[name]) for name in shard.schema.names],
        shard.schema,
    )


def _find_matches(
    words: Words, ngrams: _BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id and starting word position of every match in a shard, sorted by position."""
    word_ids = np.insert(
        words.places_in(ngrams.vocabulary) + _FIRST_WORD_ID,
        words.offsets[1:],
        _SEPARATOR_ID,
    )
    indexed_positions = np.flatnonzero(
        (word_ids != _SEPARATOR_ID) | arrays.run_start_mask(word_ids)
    )
    ngram_ids, positions = FMIndex(word_ids[indexed_positions]).occurrences(
        ngrams.windows
    )
    order = np.argsort(positions)
    positions = indexed_positions[positions[order]]
    document_ends = words.offsets[1:] + np.arange(len(words.counts))
    return ngram_ids[order], positions - np.searchsorted(document_ends, positions)


def _remove_spans(texts: pa.Array, words: Words, spans: list[list[dict]]) -> pa.Array:
    def clean_document(doc_index: int) -> bytes:
        text = texts[doc_index].as_buffer().to_pybytes()
        boundaries = [
            0,
            *(
                offset
                for span in spans[doc_index]
                for offset in words.byte_span(doc_index, **span)
            ),
            len(text),
        ]
        return b"".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )

    cleaned = pa.array(
        [
            clean_document(doc_index) if doc_spans else None
            for doc_index, doc_spans in enumerate(spans)
        ],
        pa.binary(),
    )
    return pc.coalesce(cleaned.cast(texts.type, safe=False), texts)
