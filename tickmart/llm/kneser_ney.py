"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) with distributed counts.

Counts are sharded by the word before the predicted one. An n-gram, its context and all their lower-order
forms down to the bigram share that word, so one shard can score a token at every order; only the
unigram distribution, bounded by the vocabulary size, is broadcast. To score, the documents' n-grams are
joined with the shards. Both sides are shuffled as compressed blocks, at about four bytes per token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
)

from tickmart.llm import arrays
from tickmart.llm.steps import (
    frees_memory,
    limit_arrow_batch_size,
    select_texts,
    workspace,
)
from tickmart.llm.vocabulary import (
    is_vocabulary_word,
    collect_most_frequent,
    word_counts,
)
from tickmart.llm.words import Words, text_slices
from tickmart.session import get_shuffle_partitions
from tickmart.sources.scratch import materialize

ORDER = 3
VOCABULARY_WORDS = 50_000
NGRAMS_PER_SHARD = 500_000
SLICE_BYTES = 4 * 2**20

# An n-gram of up to four symbols is packed into one integer, with the predicted symbol in the lowest bits.
_SYMBOL_BITS = 16
_NUM_SYMBOLS = 2**_SYMBOL_BITS
_BOUNDARY_ID = 0
# Out-of-vocabulary words map to one symbol per length in bytes, from 1 up to this cap.
_RARE_LENGTH_BUCKETS = 16
_FIRST_WORD_ID = _RARE_LENGTH_BUCKETS + 1
_BLOCK_SCHEMA = (
    "shard int, block array<binary>, doc_ids array<bigint>, tokens array<int>"
)
_SUMS_SCHEMA = "doc_id bigint, n_tokens bigint, log_probability double"


class _SharedModelParams(NamedTuple):
    """Broadcast parameters. ``discounts`` has one entry per order from 2; ``spelling`` is log P(word | symbol)."""

    unigram: np.ndarray
    discounts: list[np.ndarray]
    spelling: np.ndarray


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. Per shard, ``shards`` has a block of top-order n-gram counts and ``loads`` the token count."""

    order: int
    vocabulary: Broadcast
    shared: Broadcast
    shards: DataFrame
    loads: list[int]

    def log_probabilities(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens`` (words plus one end token) and the natural ``log_probability`` per ``doc_id``.

        Each shard is replicated across tasks in proportion to its token count, to avoid skew from
        frequent words. A task holds one shard in memory and streams the document blocks.
        """
        order = self.order
        vocabulary = self.vocabulary
        params = self.shared
        shard_count = len(self.loads)
        loads = np.maximum(self.loads, 1)
        replicas = np.ceil(
            get_shuffle_partitions(docs.sparkSession) * loads / loads.sum()
        ).astype(int)
        first_task = _lookup_by_shard(arrays.lengths_to_offsets(replicas))
        task_count = _lookup_by_shard(replicas)

        @frees_memory
        def split_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, SLICE_BYTES):
                yield from _build_document_blocks(
                    batch, vocabulary.value, order, shard_count
                )

        @frees_memory
        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = _ShardCounts(
                np.empty(0, np.int64), np.empty(0, np.int64), params.value
            )
            for batch in batches:
                for block, doc_ids, token_counts in zip(
                    batch["block"], batch["doc_ids"], batch["tokens"], strict=True
                ):
                    if not doc_ids.is_valid:
                        deltas, frequencies = np.split(_decompress_int64(block), 2)
                        counts = _ShardCounts(
                            np.cumsum(deltas), frequencies, params.value
                        )
                        continue
                    lengths = token_counts.values.to_numpy().astype(np.int64)
                    sums = arrays.row_sums(
                        counts.log_probabilities(_decompress_int64(block)),
                        arrays.lengths_to_offsets(lengths),
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.values,
                            "n_tokens": lengths,
                            "log_probability": sums,
                        }
                    )

        doc_blocks = select_texts(docs).mapInArrow(split_by_shard, _BLOCK_SCHEMA)
        doc_blocks = doc_blocks.withColumn(
            "task", first_task + spark_partition_id() % task_count
        )
        model_blocks = self.shards.withColumn(
            "task", explode(sequence(first_task, first_task + task_count - 1))
        )
        return (
            model_blocks.unionByName(doc_blocks, allowMissingColumns=True)
            .repartitionById(int(replicas.sum()), "task")
            .sortWithinPartitions(isnotnull("doc_ids"))
            .mapInArrow(score_blocks, _SUMS_SCHEMA)
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("log_probability").alias("log_probability"),
            )
        )


def train_kneser_ney(
    docs: DataFrame,
    order: int = ORDER,
    vocabulary_size: int = VOCABULARY_WORDS,
    ngrams_per_shard: int = NGRAMS_PER_SHARD,
) -> KneserNeyModel:
    """Train on all n-grams of ``docs``, without pruning. The model's table is stored in the caller's scratch scope.

    Text is split on whitespace and A-Z is lowercased. The vocabulary has the most frequent words
    that occur at least twice. Out-of-vocabulary words split the probability of their length bucket
    equally, so text with many unknown words gets a low probability.
    """
    if (
        not 2 <= order <= 64 // _SYMBOL_BITS
        or vocabulary_size > _NUM_SYMBOLS - _FIRST_WORD_ID
    ):
        raise ValueError(
            f"the order must be 2 to 4, and the vocabulary at most {_NUM_SYMBOLS - _FIRST_WORD_ID} words"
        )
    spark = docs.sparkSession
    corpus = select_texts(docs)
    with limit_arrow_batch_size(spark), workspace(spark) as persist_result:
        words, emission_log_probs = _build_vocabulary(
            materialize(word_counts(corpus)), vocabulary_size
        )
        vocabulary = spark.sparkContext.broadcast(words)

        @frees_memory
        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, SLICE_BYTES):
                ngrams = _encode_ngrams(Words(batch["text"]), vocabulary.value, order)
                yield pa.record_batch(
                    list(np.unique(ngrams, return_counts=True)), ["gram", "count"]
                )

        top_order = (
            corpus.mapInArrow(count_ngrams, "gram bigint, count bigint")
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
        )
        tables = [materialize(top_order)]
        for length in reversed(range(1, order)):
            suffix = col("gram").bitwiseAND(_NUM_SYMBOLS**length - 1)
            tables.insert(
                0, materialize(tables[0].groupBy(suffix.alias("gram")).count())
            )
        discounts = _estimate_discounts(tables)
        continuations = np.zeros(len(emission_log_probs), np.int64)
        unigrams = tables[0].toArrow()
        continuations[unigrams["gram"].to_numpy()] = unigrams["count"].to_numpy()
        params = _SharedModelParams(
            smoothed_unigram(continuations, discounts[0]),
            discounts[1:],
            emission_log_probs,
        )

        shard_count = max(1, -(-tables[-1].count() // ngrams_per_shard))
        shard = (
            shiftright("gram", _SYMBOL_BITS).bitwiseAND(_NUM_SYMBOLS - 1) % shard_count
        )
        by_shard = tables[-1].withColumn("shard", shard.cast("int")).groupBy("shard")
        shards = persist_result(
            by_shard.applyInArrow(
                _pack_count_block, "shard int, block array<binary>, load bigint"
            )
        )
    loads = dict(shards.select("shard", "load").collect())
    loads = [loads.get(shard_id, 0) for shard_id in range(shard_count)]
    return KneserNeyModel(
        order,
        vocabulary,
        spark.sparkContext.broadcast(params),
        shards.drop("load"),
        loads,
    )


def modified_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the discounts for counts of 0, 1, 2, and 3 or more, given how many n-grams have counts 1 to 4.

    Nonzero counts fall back to discounts of 0.5, 1 and 1.5 when there is too little data for the estimate.
    """
    counts = np.arange(1, 4)
    if counts_of_counts.all():
        n1, n2 = counts_of_counts[:2]
        estimate = (
            counts
            - (counts + 1)
            * n1
            / (n1 + 2 * n2)
            * counts_of_counts[1:]
            / counts_of_counts[:-1]
        )
        if (estimate > 0).all():
            return np.append(0, estimate)
    return np.append(0, counts / 2)


def smoothed_unigram(continuations: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return unigram probabilities: discounted continuation counts interpolated with the uniform distribution."""
    if not continuations.any():
        return np.full(len(continuations), 1 / len(continuations))
    applied_discounts = discounts[np.minimum(continuations, 3)]
    return (
        continuations - applied_discounts + applied_discounts.mean()
    ) / continuations.sum()


class _ShardCounts:
    """One shard's lookup tables for orders 2 and up. Lower orders count the distinct words preceding an n-gram."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, params: _SharedModelParams
    ):
        self._shared, self._orders = params, []
        for length in reversed(range(2, len(params.discounts) + 2)):
            applied_discounts = params.discounts[length - 2][np.minimum(counts, 3)]
            context_ids, contexts = pd.factorize(ngrams >> _SYMBOL_BITS)
            totals = np.bincount(context_ids, counts)
            # Append sentinels for lookup misses (index -1): zero probability and a backoff weight of one.
            discounted_probs = np.append(
                (counts - applied_discounts) / totals[context_ids], 0
            )
            backoff = np.append(np.bincount(context_ids, applied_discounts) / totals, 1)
            self._orders.insert(
                0,
                (
                    length,
                    pd.Index(ngrams),
                    discounted_probs,
                    pd.Index(contexts),
                    backoff,
                ),
            )
            ngrams, counts = np.unique(_last(ngrams, length - 1), return_counts=True)

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        predicted = _last(ngrams, 1)
        probs = self._shared.unigram[predicted]
        for length, ngram_index, discounted_probs, contexts, backoff in self._orders:
            suffixes = _last(ngrams, length)
            probs = (
                discounted_probs[ngram_index.get_indexer(suffixes)]
                + backoff[contexts.get_indexer(suffixes >> _SYMBOL_BITS)] * probs
            )
        return np.log(probs) + self._shared.spelling[predicted]


def _build_vocabulary(counts: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and each symbol's emission log probability, log P(word | symbol)."""
    is_eligible = is_vocabulary_word(min_count=2)
    top_words = collect_most_frequent(counts.where(is_eligible), limit)
    oov_words = (
        counts.where(~is_eligible | (col("count") < top_words["count"][-1].as_py()))
        if len(top_words)
        else counts
    )
    emission_log_probs = np.zeros(_FIRST_WORD_ID + len(top_words))
    for symbol, word_count in (
        oov_words.groupBy(least(F.length("word"), lit(_RARE_LENGTH_BUCKETS)))
        .count()
        .collect()
    ):
        emission_log_probs[symbol] = -np.log(word_count + 1)
    return top_words["word"].combine_chunks(), emission_log_probs


def _estimate_discounts(tables: list[DataFrame]) -> list[np.ndarray]:
    tagged = (
        table.select(lit(table_index).alias("table"), "count")
        for table_index, table in enumerate(tables)
    )
    rare_ngrams = reduce(DataFrame.union, tagged).where(col("count") <= 4)
    counts_of_counts = np.zeros((len(tables), 4))
    for table_index, count, num_ngrams in (
        rare_ngrams.groupBy("table", "count").agg(F.count("*")).collect()
    ):
        counts_of_counts[table_index, count - 1] = num_ngrams
    return [modified_discounts(row) for row in counts_of_counts]


def _encode_ngrams(words: Words, vocabulary: pa.Array, order: int) -> np.ndarray:
    indices = words.places_in(vocabulary)
    symbols = np.where(
        indices < 0,
        np.minimum(words.lengths, _RARE_LENGTH_BUCKETS),
        indices + _FIRST_WORD_ID,
    )
    return reduce(
        lambda acc, row: acc << _SYMBOL_BITS | row,
        words.histories(symbols, order, _BOUNDARY_ID),
    )


def _last(ngrams: np.ndarray, length: int) -> np.ndarray:
    return (ngrams.view(np.uint64) & np.uint64(_NUM_SYMBOLS**length - 1)).view(np.int64)


def _pack_count_block(counts: pa.Table) -> pa.Table:
    ngrams = counts["gram"].to_numpy()
    frequencies = counts["count"].to_numpy()
    sort_indices = np.argsort(ngrams)
    block = _compress_int64(
        np.concatenate(
            [np.diff(ngrams[sort_indices], prepend=0), frequencies[sort_indices]]
        )
    )
    return pa.table(
        {"shard": counts["shard"][:1], "block": [block], "load": [frequencies.sum()]}
    )


def _build_document_blocks(
    batch: pa.RecordBatch, vocabulary: pa.Array, order: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Partition the batch's n-grams by shard and yield one compressed block per shard, in document order."""
    words = Words(batch["text"])
    ngrams = _encode_ngrams(words, vocabulary, order)
    doc_indices = arrays.lengths_to_row_indices(words.counts + 1)
    shard_ids = (_last(ngrams >> _SYMBOL_BITS, 1) % shard_count).astype(np.uint16)
    sort_indices = np.argsort(shard_ids, kind="stable")
    for token_indices in np.split(
        sort_indices, np.flatnonzero(arrays.run_start_mask(shard_ids[sort_indices]))[1:]
    ):
        lengths = np.bincount(doc_indices[token_indices]).astype(np.int32)
        docs_in_shard = np.flatnonzero(lengths)
        yield pa.record_batch(
            {
                "shard": shard_ids[token_indices[:1]].astype(np.int32),
                "block": [_compress_int64(ngrams[token_indices])],
                "doc_ids": [batch["doc_id"].to_numpy()[docs_in_shard]],
                "tokens": [lengths[docs_in_shard]],
            }
        )


def _compress_int64(values: np.ndarray) -> list[bytes]:
    """Compress each of the eight byte planes separately, since each has its own value distribution."""
    return [
        zstandard.compress(plane.tobytes(), 1)
        for plane in values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    ]


def _decompress_int64(block: pa.ListScalar) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in block.as_py()
    ]
    return np.stack(planes, axis=1).view("<i8").ravel()


def _lookup_by_shard(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<int>")[col("shard")]
