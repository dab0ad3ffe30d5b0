"""Document scoring with a log-bilinear language model trained on the full corpus.

Tokens are whitespace-delimited words, with A-Z lowercased, plus one end-of-text token per document. The
network predicts the end token, each frequent word, and a single symbol for all rarer words. That symbol's
probability is distributed by add-one smoothed corpus counts, so the model is normalised over all known
words and one unknown token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from tickmart.llm import arrays
from tickmart.llm.log_bilinear import LogBilinear
from tickmart.llm.steps import (
    VECTOR_SCHEMA,
    sum_vectors,
    select_texts,
    split_vector,
    workspace,
)
from tickmart.llm.vocabulary import (
    is_vocabulary_word,
    collect_most_frequent,
    word_counts,
)
from tickmart.llm.words import Words, text_slices
from tickmart.operators.joins import salted_join
from tickmart.sources.scratch import materialize

SLICE_BYTES = 4 * 2**20

_END, _RARE, _FIRST_WORD = 0, 1, 2
_PARTIAL_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, gain double, tail array<binary>"


class Settings(NamedTuple):
    """Model and training hyperparameters.

    The network predicts ``classes * class_size`` symbols from ``context`` embeddings of dimension ``width``.
    Counts for at most ``head_words`` words are broadcast; the rest are looked up with a join. Training runs
    for one epoch, during which parameters are averaged across tasks ``averagings`` times.
    """

    context: int = 2
    width: int = 16
    classes: int = 128
    class_size: int = 128
    head_words: int = 2**18
    averagings: int = 2


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network``, the full word ``counts`` table, and a broadcast of the most frequent words (``head``)."""

    counts: DataFrame
    head: Broadcast
    network: LogBilinear
    train_docs: int
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

        ``base_score`` uses add-one smoothed unigram counts and ``score`` uses the model. A null or empty text
        is a single end token, duplicate rows are scored independently, rows with a null id are dropped, and
        other columns are ignored. Both scores are 0 if the training corpus was empty.
        """
        spark = docs.sparkSession
        head = self.head
        n_train_docs = self.train_docs
        network_broadcast = spark.sparkContext.broadcast(self.network)

        def score_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, SLICE_BYTES):
                yield _compute_partial_scores(
                    batch, head.value, network_broadcast.value, n_train_docs
                )

        with workspace(spark) as keep:
            scored = select_texts(docs).mapInArrow(score_head, _PARTIAL_SCHEMA)
            partial_scores = materialize(
                scored.withColumn("row", monotonically_increasing_id())
            )
            log_denominator = log10(self.train_tokens + self.distinct_tokens + 1)
            base_score = (
                col("log_counts")
                + zeroifnull("tail_log_counts")
                - col("n_tokens") * log_denominator
            )
            return keep(
                partial_scores.join(
                    self._tail_sums(partial_scores), "row", "left"
                ).select(
                    "doc_id",
                    "n_tokens",
                    (col("n_known") + zeroifnull("tail_known")).alias("n_known"),
                    base_score.alias("base_score"),
                    (base_score + col("gain")).alias("score"),
                )
            )

    def _tail_sums(self, partial_scores: DataFrame) -> DataFrame:
        """Count each ``row``'s known tail words and sum their log counts, salting the join to handle skewed words."""
        tail_words = partial_scores.select("row", explode("tail").alias("word"))
        known_words = materialize(
            tail_words.groupBy("word")
            .agg(count("*").alias("uses"))
            .join(self.counts, "word")
        )
        return (
            salted_join(tail_words, known_words, "word", size="uses", spread_by="row")
            .groupBy("row")
            .agg(
                count("*").alias("tail_known"),
                F.sum(F.log10(col("count") + 1)).alias("tail_log_counts"),
            )
        )


def train_language_model(
    docs: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Count words and train on every token of ``docs``. The counts table is stored in the caller's scratch scope."""
    spark = docs.sparkSession
    corpus = select_texts(docs)
    with workspace(spark) as keep:
        counts = keep(word_counts(corpus))
        n_docs = corpus.count()
        n_words, n_distinct_words = counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        n_tokens = n_words + n_docs
        n_distinct_tokens = n_distinct_words + (n_docs > 0)
        head = collect_most_frequent(
            counts.filter(is_vocabulary_word(min_count=1)), settings.head_words
        )
        unigram = _unigram(
            head["count"].to_numpy(), n_docs, n_tokens + n_distinct_tokens + 1, settings
        )
        network = LogBilinear.untrained(unigram, settings.context, settings.width)
        head_broadcast = spark.sparkContext.broadcast(head)
        for round_idx in range(settings.averagings):
            shard = corpus.filter(
                pmod(xxhash64("doc_id"), settings.averagings) == round_idx
            )
            network = _train_and_average(shard, head_broadcast, network, round_idx)
    return LanguageModel(
        counts, head_broadcast, network, n_docs, n_tokens, n_distinct_tokens
    )


def _unigram(
    head_counts: np.ndarray, n_docs: int, smoothed_total: int, settings: Settings
) -> np.ndarray:
    """Return add-one smoothed probabilities of the network's symbols, with one row per class."""
    smoothed_counts = (
        head_counts[: settings.classes * settings.class_size - _FIRST_WORD] + 1
    )
    weights = np.concatenate(
        [
            [n_docs + 1, max(1, smoothed_total - smoothed_counts.sum() - n_docs - 1)],
            smoothed_counts,
        ]
    )
    return np.pad(
        weights / weights.sum(), (0, -len(weights) % settings.class_size)
    ).reshape(-1, settings.class_size)


def _build_context_windows(
    words: Words, head_indices: np.ndarray, network: LogBilinear
) -> np.ndarray:
    symbols = head_indices + _FIRST_WORD
    symbols[(head_indices < 0) | (symbols >= network.unigram.size)] = _RARE
    return words.histories(symbols, network.context + 1, _END)


def _train_and_average(
    corpus: DataFrame, head: Broadcast, network: LogBilinear, seed: int
) -> LogBilinear:
    """Train a copy of the network on each partition and average the copies, weighted by token count."""
    network_broadcast = corpus.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_state = network_broadcast.value.as_vector()
        n_tokens = 0
        replica = network_broadcast.value.with_vector(initial_state)
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in text_slices(batches, SLICE_BYTES):
            words = Words(batch["text"])
            ngrams = _build_context_windows(
                words, words.places_in(head.value["word"]), replica
            )
            replica.learn(ngrams, rng)
            n_tokens += ngrams.shape[1]
        if n_tokens:
            yield split_vector(
                np.append(replica.as_vector() - initial_state, 1) * n_tokens
            )

    state = network.as_vector()
    weighted_sums = sum_vectors(
        corpus.mapInArrow(train_partition, VECTOR_SCHEMA), len(state) + 1
    )
    network_broadcast.unpersist()
    return network.with_vector(state + weighted_sums[:-1] / max(weighted_sums[-1], 1))


def _compute_partial_scores(
    batch: pa.RecordBatch, head: pa.Table, network: LogBilinear, n_train_docs: int
) -> pa.RecordBatch:
    """Return sums over end tokens and head words, the ``gain`` over the unigram model, and the tail words to look up."""
    words = Words(batch["text"])
    strings = words.strings()
    head_indices = pc.index_in(strings, head["word"]).fill_null(-1).to_numpy()
    ngrams = _build_context_windows(words, head_indices, network)
    gains = (
        network.log_probabilities(ngrams) - np.log(network.unigram.ravel()[ngrams[-1]])
    ) / log(10)
    log_counts = np.log10(np.append(head["count"].to_numpy(), 0) + 1.0)[head_indices]
    tail_positions = np.flatnonzero(head_indices < 0)
    tail_offsets = np.searchsorted(tail_positions, words.offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": words.counts + 1,
            "n_known": words.counts - np.diff(tail_offsets) + (n_train_docs > 0),
            "log_counts": arrays.row_sums(log_counts, words.offsets)
            + log10(n_train_docs + 1),
            "gain": arrays.row_sums(gains, arrays.lengths_to_offsets(words.counts + 1))
            * (n_train_docs > 0),
            "tail": arrays.to_list_array(strings.take(tail_positions), tail_offsets),
        }
    )
