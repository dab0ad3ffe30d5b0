"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

Both models discount the same pooled counts, and each takes its class's share of every count. An
n-gram's observed share is interpolated with its backoff, with a weight that grows with the evidence in its
document counts. A bigram backs off to the share of its last word, and a word to the pooled counts. A rare
n-gram therefore gives a weak signal, and a class-neutral one is about equally likely in both models.

The models hold every word and bigram of the labelled sample, so the sample size bounds the model size.
They are broadcast, and scoring is a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, pmod, shiftright

from tickmart.llm import arrays
from tickmart.llm.kneser_ney import modified_discounts, smoothed_unigram
from tickmart.llm.steps import sample_labelled_docs, select_texts, workspace
from tickmart.llm.vocabulary import is_vocabulary_word, word_counts
from tickmart.llm.words import ALPHANUMERIC, Words, text_slices
from tickmart.sources.scratch import materialize

MAX_LABELLED_DOCS = 20_000
# Twice the log likelihood ratio at which an n-gram's observed shares and its backoff get equal weight.
SIGNIFICANCE_THRESHOLD = 10.83
CALIBRATION_FOLDS = 4
SLICE_BYTES = 4 * 2**20

_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
# A bigram packs its context id and word id into one integer. A negative context marks a unigram.
_WORD_BITS = 32
_WORD_MASK = 2**_WORD_BITS - 1
# N-grams are collected and processed in chunks to keep temporary arrays small.
_FETCH_TOKENS = 2**19
_NGRAMS_PER_BLOCK = 2**16
_DOC_COUNT_COLUMNS = [
    f"{label}_{fold}"
    for label in ("ordinary", "toxic")
    for fold in range(CALIBRATION_FOLDS)
]


class ClassModels(NamedTuple):
    """Interpolated models over the sorted ``bigrams``. The other arrays have one row per class: ordinary, toxic."""

    bigrams: np.ndarray
    own: np.ndarray
    backoff: np.ndarray
    unigram: np.ndarray

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each bigram's word given its context, for both classes."""
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        probability = self.backoff.take(
            ngrams >> _WORD_BITS, axis=1
        ) * self.unigram.take(ngrams & _WORD_MASK, axis=1)
        if len(self.bigrams):
            indices = np.minimum(
                np.searchsorted(self.bigrams, ngrams), len(self.bigrams) - 1
            )
            probability += self.own.take(indices, axis=1) * (
                self.bigrams[indices] == ngrams
            )
        return np.log(probability).take(inverse, axis=1)

    def __reduce__(self) -> tuple:
        """Pickle the arrays as compressed byte planes, since every executor stores a broadcast on disk."""
        packed = []
        for table in self:
            planes = table.ravel().view(np.uint8).reshape(-1, table.itemsize).T
            packed.append(
                (
                    table.shape,
                    table.dtype,
                    [zstandard.compress(plane.tobytes(), 1) for plane in planes],
                )
            )
        return _unpack_models, (packed,)


def _unpack_models(packed: list[tuple]) -> ClassModels:
    tables = []
    for shape, dtype, planes in packed:
        tables.append(np.empty(shape, dtype))
        data = tables[-1].ravel().view(np.uint8)
        for position, plane in enumerate(planes):
            data[position :: len(planes)] = np.frombuffer(
                zstandard.decompress(plane), np.uint8
            )
    return ClassModels(*tables)


@dataclass(frozen=True)
class ToxicityModel:
    """The class models and the logistic calibration that maps their log-likelihood ratio to a probability."""

    vocabulary: Broadcast
    models: Broadcast
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the per-token ``ordinary`` and ``toxic`` log-likelihoods, and a ``score`` from 0 to 1.

        Scores depend only on the text, so identical texts tie. A null or empty text is a single end token.
        Duplicate rows are scored separately, rows without an id are dropped, and other columns are ignored.
        """
        logit = self.slope * (col("toxic") - col("ordinary")) + self.intercept
        return _compute_log_likelihoods(
            select_texts(docs), self.vocabulary, self.models
        ).withColumn("score", 1 / (1 + exp(-logit)))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled_docs: int = MAX_LABELLED_DOCS
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` label is 0 or 1, hash-sampled down to ``max_labelled_docs`` if needed.

    Duplicate texts count once. Words are runs of letters and digits, with A-Z lowercased. The calibration
    curve is fitted on out-of-fold scores, from models that did not see the document's label. If a class has
    no documents, all scores equal the smoothed fraction of toxic labels.
    """
    spark = docs.sparkSession
    valid_labels = labels.where(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int").alias("label")
    )
    with workspace(spark):
        distinct_docs = (
            sample_labelled_docs(docs, valid_labels, max_labelled_docs)
            .drop("doc_id")
            .distinct()
        )
        sample = materialize(
            distinct_docs.withColumn("fold", pmod(F.hash("text"), CALIBRATION_FOLDS))
        )
        words = (
            word_counts(sample, ALPHANUMERIC)
            .where(is_vocabulary_word(min_count=1))
            .toArrow()
            .sort_by("word")
        )
        vocabulary = spark.sparkContext.broadcast(words["word"].combine_chunks())
        counts = _PooledCounts(
            materialize(_count_ngrams(sample, vocabulary)), len(words) + _FIRST_WORD
        )
        log_ratios, true_labels = [], []
        for fold in range(CALIBRATION_FOLDS):
            # A fold's text is smaller than the models, so collect it to the driver instead of broadcasting them.
            batches = text_slices(
                sample.where(col("fold") == fold).toArrow().to_batches()
            )
            # Arrow's pool retains freed memory. Release it so that the model arrays can use it.
            pa.default_memory_pool().release_unused()
            for scores in _score_batches(
                batches,
                vocabulary.value,
                counts.class_models(np.arange(CALIBRATION_FOLDS) != fold),
            ):
                log_ratios.extend(
                    scores["toxic"].to_numpy() - scores["ordinary"].to_numpy()
                )
                true_labels.extend(scores["label"].to_numpy())
    calibration = _fit_curve(np.array(log_ratios), np.array(true_labels))
    models = counts.class_models(np.ones(CALIBRATION_FOLDS, bool))
    del counts
    return ToxicityModel(vocabulary, spark.sparkContext.broadcast(models), *calibration)


class _PooledCounts:
    """Kneser-Ney counts pooled over both classes, with document frequencies per class and fold."""

    def __init__(self, ngram_counts: DataFrame, symbols: int):
        ngram, count = col("gram"), col("count")
        bigrams = ngram_counts.where(ngram >= 0)
        unigrams = ngram_counts.where(ngram < 0).toArrow()
        continuation_table = (
            bigrams.groupBy(ngram.bitwiseAND(_WORD_MASK).alias("word"))
            .count()
            .toArrow()
        )
        counts_of_counts = np.array(
            bigrams.agg(*(count_if(count == n) for n in range(1, 5))).first()
        )

        word_ids = unigrams["gram"].to_numpy() & _WORD_MASK
        self._word_docs = np.zeros((2, CALIBRATION_FOLDS, symbols), np.int32)
        self._word_docs[:, :, word_ids] = self._documents(unigrams)
        # Every token is the context of one other, so a word's count is also its total as a context.
        totals = np.maximum(
            np.bincount(word_ids, unigrams["count"].to_numpy(), symbols), 1
        ).astype(np.int64)
        num_bigrams, offset = bigrams.count(), 0
        self._grams = np.empty(num_bigrams, np.int64)
        self._discounted = np.empty(num_bigrams, np.float32)
        self._gram_docs = np.empty(
            (2, CALIBRATION_FOLDS, num_bigrams),
            np.min_scalar_type(self._word_docs.max()),
        )
        self._left_over = totals.astype(np.float64)
        for contexts in arrays.iter_chunks(totals, _FETCH_TOKENS):
            chunk = bigrams.where(
                shiftright(ngram, _WORD_BITS).between(contexts.start, contexts.stop - 1)
            )
            chunk = chunk.toArrow().sort_by("gram")
            rows = slice(offset, offset + len(chunk))
            frequencies = chunk["count"].to_numpy()
            self._grams[rows], self._gram_docs[:, :, rows] = chunk[
                "gram"
            ].to_numpy(), self._documents(chunk)
            self._discounted[rows] = (
                frequencies
                - modified_discounts(counts_of_counts)[np.minimum(frequencies, 3)]
            )
            self._left_over -= np.bincount(
                self._grams[rows] >> _WORD_BITS, self._discounted[rows], symbols
            )
            offset = rows.stop
        continuations = np.bincount(
            continuation_table["word"].to_numpy(),
            continuation_table["count"].to_numpy(),
            symbols,
        ).astype(np.int64)
        discounts = modified_discounts(np.bincount(continuations, minlength=5)[1:5])
        self._unigram = smoothed_unigram(continuations, discounts)

    def class_models(self, fold_mask: np.ndarray) -> ClassModels:
        """Build the two normalised class models from the labels of the selected folds."""
        word_doc_counts = self._word_docs[:, fold_mask].sum(axis=1)
        class_sizes = word_doc_counts[:, [_BOUNDARY]]
        prior = (class_sizes + 1) / (class_sizes.sum() + 2)
        count_blocks = (
            word_doc_counts[:, block] for block in _block_slices(len(self._unigram))
        )
        word_shares = np.hstack(
            [
                _smoothed_class_shares(
                    doc_counts,
                    prior,
                    _interpolation_weight(doc_counts, prior) * class_sizes.all(),
                )
                for doc_counts in count_blocks
            ]
        )
        bigram_probs = np.empty((2, len(self._grams)), np.float32)
        unigram = self._unigram * word_shares
        # Split the backoff mass by each class's unigram share, so a word is just as informative in an unseen bigram.
        backoff = self._left_over * unigram.sum(axis=1, keepdims=True)
        totals = backoff.copy()
        blocks = _block_slices(len(self._grams))
        for block in blocks:
            context_ids = self._grams[block] >> _WORD_BITS
            word_ids = self._grams[block] & _WORD_MASK
            doc_counts = self._gram_docs[:, fold_mask, block].sum(
                axis=1, dtype=np.int64
            )
            weight = np.minimum(
                _interpolation_weight(doc_counts, word_shares[:, word_ids]),
                _interpolation_weight(doc_counts, word_shares[:, context_ids]),
            )
            bigram_probs[:, block] = self._discounted[block] * _smoothed_class_shares(
                doc_counts, word_shares[:, word_ids], weight * class_sizes.all()
            )
            for total, row in zip(
                totals, bigram_probs[:, block].astype(np.float64), strict=True
            ):
                np.add.at(total, context_ids, row)
        for block in blocks:
            bigram_probs[:, block] /= totals[:, self._grams[block] >> _WORD_BITS]
        tables = backoff / totals, unigram / unigram.sum(axis=1, keepdims=True)
        return ClassModels(
            self._grams, bigram_probs, *(table.astype(np.float32) for table in tables)
        )

    @staticmethod
    def _documents(table: pa.Table) -> np.ndarray:
        doc_counts = np.stack([table[name].to_numpy() for name in _DOC_COUNT_COLUMNS])
        return doc_counts.reshape(2, CALIBRATION_FOLDS, len(table))


def _block_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _NGRAMS_PER_BLOCK)
        for start in range(0, size, _NGRAMS_PER_BLOCK)
    ]


def _interpolation_weight(
    doc_counts: np.ndarray, expected_shares: np.ndarray
) -> np.ndarray:
    """Return the posterior probability that an n-gram has its own class shares, given its document counts per class.

    Those shares have a beta prior with mean ``expected_shares`` and an effective sample size of one document.
    """
    per_class = _log_rising_factorial(
        expected_shares, doc_counts
    ) - doc_counts * np.log(expected_shares)
    log_ratio = per_class.sum(axis=0) - _log_rising_factorial(
        1.0, doc_counts.sum(axis=0)
    )
    return 1 / (1 + np.exp(SIGNIFICANCE_THRESHOLD / 2 - log_ratio))


def _log_rising_factorial(
    start: np.ndarray | float, num_factors: np.ndarray
) -> np.ndarray:
    """Approximate ``log(start * (start + 1) * ...)`` over ``num_factors`` terms to 0.001, using Stirling's series."""

    def stirling_series(x: np.ndarray | float) -> np.ndarray:
        return (x + 1.5) * np.log(x + 2) - x + 1 / (12 * (x + 2)) - np.log(x * (x + 1))

    return stirling_series(start + num_factors) - stirling_series(start)


def _smoothed_class_shares(
    doc_counts: np.ndarray, backoff_shares: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    return (
        weight * (doc_counts + backoff_shares) / (doc_counts.sum(axis=0) + 1)
        + (1 - weight) * backoff_shares
    )


def _encode_bigrams(words: Words, vocabulary: pa.Array) -> np.ndarray:
    indices = words.places_in(vocabulary).astype(np.int64)
    context_ids, word_ids = words.histories(
        np.where(indices < 0, _UNKNOWN, indices + _FIRST_WORD), 2, _BOUNDARY
    )
    return context_ids << _WORD_BITS | word_ids


def _count_ngrams(sample: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return the ``count`` of every unigram and bigram, and its document frequency per class and fold."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            words = Words(batch["text"], ALPHANUMERIC)
            bigrams = _encode_bigrams(words, vocabulary.value)
            doc_indices = arrays.lengths_to_row_indices(words.counts + 1)
            column_indices = (
                batch["label"].to_numpy() * CALIBRATION_FOLDS + batch["fold"].to_numpy()
            )
            for ngrams in bigrams, bigrams | ~_WORD_MASK:
                codes, uniques = pd.factorize(ngrams)
                pairs = np.sort(codes * len(batch) + doc_indices)
                pair_codes, pair_docs = np.divmod(
                    pairs[arrays.run_start_mask(pairs)], len(batch)
                )
                doc_counts = np.zeros((len(_DOC_COUNT_COLUMNS), len(uniques)), np.int32)
                np.add.at(
                    doc_counts.ravel(),
                    column_indices[pair_docs].astype(np.int64) * len(uniques)
                    + pair_codes,
                    np.int32(1),
                )
                yield pa.record_batch(
                    [uniques, np.bincount(codes), *doc_counts],
                    ["gram", "count", *_DOC_COUNT_COLUMNS],
                )

    schema = ", ".join(
        ["gram bigint, count bigint", *(f"{name} int" for name in _DOC_COUNT_COLUMNS)]
    )
    doc_count_aggs = [
        F.sum(name).cast("int").alias(name) for name in _DOC_COUNT_COLUMNS
    ]
    return (
        sample.mapInArrow(count_partition, schema)
        .groupBy("gram")
        .agg(F.sum("count").alias("count"), *doc_count_aggs)
    )


def _compute_log_likelihoods(
    df: DataFrame, vocabulary: Broadcast, models: Broadcast
) -> DataFrame:
    """Replace ``text`` with its mean log-likelihood per token in each class."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score_batches(batches, vocabulary.value, models.value)

    return df.mapInArrow(
        score_partition,
        df.drop("text").schema.add("ordinary", "double").add("toxic", "double"),
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array, models: ClassModels
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, SLICE_BYTES):
        words = Words(batch["text"], ALPHANUMERIC)
        token_counts = words.counts + 1
        log_probs = models.log_probabilities(_encode_bigrams(words, vocabulary)).astype(
            np.float64
        )
        ordinary, toxic = (
            arrays.row_sums(row, arrays.lengths_to_offsets(token_counts)) / token_counts
            for row in log_probs
        )
        yield batch.drop_columns("text").append_column(
            "ordinary", ordinary
        ).append_column("toxic", toxic)


def _fit_curve(log_ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve's slope and intercept with damped Newton steps on smoothed labels (Platt, 1999)."""
    num_toxic = labels.sum()
    num_ordinary = len(labels) - labels.sum()
    params = np.array([0, np.log((num_toxic + 1) / (num_ordinary + 1))])
    if not num_toxic or not num_ordinary or not np.ptp(log_ratios) > 1e-6:
        return 0.0, float(params[1])
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_ordinary + 2)
    )
    features = np.stack([log_ratios, np.ones(len(labels))])

    def loss(candidate: np.ndarray) -> float:
        logits = candidate @ features
        return (np.logaddexp(0, logits) - targets * logits).sum()

    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(params @ features / 2)
        step = np.linalg.lstsq(
            (features * probs * (1 - probs)) @ features.T, features @ (targets - probs)
        )[0]
        params = min((params + step / 2**halvings for halvings in range(10)), key=loss)
        if np.abs(step).max() < 1e-8:
            break
    return float(params[0]), float(params[1])
