"""Quality filtering by perplexity under an n-gram model of trusted text, with per-language thresholds."""

from collections.abc import Iterator
from functools import reduce
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    isnull,
    least,
    lit,
    percentile,
    when,
)

from tickmart.llm import arrays
from tickmart.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from tickmart.llm.steps import (
    frees_memory,
    sample_labelled_docs,
    limit_arrow_batch_size,
    select_texts,
    workspace,
)
from tickmart.llm.words import Words, text_slices
from tickmart.operators.joins import salted_join
from tickmart.sources.scratch import materialize

MAX_TRUSTED_DOCS = 10_000
QUANTILE = 0.75
MARGIN = 3.0
TRUSTED_QUANTILE = 0.99
# Minimum number of held-out trusted texts needed to estimate a language's spread and cap its threshold.
MIN_UNSEEN_TEXTS = 5

# Log perplexities are rounded to this precision to bound the per-language histogram used for exact quantiles.
_DECIMALS = 3
_SHINGLE_WORDS = 3


class QualityModel(NamedTuple):
    """An n-gram model (``ngrams``), all ``trusted`` document ids, and the fingerprints ``seen`` in training."""

    ngrams: KneserNeyModel
    trusted: DataFrame
    seen: DataFrame


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_trusted_docs: int = MAX_TRUSTED_DOCS
) -> QualityModel:
    """Train on a hash-based sample of at most ``max_trusted_docs`` documents labelled with ``quality`` 1.

    Perplexity is biased low on training data, so the sample is also capped at a quarter of ``docs`` and
    three quarters of the trusted documents. This leaves held-out text for calibrating the thresholds.
    """
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id").distinct()
    num_trusted = trusted_ids.join(docs.select("doc_id"), "doc_id", "left_semi").count()
    sample_size = min(
        max_trusted_docs, docs.count() // 4, num_trusted - num_trusted // 4
    )
    sample = materialize(sample_labelled_docs(docs, trusted_ids, sample_size))
    with limit_arrow_batch_size(docs.sparkSession):
        train_fingerprints = materialize(
            _fingerprint_texts(sample).select("fingerprint").distinct()
        )
    return QualityModel(train_kneser_ney(sample), trusted_ids, train_fingerprints)


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    quantile: float = QUANTILE,
    margin: float = MARGIN,
) -> DataFrame:
    """Return ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity`` and ``accepted`` for each ``doc_id``.

    Each language's threshold is the ``TRUSTED_QUANTILE`` of the log perplexity of its held-out trusted texts
    in ``docs``, so it is unaffected by the volume of untrusted text. Duplicates and near-duplicates count once.

    If there are too few held-out texts to estimate that quantile, they only give lower and upper bounds on
    the threshold; fewer than ``MIN_UNSEEN_TEXTS`` give only a lower bound. Within those bounds, the threshold
    is ``q + margin * (q - median)`` over all texts of the language, where ``q`` is the value at ``quantile``.
    A margin of 0 simply accepts the fraction ``quantile`` of the documents.

    The threshold is inclusive, so tied documents get the same result. A null language is its own group, and
    a null or empty text is scored as a single end token. Rows with the same ``doc_id`` are aggregated under
    their minimum language, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    # Wrap the language in an array to make it a null-safe join key.
    language = array(F.min("lang")).alias("language")
    fingerprint = F.min("fingerprint").alias("fingerprint")
    metadata = (
        _fingerprint_texts(select_texts(docs, "lang"))
        .groupBy("doc_id")
        .agg(language, fingerprint)
    )
    metadata = metadata.join(
        model.trusted.withColumn("trusted", lit(True)), "doc_id", "left"
    )
    log_perplexity = F.round(-col("log_probability") / col("n_tokens"), _DECIMALS)
    with limit_arrow_batch_size(docs.sparkSession), workspace(
        docs.sparkSession
    ) as persist_result:
        scored = model.ngrams.log_probabilities(docs).join(metadata, "doc_id")
        scored = persist_result(
            scored.withColumn("log_perplexity", log_perplexity).drop("log_probability")
        )
        thresholds = persist_result(
            _compute_perplexity_thresholds(scored, model.seen, quantile, margin)
        )
    return salted_join(
        scored, thresholds, "language", size="docs", spread_by="doc_id"
    ).select(
        "doc_id",
        col("language")[0].alias("lang"),
        "n_tokens",
        exp("log_perplexity").alias("perplexity"),
        exp("limit").alias("max_perplexity"),
        (col("log_perplexity") <= col("limit")).alias("accepted"),
    )


def _fingerprint_texts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``fingerprint`` of its min and max shingle hashes, shared by most near-duplicates."""

    @frees_memory
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch["text"])
            histories = words.histories(words.hashes(), _SHINGLE_WORDS, 0)
            shingles = reduce(
                lambda acc, word_hashes: arrays.mix64(acc + word_hashes),
                histories,
                np.uint64(1),
            )
            starts = arrays.lengths_to_offsets(words.counts + 1)[:-1]
            fingerprints = arrays.mix64(
                np.minimum.reduceat(shingles, starts)
            ) + np.maximum.reduceat(shingles, starts)
            yield batch.drop_columns("text").append_column(
                "fingerprint", fingerprints.view(np.int64)
            )

    return docs.mapInArrow(
        fingerprint_batches, docs.drop("text").schema.add("fingerprint", "long")
    )


def _compute_perplexity_thresholds(
    scored: DataFrame, train_fingerprints: DataFrame, quantile: float, margin: float
) -> DataFrame:
    """Return the log perplexity threshold (``limit``) and document count (``docs``) for each ``language``."""
    score = col("log_perplexity")
    if not margin:
        return scored.groupBy("language").agg(
            percentile(score, quantile).alias("limit"), F.count("*").alias("docs")
        )
    distinct_texts = scored.groupBy("language", "fingerprint").agg(
        F.max(score).alias("value"),
        F.max(when(col("trusted"), score)).alias("trusted"),
        F.count("*").alias("docs"),
    )
    distinct_texts = distinct_texts.join(
        train_fingerprints.withColumn("seen", lit(True)), "fingerprint", "left"
    )
    percentiles = percentile("value", [0.5, quantile])
    outlier_cutoff = percentiles[1] + margin * (percentiles[1] - percentiles[0])

    held_out = when(isnull("seen"), col("trusted"))
    count = F.count(held_out)
    median = F.median(held_out)
    lower_bound = percentile(held_out, TRUSTED_QUANTILE)
    # Small samples underestimate the quantile. Extrapolate, assuming each halving of the tail adds equal distance.
    tail_scale = greatest(
        lit(1), log2(0.5 / (1 - TRUSTED_QUANTILE)) / F.log2((count + 1) / 2)
    )
    upper_bound = when(
        count >= MIN_UNSEEN_TEXTS, median + tail_scale * (lower_bound - median)
    )
    threshold = greatest(lower_bound, least(outlier_cutoff, upper_bound))
    return distinct_texts.groupBy("language").agg(
        threshold.alias("limit"), F.sum("docs").alias("docs")
    )
