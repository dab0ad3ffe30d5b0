import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, create_df
from tickmart.llm.corpus import load
from tickmart.llm.kneser_ney import modified_discounts, train_kneser_ney
from tickmart.llm.quality import classify_quality, train_quality_model


class ReferenceKneserNeyModel:
    """Recursive implementation of interpolated modified Kneser-Ney. Singleton words are replaced by their length."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(word for text in texts for word in words_of(text))
        self.rare = Counter(
            len(word) for word, count in self.words.items() if count == 1
        )
        self.symbols = [
            None,
            *range(1, 17),
            *(word for word, count in self.words.items() if count > 1),
        ]
        counts, self.followers, self.discounts = (
            Counter(ngram for text in texts for ngram in self.ngrams(text)),
            {},
            {},
        )
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = modified_discounts(
                np.array([counts_of_counts[count] for count in (1, 2, 3, 4)])
            )
            for ngram, count in counts.items():
                self.followers.setdefault(ngram[:-1], Counter())[ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        symbols = [
            word if self.words[word] > 1 else len(word) for word in words_of(text)
        ]
        symbols = [None] * (self.order - 1) + symbols + [None]
        return [
            tuple(symbols[i : i + self.order])
            for i in range(len(symbols) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.symbols)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return backoff_prob
        discount_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            next_counts[ngram[-1]]
            - discounts[min(next_counts[ngram[-1]], 3)]
            + discount_mass * backoff_prob
        ) / next_counts.total()

    def log_probability(self, text):
        return sum(
            log(self.probability(ngram) / (self.rare[ngram[-1]] + 1))
            for ngram in self.ngrams(text)
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert modified_discounts(np.array([60, 20, 10, 5])) == pytest.approx(
        [0, 0.6, 1.1, 1.8]
    )
    assert list(modified_discounts(np.array([9, 0, 0, 0]))) == [0, 0.5, 1, 1.5]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_model_matches_reference_model(spark, order):
    rng = random.Random(order)
    rows = list(
        enumerate(
            generate_text(rng, rng.randint(0, 80), vocabulary=1500) for _ in range(200)
        )
    )
    model = train_kneser_ney(documents(spark, rows[:160]), order, ngrams_per_shard=900)
    reference = ReferenceKneserNeyModel([text for _, text in rows[:160]], order)
    context = ("w0",) * (order - 1)
    assert sum(
        reference.probability((*context, symbol)) for symbol in reference.symbols
    ) == pytest.approx(1)
    assert len(model.loads) > 3
    expected = [
        (doc_id, len(words_of(text)) + 1, reference.log_probability(text))
        for doc_id, text in rows[140:]
    ]
    assert_rows_equal(
        model.log_probabilities(documents(spark, rows[140:]).repartition(3)), expected
    )


def test_accepts_clean_and_rejects_low_quality_held_out_documents(spark, sample_dir):
    docs = load(spark, sample_dir, "documents")
    labels = load(spark, sample_dir, "labels")
    model = train_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    held_out = classify_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    acceptance_rates = dict(
        held_out.groupBy("quality").agg(avg(col("accepted").cast("int"))).collect()
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.5

    by_language = defaultdict(list)
    for row in classify_quality(docs, model, quantile=0.7, margin=0).collect():
        by_language[row.lang].append(row.accepted)
    assert len(by_language) == 4 and all(
        abs(np.mean(accepted) - 0.7) < 0.02 for accepted in by_language.values()
    )


@pytest.mark.parametrize(
    ("edits", "copy_is_trusted"), [(0, False), (0, True), (1, False)]
)
def test_classification_is_robust_to_heavy_duplication(spark, edits, copy_is_trusted):
    def make_corpus(texts):
        return documents(spark, enumerate(texts)).withColumn("lang", lit("en"))

    rng = random.Random(6)
    clean = [generate_text(rng, 150) for _ in range(600)]
    # Synthetic low-quality documents.
    junk = [
        " ".join(f"#{rng.getrandbits(40):x}#" for _ in range(150)) for _ in range(20)
    ]
    labels = create_df(
        spark, "doc_id bigint, quality int", [(doc_id, 1) for doc_id in range(500)]
    )
    model = train_quality_model(make_corpus(clean), labels)
    baseline = (
        classify_quality(make_corpus(clean), model).orderBy("perplexity").collect()
    )
    original = clean[baseline[0 if copy_is_trusted else 400].doc_id]
    duplicates = [apply_random_edits(rng, original, edits) for _ in range(400)]
    predictions = classify_quality(make_corpus(clean + junk + duplicates), model)
    accepted = [row.accepted for row in predictions.orderBy("doc_id").collect()]
    assert (
        np.mean(accepted[:600]) > 0.97
        and not any(accepted[600:620])
        and all(accepted[620:])
    )


@pytest.mark.parametrize(
    ("flood", "trusted"),
    [
        ("distinct junk", range(500)),
        ("distinct junk", range(120)),
        ("near copies of junk", range(500)),
        ("near copies of clean text", [*range(500), *range(620, 930)]),
    ],
)
def test_contaminating_a_third_of_rows_does_not_inflate_perplexity_threshold(
    spark, flood, trusted
):
    rng = random.Random(6)
    clean = [generate_text(rng, 150) for _ in range(600)]
    # Synthetic low-quality documents.
    junk = [
        " ".join(f"#{rng.getrandbits(40):x}#" for _ in range(150)) for _ in range(330)
    ]
    original = junk[0] if "junk" in flood else clean[0]
    injected = (
        junk[20:]
        if flood == "distinct junk"
        else [apply_random_edits(rng, original, 1) for _ in range(310)]
    )
    docs = documents(spark, enumerate(clean + junk[:20] + injected)).withColumn(
        "lang", lit("en")
    )
    labels = create_df(
        spark, "doc_id bigint, quality int", [(doc_id, 1) for doc_id in trusted]
    )
    predictions = (
        classify_quality(docs, train_quality_model(docs, labels))
        .orderBy("doc_id")
        .collect()
    )
    accepted = [row.accepted for row in predictions]
    assert np.mean(accepted[:600]) > 0.97 and not any(accepted[600:620])
    assert set(accepted[620:]) == {"junk" not in flood}
    assert predictions[0].max_perplexity < 1.5 * max(
        row.perplexity for row in predictions[:600]
    )


def test_handles_edge_case_documents(spark):
    label_rows = [(1, 1), (7, 1), (7, 1), (-9, 1), (4, None), (None, 1), (99, 1)]
    docs = make_edge_case_documents(spark)
    labels = create_df(spark, "doc_id bigint, quality int", label_rows)
    predictions = classify_quality(docs, train_quality_model(docs, labels)).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(dict(EDGE_CASE_DOCS))
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert by_id[1] == by_id[2] == by_id[3] and by_id[7] == by_id[8]
    assert all(row.lang is None and 1 < row.perplexity < np.inf for row in predictions)


def test_accepts_all_documents_without_trusted_training_data(spark):
    docs = make_edge_case_documents(spark)
    model = train_quality_model(
        docs.limit(0), create_df(spark, "doc_id bigint, quality int", [])
    )
    assert all(row.accepted for row in classify_quality(docs, model).collect())
    assert classify_quality(docs.limit(0), model).isEmpty()
