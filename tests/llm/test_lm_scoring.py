import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal
from tickmart.llm.lm_scoring import Settings, train_language_model
from tickmart.llm.log_bilinear import LogBilinear

BASE_SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score"


def brute_force(rows, train_rows):
    def tokenize(text):
        return [*words_of(text), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            log10((count + 1) / total) for count in token_counts
        )


def test_network_learns_token_order_and_probabilities_sum_to_one():
    network = LogBilinear.untrained(np.full((4, 5), 1 / 20), context=2, width=16)
    cycle = np.arange(200_000) % 20
    network.learn(
        np.stack([cycle, (cycle + 1) % 20, (cycle + 2) % 20]), np.random.default_rng(0)
    )
    probabilities = np.exp(
        network.log_probabilities(np.array([[3] * 20, [4] * 20, range(20)]))
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[5] > 0.8


def test_joined_counts_are_exact_and_context_improves_held_out_scores(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, 200, 200, language="ab"[doc_id % 2]))
        for doc_id in range(700)
    ]
    train_rows = rows[:600]
    held_out = [*rows[600:], (-1, "a0 unseen b199")]
    settings = Settings(classes=8, class_size=16, head_words=200)
    scores = train_language_model(
        documents(spark, train_rows).repartition(2), settings
    ).score(documents(spark, held_out))
    assert_rows_equal(
        scores.select(*BASE_SCORE_COLUMNS), list(brute_force(held_out, train_rows))
    )
    # Context only reveals the language, which halves the vocabulary, so the mean gain is bounded by log10(2).
    gains = [
        (row.score - row.base_score) / row.n_tokens
        for row in scores.filter("doc_id >= 0").collect()
    ]
    assert 0.1 < min(gains) and np.mean(gains) < log10(2)


def test_tail_words_present_in_every_scored_document(spark):
    oversized_word = "x" * 200
    train_rows = [(1, f"a a a b b rare {oversized_word}")]
    rows = [(doc_id, f"rare a {oversized_word} unseen rare") for doc_id in range(2000)]
    scores = train_language_model(
        documents(spark, train_rows), Settings(head_words=2)
    ).score(documents(spark, rows))
    assert_rows_equal(
        scores.select(*BASE_SCORE_COLUMNS), list(brute_force(rows, train_rows))
    )


def test_edge_case_rows(spark):
    scores = train_language_model(make_edge_case_documents(spark)).score(
        make_edge_case_documents(spark)
    )
    assert_rows_equal(
        scores.select(*BASE_SCORE_COLUMNS),
        list(brute_force(EDGE_CASE_DOCS, EDGE_CASE_DOCS)),
    )
    assert all(-np.inf < row.score < 0 for row in scores.collect())


def test_empty_training_and_scoring_inputs(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert_rows_equal(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )
