import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df, get_physical_plan
from tickmart.llm.toxicity import train_toxicity_model

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def forum():
    """Return synthetic posts and labels. Toxic posts contain an invented insult or a bigram of two benign words."""
    rng = random.Random(8)
    phrases = ["Snarf!", "get lost", *["get w1 w2 lost"] * 6]
    posts = [
        f" {phrases[doc_id % 8]} ".join(generate_text(rng, 25) for _ in range(3))
        for doc_id in range(1000)
    ]
    return list(enumerate(posts)), [
        (doc_id, int(doc_id % 8 < 2)) for doc_id in range(1000)
    ]


@pytest.fixture(scope="module")
def model(spark, forum):
    return train_toxicity_model(
        documents(spark, forum[0]),
        create_df(spark, LABELS_SCHEMA, forum[1][:800]),
        max_labelled_docs=700,
    )


def test_classifies_held_out_posts_by_unigrams_and_bigrams(spark, forum, model):
    scores = model.score(documents(spark, forum[0][800:]))
    assert (
        sorted((row.doc_id, int(row.score >= 0.3)) for row in scores.collect())
        == forum[1][800:]
    )
    assert "Exchange" not in get_physical_plan(scores)


def test_both_class_models_are_normalised_for_every_context(model):
    models = model.models.value
    symbols = np.arange(models.unigram.shape[1])
    for context in symbols:
        assert np.exp(models.log_probabilities(context << 32 | symbols)).sum(
            axis=1
        ) == pytest.approx(1, abs=1e-4)


def test_rare_ngram_scores_reflect_training_counts_in_large_vocabulary(spark, forum):
    rng = random.Random(3)
    filler = [f"filler{i}" for i in range(140_000)]
    # Synthetic posts: invented insults seen in 1, 2 and 3 toxic posts, and a bigram whose label depends on word order.
    rare_phrases = [
        "blorp",
        "zib",
        "Zib",
        "quux",
        "Quux",
        "QUUX",
        "sod off",
        "Sod off",
        "off sod",
        "Off sod",
    ]
    extra_posts = [f"w1 {phrase} w2" for phrase in rare_phrases] + [
        " ".join(rng.sample(filler, len(filler))) for _ in range(4)
    ]
    docs = documents(spark, forum[0] + list(enumerate(extra_posts, 1000)))
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        forum[1] + [(1000 + i, int(i < 8)) for i in range(len(extra_posts))],
    )
    test_posts = [
        f"w1 {phrase} w2"
        for phrase in ("unheard", "blorp", "zib", "quux", "off sod", "sod off")
    ]
    scores = (
        train_toxicity_model(docs, labels)
        .score(documents(spark, enumerate(test_posts)))
        .orderBy("doc_id")
        .collect()
    )
    deltas = np.diff([row.toxic - row.ordinary for row in scores])
    assert 0.001 < deltas[0] < deltas[1] < deltas[2] and deltas[4] > 0.001


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (4, 0), (7, 1), (7, 1), (8, 0), (6, None), (None, 1), (99, 1)],
    )
    scores = train_toxicity_model(docs, labels).score(docs).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    by_id = {row.doc_id: row.score for row in scores}
    assert (
        by_id[1] == by_id[2] == by_id[3]
        and by_id[7] == by_id[8]
        and all(0 <= row.score <= 1 for row in scores)
    )


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(6, 0), (7, 0)], 0.25)])
def test_scores_equal_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = make_edge_case_documents(spark)
    prior_only_model = train_toxicity_model(
        docs, create_df(spark, LABELS_SCHEMA, labels)
    )
    assert [
        row.score for row in prior_only_model.score(docs).collect()
    ] == pytest.approx([share] * len(EDGE_CASE_DOCS))
    assert prior_only_model.score(docs.limit(0)).isEmpty()
