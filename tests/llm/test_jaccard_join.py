import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    DUPLICATE_ID_ROW,
    documents,
    apply_random_edits,
    assign_shuffled_ids,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal
from tickmart.llm import jaccard_join
from tickmart.llm.jaccard_join import SimilarityConfig, find_similar_components


def brute_force(rows, width, percent):
    def build_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {doc_id: build_shingles(words_of(text)) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left & right and 100 * len(left & right) >= percent * len(left | right):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed):
    """Generate near-duplicates above and below the similarity threshold.

    Includes cumulative and independent edits of a base text, exact duplicates, a shared footer and very short texts.
    """
    rng, texts = random.Random(seed), []
    footer = generate_text(rng, 40)
    for size in 1, 2, 4, 7, 12, 20, 33, 50, 80, 130, 300:
        edited = base = generate_text(rng, size)
        texts += [base, base, base.upper(), f"{base} {footer}"]
        for _ in range(8):
            edited = apply_random_edits(rng, edited, 1 + size // 40)
            texts += [
                edited,
                apply_random_edits(rng, base, rng.randint(1, 2 + size // 15)),
                f"{edited} {footer}",
            ]
    return assign_shuffled_ids(rng, texts)


@pytest.mark.parametrize(
    ("similarity", "cheap_key_sets", "block_docs"),
    [
        (SimilarityConfig(3, 90), 16, 256),
        (SimilarityConfig(5, 80), 1, 256),
        (SimilarityConfig(2, 70), 4, 5),
    ],
)
def test_components_match_brute_force(
    spark, monkeypatch, similarity, cheap_key_sets, block_docs
):
    monkeypatch.setattr(jaccard_join, "CHEAP_KEY_SETS", cheap_key_sets)
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(jaccard_join, "STRAY_BLOCK_DOCS", block_docs + 1)
    rows = generate_near_duplicates(similarity.percent)
    assert_rows_equal(
        find_similar_components(documents(spark, rows), similarity),
        brute_force(rows, *similarity),
    )


def test_edge_case_rows_and_pair_at_exact_threshold(spark):
    extra_rows = [
        (20, "a b c d e f g h i"),
        (21, "a b c d e f g h"),
        (22, "b c d e f g h"),
        (23, f"{LONG_TEXT} more"),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, [*extra_rows, DUPLICATE_ID_ROW]), allowMissingColumns=True
    )
    expected = brute_force([*EDGE_CASE_DOCS, *extra_rows], 5, 80)
    assert {(1, 0, 1), (2, 0, 2), (21, 4, 20), (22, 3, 22), (23, 29_997, 4)} <= set(
        expected
    )
    assert_rows_equal(find_similar_components(docs), expected)


def test_skewed_input_with_near_duplicates_and_templated_texts(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(100)]

    def make_text(doc_id: int) -> str:
        pos = rng.randrange(100)
        near_duplicate = " ".join([*words[:pos], f"own{doc_id}", *words[pos + 1 :]])
        template = " ".join(
            [*reversed(words), *(f"field{doc_id}.{field}" for field in range(8))]
        )
        return (near_duplicate, template, generate_text(rng, 50))[doc_id % 3]

    result = find_similar_components(
        documents(spark, enumerate(map(make_text, range(3000)))),
        SimilarityConfig(3, 90),
    )
    singletons = [(doc_id, doc_id) for doc_id in range(3000) if doc_id % 3]
    assert_rows_equal(
        result.drop("n_shingles"),
        [*singletons, *((doc_id, 0) for doc_id in range(0, 3000, 3))],
    )


def test_empty_input(spark):
    assert find_similar_components(documents(spark, [])).isEmpty()
