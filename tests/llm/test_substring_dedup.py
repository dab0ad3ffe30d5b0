import random
import re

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
)
from tests.support import assert_rows_equal
from tickmart.llm import substring_dedup
from tickmart.llm.substring_dedup import deduplicate_substrings


def brute_force(rows, length=50):
    seen_windows, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        windows, removal_mask = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ], bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[offset : offset + length] = b"\x01" * length
        seen_windows.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\x01+", removal_mask)
        ]
        deduped = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = doc_id, len(data), spans, deduped
    return list(results.values())


@pytest.mark.parametrize(
    ("length", "max_anchor_fragments"), [(50, 4096), (50, 2), (12, 5)]
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, length, max_anchor_fragments
):
    monkeypatch.setattr(substring_dedup, "MAX_ANCHOR_FRAGMENTS", max_anchor_fragments)
    rng = random.Random(max_anchor_fragments)
    passages = [
        generate_text(rng, 150, language="é"),
        generate_text(rng, 20),
        "ab" * 200,
        "z" * 300,
    ]

    def generate_excerpt():
        passage = apply_random_edits(rng, rng.choice(passages), rng.randint(0, 3))
        return passage[rng.randrange(30) :][: rng.choice([48, 49, 50, 51, 90, 1000])]

    texts = [
        generate_text(rng, rng.randint(0, 9)).join(generate_excerpt() for _ in range(3))
        for _ in range(120)
    ]
    rows = assign_shuffled_ids(rng, texts)
    assert_rows_equal(
        deduplicate_substrings(documents(spark, rows).repartition(3), length),
        brute_force(rows, length),
    )


def test_handles_edge_case_documents_and_match_boundaries(spark):
    min_length_text = "".join(f"{i:02d}" for i in range(25))
    boundary_rows = [
        (20, min_length_text[:25]),
        (21, min_length_text[25:]),
        (22, f"{min_length_text} again {min_length_text}"),
        (23, f"<{min_length_text}>"),
        (24, min_length_text[:49]),
        (25, LONG_TEXT[1000:]),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, [*boundary_rows, DUPLICATE_ID_ROW]), allowMissingColumns=True
    )
    expected = brute_force([*EDGE_CASE_DOCS, *boundary_rows])
    assert {doc_id: deduped for doc_id, _, spans, deduped in expected if spans} == {
        8: b"",
        23: b"<>",
        25: b"",
    }
    assert_rows_equal(deduplicate_substrings(docs), expected)


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()
