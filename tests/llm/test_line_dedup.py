import random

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
from tickmart.llm import line_dedup
from tickmart.llm.line_dedup import deduplicate_lines

RESULT_COLUMNS = "doc_id", "text", "n_lines", "n_removed_lines"


def brute_force(rows, percent):
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            words = frozenset(words_of(line))
            if not words or all(
                100 * len(words & other) < percent * len(words | other)
                for other in seen
            ):
                retained_lines.append(line)
            seen.add(words)
        results[doc_id] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return list(results.values())


def generate_docs_with_shared_lines(seed):
    rng = random.Random(seed)
    shared_lines = [
        generate_text(rng, size, vocabulary=3000)
        for size in (1, 2, 3, 5, 8, 10, 15, 20, 40, 90, 250, 600)
    ]

    def generate_line():
        base = rng.choice(shared_lines)
        variant = apply_random_edits(
            rng, base, rng.randint(0, 2 + base.count(" ") // 3)
        )
        return rng.choice(
            [
                variant,
                variant,
                variant.upper(),
                "",
                generate_text(rng, rng.randint(1, 12), 30),
            ]
        )

    return assign_shuffled_ids(
        rng,
        [
            "\n".join(generate_line() for _ in range(rng.randint(1, 9)))
            for _ in range(150)
        ],
    )


@pytest.mark.parametrize(
    ("percent", "block_postings", "frequent_count", "counter_bits"),
    [(80, 256, 4096, 16), (80, 4, 30, 16), (55, 10, 1, 2)],
)
def test_removed_lines_match_brute_force(
    spark, monkeypatch, percent, block_postings, frequent_count, counter_bits
):
    monkeypatch.setattr(line_dedup, "BLOCK_POSTINGS", block_postings)
    monkeypatch.setattr(line_dedup, "FREQUENT_COUNT", frequent_count)
    rows = generate_docs_with_shared_lines(block_postings)
    assert_rows_equal(
        deduplicate_lines(documents(spark, rows), percent, counter_bits),
        brute_force(rows, percent),
    )


def test_edge_case_rows_exact_threshold_and_matches_against_removed_lines(spark):
    extra_rows = [
        (20, "a b c d\nA b c d e\n\nb c d e\nb c d\n"),
        (21, f"{LONG_TEXT} more"),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, [*extra_rows, DUPLICATE_ID_ROW]), allowMissingColumns=True
    )
    result = deduplicate_lines(docs)
    expected = brute_force([*EDGE_CASE_DOCS, *extra_rows], 80)
    assert {
        (1, None, 1, 0),
        (8, "", 1, 1),
        (20, "a b c d\n\nb c d\n", 6, 2),
        (21, "", 1, 1),
    } <= set(expected)
    assert_rows_equal(result.select(*RESULT_COLUMNS), expected)
    assert result.columns == [*docs.columns, "n_removed_lines"]
    assert (
        result.filter("doc_id = 1").select("row", "lines", "staying").first()
        == ("clash",) * 3
    )


def test_large_document_with_lines_from_two_templates(spark):
    distinct_lines = [
        f"order {i} of customer c{i} was shipped on time today" for i in range(30_000)
    ]
    similar_lines = [
        f"we hope that you like item {i} and will come back" for i in range(30_000)
    ]
    result = deduplicate_lines(
        documents(spark, [(1, "\n".join(distinct_lines + similar_lines))])
    ).filter("text != ''")
    assert_rows_equal(
        result, [(1, "\n".join([*distinct_lines, similar_lines[0]]), 60_000, 29_999)]
    )


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
