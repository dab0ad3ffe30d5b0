import random
import re

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    assign_shuffled_ids,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan
from tickmart.llm.decontamination import decontaminate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MATCH_COLUMNS = "doc_id", "n_words", "spans", "item_ids"


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def brute_force(rows, items, width):
    ngrams = {
        (tuple(words[start : start + width]), "" if item_id is None else str(item_id))
        for item_id, text in items
        if (words := words_of(text, WORD_PATTERN))
        for start in range(max(len(words) - width + 1, 1))
    }
    for doc_id, text in rows:
        words, matched_ids = tuple(words_of(text, WORD_PATTERN)), set()
        match_mask = bytearray(len(words))
        for ngram, item_id in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    match_mask[start : start + len(ngram)] = b"\x01" * len(ngram)
                    matched_ids.add(item_id)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", match_mask)
        ]
        yield doc_id, len(words), spans, sorted(matched_ids)


@pytest.mark.parametrize(("shard_bytes", "block_bytes"), [(2**20, 2**20), (300, 150)])
def test_matches_brute_force_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(7)
    items = [
        (item_id, generate_text(rng, rng.randint(2, 12), vocabulary=7))
        for item_id in range(15)
    ]
    rows = assign_shuffled_ids(
        rng, [generate_text(rng, rng.randint(0, 80), vocabulary=9) for _ in range(80)]
    )
    result = decontaminate(
        documents(spark, rows), benchmark(spark, items), 4, shard_bytes, block_bytes
    )
    assert_rows_equal(result.select(*MATCH_COLUMNS), list(brute_force(rows, items, 4)))


def test_removes_merged_spans_without_shuffle(spark):
    items = benchmark(spark, [(10, "one two three four"), (9, "fünf")])
    docs = documents(
        spark,
        [
            (1, "É: ONE, two-three four fünf! Rest; fünf"),
            (2, "one two"),
            (3, "three, clean."),
        ],
    )
    result = decontaminate(docs, items, window=3)
    expected = [
        (1, "É: ! Rest; ", ["10", "9"]),
        (2, "one two", []),
        (3, "three, clean.", []),
    ]
    assert_rows_equal(result.select("doc_id", "text", "item_ids"), expected)
    assert "Exchange" not in get_physical_plan(result)


def test_edge_case_rows_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, "Same words"),
        (3, LONG_TEXT[-200:]),
        (4, "twice"),
        (4, "twice"),
    ]
    result = decontaminate(make_edge_case_documents(spark), benchmark(spark, items))
    assert_rows_equal(
        result.select(*MATCH_COLUMNS), list(brute_force(EDGE_CASE_DOCS, items, 10))
    )
    assert result.filter("doc_id = 1").select("text", "score").first() == (
        None,
        "clash",
    )


def test_empty_inputs(spark):
    assert decontaminate(
        documents(spark, []), benchmark(spark, [(1, "word")])
    ).isEmpty()
    assert_rows_equal(
        decontaminate(documents(spark, [(1, "word")]), benchmark(spark, [])),
        [(1, "word", 1, [], [])],
    )
