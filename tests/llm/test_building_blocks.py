"""Test the executor-side array routines against brute-force reference implementations."""

from itertools import combinations
from mmap import PAGESIZE
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from tickmart import session
from tickmart.llm import arrays
from tickmart.llm.fm_index import FMIndex, suffix_array
from tickmart.llm.shingles import ShingleSets
from tickmart.llm.steps import VECTOR_SCHEMA, frees_memory, sum_vectors, split_vector
from tickmart.llm.suffixes import longest_previous_factors, previous_smaller
from tickmart.llm.words import ALPHANUMERIC, Words

no_deadline = settings(deadline=None, database=None)
short_texts = st.lists(st.sampled_from("abcdefgh"), max_size=30).map(" ".join)


@no_deadline
@given(st.lists(st.text("aB é,\n\x00\x0c", max_size=40), max_size=5))
def test_word_tokenization_and_hashing(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    strings = [word.decode() for word in words.strings().to_pylist()]
    assert [
        strings[start:end]
        for start, end in zip(words.offsets, words.offsets[1:], strict=False)
    ] == list(map(words_of, texts))
    assert (
        len(set(zip(strings, words.hashes(), strict=True)))
        == len(set(strings))
        == len(set(words.hashes()))
    )
    alnum_words = (
        Words(pa.array(texts, pa.string()), ALPHANUMERIC).strings().to_pylist()
    )
    assert [word.decode() for word in alnum_words] == words_of(
        " ".join(texts), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merges_overlapping_and_adjacent_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = arrays.merge_spans(starts, starts + lengths)
    assert list(arrays.ranges(merged_starts, merged_ends - merged_starts)) == sorted(
        set(arrays.ranges(starts, lengths))
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@no_deadline
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4)),
)
def test_fm_index_finds_all_occurrences(symbols, phrases):
    text = [*symbols, 0]
    assert list(suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    padded_phrases = np.array(
        [phrase + [0] * (4 - len(phrase)) for phrase in phrases], np.int32
    ).reshape(-1, 4)
    matches = FMIndex(np.array(symbols, np.int32)).occurrences(padded_phrases)
    assert sorted(zip(*matches, strict=True)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


@no_deadline
@given(st.lists(st.integers(-5, 5), max_size=70))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert list(previous_smaller(np.array(values, np.int64))) == expected


@no_deadline
@given(
    st.lists(
        st.sampled_from([b"a", b"\x00", b"abababababab", b"\xff" * 9]),
        min_size=20,
        max_size=30,
    )
)
def test_longest_previous_factors(parts):
    data, limit = b"".join(parts), 19
    starts = np.arange(len(data) - limit + 1)
    expected = [
        max(
            (
                len(commonprefix([data[i : i + limit], data[j : j + limit]]))
                for j in range(i // 3 * 3)
            ),
            default=0,
        )
        for i in starts
    ]
    assert list(longest_previous_factors(data, starts, starts // 3, limit)) == expected


@no_deadline
@given(
    st.lists(short_texts, min_size=2, max_size=6),
    st.integers(1, 3),
    st.sampled_from([30, 60, 80, 100]),
)
def test_signature_overlap_filter_has_no_false_negatives(texts, width, percent):
    shingle_sets = ShingleSets(pa.array(texts), width)
    signatures = shingle_sets.signatures(percent, deletions=False)
    linked = shingle_sets.links(percent)
    keys = [set(part) for part in np.split(signatures.keys, signatures.offsets[1:-1])]
    for left, right in combinations(range(len(texts)), 2):
        pairs = [
            (a, b)
            for a in np.flatnonzero(signatures.row == left)
            for b in np.flatnonzero(signatures.row == right)
        ]
        is_candidate = any(
            len(keys[a] & keys[b]) > max(signatures.spare[a], signatures.spare[b])
            for a, b in pairs
        )
        assert is_candidate or not linked[left, right]


def test_task_releases_memory_on_completion():
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * PAGESIZE

    @frees_memory
    def task(batches):
        columns = [pa.repeat(1, 2**13) for _ in range(2**11)]
        yield get_rss_bytes(), columns[::64]

    allocator = pa.default_memory_pool().backend_name
    ((peak_rss, results),) = task(iter([]))
    assert peak_rss - get_rss_bytes() > 64 * 2**20
    assert (
        results == [pa.repeat(1, 2**13)] * 32
        and pa.default_memory_pool().backend_name == allocator
    )


@pytest.mark.parametrize("partitions", ["8", "150"])
def test_sum_vectors_with_one_or_two_aggregation_levels(spark, partitions):
    def generate_vectors(batches):
        return (
            split_vector(np.arange(100) * factor)
            for batch in batches
            for factor in batch["id"].to_pylist()
        )

    with session.settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        total = sum_vectors(
            spark.range(10, numPartitions=5).mapInArrow(
                generate_vectors, VECTOR_SCHEMA
            ),
            100,
        )
    assert list(total) == list(range(0, 4500, 45))
