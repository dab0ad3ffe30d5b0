"""Count the words of a corpus and collect the most frequent entries of a count table."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tickmart.llm.steps import frees_memory
from tickmart.llm.words import LOWER_CASE, Words, text_slices

COUNT_SLICE_BYTES = 4 * 2**20
# Longer words are excluded, so that capping a vocabulary's word count also bounds its size in bytes.
MAX_WORD_BYTES = 128


def word_counts(texts: DataFrame, split_rule: bytes = LOWER_CASE) -> DataFrame:
    """Return the exact ``count`` of every binary ``word``, aggregating map-side before the shuffle."""

    @frees_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, COUNT_SLICE_BYTES):
            yield pa.record_batch(
                Words(batch["text"], split_rule).strings().value_counts().flatten(),
                ["word", "count"],
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def is_vocabulary_word(min_count: int) -> Column:
    """Return a predicate for the rows of :func:`word_counts` that are eligible for a vocabulary."""
    return (col("count") >= min_count) & (length("word") <= MAX_WORD_BYTES)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of a materialized table's most frequent rows, by descending ``count``.

    Tied rows are kept or dropped together, so the threshold comes from a histogram and no task has to sort.
    """
    total_rows, min_count = 0, None
    for count, num_rows in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        total_rows += num_rows
        if total_rows > limit:
            break
        min_count = count
    most_frequent = counts.filter(col("count") >= lit(min_count)).toArrow()
    return most_frequent.sort_by(
        [("count", "descending"), (counts.columns[0], "ascending")]
    )
