"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is materialized to the cluster's
shared storage, so losing an executor only requires recomputing tasks of the current stage.

All stages drop rows with a null ``doc_id`` and any extra columns. Null text is treated as an empty string,
the two deduplication stages keep one row per ``doc_id``, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tickmart.llm.corpus import DOCUMENT_COLUMNS, load
from tickmart.llm.decontamination import decontaminate
from tickmart.llm.jaccard_join import find_similar_components
from tickmart.llm.line_dedup import deduplicate_lines
from tickmart.llm.packing import pack_documents
from tickmart.llm.quality import classify_quality, train_quality_model
from tickmart.llm.queries import word_encoder
from tickmart.llm.steps import (
    drop_null_ids,
    deduplicate_by_id,
    limit_arrow_batch_size,
    workspace,
)
from tickmart.llm.words import WHITESPACE
from tickmart.operators.joins import broadcast_if_small
from tickmart.sources.scratch import scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is too high for their language, using a model trained on well-rated documents."""
    with workspace(spark) as materialize:
        predictions = classify_quality(
            docs, train_quality_model(docs, load(spark, sf_dir, "labels"))
        )
        rejected_ids = materialize(
            predictions.filter(~col("accepted")).select("doc_id")
        )
    return _documents(docs).join(
        broadcast_if_small(rejected_ids), "doc_id", "left_anti"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result."""
    return _finalize_trimmed_docs(
        deduplicate_lines(_documents(docs)), col("n_removed_lines") > 0
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicate documents.

    Documents are linked when their five-word shingles have at least 80% Jaccard similarity.
    Blank documents are always kept.
    """
    with workspace(spark) as materialize:
        duplicate_ids = materialize(
            find_similar_components(docs)
            .filter(col("doc_id") != col("component_id"))
            .select("doc_id")
        )
    return deduplicate_by_id(_documents(docs)).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match a benchmark item and drop documents that become blank as a result."""
    with limit_arrow_batch_size(spark), workspace(spark) as materialize:
        decontaminated = decontaminate(
            _documents(docs), load(spark, sf_dir, "benchmark")
        )
        return materialize(_finalize_trimmed_docs(decontaminated, size("spans") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    with limit_arrow_batch_size(spark), workspace(spark) as materialize:
        chunks = materialize(pack_documents(docs, word_encoder()))
    return chunks.withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table. Only the final output is retained after the run."""
    docs = load(spark, sf_dir, "documents")
    with scratch_scope(spark) as materialize_output:
        for _, stage in STAGES[:-1]:
            with scratch_scope(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_output(STAGES[-1][1](spark, docs, sf_dir))


def _documents(docs: DataFrame) -> DataFrame:
    return drop_null_ids(docs).select(*DOCUMENT_COLUMNS)


def _finalize_trimmed_docs(docs: DataFrame, was_trimmed: Column) -> DataFrame:
    n_chars = when(was_trimmed, length("text")).otherwise(col("n_chars"))
    remaining = docs.filter(~was_trimmed | col("text").rlike(f"[^{WHITESPACE}]"))
    return remaining.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
