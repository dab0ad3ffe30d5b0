"""Queries that run each corpus operator on a dataset's full tables, replacing large outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    sha2,
    size,
)

from tickmart.llm.corpus import load
from tickmart.llm.decontamination import decontaminate
from tickmart.llm.exact_dedup import deduplicate_files
from tickmart.llm.jaccard_join import SimilarityConfig, find_similar_components
from tickmart.llm.line_dedup import deduplicate_lines
from tickmart.llm.lm_scoring import train_language_model
from tickmart.llm.packing import SequenceLimits, pack_conversations, pack_documents
from tickmart.llm.quality import classify_quality, train_quality_model
from tickmart.llm.sharding import assign_shards
from tickmart.llm.steps import text_or_empty
from tickmart.llm.substring_dedup import deduplicate_substrings
from tickmart.llm.tokenizing import Encoder
from tickmart.llm.toxicity import train_toxicity_model
from tickmart.sources.dataset import table_path

SHARDS = 40
TOXIC_SCORE = 0.3
CONVERSATION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)


def word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Return the word-level BPE encoder in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``), with end token id 1."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
        by_word=True,
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report which of its exact duplicates is retained, ignoring whitespace differences."""
    decisions = deduplicate_files(spark, table_path(data_dir, "documents"))
    return decisions.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with count-based and neural language models trained on six sevenths of the corpus."""
    docs = load(spark, data_dir, "documents")
    held_out = _is_held_out(7)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% Jaccard similarity on three-word shingles."""
    return find_similar_components(
        load(spark, data_dir, "documents"), SimilarityConfig(width=3, percent=90)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    return deduplicate_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 2,048 tokens and return each chunk's position."""
    return pack_documents(load(spark, data_dir, "documents"), word_encoder()).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def conversation_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations into sequences of at most 2,048 tokens, 16 segments and 1,536 assistant tokens."""
    return pack_conversations(
        load(spark, data_dir, "conversations"), word_encoder(), CONVERSATION_LIMITS
    ).select(
        col("example_id").alias("conv_id"),
        "start",
        "length",
        "loss_tokens",
        crc32("ids").alias("ids_crc32"),
        col("example_tokens").alias("conv_tokens"),
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a model of trusted text and apply its language's threshold."""
    docs = load(spark, data_dir, "documents")
    return classify_quality(
        docs, train_quality_model(docs, load(spark, data_dir, "labels"))
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(docs, load(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on three quarters of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = _is_held_out(4)
    scores = train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size."""
    return assign_shards(
        load(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and summarize the result per document."""
    return deduplicate_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == 2


def _total_span_length(spans: str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
