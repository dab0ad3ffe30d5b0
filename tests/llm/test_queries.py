"""Tests for the named corpus queries on the sample dataset."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.llm import test_lm_scoring, test_substring_dedup
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows
from tickmart.llm import plain_sql, queries
from tickmart.llm.__main__ import main
from tickmart.llm.corpus import load


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return collect_rows(load(spark, sample_dir, "documents").select("doc_id", "text"))


@pytest.mark.parametrize(
    "name", ["exact_dedup", "jaccard_components", "decontamination"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        sample_dir,
        getattr(plain_sql, name.upper()),
    )


def test_language_model_outperforms_count_baseline_on_held_out_documents(
    spark, sample_dir, rows
):
    scores = queries.language_model_scores(spark, sample_dir)
    train_rows = [row for row in rows if crc32(str(row[0]).encode()) % 7 != 2]
    assert_rows_equal(
        scores.select(*test_lm_scoring.BASE_SCORE_COLUMNS),
        list(test_lm_scoring.brute_force(rows, train_rows)),
    )
    train_stats = (
        scores.filter("NOT held_out")
        .agg(count("*"), F.sum("n_tokens") - F.max("train_tokens"))
        .first()
    )
    assert train_stats == (len(train_rows), 0)
    assert (
        scores.filter("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )


def test_detects_toxicity_in_held_out_documents(spark, sample_dir, rows):
    scores = queries.toxicity_scores(spark, sample_dir)
    assert scores.count() == len(rows)
    held_out = scores.filter("held_out").join(
        load(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


def test_shards_are_balanced_and_cover_every_document(spark, sample_dir, rows):
    shards = queries.balanced_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    ]
    assert_rows_equal(shards.drop("shard", "slot"), expected)
    sizes = dict(shards.groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(40))
    assert max(sizes.values()) <= sum(sizes.values()) / 40 + max(
        row[1] for row in expected
    )


def test_substring_dedup_matches_brute_force(spark, sample_dir, rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in test_substring_dedup.brute_force(rows)
    ]
    assert_rows_equal(queries.substring_dedup(spark, sample_dir), expected)


def test_cli_writes_query_output(spark, sample_dir, rows, tmp_path):
    main(["sequence_packing", "--data", sample_dir, "--output", f"{tmp_path}/pieces"])
    assert spark.read.parquet(f"{tmp_path}/pieces").filter("start = 0").count() == len(
        rows
    )
