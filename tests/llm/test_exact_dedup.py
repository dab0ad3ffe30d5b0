from hashlib import sha256

from pyspark.sql.functions import substring

from tests.llm.corpora import make_edge_case_documents
from tests.support import assert_rows_equal, write_landing_file
from tickmart.llm.exact_dedup import ExactDeduplicator, deduplicate_files

SCHEMA = "doc_id bigint, text string"


def select_dedup_decisions(decisions):
    return decisions.select("doc_id", "keep_id", "group_size", "kept")


def test_state_survives_restarts_and_hash_collisions_do_not_merge_texts(
    spark, tmp_path
):
    source_dir = tmp_path / "landed a+b"
    state_dir = tmp_path / "state"

    def first_byte_digest(content):
        return substring(content, 1, 1)

    deduplicator = ExactDeduplicator(
        spark, str(source_dir), str(state_dir), batch_bytes=1, digest=first_byte_digest
    )
    write_landing_file(source_dir, SCHEMA, [(5, "a b"), (6, "ab"), (7, "ac")])
    write_landing_file(source_dir, SCHEMA, [(2, "a\tb"), (8, "other")])
    deduplicator.start().awaitTermination()
    write_landing_file(source_dir, SCHEMA, [(9, " a c "), (1, "ad")])
    deduplicator.start().awaitTermination()
    # Simulate a crash between writing and committing the last micro-batch, which makes Spark replay it.
    for commit_file in (state_dir / "_checkpoint" / "commits").glob("*2*"):
        commit_file.unlink()
    deduplicator.start().awaitTermination()

    assert_rows_equal(
        select_dedup_decisions(deduplicator.decisions()),
        [
            *[(2, 2, 3, True), (5, 2, 3, False), (6, 2, 3, False)],
            *[(7, 9, 2, False), (9, 9, 2, True)],
            *[(1, 1, 1, True), (8, 8, 1, True)],
        ],
    )
    assert spark.read.format("statestore").load(f"{state_dir}/_checkpoint").count() == 2
    assert list(state_dir.glob("_checkpoint/state/0/*/*.changelog"))


def test_edge_case_rows(spark, tmp_path):
    make_edge_case_documents(spark).write.parquet(f"{tmp_path}/docs")
    decisions = deduplicate_files(spark, f"{tmp_path}/docs")
    assert_rows_equal(
        select_dedup_decisions(decisions),
        [
            *[(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)],
            *[(4, 4, 1, True), (5, 5, 1, True), (6, 6, 1, True)],
            *[(7, 7, 2, True), (8, 7, 2, False), (-9, -9, 2, True), (-9, -9, 2, True)],
        ],
    )
    assert decisions.filter("doc_id = 1").first().digest == sha256(b"").digest()


def test_empty_source_directory_returns_no_decisions(spark, tmp_path):
    assert deduplicate_files(spark, str(tmp_path)).isEmpty()
