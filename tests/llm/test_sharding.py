import random
from collections import defaultdict

from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_DOCS, documents, make_edge_case_documents
from tests.support import assert_rows_equal, get_physical_plan
from tickmart.llm.sharding import assign_shards, write_shards


def validate_shards(df):
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (row.shard, row.slot)):
        assert (
            row.slot == len(shards[row.shard])
            and row.size == len((row.text or "").encode()) + 16
        )
        shards[row.shard].append(row)
    return shards


def test_shard_sizes_are_balanced_when_a_third_of_rows_are_duplicates(spark):
    rng = random.Random(9)
    rows = [
        (doc_id, f"é{doc_id}" * rng.randint(0, 9) if doc_id % 3 else "copied " * 9)
        for doc_id in range(30_000)
    ]
    result = assign_shards(documents(spark, rows), 7)
    sizes = [
        sum(row.size for row in shard) for shard in validate_shards(result).values()
    ]
    assert len(sizes) == 7 and all(
        abs(size * 7 / sum(sizes) - 1) <= 0.002 for size in sizes
    )
    assert_rows_equal(result.select("doc_id", "text"), rows)
    assert (
        get_physical_plan(assign_shards(documents(spark, rows), 7)).count("Exchange")
        == 1
    )


def test_shards_are_sorted_by_custom_key_across_subranges(spark):
    docs = documents(spark, [(doc_id, "ab") for doc_id in range(-300, 300)])
    shards = validate_shards(assign_shards(docs, 2, key=-col("doc_id"), tolerance=0))
    assert [[row.doc_id for row in shard] for shard in shards.values()] == [
        list(range(299, -1, -1)),
        list(range(-1, -301, -1)),
    ]


def test_edge_case_documents_round_trip_through_parquet(spark, tmp_path):
    write_shards(make_edge_case_documents(spark), f"{tmp_path}/shards", 40)
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert set(validate_shards(stored)) <= set(range(40))
    assert_rows_equal(
        stored.select("doc_id", "text", "key", "row"),
        [(*row, "clash", "clash") for row in EDGE_CASE_DOCS],
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
