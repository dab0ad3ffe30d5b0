"""Tests for table commits and scratch table cleanup."""

import os
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.support import assert_rows_equal, create_df
from tickmart.session import run_concurrently
from tickmart.sources import files
from tickmart.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_folder,
    short_lived_tables,
)
from tickmart.sources.table import Batch, Table

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), partition_by="day", sort_by=("value",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "day date, value int", values)


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_are_snapshot_isolated(table, rows):
    table.append(rows((MONDAY, 1)))
    snapshot_df = table.read()
    table.replace(rows((TUESDAY, 2)))
    assert_rows_equal(snapshot_df, [(MONDAY, 1)])
    assert_rows_equal(table.read(), [(TUESDAY, 2)])


def test_replace_partitions_preserves_other_partition_files(table, rows):
    table.append(rows((MONDAY, 1), (TUESDAY, 2)))
    monday_files = table.read([MONDAY]).inputFiles()
    tuesday_files = table.read([TUESDAY]).inputFiles()
    table.replace_partitions(rows(), [TUESDAY])
    assert table.read().inputFiles() == monday_files
    replaced_dir, empty_write_dir, old_manifest = table.unused_paths()
    assert old_manifest.endswith("0000000001.json")
    assert all(replaced_dir in file for file in tuesday_files)
    assert not any(name.startswith("day=") for name in os.listdir(empty_write_dir))


def test_as_sql_reads_only_published_data(spark, table, rows):
    table.create("day date, value int")
    assert spark.sql(table.as_sql()).dtypes == table.read().dtypes
    table.append(rows((MONDAY, 1), (TUESDAY, 2)))
    table.replace_partitions(rows((TUESDAY, 3)), [TUESDAY])
    assert_rows_equal(spark.sql(table.as_sql()), [(MONDAY, 1), (TUESDAY, 3)])


def test_failed_write_or_audit_publishes_nothing(table, rows):
    def failing_audit(candidate_df: DataFrame) -> None:
        raise ValueError(f"{candidate_df.count()} rows")

    table.append(rows((MONDAY, 1)), batch=1)
    with pytest.raises(ValueError, match="2 rows"):
        table.append(rows((MONDAY, 2)), audit=failing_audit, batch=2)
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            rows((MONDAY, 3)).withColumn(
                "value", raise_error("lost executor").cast("int")
            ),
            batch=2,
        )
    assert_rows_equal(table.read(), [(MONDAY, 1)])
    assert not table.has_batch(2)


def test_batch_upsert_is_idempotent_for_any_partition_value(spark, table):
    def sum_values(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "key").agg(F.sum("value").alias("value"))

    def upsert(batch_id: int, *rows: tuple) -> None:
        table.upsert(
            create_df(spark, "day date, key string, value bigint", rows),
            ["key"],
            batch_id,
            sum_values,
        )

    days = (None, date(1, 1, 1), TUESDAY, date(9999, 12, 31))
    unaffected_rows = [(MONDAY, "other day", 5), (TUESDAY, "same day", 5)]
    upsert(0, *unaffected_rows, *[(day, str(day), 1) for day in days])
    for batch_id in (1, 1, 0):
        upsert(batch_id, *[(day, str(day), 10) for day in days])
    assert_rows_equal(
        table.read(), [*unaffected_rows, *[(day, str(day), 11) for day in days]]
    )


def test_batch_ids_are_tracked_per_writer(table, rows):
    table.append(rows((MONDAY, 1)), batch=5)
    table.append(rows((MONDAY, 2)), batch=Batch(0, "stream", part=1))
    assert all(
        map(table.has_batch, [4, 5, Batch(0, "stream"), Batch(0, "stream", part=1)])
    )
    assert not any(
        map(
            table.has_batch,
            [6, Batch(0, "stream", part=2), Batch(1, "stream"), Batch(0, "other")],
        )
    )


def test_retention_bounds_file_count_and_preserves_files_from_other_runs(
    spark, table, rows, tmp_path
):
    table.append(rows((MONDAY, -1)))
    other_run_df = table.read()
    live_table = Table(spark, table.path, partition_by="day", kept_states=3)
    for batch_id in range(200):
        batch_df = spark.range(1, numPartitions=1).select(
            lit(TUESDAY if batch_id % 2 else MONDAY), lit(batch_id)
        )
        live_table.replace_partitions(
            batch_df.toDF("day", "value"), [MONDAY], batch=batch_id
        )
        live_table.consolidate(max_folders=20)
        if batch_id == 196:
            recent_df = live_table.read()
    assert_rows_equal(
        live_table.read(), [(TUESDAY, batch_id) for batch_id in range(1, 200, 2)]
    )
    assert (
        len(list(tmp_path.glob("write_id=*"))) <= 25
        and len(list(tmp_path.glob("_published/*.json"))) == 5
    )
    assert recent_df.count() == 99 and other_run_df.count() == 1


def test_concurrent_write_conflict_fails_the_later_commit(table, rows):
    with pytest.raises(FileExistsError):
        table.append(
            rows((MONDAY, 1)), audit=lambda _: table.append(rows((TUESDAY, 2)))
        )
    assert_rows_equal(table.read(), [(TUESDAY, 2)])


def test_get_max_matching_name_with_many_files(spark, tmp_path):
    for version in range(1, 40):
        (tmp_path / f"{version:010d}.json").touch()
    assert files.get_max_matching_name(spark, f"{tmp_path}/*.json") == "0000000039.json"


def test_materialize_writes_to_checkpoint_folder(spark):
    folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_short_lived_tables_delete_only_their_own_files(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_tables(spark) as materialize_temp:
        paths = [
            file.removeprefix("file:")
            for file in materialize_temp(spark.range(3)).inputFiles()
        ]
        assert all(map(os.path.exists, paths))
    assert not any(map(os.path.exists, paths))
    assert outer_df.count() == 3


def test_scratch_scope_cleans_up_concurrent_jobs_and_preserves_retained_tables(spark):
    with scratch_scope(spark) as retain:
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        retained_df = retain(intermediate_df.filter("id > 0"))
    assert not any(
        os.path.exists(file.removeprefix("file:"))
        for file in intermediate_df.inputFiles()
    )
    assert retained_df.count() == 2
