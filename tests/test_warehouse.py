"""Tests for the daily warehouse build and table maintenance jobs."""

import random
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, pmod, to_date, unix_millis

from tests.support import (
    T0,
    assert_rows_equal,
    create_df,
    instant,
    get_physical_plan,
    collect_rows,
    run_sql,
    tick,
)
from tickmart.functions.clock import DAY_MS, ingest_date
from tickmart.ingest.frames import valid_ticks
from tickmart.marts.advisor import advisor_mart
from tickmart.marts.dashboard import build_panels
from tickmart.marts.ohlcv import ohlcv_mart
from tickmart.marts.staging import deduplicate_trades, stage_trades, trade_facts
from tickmart.operators.bars import hourly_bars
from tickmart.operators.plain_sql import TICKS
from tickmart.plans import backfill, compaction, queries
from tickmart.plans.bar_table import BarTable
from tickmart.plans.dimension import AssetDimension
from tickmart.plans.fact import IncrementalFact, MergedFact
from tickmart.plans.reconciliation import audit, ticks_as_of_last_load, repair
from tickmart.plans.retention import RetainedTicks
from tickmart.plans.warehouse import MODELS, Sources, Warehouse
from tickmart.quality.checks import Checks, QualityError
from tickmart.session import settings
from tickmart.sources.dataset import load
from tickmart.sources.table import Table

ACME = ("ACME", "Acme", "Stock")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def sources(spark):
    def build_sources(*ticks, assets=(ACME,)) -> Sources:
        tables = zip(Sources._fields, (ticks, [], [], assets), strict=True)
        return Sources(*[create_df(spark, name, rows) for name, rows in tables])

    return build_sources


def assert_files_sorted(table: Table, *columns: str) -> None:
    for file in table.read().inputFiles():
        keys = collect_rows(
            pq.ParquetFile(file.removeprefix("file:")).read(list(columns))
        )
        assert keys == sorted(keys)


def test_checks_count_null_rows_and_duplicate_values(spark):
    df = create_df(
        spark,
        "key string, value int",
        [("a", 1), ("a", None), ("a", 1), ("A", 1), (None, None), (None, 1)],
    )
    checks = Checks(unique="key", not_null=("key", "value"))
    assert checks.run(df) == {
        ("key", "unique"): 1,
        ("key", "not_null"): 2,
        ("value", "not_null"): 2,
    }
    with pytest.raises(QualityError, match=r"unique\(key\): 1"):
        checks.enforce(df)


@pytest.mark.parametrize(
    ("model", "planted"),
    [(model, name) for model in MODELS for name in model.checks.names()],
)
def test_each_model_check_detects_its_violation_in_new_rows(spark, model, planted):
    (column, check), names = planted, model.checks.not_null
    invalid_row = [
        "new" if name != column else "old" if check == "unique" else None
        for name in names
    ]
    schema = ", ".join(f"{name} string" for name in names)
    existing_df = create_df(spark, schema, [["old"] * len(names)])
    new_df = create_df(spark, schema, [invalid_row])
    with pytest.raises(QualityError) as exc_info:
        model.checks.enforce(existing_df.union(new_df), changed=new_df)
    assert {
        name: count for name, count in exc_info.value.failures.items() if count
    } == {planted: 1}


def test_incremental_builds_match_full_rebuild(spark, warehouse, rough_dir):
    all_sources = Sources.of_dataset(spark, rough_dir)
    all_sources = all_sources._replace(
        raw_trades=deduplicate_trades(all_sources.raw_trades)
    )
    warehouse.refresh(
        all_sources._replace(
            raw_trades=all_sources.raw_trades.filter("ingested_at < '2025-03-01'")
        )
    )
    report = warehouse.refresh(all_sources)

    assert report.succeeded
    assert collect_rows(report.to_frame(spark).groupBy("status").count()) == [
        ("pass", 15)
    ]
    assert all(spark.catalog.tableExists(model.name) for model in MODELS)
    assert_rows_equal(
        spark.table("fct_trades").drop("load_run"),
        trade_facts(stage_trades(all_sources.raw_trades)),
    )
    assert_rows_equal(
        spark.table("mart_ohlcv"),
        ohlcv_mart(all_sources.raw_trades, all_sources.assets),
    )
    assert_rows_equal(
        spark.table("mart_investment_advisor"), advisor_mart(*all_sources)
    )
    assert_files_sorted(warehouse.tables["fct_trades"], "symbol", "trade_timestamp")
    assert_files_sorted(
        warehouse.tables["mart_ohlcv"], "asset_category", "symbol", "window_start"
    )


def test_failed_check_leaves_downstream_tables_unchanged(warehouse, sources):
    warehouse.refresh(sources(tick(1)))
    duplicates = [tick(2, at=5000)] * 2
    report = warehouse.refresh(
        sources(tick(1), *duplicates, assets=[ACME, ("NEW", "New", "Fund")])
    )
    assert not report.succeeded
    assert report.results["stg_trades"]["trade_id", "unique"] == 1
    counts = {name: table.read().count() for name, table in warehouse.tables.items()}
    assert counts == {
        "dim_assets": 2,
        "fct_trades": 1,
        "mart_ohlcv": 1,
        "mart_investment_advisor": 1,
    }


def test_invalid_assets_block_marts_but_not_fact_table(spark, warehouse, sources):
    report = warehouse.refresh(
        sources(tick(1), assets=[ACME, ACME, (None, "No key", "Fund")])
    )
    assert {name for name, table in warehouse.tables.items() if table.exists()} == {
        "fct_trades"
    }
    assert_rows_equal(
        report.to_frame(spark).groupBy("status").count(),
        [("pass", 9), ("fail", 2), ("skipped", 4)],
    )


def test_out_of_range_timestamp_fails_check_without_raising(warehouse, sources):
    report = warehouse.refresh(sources(("1", "ACME", 1.0, 1.0, 2**62, [], instant(T0))))
    assert report.results["stg_trades"]["trade_timestamp", "not_null"] == 1


def test_retry_completes_interrupted_build_without_duplicates(warehouse, sources):
    observed_counts = []

    def fail_once(model: str) -> None:
        if model == "fct_trades" and not observed_counts:
            raise OSError("cluster lost")

    def record_counts(_=None) -> None:
        observed_counts.append(
            (
                warehouse.read("fct_trades").count(),
                warehouse.read("mart_ohlcv").first()["trade_count"],
            )
        )

    warehouse.refresh(sources(tick(1)))
    updated = sources(tick(1), tick(2, stored=DAY_MS))
    assert warehouse.refresh_with_retry(
        updated, delay_seconds=0, on_built=fail_once, on_failure=record_counts
    ).succeeded
    record_counts()
    assert observed_counts == [(2, 1), (2, 2)]


@pytest.mark.parametrize(
    ("strict", "added"), [(True, ["late"]), (False, ["late", "same second"])]
)
def test_high_water_mark_uses_ingestion_time(spark, tmp_path, strict, added):
    fact = IncrementalFact(spark, str(tmp_path))
    initial_ticks = [tick("loaded", stored=5000)]
    all_ticks = [
        *initial_ticks,
        tick("same second", stored=5000),
        tick("behind", stored=4000),
    ]
    all_ticks.append(tick("late", at=-DAY_MS, stored=6000))
    for ticks in ([], initial_ticks, all_ticks, all_ticks):
        fact.load(stage_trades(create_df(spark, "raw_trades", ticks)), strict=strict)
    assert_rows_equal(
        fact.table.read().select("trade_key", "load_run"),
        [("loaded", 2), *[(key, 3) for key in added]],
    )

    fact.reload(stage_trades(create_df(spark, "raw_trades", all_ticks)))
    assert fact.table.read().count() == len(all_ticks)


def test_incremental_load_prunes_old_partitions_and_skips_empty_writes(spark, tmp_path):
    ticks = create_df(spark, "raw_trades", [tick(1), tick(2, stored=DAY_MS)]).select(
        "*", ingest_date()
    )
    ticks.write.parquet(f"{tmp_path}/raw", partitionBy="ingest_date")
    staged = stage_trades(spark.read.parquet(f"{tmp_path}/raw"))
    fact = IncrementalFact(spark, f"{tmp_path}/fact")
    fact.load(staged)
    assert re.search(
        r"PartitionFilters: \[[^]]*ingest_date#\d+ >= 2025-01-07",
        get_physical_plan(fact.pending(staged)),
    )
    paths_before = set(tmp_path.rglob("*"))
    fact.load(staged)
    assert set(tmp_path.rglob("*")) == paths_before


def test_duplicate_key_across_loads_fails_fact_uniqueness_check(warehouse, sources):
    warehouse.refresh(sources(tick("reused")))
    report = warehouse.refresh(
        sources(tick("reused", stored=DAY_MS), tick("fine", stored=DAY_MS))
    )
    assert (
        report.passed("stg_trades")
        and report.results["fct_trades"]["trade_key", "unique"] == 1
    )
    assert warehouse.read("fct_trades").count() == 1


def test_dashboard_reflects_latest_build(warehouse, sources):
    def query_panels():
        panels = build_panels(
            warehouse.tables["mart_ohlcv"],
            ["ACME", "ACME", "NONE"],
            "2025-01-05",
            "2025-01-08",
        )
        return panels.select("panel", "window_start", "close", "volume")

    ticks = tick(1, volume=2), tick(2, "BOLT"), tick("at the end", at=2 * DAY_MS)
    warehouse.refresh(sources(*ticks))
    first_bar = ("series", instant(T0), 100.0, 2.0)
    assert_rows_equal(
        query_panels(), [first_bar, ("total", instant(T0 - DAY_MS), None, 2.0)]
    )
    warehouse.refresh(sources(*ticks, tick(3, at=DAY_MS, stored=3 * DAY_MS)))
    second_bar = ("series", instant(T0 + DAY_MS), 100.0, 1.0)
    assert_rows_equal(
        query_panels(),
        [first_bar, second_bar, ("total", instant(T0 - DAY_MS), None, 3.0)],
    )


def test_reconciliation_repairs_missing_changed_and_extra_trades_without_rewriting_valid_loads(
    warehouse, sources
):
    valid = tick("sound", "BOLT", stored=DAY_MS)
    warehouse.refresh(sources(valid))
    warehouse.refresh(
        sources(
            valid, tick("altered", price=7, at=2 * DAY_MS), tick("stray", at=3 * DAY_MS)
        )
    )
    raw = sources(
        valid,
        tick("altered", at=2 * DAY_MS),
        *[tick("backfilled")] * 2,
        tick("not due", stored=4 * DAY_MS),
    )
    ticks = ticks_as_of_last_load(warehouse, raw.raw_trades)
    valid_files = warehouse.fact.table.read([1]).inputFiles()

    findings = audit(warehouse, ticks)
    expected = [(6, 2, 2, 0, 1), (8, 1, 1, 1, 1), (9, 0, 0, 1, 1)]
    assert_rows_equal(
        findings.faulty_days(),
        [("ACME", date(2025, 1, day), *counts) for day, *counts in expected],
    )
    repair(warehouse, findings)
    assert audit(warehouse, ticks).faulty_days().isEmpty()
    assert_rows_equal(
        warehouse.read("fct_trades").drop("load_run"), trade_facts(stage_trades(ticks))
    )
    assert_rows_equal(warehouse.read("mart_ohlcv"), ohlcv_mart(ticks, raw.assets))
    assert warehouse.fact.table.read([1]).inputFiles() == valid_files


def test_failure_between_archive_and_partition_drop_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_, **__):
        raise OSError("cluster lost")

    retained = RetainedTicks(spark, str(tmp_path), keep_days=2)
    first_batch = [
        tick("expires", "OLD", 5, at=9),
        tick("stays", at=DAY_MS),
        tick(3, at=2 * DAY_MS),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", fail_write)
        retained.add(create_df(spark, "raw_trades", first_batch), 1)
    for _ in range(2):
        retained.add(
            create_df(spark, "raw_trades", [tick("late", "OLD", 4, stored=2 * DAY_MS)]),
            2,
        )
    expected = [
        ("OLD", 1, 1, instant(T0 + 2 * DAY_MS), 1, 2, 2.0, 5.0),
        ("ACME", 2, 0, instant(T0 + DAY_MS), 2, 2, 2.0, 100.0),
    ]
    assert_rows_equal(retained.per_symbol(), expected)


def test_merge_keeps_earliest_duplicate_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    fact = MergedFact(spark, str(tmp_path))

    def merge_batch(batch_id: int, *ticks) -> None:
        fact.merge(stage_trades(create_df(spark, "raw_trades", ticks)), batch_id)

    merge_batch(
        1, tick("retried", price=2, stored=2 * DAY_MS), tick("kept", stored=DAY_MS)
    )
    unaffected_files = fact.table.read([date(2025, 1, 7)]).inputFiles()
    batch = (
        tick("retried", price=1),
        tick("retried", price=1),
        tick("kept", price=9, stored=3 * DAY_MS),
        tick("old"),
    )
    merge_batch(2, *batch)
    merge_batch(3, *batch)
    actual = fact.read().select("trade_key", "price", "delivery_no")
    assert_rows_equal(
        actual, [("retried", 1.0, 2), ("kept", 100.0, 1), ("old", 100.0, 2)]
    )
    assert fact.table.read([date(2025, 1, 7)]).inputFiles() == unaffected_files


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_merge_compares_full_keys_on_hash_collision(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "tickmart.operators.joins.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    monkeypatch.setattr(F, "xxhash64", lambda key: length(key).cast("bigint"))
    fact = MergedFact(spark, str(tmp_path))
    first_batch = [
        tick("a", stored=5000),
        tick("b", stored=5000),
        tick("c", stored=DAY_MS),
        tick("c", stored=2 * DAY_MS),
    ]
    second_batch = [
        tick("a", stored=5000),
        tick("A", stored=5000),
        tick("b", stored=4000),
        tick("c", stored=9000),
    ]
    for batch_id, ticks in enumerate([first_batch, second_batch], start=1):
        fact.merge(stage_trades(create_df(spark, "raw_trades", ticks)), batch_id)
    actual = fact.read().select(
        "trade_key", unix_millis("ingested_at") - T0, "delivery_no"
    )
    assert_rows_equal(
        actual, [("a", 5000, 1), ("A", 5000, 2), ("b", 4000, 2), ("c", 9000, 2)]
    )


def test_merge_rejects_null_ingestion_time(spark, tmp_path):
    fact = MergedFact(spark, str(tmp_path))
    fact.merge(stage_trades(create_df(spark, "raw_trades", [tick("a")])), 1)
    with pytest.raises(QualityError):
        fact.merge(
            stage_trades(
                create_df(spark, "raw_trades", [tick("a"), (*tick("b")[:-1], None)])
            ),
            2,
        )
    assert_rows_equal(fact.read().select("trade_key"), [("a",)])


def test_large_merge_shuffles_new_trades_once_and_only_keys_of_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickmart.operators.joins.MAX_BROADCAST_ROWS", 10)
    fact = MergedFact(spark, str(tmp_path))
    rng = random.Random(3)
    jvm_context = spark.sparkContext._jsc.sc()
    # Synthetic, incompressible data: each half has 1 MB of keys and 2 MB of symbols.
    times = [0] * 1000 + [DAY_MS] * 1000
    ticks = [
        tick(rng.randbytes(500).hex(), rng.randbytes(1000).hex(), at=at) for at in times
    ]

    def get_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    for batch_id, (rows, expected_mb) in enumerate(
        [(ticks[:1000], 3), (ticks[1000:], 3), (ticks[1000:], 2)], start=1
    ):
        bytes_before = get_shuffle_bytes()
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            fact.merge(stage_trades(create_df(spark, "raw_trades", rows)), batch_id)
        assert (get_shuffle_bytes() - bytes_before) / 1e6 == pytest.approx(
            expected_mb, abs=0.5
        )
    assert_rows_equal(
        fact.read().groupBy("delivery_no").count(), [(1, 1000), (2, 1000)]
    )


def test_bars_merged_from_arbitrary_batches_match_full_rebuild(
    spark, tmp_path, rough_dir
):
    ticks = load(spark, rough_dir, "raw_trades")
    bars = BarTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        bars.add(ticks.filter(pmod(F.hash("trade_id"), 3) == batch_id), batch_id)
    assert_rows_equal(
        bars.read().select(hourly_bars(ticks).columns), hourly_bars(ticks)
    )

    files_before = set(bars.table.read().inputFiles())
    bars.add(create_df(spark, "raw_trades", [tick("one more")]), 3)
    changed_files = files_before ^ set(bars.table.read().inputFiles())
    assert changed_files and all(
        "trade_date=2025-01-06" in file for file in changed_files
    )


def test_retired_asset_keeps_name_and_can_be_reactivated(spark, tmp_path):
    dimension = AssetDimension(spark, str(tmp_path))
    dimension.seed(create_df(spark, "assets", [ACME]))
    for snapshot, expected_change in (
        ([], "retired"),
        ([ACME], "added"),
        ([ACME], "unchanged"),
    ):
        dimension.merge(create_df(spark, "assets", snapshot))
        assert collect_rows(dimension.table.read().select("asset_name", "change")) == [
            ("Acme", expected_change)
        ]
    with pytest.raises(QualityError):
        dimension.merge(create_df(spark, "assets", [ACME, ACME]))


def test_archive_backfill_matches_ingestion_and_replay_rewrites_one_partition(
    spark, tmp_path, rough_dir
):
    frames = load(spark, rough_dir, "feed_frames")
    archive = str(tmp_path / "archive")
    path = str(tmp_path / "trades")
    for batch in frames.filter("frame_id % 2 = 0"), frames, frames:
        backfill.archive_frames(batch, archive)
    assert_rows_equal(
        backfill.read_archive(spark, archive).select(frames.columns), frames
    )

    files_before = set(
        backfill.backfill_trades(spark, archive, path).read().inputFiles()
    )
    replayed = backfill.backfill_trades(
        spark, archive, path, [date(2025, 4, 23), date(1999, 1, 1)]
    ).read()
    assert_rows_equal(replayed.drop("ingest_date"), valid_ticks(frames))
    changed_files = files_before ^ set(replayed.inputFiles())
    assert changed_files and all(
        "ingest_date=2025-04-23" in file for file in changed_files
    )


def test_compaction_preserves_rows_and_sorts_files(spark, tmp_path, rough_dir):
    ticks = load(spark, rough_dir, "raw_trades")
    table = compaction.compact_trades(ticks, str(tmp_path))
    assert_rows_equal(table.read().drop("ingest_date"), ticks)
    assert_files_sorted(table, "symbol", "timestamp")
    totals = compaction.layout_report(table).agg(
        F.sum("row_count"), F.sum("unsorted_rows"), F.sum("file_count")
    )
    assert collect_rows(totals) == [(ticks.count(), 0, len(table.read().inputFiles()))]


def test_compaction_report_matches_input_statistics(spark, data_dir):
    expected_sql = f"""
        SELECT ingest_date, count(*), count(DISTINCT symbol), min(timestamp), max(timestamp), sum(volume), 0
        FROM {TICKS} GROUP BY ingest_date
    """
    assert_rows_equal(
        queries.compact_raw_trades(spark, data_dir).drop("file_count"),
        run_sql(data_dir, expected_sql),
    )


def test_layout_report_counts_unsorted_rows_within_and_across_blocks(spark, tmp_path):
    ticks = [tick(n, at=time, volume=2) for n, time in enumerate([1, 3, 2, 1, 5, 4, 4])]
    table = Table(
        spark, str(tmp_path), partition_by="ingest_date", sort_by=("trade_id",)
    )
    table.replace(
        create_df(spark, "raw_trades", ticks).withColumn(
            "ingest_date", to_date("ingested_at")
        )
    )
    report = compaction.layout_report(table, block_rows=2)
    assert collect_rows(report) == [
        (date(2025, 1, 6), 7, 1, T0 + 1, T0 + 5, 14.0, 3, 1)
    ]
