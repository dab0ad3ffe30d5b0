"""Tests for the collector and raw tables, using synthetic frames and responses."""

import json
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, raise_error, when

from tests.support import (
    T0,
    assert_rows_equal,
    delete_last_commit,
    create_df,
    make_frame_row,
    instant,
    write_landing_file,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tickmart.functions.clock import DAY_MS
from tickmart.ingest import queries
from tickmart.ingest.collector import (
    CollectorSettings,
    run_collector,
    summarize_stored_frames,
)
from tickmart.ingest.plain_sql import FRAME_QUARANTINE, INGEST_TRADES
from tickmart.ingest.raw_store import RawStore
from tickmart.plans.catalog import register_raw_tables
from tickmart.plans.warehouse import Sources, Warehouse
from tickmart.sources.dataset import stream_files
from tickmart.streaming.windows import LiveBars


@pytest.fixture
def settings(spark, tmp_path):
    numeric_fields = dict.fromkeys(
        ("targetHigh", "targetLow", "targetMean", "targetMedian", "numberOfAnalyst"), 5
    )
    body = json.dumps(
        {"symbol": "ACME.X", "lastUpdated": "2025-01-01", **numeric_fields}
    )
    responses = [
        (1, "ACME", 200, body, instant(T0)),
        (2, "CRUX", 200, body, instant(T0)),
    ]
    write_landing_file(tmp_path / "targets", "target_responses", responses)
    write_landing_file(tmp_path / "ratings", "rating_responses", [])
    write_landing_file(
        tmp_path / "frames", "feed_frames", [make_frame_row(1, "ACME", "acme", "CRUX")]
    )
    paths = [str(tmp_path / name) for name in ("raw", "frames", "targets", "ratings")]
    return CollectorSettings(*paths, symbols=" ACME ,BOLT,ACME")


@pytest.mark.parametrize(
    "missing",
    [{"raw_root": " "}, {"frames_path": None}, {"symbols": ""}, {"batch_interval": 0}],
)
def test_incomplete_settings_are_rejected(settings, missing):
    with pytest.raises(ValueError, match=next(iter(missing))):
        replace(settings, **missing)


def test_new_tables_are_readable_and_empty(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    store.create_tables()
    assert all(
        df.isEmpty()
        for df in (
            store.trades(),
            store.price_targets.read(),
            store.recommendations.read(),
        )
    )


def test_restart_fails_while_clock_is_behind_stored_ticks(
    spark, settings, tmp_path, monkeypatch
):
    run_collector(spark, settings)
    write_landing_file(tmp_path / "frames", "feed_frames", [make_frame_row(2, "BOLT")])
    with monkeypatch.context() as clock_patch, pytest.raises(
        RuntimeError, match="clock is behind"
    ):
        clock_patch.setattr(
            "tickmart.ingest.raw_store.time_ns", lambda: time.time_ns() - 3600 * 10**9
        )
        run_collector(spark, settings)
    run_collector(spark, settings)
    assert_rows_equal(
        RawStore(spark, settings.raw_root).trades().select("symbol"),
        [("ACME",), ("BOLT",)],
    )


def test_catalog_tables_and_downstream_stream_see_later_writes(
    spark, settings, tmp_path
):
    store = RawStore(spark, settings.raw_root)
    bars = LiveBars(spark, str(tmp_path / "bars"))
    register_raw_tables(store, "early")
    bars_query = bars.start(
        stream_files(spark, store.trades_path, "raw_trades"), interval=0.2
    )
    try:
        assert spark.table("early.trades").isEmpty()
        run_collector(spark, settings)
        bars_query.processAllAvailable()
    finally:
        bars_query.stop()
    register_raw_tables(store, "early")
    assert [
        spark.table(f"early.{name}").count() for name in ("trades", "price_targets")
    ] == [1, 1]
    assert_rows_equal(bars.read().select("symbol", "trade_count"), [("ACME", 1)])


def test_restart_keeps_stored_rows_and_loads_only_new_responses(
    spark, settings, tmp_path
):
    run_collector(spark, settings)
    write_landing_file(tmp_path / "frames", "feed_frames", [make_frame_row(2, "BOLT")])
    response_fields = collect_rows(
        spark.read.parquet(settings.target_responses_path).filter("response_id = 1")
    )[0][1:]
    write_landing_file(
        tmp_path / "targets", "target_responses", [(3, *response_fields)]
    )
    store = run_collector(spark, settings)
    assert_rows_equal(
        store.trades().select("frame_id", "symbol"), [(1, "ACME"), (2, "BOLT")]
    )
    assert_rows_equal(
        store.price_targets.read().select("response_id", "symbol"),
        [(1, "ACME.X"), (3, "ACME.X")],
    )


def test_incremental_refresh_loads_late_frame_from_old_file_exactly_once(
    spark, settings, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def collect_and_refresh() -> None:
        assert warehouse.refresh(
            Sources.of_store(
                run_collector(spark, settings), create_df(spark, "assets", [])
            )
        ).succeeded

    collect_and_refresh()
    write_landing_file(
        tmp_path / "frames",
        "feed_frames",
        [make_frame_row(2, "ACME", received=-21 * DAY_MS)],
        age_days=30,
    )
    for _ in range(2):
        collect_and_refresh()
        loads_df = warehouse.read("fct_trades").select("ingested_at", "load_run")
        assert_rows_equal(loads_df, [(instant(T0), 1), (instant(T0 - 21 * DAY_MS), 2)])
        assert_rows_equal(warehouse.read("mart_ohlcv").select("trade_count"), [(2,)])
    incremental_plan = get_physical_plan(
        warehouse.fact.pending(warehouse.read("stg_trades"))
    )
    assert re.search(r"PartitionFilters: \[[^]]*store_date#\d+ >= ", incremental_plan)


@pytest.mark.parametrize("dataset", ["sample_dir", "rough_dir"])
def test_backlog_is_stored_in_ordered_batches_of_configured_size(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    frame_counts_sql = f"""
        SELECT frame_id, count(tick), count(*) - count(tick)
        FROM (
            SELECT frame_id, 1 AS tick FROM ({INGEST_TRADES}) UNION ALL SELECT frame_id, NULL FROM ({FRAME_QUARANTINE})
        ) JOIN feed_frames USING (frame_id) GROUP BY received_at, frame_id ORDER BY received_at, frame_id
    """
    expected = collect_rows(run_sql(data_dir, frame_counts_sql))
    batch_size = sum(tick_count for _, tick_count, _ in expected) // 4 + 1
    stored_df = queries.collector_backlog_drain(spark, data_dir, batch_ticks=batch_size)
    assert_rows_equal(stored_df.drop("batch_no"), expected)
    batch_by_frame = dict(collect_rows(stored_df.select("frame_id", "batch_no")))
    batch_ids = [batch_by_frame[frame_id] for frame_id, *_ in expected]
    assert (
        batch_ids == sorted(batch_ids)
        and set(batch_ids) == set(range(1, batch_ids[-1] + 1))
        and 2 <= batch_ids[-1] <= 4
    )
    for batch_id in set(batch_ids):
        assert (
            sum(
                [
                    tick_count
                    for frame_id, tick_count, _ in expected
                    if batch_by_frame[frame_id] == batch_id
                ][:-1]
            )
            < batch_size
        )


def test_size_based_batching_resumes_after_crash_and_cannot_be_disabled(
    spark, settings, tmp_path
):
    batched_settings = replace(settings, batch_ticks=2)
    run_collector(spark, batched_settings)
    delete_last_commit(tmp_path / "raw" / "queue")
    reversed_frames = [
        make_frame_row(4, ""),
        make_frame_row(3, "BOLT", "BOLT"),
        make_frame_row(2, "BOLT", "CRUX"),
    ]
    write_landing_file(tmp_path / "frames", "feed_frames", reversed_frames)
    assert_rows_equal(
        summarize_stored_frames(run_collector(spark, batched_settings)),
        [(1, 1, 1, 0), (2, 2, 1, 0), (3, 2, 2, 0), (4, 3, 0, 1)],
    )
    with pytest.raises(ValueError, match="with batch_ticks"):
        run_collector(spark, settings)


@pytest.mark.parametrize("interrupted", [False, True])
def test_size_based_batch_is_queued_by_multiple_tasks_and_stored_in_one_commit(
    spark, settings, tmp_path, interrupted
):
    write_landing_file(
        tmp_path / "frames",
        "feed_frames",
        [make_frame_row(frame_id, "ACME") for frame_id in range(2, 301)],
    )
    queue_dir = tmp_path / "raw" / "queue"
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_collector,
            spark,
            replace(settings, batch_ticks=100),
            stop_event if interrupted else None,
        )
        deadline = time.monotonic() + 120
        while (
            not list(queue_dir.glob("*.parquet"))
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.02)
        stop_event.set()
    commits = (
        future.result()
        .stored_trades()
        .groupBy("stored_at", "batch_no")
        .count()
        .orderBy("stored_at")
        .collect()
    )
    assert [row[1:] for row in commits] == [(1, 100), (2, 100), (3, 100)]
    assert len({row.stored_at for row in commits}) == 3 and not spark.streams.active
    rows_per_file_df = (
        spark.read.parquet(f"{queue_dir}/*.parquet").groupBy(input_file_name()).count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 60


def test_shutdown_flushes_pending_frames(spark, settings, tmp_path):
    store = RawStore(spark, settings.raw_root)
    stop_event = Event()
    store.create_tables()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_collector, spark, replace(settings, batch_interval=10**6), stop_event
        )
        try:
            deadline = time.monotonic() + 120
            while (
                store.trades().isEmpty()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            assert store.trades().count() == 1
            write_landing_file(
                tmp_path / "frames", "feed_frames", [make_frame_row(2, "BOLT")]
            )
        finally:
            stop_event.set()
    assert future.result().trades().count() == 2


def test_failed_write_is_not_visible_and_is_committed_exactly_once_on_restart(
    spark, tmp_path
):
    store = RawStore(spark, str(tmp_path / "raw"))
    landing_dir = tmp_path / "frames"
    write_landing_file(landing_dir, "feed_frames", [make_frame_row(1, "ACME", "ACME")])
    frames_df = stream_files(spark, str(landing_dir), "feed_frames")
    store.ingest_trades(frames_df, None).awaitTermination()
    initial_rows = collect_rows(store.trades())

    write_landing_file(landing_dir, "feed_frames", [make_frame_row(2, "ACME")])
    write_landing_file(
        landing_dir,
        "feed_frames",
        [make_frame_row(3, "ACME"), make_frame_row(4, "ACME")],
    )
    failing_payload = when(col("frame_id") == 4, raise_error("disk full")).otherwise(
        col("payload")
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        store.ingest_trades(
            frames_df.withColumn("payload", failing_payload), None
        ).awaitTermination()
    assert_rows_equal(store.trades(), initial_rows)

    for _ in range(2):
        store.ingest_trades(frames_df, None).awaitTermination()
        assert_rows_equal(
            store.trades().select("frame_id", "tick_pos"),
            [(1, 0), (1, 1), (2, 0), (3, 0), (4, 0)],
        )
    assert_rows_equal(store.trades().filter("frame_id = 1"), initial_rows)
