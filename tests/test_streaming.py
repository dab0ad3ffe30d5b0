"""Tests for streaming tables across multiple micro-batches, restarts and batch replay."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    T0,
    assert_matches_sql,
    assert_rows_equal,
    delete_last_commit,
    create_df,
    make_frame_row,
    instant,
    write_landing_file,
    collect_rows,
    run_sql,
    tick,
)
from tickmart.cli import main
from tickmart.functions.clock import DAY_MS, MINUTE_MS
from tickmart.marts.staging import with_asset_labels
from tickmart.sources.dataset import load, stream_files
from tickmart.sources.table import Table
from tickmart.streaming import plain_sql, queries
from tickmart.streaming.advisor import LiveAdvisor
from tickmart.streaming.alerts import PriceAlerts, TargetBreaches
from tickmart.streaming.dedup import UniqueTrades
from tickmart.streaming.feed_health import FeedHealth
from tickmart.streaming.windows import LiveBars, SlidingActivity, TradeBursts

TRADES_BY_ARRIVAL_SQL = "FROM raw_trades ORDER BY ingested_at, timestamp, trade_id"


@pytest.fixture
def run_in_pieces(spark, rough_dir, tmp_path):
    """Return a runner that streams the rough dataset in two unordered halves, replaying the first batch on restart."""

    def run_job(job_type, *tables, static=()):
        for half in (0, 1):
            for table in tables:
                write_landing_file(
                    tmp_path / table,
                    table,
                    collect_rows(run_sql(rough_dir, f"FROM {table}"))[half::2],
                )
            if half:
                delete_last_commit(tmp_path / "job")
            job = job_type(spark, str(tmp_path / "job"))
            streams = [
                stream_files(spark, str(tmp_path / table), table) for table in tables
            ]
            job.start(*streams, *static, interval=None).awaitTermination()
        return job.read()

    return run_job


@pytest.mark.parametrize(
    ("job_type", "tables", "statement"),
    [
        (SlidingActivity, ["raw_trades"], "STREAM_SLIDING_ACTIVITY"),
        (TradeBursts, ["raw_trades"], "STREAM_TRADE_BURSTS"),
        (UniqueTrades, ["raw_trades"], "STREAM_DEDUP_TRADES"),
        (FeedHealth, ["feed_frames"], "STREAM_FEED_HEALTH"),
        (
            LiveAdvisor,
            ["raw_trades", "raw_price_targets", "raw_recommendations"],
            "STREAM_LIVE_ADVISOR",
        ),
    ],
)
def test_batches_and_restarts_do_not_change_the_result(
    run_in_pieces, rough_dir, job_type, tables, statement
):
    assert_matches_sql(
        run_in_pieces(job_type, *tables), rough_dir, getattr(plain_sql, statement)
    )


def test_live_bars_match_batch_mart(spark, run_in_pieces, rough_dir):
    expected = run_sql(rough_dir, plain_sql.STREAM_HOURLY_BARS)
    bars_df = with_asset_labels(
        run_in_pieces(LiveBars, "raw_trades"), load(spark, rough_dir, "assets")
    )
    assert_rows_equal(bars_df.select(expected.column_names), expected)


def test_breaches_are_written_exactly_once(spark, run_in_pieces, rough_dir):
    breaches_df = run_in_pieces(
        TargetBreaches,
        "feed_frames",
        static=[load(spark, rough_dir, "raw_price_targets")],
    )
    assert_matches_sql(breaches_df, rough_dir, plain_sql.STREAM_TARGET_BREACHES)


def test_nanosecond_timestamp_does_not_fail_stream(spark, tmp_path):
    write_landing_file(
        tmp_path / "ticks",
        "raw_trades",
        [tick("good"), ("absurd", "ACME", 1.0, 1.0, T0 * 10**6, [], instant(T0))],
    )
    bars = LiveBars(spark, str(tmp_path / "job"))
    bars.start(
        stream_files(spark, str(tmp_path / "ticks"), "raw_trades"), None
    ).awaitTermination()
    assert_rows_equal(
        bars.read().select("window_start", "trade_count"), [(instant(T0), 1)]
    )
    assert_rows_equal(bars.notices(), [("outside_calendar", 1)])


def test_breach_stream_counts_out_of_range_timestamps(spark, tmp_path):
    frame_id, payload, received_at = make_frame_row(1, "ACME", "ACME")
    write_landing_file(
        tmp_path / "frames",
        "feed_frames",
        [(frame_id, payload.replace(str(T0), str(T0 * 10**6), 1), received_at)],
    )
    frames_df = stream_files(spark, str(tmp_path / "frames"), "feed_frames")
    targets_df = create_df(
        spark,
        "raw_price_targets",
        [("ACME", 9.0, 5.0, 7.0, 7.0, 1, "2025-01-01", instant(T0))],
    )
    breaches = TargetBreaches(spark, str(tmp_path / "job"))
    query = breaches.start(frames_df, targets_df, None)
    query.awaitTermination()
    assert (
        query.lastProgress.observedMetrics["notices"].outside_calendar
        == breaches.read().count()
        == 1
    )


def test_stream_updates_seeded_bars_but_rejects_table_owned_by_another_stream(
    spark, tmp_path
):
    write_landing_file(tmp_path / "ticks", "raw_trades", [tick(2), tick(3)])
    bars = LiveBars(spark, str(tmp_path / "job"))
    ticks_df = stream_files(spark, str(tmp_path / "ticks"), "raw_trades")
    bars.add(create_df(spark, "raw_trades", [tick(1)]), 1)
    bars.start(ticks_df, None).awaitTermination()
    (tmp_path / "job" / "_checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="another stream"):
        bars.start(ticks_df, None).awaitTermination()
    assert_rows_equal(bars.read().select("trade_count"), [(3,)])


def test_late_trade_merges_bursts_across_midnight(spark, tmp_path):
    bursts = TradeBursts(spark, str(tmp_path))
    times = (DAY_MS - MINUTE_MS, DAY_MS + MINUTE_MS, DAY_MS + 2 * MINUTE_MS + 1)
    bursts.add(
        create_df(spark, "raw_trades", [tick(time, at=time) for time in times]), 0
    )
    assert bursts.read().count() == 3
    bursts.add(create_df(spark, "raw_trades", [tick("late", at=DAY_MS)]), 1)
    expected = [(instant(T0 + times[0]), 3), (instant(T0 + times[2]), 1)]
    assert_rows_equal(bursts.read().select("first_trade_at", "trade_count"), expected)


def brute_force_alerts(ticks: list[tuple]) -> list[tuple]:
    anchor_prices = {}
    max_event_times = {}
    alert_counts = defaultdict(int)
    alerts = []
    for trade_id, symbol, price, _, event_time, *_ in ticks:
        if price <= 0 or event_time < max_event_times.get(symbol, event_time):
            continue
        max_event_times[symbol] = event_time
        anchor_price = anchor_prices.setdefault(symbol, price)
        if price >= anchor_price * 1.02 or price <= anchor_price * 0.98:
            alert_counts[symbol] += 1
            direction = "up" if price > anchor_price else "down"
            alerts.append(
                (
                    symbol,
                    alert_counts[symbol],
                    trade_id,
                    instant(event_time),
                    price,
                    anchor_price,
                    direction,
                )
            )
            anchor_prices[symbol] = price
    return alerts


def test_alerts_match_sequential_scan(spark, data_dir):
    expected = brute_force_alerts(
        collect_rows(run_sql(data_dir, TRADES_BY_ARRIVAL_SQL))
    )
    assert_rows_equal(queries.stream_price_alerts(spark, data_dir), expected)


def test_alerts_over_unordered_files_are_independent_of_batch_size(
    spark, rough_dir, tmp_path
):
    ticks = collect_rows(run_sql(rough_dir, TRADES_BY_ARRIVAL_SQL))
    landing_dir = tmp_path / "raw_trades.parquet"
    for file_rows in ticks[1::2], ticks[::2]:
        write_landing_file(landing_dir, "raw_trades", file_rows)
    expected = brute_force_alerts(ticks)
    assert_rows_equal(
        queries.stream_price_alerts(
            spark, str(tmp_path), range_ticks=len(ticks) // 3 + 1
        ),
        expected,
    )

    path_args = ["--trades", str(landing_dir), "--table", str(tmp_path / "job")]
    command = [
        "live",
        "alerts",
        "--once",
        *path_args,
        "--batch-bytes",
        "1",
        "--range-ticks",
        str(len(ticks) // 2 + 1),
    ]
    main(command)
    alerts = PriceAlerts(spark, str(tmp_path / "job"))
    assert_rows_equal(alerts.read(), expected)
    assert len(alerts.table.folders()) == 2 and alerts.notices().isEmpty()
    write_landing_file(landing_dir, "raw_trades", [tick("held up", at=-400 * DAY_MS)])
    main(command)
    assert_rows_equal(alerts.notices(), [("behind_arrival", 1)])


def test_anchor_prices_persist_across_segments_batches_and_restarts(
    spark, small_pieces, rough_dir, tmp_path
):
    ticks = collect_rows(run_sql(rough_dir, TRADES_BY_ARRIVAL_SQL))
    for file_rows in (ticks[:1000], ticks[999:1003], ticks[1003:]):
        write_landing_file(tmp_path / "ticks", "raw_trades", file_rows)
        alerts = PriceAlerts(spark, str(tmp_path / "job"))
        alerts.start(
            stream_files(spark, str(tmp_path / "ticks"), "raw_trades"), None
        ).awaitTermination()
    assert_rows_equal(alerts.read(), brute_force_alerts(ticks))


def test_anchor_prices_propagate_through_low_volatility_and_late_segments(
    spark, small_pieces, tmp_path
):
    rng, price, ticks = random.Random(0), 100.0, []
    for i in range(2000):
        price *= 1 + rng.gauss(0, (0, 0.002, 0.02)[i // 70 % 3])
        delay = DAY_MS if i % 200 >= 160 else 0
        ticks.append(tick(i, price=price, at=i * 1000 - delay, stored=i * 1000))
    alerts = PriceAlerts(spark, str(tmp_path))
    alerts.add(create_df(spark, "raw_trades", ticks), 0)
    assert_rows_equal(alerts.read(), brute_force_alerts(ticks))


def test_retry_after_crash_between_alert_and_state_writes_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_, **__):
        raise OSError("cluster lost")

    alerts = PriceAlerts(spark, str(tmp_path))
    ticks = [
        tick(n, price=price, at=n)
        for n, price in enumerate([100, 101.9, 102, 100, 99.9])
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", simulate_crash)
        alerts.add(create_df(spark, "raw_trades", ticks[:3]), 0)
    alerts.add(create_df(spark, "raw_trades", ticks[:3]), 0)
    alerts.add(create_df(spark, "raw_trades", ticks[3:]), 1)
    assert_rows_equal(
        alerts.read().select("alert_no", "price", "direction"),
        [(1, 102.0, "up"), (2, 99.9, "down")],
    )
