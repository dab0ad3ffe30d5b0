"""End-to-end tests that chain CLI commands into typical operator workflows."""

import pytest

from tests.support import (
    assert_rows_equal,
    make_frame_row,
    write_landing_file,
    run_sql,
    tick,
)
from tickmart.cli import main
from tickmart.functions.clock import DAY_MS
from tickmart.ingest.plain_sql import INGEST_TRADES
from tickmart.ingest.raw_store import RawStore
from tickmart.sources.table import Table


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_pipeline_from_landing_files_to_query_results(
    spark, rough_dir, tmp_path, monkeypatch, capsys
):
    raw_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "warehouse"
    assets_csv = tmp_path / "assets.csv"
    assets_csv.write_text("symbol,asset_name,category\nACME,Acme,Stock\n")
    expected_count = len(
        run_sql(rough_dir, f"FROM ({INGEST_TRADES}) WHERE symbol IN ('ACME', 'BOLT')")
    )
    monkeypatch.setenv(
        "TICKMART_TARGET_RESPONSES", f"{rough_dir}/target_responses.parquet"
    )
    monkeypatch.setenv(
        "TICKMART_RATING_RESPONSES", f"{rough_dir}/rating_responses.parquet"
    )

    run(
        "collect",
        "--once",
        "--raw",
        raw_dir,
        "--frames",
        f"{rough_dir}/feed_frames.parquet",
        "--symbols",
        "ACME,BOLT",
    )
    assert (
        run(
            "refresh",
            "--warehouse",
            warehouse_dir,
            "--raw",
            raw_dir,
            "--assets",
            assets_csv,
        )
        == 0
    )
    run(
        "sql",
        "SELECT sum(trade_count) FROM mart_ohlcv",
        "--warehouse",
        warehouse_dir,
        "--output",
        tmp_path / "answer",
    )
    assert spark.read.parquet(str(tmp_path / "answer")).first()[0] == expected_count

    run("what-if", "--warehouse", warehouse_dir, "--budget", 500, "--target-profit", 1)
    assert "BOLT" in capsys.readouterr().out

    run(
        "live",
        "unique-trades",
        "--once",
        "--trades",
        raw_dir / "trades",
        "--table",
        tmp_path / "unique",
    )
    run("compact", "--input", raw_dir / "trades", "--table", tmp_path / "compact")
    assert [
        Table(spark, str(tmp_path / name)).read().count()
        for name in ("unique", "compact")
    ] == [expected_count] * 2

    analyst_args = (
        "--targets",
        raw_dir / "price_targets",
        "--recommendations",
        raw_dir / "recommendations",
    )
    run(
        "live",
        "advisor",
        "--once",
        "--trades",
        raw_dir / "trades",
        *analyst_args,
        "--table",
        tmp_path / "live",
    )
    live_df = Table(spark, str(tmp_path / "live")).read().drop("last_trade_at")
    run(
        "sql",
        "SELECT * FROM raw.price_targets LIMIT 3",
        "--catalog",
        "--raw",
        raw_dir,
        "--warehouse",
        warehouse_dir,
    )
    assert_rows_equal(
        live_df,
        spark.table("analytics.mart_investment_advisor").select(live_df.columns),
    )
    assert (
        spark.table("raw.trades").count()
        == spark.table("analytics.fct_trades").count()
        == expected_count
    )


def test_daily_runs_handle_rejected_ticks_retired_assets_and_compaction(
    spark, empty_dir, tmp_path
):
    raw_dir = tmp_path / "raw"
    assets_csv = tmp_path / "assets.csv"
    landing_dir = tmp_path / "frames"
    response_args = [
        f"--{kind}-responses={empty_dir}/{kind}_responses.parquet"
        for kind in ("target", "rating")
    ]
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    def run_daily_load(asset_line: str, *frames) -> None:
        assets_csv.write_text(f"symbol,asset_name,category\n{asset_line}\n")
        write_landing_file(landing_dir, "feed_frames", frames)
        run(
            "collect",
            "--once",
            "--raw",
            raw_dir,
            "--frames",
            landing_dir,
            "--symbols",
            "*",
            "--batch-size",
            1,
            *response_args,
        )
        assert (
            run("refresh", *warehouse_args, "--raw", raw_dir, "--assets", assets_csv)
            == 0
        )

    run_daily_load(
        "ACME,Acme,Stock", make_frame_row(1, "ACME", ""), make_frame_row(2, "ACME")
    )
    run("compact", "--raw", raw_dir)
    run_daily_load("BOLT,Bolt,Stock", make_frame_row(3, "ACME"))
    store = RawStore(spark, str(raw_dir))
    assert_rows_equal(
        store.stored_trades().select("frame_id", "batch_no"), [(1, 1), (2, 2), (3, 3)]
    )
    assert any("compacted_trades" in file for file in store.trades().inputFiles())
    assert_rows_equal(
        store.quarantine().select("frame_id", "rejects.reason"), [(1, ["bad_symbol"])]
    )
    assert (
        run("reconcile", *warehouse_args, "--raw", raw_dir, "--assets", assets_csv) == 0
    )
    date_range_args = "--start=2025-01-01", "--end=2025-02-01"
    run(
        "dashboard",
        *warehouse_args,
        "--symbols=ACME",
        *date_range_args,
        "--output",
        tmp_path / "out",
    )
    dashboard_df = spark.read.parquet(str(tmp_path / "out")).select(
        "panel", "asset_name", "trade_count"
    )
    assert_rows_equal(dashboard_df, [("series", "Acme", 3), ("total", "Acme", 3)])


def test_repeated_backfill_leaves_one_unreferenced_partition_hidden_from_readers(
    spark, rough_dir, tmp_path, capsys
):
    path_args = ("--archive", tmp_path / "archive", "--table", tmp_path / "trades")
    run("archive", "--frames", f"{rough_dir}/feed_frames.parquet", *path_args[:2])
    run("backfill", *path_args)
    run("backfill", *path_args, "--day", "2025-04-23")
    run("unused", *path_args[2:])
    partition_dir, manifest_path = capsys.readouterr().out.splitlines()
    assert partition_dir.endswith("ingest_date=2025-04-23") and manifest_path.endswith(
        "0000000001.json"
    )

    live_bars_args = (
        "live",
        "bars",
        "--once",
        "--trades",
        path_args[3],
        "--table",
        tmp_path / "bars",
    )
    run(*live_bars_args)
    run("compact", "--input", path_args[3], "--table", tmp_path / "compact")
    bar_trade_count = (
        Table(spark, str(tmp_path / "bars"))
        .read()
        .groupBy()
        .sum("trade_count")
        .first()[0]
    )
    assert (
        bar_trade_count
        == Table(spark, str(tmp_path / "compact")).read().count()
        == len(run_sql(rough_dir, INGEST_TRADES))
    )
    run("backfill", *path_args, "--day", "2025-04-23")
    with pytest.raises(ValueError, match="were replaced"):
        run(*live_bars_args)


def test_duplicate_trades_fail_refresh_unless_deduplicated(spark, rough_dir, tmp_path):
    assert run("refresh", "--warehouse", tmp_path, "--data", rough_dir) == 1
    assert (
        run(
            "refresh",
            "--warehouse",
            tmp_path,
            "--data",
            rough_dir,
            "--drop-copies",
            "--full-refresh",
        )
        == 0
    )
    assert (
        run("reconcile", "--warehouse", tmp_path, "--data", rough_dir, "--drop-copies")
        == 0
    )
    assert run("reconcile", "--warehouse", tmp_path, "--data", rough_dir) == 1
    assert (
        run("reconcile", "--warehouse", tmp_path, "--data", rough_dir, "--repair") == 0
    )


def test_retention_archives_expired_days(spark, tmp_path):
    write_landing_file(
        tmp_path / "ticks", "raw_trades", [tick("old"), tick("new", at=DAY_MS)]
    )
    run(
        "retain",
        "--input",
        tmp_path / "ticks",
        "--root",
        tmp_path,
        "--number",
        1,
        "--keep-days",
        1,
    )
    trade_ids = [
        Table(spark, str(tmp_path / name)).read().select("trade_id").collect()
        for name in ("archive", "live")
    ]
    assert trade_ids == [[("old",)], [("new",)]]


def test_collect_reports_missing_settings(capsys):
    with pytest.raises(SystemExit):
        run("collect", "--symbols", "ACME")
    assert (
        "missing collector settings: raw_root, frames_path" in capsys.readouterr().err
    )
