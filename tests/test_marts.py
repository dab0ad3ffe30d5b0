"""Tests for the marts and dashboard metrics against hand-calculated values."""

from pyspark.sql.functions import col, desc

from tests.support import T0, assert_rows_equal, create_df, instant, collect_rows, tick
from tickmart.functions.advice import consensus_columns, outlook_columns
from tickmart.functions.clock import DAY_MS, HOUR_MS
from tickmart.functions.prices import round_to_hundredths
from tickmart.marts import advisor, dashboard, ohlcv, queries
from tickmart.sources.dataset import load


def test_hourly_bars(spark):
    ticks = [
        tick(2, price=110, volume=2),
        tick(1, price=100, volume=1),
        tick(3, price=90, volume=0, at=1000),
        tick(4, price=104, volume=3, at=HOUR_MS - 1),
        tick(5, price=105, at=HOUR_MS),
        tick(6, "UNLISTED", price=0),
        tick(7, "UNLISTED", price=4, at=5),
    ]
    mart_df = ohlcv.ohlcv_mart(
        create_df(spark, "raw_trades", ticks),
        create_df(spark, "assets", [("ACME", "Acme", "Stock")]),
    )
    assert_rows_equal(
        mart_df,
        [
            (
                "ACME",
                "Acme",
                "Stock",
                instant(T0),
                100.0,
                110.0,
                90.0,
                104.0,
                20.0,
                0.2,
                6.0,
                4,
                101.0,
            ),
            (
                "ACME",
                "Acme",
                "Stock",
                instant(T0 + HOUR_MS),
                105.0,
                105.0,
                105.0,
                105.0,
                0.0,
                0.0,
                1.0,
                1,
                105.0,
            ),
            (
                "UNLISTED",
                "",
                "",
                instant(T0),
                0.0,
                4.0,
                0.0,
                4.0,
                4.0,
                0.0,
                2.0,
                2,
                2.0,
            ),
        ],
    )


def test_bars_are_independent_of_row_order_and_session_time_zone(spark, rough_dir):
    ticks_df = load(spark, rough_dir, "raw_trades")
    assets_df = load(spark, rough_dir, "assets")
    expected = collect_rows(ohlcv.ohlcv_mart(ticks_df, assets_df))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert_rows_equal(
            ohlcv.ohlcv_mart(
                ticks_df.repartition(7).sortWithinPartitions(desc("price")), assets_df
            ),
            expected,
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_upside_and_gain(spark):
    cases = [
        (100.0, 140.0, 40.0, 10.0),
        (200.0, 150.0, -25.0, -6.25),
        (32.0, 33.0, 3.12, 0.78),
        (200.0, 201.0, 0.5, 0.12),
        (0.0, 120.0, 0.0, 0.0),
        (100.0, 0.0, 0.0, 0.0),
    ]
    prices_df = create_df(
        spark,
        "current_price double, target_median double",
        [case[:2] for case in cases],
    )
    assert collect_rows(prices_df.withColumns(outlook_columns())) == cases


def test_round_to_hundredths_rounds_scaled_double(spark):
    values_df = create_df(spark, "x double", [(0.125,), (1.015,), (0.545,), (-0.001,)])
    assert [
        str(x) for (x,) in collect_rows(values_df.select(round_to_hundredths(col("x"))))
    ] == ["0.12", "1.01", "0.55", "0.0"]


def test_consensus_thresholds(spark):
    cases = {
        (4, 4, 2, 0, 0): "Strong Buy",
        (3, 4, 3, 0, 0): "Buy",
        (30, 33, 27, 0, 0): "Strong Buy",
        (2, 3, 5, 0, 0): "Hold",
        (3, 3, 0, 2, 2): "Buy",
        (0, 1, 5, 2, 2): "Sell",
        (0, 1, 6, 2, 1): "Hold",
        (0, 0, 0, 0, 0): "Hold",
        (2**31 - 1, 2**31 - 1, 0, 0, 0): "Strong Buy",
    }
    counts_df = create_df(
        spark, "strong_buy int, buy int, hold int, sell int, strong_sell int", cases
    )
    expected = [(*row, sum(row), rating) for row, rating in cases.items()]
    assert collect_rows(counts_df.withColumns(consensus_columns())) == expected


def test_advisor_prioritizes_event_time_over_ingestion_time(spark):
    ticks = [
        tick(1, price=100, at=1000),
        tick(2, price=7, stored=DAY_MS),
        tick(3, "X:COIN", price=5),
    ]
    targets = [
        ("ACME", 150.0, 90.0, 130.0, 140.0, 9, "2025-01-05", instant(T0)),
        ("ACME", 1.0, 1.0, 1.0, 1.0, 1, "2025-01-01", instant(T0 + DAY_MS)),
        ("IDLE", 1.0, 1.0, 1.0, 1.0, 1, "2025-01-01", instant(T0)),
    ]
    ratings = [
        ("ACME", "2025-01-01", 8, 0, 2, 0, 0, instant(T0)),
        ("ACME", "2024-12-01", 0, 0, 0, 0, 9, instant(T0 + 5000)),
    ]
    mart_df = advisor.advisor_mart(
        create_df(spark, "raw_trades", ticks),
        create_df(spark, "raw_price_targets", targets),
        create_df(spark, "raw_recommendations", ratings),
        create_df(spark, "assets", [("ACME", None, "Stock")]),
    )
    assert_rows_equal(
        mart_df,
        [
            (
                "ACME",
                "",
                "Stock",
                100.0,
                140.0,
                130.0,
                150.0,
                90.0,
                9,
                40.0,
                10.0,
                8,
                0,
                2,
                0,
                0,
                10,
                "Strong Buy",
            ),
            (
                "X:COIN",
                "",
                "",
                5.0,
                0.0,
                0.0,
                0.0,
                0.0,
                0,
                0.0,
                0.0,
                0,
                0,
                0,
                0,
                0,
                0,
                "Hold",
            ),
        ],
    )


def test_what_if_ranks_every_asset(spark):
    schema = "symbol string, current_price double, estimated_gain_3m_percent double, consensus_rating string"
    advisor_rows = [
        ("LOSS", 200.0, -6.25, "Sell"),
        ("b", 4.0, 0.0, "Hold"),
        ("C", 0.0, 0.0, "Hold"),
        ("WIN", 100.0, 4.0, "Buy"),
    ]
    assert_rows_equal(
        dashboard.what_if(
            create_df(spark, schema, advisor_rows), budget=2000, target_profit=4
        ),
        [
            (1, "WIN", 100.0, 4.0, "Buy", 20.0, 80.0, dashboard.MEETS_TARGET),
            (2, "C", 0.0, 0.0, "Hold", None, 0.0, dashboard.MISSES_TARGET),
            (3, "b", 4.0, 0.0, "Hold", 500.0, 0.0, dashboard.MISSES_TARGET),
            (4, "LOSS", 200.0, -6.25, "Sell", 10.0, -125.0, dashboard.MISSES_TARGET),
        ],
    )


def test_trend_series_returns_complete_bars_for_unaligned_time_range(spark, rough_dir):
    start = "2025-01-10T00:30"
    end = "2025-03-01T00:00:00.001"
    mart_df = ohlcv.ohlcv_mart(
        load(spark, rough_dir, "raw_trades"), load(spark, rough_dir, "assets")
    )
    series = collect_rows(
        queries.trend_series(spark, rough_dir, ["ACME", "CRUX"], start, end)
    )
    assert {row[0] for row in series} == {"ACME", "CRUX"}
    assert_rows_equal(
        series, dashboard.trend_series(mart_df, ["ACME", "CRUX"], start, end)
    )
