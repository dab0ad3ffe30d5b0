"""Boundary-case tests that compare query results on small inputs with hand-calculated values."""

from datetime import date
from math import hypot, log

import pytest

from tests.rough_market import write_dataset
from tests.support import T0, assert_rows_equal, instant, tick
from tickmart.cli import discover_queries
from tickmart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
WEEK_MS = 7 * DAY_MS


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *ticks, options=None, **tables):
        return discover_queries()[name](
            spark,
            write_dataset(tmp_path, {"raw_trades": ticks, **tables}),
            **options or {},
        )

    return run_query


def after(millis: int):
    return instant(T0 + millis)


def target(symbol="ACME", median=120.0, revised="2025-01-01", stored=0) -> tuple:
    return symbol, 200.0, 50.0, 110.0, float(median), 5, revised, after(stored)


def make_hourly_ticks(*prices, symbol="ACME") -> list[tuple]:
    return [
        tick(hour, symbol, price, at=hour * HOUR_MS)
        for hour, price in enumerate(prices)
    ]


def test_latest_prices_order_by_trade_time_and_compare_with_previous_trading_day(run):
    prices_df = run(
        "latest_prices",
        tick("close", price=80, at=DAY_MS - 1),
        tick("a", price=90, at=3 * DAY_MS),
        tick("b", price=100, at=3 * DAY_MS),
        tick("late", price=1, at=0, stored=9 * DAY_MS),
        tick(1, "ZERO", 0),
        tick(2, "ZERO", -5, at=DAY_MS),
    )
    assert_rows_equal(
        prices_df,
        [
            ("ACME", 100.0, after(3 * DAY_MS), 80.0, 25.0),
            ("ZERO", -5.0, after(DAY_MS), 0.0, None),
        ],
    )


def test_asset_totals_include_duplicates_and_negative_volumes(run):
    ticks = (
        tick(1, volume=3),
        tick(1, volume=3),
        tick(2, volume=-1, at=HOUR_MS - 1),
        tick(3, at=HOUR_MS),
    )
    totals_df = run(
        "asset_totals",
        *ticks,
        tick(4, "acme"),
        assets=[("ACME", None, "Stock"), ("IDLE", "Idle", "Fund")],
    )
    assert_rows_equal(
        totals_df, [("ACME", "", "Stock", 6.0, 4, 2), ("acme", "", "", 1.0, 1, 1)]
    )


def test_trade_is_late_when_ingested_at_or_after_next_midnight(run):
    revised_df = run(
        "ohlcv_late_data",
        tick("in time", price=10, at=5, stored=DAY_MS - 1000),
        tick("late", price=12, volume=2, at=1, stored=DAY_MS),
        tick("alone", price=7, at=HOUR_MS, stored=40 * DAY_MS),
        tick("never revised", at=2 * HOUR_MS),
    )
    assert_rows_equal(
        revised_df,
        [
            (
                "ACME",
                after(0),
                1,
                2,
                12.0,
                12.0,
                10.0,
                10.0,
                3.0,
                10.0,
                10.0,
                10.0,
                10.0,
                1.0,
            ),
            ("ACME", after(HOUR_MS), 1, 1, 7.0, 7.0, 7.0, 7.0, 1.0, *[None] * 5),
        ],
    )


def test_ingest_lag_of_exactly_one_minute_is_not_late(run):
    times = [
        (101_000, 100_000),
        (40_000, 100_000),
        (100_999, 161_000),
        (161_000, 161_000),
    ]
    lag_df = run(
        "ingest_lag_daily",
        *[
            tick(trade_ms, at=trade_ms, stored=ingest_ms)
            for trade_ms, ingest_ms in times
        ],
    )
    assert_rows_equal(lag_df, [(MONDAY, 4, 0, 60_001, 60_001, 1, 1, 1)])


def test_five_minute_gap_is_an_outage_and_backlog_bounds_are_exclusive(run):
    start = DAY_MS - 1000
    backlog = [
        tick(offset, at=start + offset, stored=start + 300_000)
        for offset in (0, 1, 239_999, 240_000)
    ]
    outages_df = run(
        "feed_outages",
        tick("earlier", at=start - 299_000),
        tick("last", at=start),
        *backlog,
    )
    assert_rows_equal(outages_df, [(after(start), after(start + 300_000), 300, 4, 2)])


def test_trailing_vwap_window_excludes_start_and_includes_timestamp_ties(run):
    ticks = [
        tick(1, price=10),
        tick(2, price=20, volume=3, at=299_999),
        tick("no volume", price=99, volume=0, at=5),
    ]
    vwap_df = run(
        "trailing_vwap",
        *ticks,
        tick(3, price=30, at=300_000),
        tick(4, price=10, at=300_000),
    )
    expected = [
        (0, 1, 1.0, 10.0, 10.0, 10.0),
        (299_999, 2, 4.0, 17.5, 20.0, 10.0),
        (300_000, 3, 5.0, 20.0, 30.0, 10.0),
    ]
    assert_rows_equal(
        vwap_df, [("ACME", after(offset), *values) for offset, *values in expected]
    )


def test_max_drawdown_picks_earliest_tie_and_recovers_when_close_equals_peak(run):
    drawdowns_df = run(
        "max_drawdown",
        *make_hourly_ticks(80, 100, 100, 75, 100, 200, 150),
        *make_hourly_ticks(5, symbol="ONCE"),
    )
    assert_rows_equal(
        drawdowns_df,
        [
            (
                "ACME",
                0.25,
                after(HOUR_MS),
                100.0,
                after(3 * HOUR_MS),
                75.0,
                after(4 * HOUR_MS),
            ),
            ("ONCE", 0.0, after(0), 5.0, after(0), 5.0, None),
        ],
    )


def test_target_history_skips_unchanged_revisions_and_invalid_dates(run):
    snapshots = [
        target(median=90, revised="2025-01-01 00:00:00"),
        target(median=100, revised="2025-01-01", stored=1000),
        target(median=100, revised="2025-01-03"),
        target(median=150, revised="2025-01-06"),
        target(median=999, revised="2025-02-30"),
    ]
    history_df = run("target_history", raw_price_targets=snapshots)
    versions_df = history_df.select(
        "version", "valid_from", "valid_to", "target_median", "median_change"
    )
    assert_rows_equal(
        versions_df,
        [(1, date(2025, 1, 1), MONDAY, 100.0, None), (2, MONDAY, None, 150.0, 0.5)],
    )


def test_what_if_gain_threshold_is_inclusive_and_ties_break_by_symbol(run):
    requests = [
        (1, 7, 1000.0, 5.0),
        (1, 7, 1000.0, 5.0),
        (2, None, 0.0, 5.01),
        (3, 8, 1000.0, 0.0),
        (4, 7, 50.0, None),
    ]
    result_df = run(
        "advisor_bulk_what_if",
        *[
            tick(symbol, symbol, price)
            for symbol, price in (
                ("ACME", 100),
                ("BOLT", 100),
                ("CRUX", 60),
                ("FREE", 0),
            )
        ],
        raw_price_targets=[target(symbol) for symbol in ("ACME", "BOLT", "CRUX")],
        watchlists=[(7, "BOLT, ACME,,ACME,FREE,crux")],
        advisor_requests=[(*request, after(0)) for request in requests],
    )
    assert_rows_equal(
        result_df,
        [
            (1, 2, 2, "ACME", 5.0, 10.0, 50.0),
            (2, 3, 1, "CRUX", 25.0, None, None),
            (3, 0, 0, None, None, None, None),
            (4, 2, 0, "ACME", 5.0, 0.5, 2.5),
        ],
    )


def test_clean_bars_drop_duplicates_invalid_ticks_and_spikes_above_20_percent(run):
    ticks = [
        tick(n, price=price, at=n)
        for n, price in enumerate([100, 100, 121, 100, 120, 100, 100])
    ]
    bad_ticks = tick(0, stored=5000), tick("free", price=0), tick("negative", volume=-1)
    bars_df = run(
        "ohlcv_clean_bars", *ticks, *bad_ticks, tick("ahead", at=60_001, stored=0)
    )
    assert_rows_equal(
        bars_df.select("symbol", "high", "low", "volume", "trade_count"),
        [("ACME", 120.0, 100.0, 6.0, 6)],
    )
    assert_rows_equal(
        run("price_spikes", *ticks), [("ACME", 3, "2", after(2), 121.0, 100.0, "up")]
    )


def test_backtest_ranks_halted_asset_using_latest_target(run):
    active_ticks = [
        tick(f"{n} {week}", f"S{n}", 100 + 10 * week, at=week * WEEK_MS)
        for n in range(10)
        for week in range(3)
    ]
    targets = [
        *(target(f"S{n}", 150) for n in range(10)),
        target("HALT", 101),
        target("HALT", 900, stored=8 * DAY_MS),
    ]
    backtest_df = run(
        "advisor_ranking_backtest",
        *active_ticks,
        tick("only", "HALT"),
        raw_price_targets=targets,
    )
    assert_rows_equal(
        backtest_df,
        [
            (date(2025, 1, 13), 11, 100 / 11, 10, 10.0),
            (date(2025, 1, 20), 11, 1000 / 121, 10, 90 / 11),
        ],
    )


def test_freshness_ignores_rows_ingested_after_as_of_time(run):
    ticks = (
        tick(1),
        tick(2, price=50, at=DAY_MS, stored=5 * DAY_MS),
        tick(3, "BOLT", at=-1),
    )
    targets = [
        target(),
        target(median=500, revised="2025-01-11", stored=4 * DAY_MS + 1000),
    ]
    freshness_df = run(
        "advice_freshness",
        *ticks,
        raw_price_targets=targets,
        options={"as_of": "2025-01-10"},
    )
    assert_rows_equal(
        freshness_df,
        [
            ("ACME", 5.0, 96.0, 9, "fresh"),
            ("BOLT", 0.0, 96 + 1 / HOUR_MS, None, "stale_price"),
        ],
    )


def test_minute_bars_exclude_window_end(run):
    bars_df = run(
        "ohlcv_minute_bars",
        tick(1, price=4, at=5 * MINUTE_MS - 1),
        tick(2, price=5, at=5 * MINUTE_MS),
    )
    expected = [(1, 4, 0.0), (1, 5, 0.0), (5, 0, 0.0), (5, 5, 0.0), (15, 0, 0.25)]
    expected = [
        (minutes, after(start * MINUTE_MS), spread)
        for minutes, start, spread in expected
    ]
    assert_rows_equal(
        bars_df.select("bar_minutes", "window_start", "relative_spread"), expected
    )


def test_calendar_rollup_starts_weeks_on_monday_and_averages_over_trades(run):
    bars_df = run(
        "ohlcv_calendar_rollup",
        tick(1, price=10, at=-1),
        tick(2, price=11),
        tick(3, price=15, at=1),
    )
    assert_rows_equal(
        bars_df.filter("grain != 'day'").select(
            "grain", "period_start", "avg_price", "change_rate"
        ),
        [
            ("week", date(2024, 12, 30), 10.0, None),
            ("week", MONDAY, 13.0, 0.5),
            ("month", date(2025, 1, 1), 12.0, None),
        ],
    )


def test_close_is_forward_filled_for_up_to_72_hours(run):
    bars_df = run(
        "ohlcv_gap_filled", tick(1, price=7), tick(2, price=9, at=74 * HOUR_MS)
    )
    expected = [
        (after(hour * HOUR_MS), 7.0, int(hour == 0), hour) for hour in range(73)
    ]
    expected.append((after(74 * HOUR_MS), 9.0, 1, 0))
    assert_rows_equal(
        bars_df.select("window_start", "open", "trade_count", "stale_hours"), expected
    )


def test_regular_session_opens_one_hour_earlier_in_utc_during_dst(run):
    open_ms = 14 * HOUR_MS + 30 * MINUTE_MS
    dst_day_ms = 63 * DAY_MS
    offsets = open_ms - 1, open_ms, dst_day_ms + open_ms - HOUR_MS, 5 * DAY_MS + open_ms
    bars_df = run(
        "exchange_session_bars",
        *[tick(offset, at=offset) for offset in offsets],
        tick("pair", "V:AB", at=open_ms),
    )
    expected = [
        (MONDAY, "pre"),
        (MONDAY, "regular"),
        (date(2025, 3, 10), "regular"),
        (date(2025, 1, 11), "closed"),
    ]
    assert_rows_equal(bars_df.select("session_date", "session"), expected)


def test_large_trade_is_not_split_across_turnover_bars(run):
    bars_df = run(
        "turnover_bars",
        *[
            tick(n, price=price, at=n)
            for n, price in enumerate([49_999.9, 1, 120_000, 5])
        ],
    )
    assert_rows_equal(
        bars_df.select("bar_no", "trade_count", "turnover"),
        [(0, 2, 50_000), (1, 1, 120_000), (3, 1, 5)],
    )


def test_twap_weights_only_last_trade_per_millisecond(run):
    half_hour_ms = 30 * MINUTE_MS
    ticks = tick("a", price=40, at=half_hour_ms), tick(
        "b", price=10, volume=3, at=half_hour_ms
    )
    prices_df = run(
        "vwap_twap_hourly", *ticks, tick("c", price=16, volume=0, at=50 * MINUTE_MS)
    )
    assert_rows_equal(prices_df, [("ACME", after(0), 3, 22.0, 17.5, 12.0)])


def test_order_flow_carries_side_across_days_when_price_is_unchanged(run):
    ticks = [
        tick(n, price=price, volume=n, at=n) for n, price in enumerate([5, 5, 6, 4])
    ]
    flow_df = run("order_flow", *ticks, tick("next day", price=4, volume=0, at=DAY_MS))
    assert_rows_equal(
        flow_df,
        [
            ("ACME", after(0), 1, 1, 2, 2.0, 3.0, 0.4),
            ("ACME", after(DAY_MS), 0, 1, 0, 0.0, 0.0, None),
        ],
    )


def test_duplicate_condition_code_counts_once_per_trade(run):
    totals_df = run(
        "condition_code_totals",
        tick(1, volume=2, conditions=["7", "", "7"]),
        tick(2, volume=-1),
    )
    assert_rows_equal(
        totals_df,
        [
            ("ACME", "7", 1, 2.0, 0.5),
            ("ACME", "", 1, 2.0, 0.5),
            ("ACME", "(none)", 1, -1.0, 0.5),
        ],
    )


def test_realized_volatility_skips_empty_intervals_and_resets_at_midnight(run):
    volatility_df = run(
        "realized_volatility",
        *make_hourly_ticks(100, 200, 50),
        tick("alone", at=DAY_MS),
    )
    assert_rows_equal(
        volatility_df,
        [
            ("ACME", MONDAY, 2, hypot(log(2), log(4)), log(4), 1.5),
            ("ACME", TUESDAY, 0, None, None, 0.0),
        ],
    )


def test_volatility_leaders_are_top_five_by_spread_then_symbol(run):
    highs = {"G": 103, **dict.fromkeys("ABCDE", 101), "F": 100}
    ticks = [
        tick(n, symbol, price, at=n)
        for symbol, high in highs.items()
        for n, price in enumerate([100, high])
    ]
    leaders_df = run("volatility_leaders", *ticks)
    assert_rows_equal(
        leaders_df.select("spread_rank", "symbol"), list(enumerate("GABCD", start=1))
    )


def test_downsampling_keeps_earliest_of_tied_highs_and_lows(run):
    points_df = run("chart_downsample", *make_hourly_ticks(5, 9, 9, 5, 7)).select(
        "bucket_no", "point_kind", "trade_timestamp"
    )
    expected_hours = {"first": 0, "low": 0, "high": 1, "last": 4}
    assert_rows_equal(
        points_df,
        [(10, kind, after(hour * HOUR_MS)) for kind, hour in expected_hours.items()],
    )


def test_intraday_profile_median_of_two_bars_is_their_mean(run):
    ticks = (
        tick(1, volume=2),
        tick(2, volume=2, at=DAY_MS),
        tick(3, price=110, volume=3, at=DAY_MS + 1),
    )
    profile_df = run("intraday_profile", *ticks, tick(4, at=HOUR_MS))
    assert_rows_equal(
        profile_df,
        [("ACME", 0, 2, 3, 0.75, 3.5, 0.05), ("ACME", 1, 1, 1, 0.25, 1.0, 0.0)],
    )


def test_target_first_hit_includes_end_of_one_year_horizon(run):
    year_ms = 365 * DAY_MS
    ticks = (
        tick(1, price=500),
        tick(2, at=1),
        tick(3, price=120, at=year_ms),
        tick(4, price=130, at=year_ms + 1),
    )
    hits_df = run(
        "target_first_hit", *ticks, raw_price_targets=[target(), target(median=130)]
    )
    expected = [(1, 100.0, "up", after(year_ms)), (2, 100.0, "up", None)]
    assert_rows_equal(
        hits_df.select("target_no", "start_price", "direction", "hit_at"), expected
    )


def test_event_impact_compares_72_hours_before_and_after_revision(run):
    prices = {-72 * HOUR_MS - 1: 1, -72 * HOUR_MS: 10, 0: 15, 72 * HOUR_MS: 99}
    ticks = [tick(offset, price=price, at=offset) for offset, price in prices.items()]
    impact_df = run(
        "target_event_impact", *ticks, raw_price_targets=[target(revised="2025-01-06")]
    )
    assert_rows_equal(impact_df, [("ACME", MONDAY, 1, 1, 1.0, 1.0, 10.0, 15.0, 1.5)])


def test_rating_transitions_require_consecutive_months(run):
    counts = {
        "2025-01-01": (0, 5, 5, 0, 0),
        "2025-02-01": (0, 7, 3, 0, 0),
        "2025-04-01": (0, 0, 0, 9, 0),
    }
    snapshots = [
        ("ACME", month, *ratings, after(0)) for month, ratings in counts.items()
    ]
    transitions_df = run("rating_transitions", raw_recommendations=snapshots)
    assert_rows_equal(
        transitions_df, [(date(2025, 2, 1), "Hold", "Buy", "upgrade", 1, 1.0)]
    )


def test_symbol_coverage_reports_first_failed_check(run):
    listed_assets = [(symbol, symbol, "Stock") for symbol in ("ACME", "IDLE", "V:AB")]
    ticks = tick(1), tick(2, "acme"), tick(3, "V:AB")
    coverage_df = run(
        "symbol_coverage", *ticks, assets=listed_assets, raw_price_targets=[target()]
    )
    expected = [
        ("ACME", "no_analyst_data"),
        ("IDLE", "not_traded"),
        ("V:AB", "ok"),
        ("acme", "unlisted"),
    ]
    assert_rows_equal(coverage_df.select("symbol", "status"), expected)
