"""Tests for the physical plan properties that determine performance at scale."""

import re

from pyspark.sql.functions import col, lit, timestamp_micros

from tests.support import get_physical_plan
from tickmart.analytics import queries as analytics
from tickmart.ingest.frames import rejected_frames, valid_ticks
from tickmart.marts import advisor, ohlcv
from tickmart.marts import queries as marts
from tickmart.marts.staging import stage_trades
from tickmart.plans.warehouse import Sources
from tickmart.sources.dataset import load


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_bars_use_partial_aggregation_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        ohlcv.ohlcv_mart(
            load(spark, sample_dir, "raw_trades"), load(spark, sample_dir, "assets")
        )
    )
    assert (
        count_shuffles(plan) == 1
        and "partial_min" in plan
        and "BroadcastHashJoin" in plan
    )
    assert "conditions" not in plan and "Python" not in plan


def test_dimension_above_size_threshold_is_not_broadcast(spark, sample_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    try:
        plan = get_physical_plan(
            ohlcv.ohlcv_mart(
                load(spark, sample_dir, "raw_trades"), load(spark, sample_dir, "assets")
            )
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Broadcast" not in plan


def test_advisor_uses_one_shuffle_and_no_window(spark, sample_dir):
    plan = get_physical_plan(
        advisor.advisor_mart(*Sources.of_dataset(spark, sample_dir))
    )
    assert count_shuffles(plan) == 1 and "Window" not in plan


def test_frames_are_parsed_once_and_never_shuffled(spark, sample_dir):
    for decode in (valid_ticks, rejected_frames):
        plan = get_physical_plan(decode(load(spark, sample_dir, "feed_frames")))
        assert (
            plan.count("parseJson") == 1
            and count_shuffles(plan) == 0
            and "Python" not in plan
        )


def test_time_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "GreaterThanOrEqual(timestamp," in get_physical_plan(
        marts.trend_series(spark, sample_dir)
    )
    staged_df = stage_trades(load(spark, sample_dir, "raw_trades"))
    incremental_df = staged_df.filter(col("ingested_at") > timestamp_micros(lit(0)))
    assert "GreaterThan(ingested_at," in get_physical_plan(incremental_df)


def test_trend_series_filters_symbols_before_aggregating(spark, sample_dir):
    plan = get_physical_plan(marts.trend_series(spark, sample_dir))
    assert "LeftSemi" in plan[plan.index("partial_min") : plan.index("raw_trades")]


def test_asset_totals_skip_open_and_close_aggregates(spark, sample_dir):
    plan = get_physical_plan(marts.asset_totals(spark, sample_dir))
    assert "trade_id" not in plan and "SortAggregate" not in plan


def test_asof_join_of_trades_and_targets_avoids_shuffle(spark, sample_dir):
    plan = get_physical_plan(analytics.trades_asof_targets(spark, sample_dir))
    assert count_shuffles(plan) == 0 and "NestedLoop" not in plan


def test_top_n_limits_are_applied_before_shuffle(spark, sample_dir):
    sample_df = analytics.sample_trades_per_symbol(spark, sample_dir)
    assert re.search(r"WindowGroupLimit .* 100, Partial", get_physical_plan(sample_df))
    assert "TakeOrderedAndProject" in get_physical_plan(
        marts.recent_trades_preview(spark, sample_dir)
    )
