"""Tests for the distributed operators against brute-force results, with chunks small enough to exercise every boundary."""

import random
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id, when

from tests.support import (
    T0,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
    tick,
)
from tickmart.analytics import comovement
from tickmart.analytics import plain_sql as analytics_sql
from tickmart.analytics import queries as analytics
from tickmart.analytics.returns import compute_daily_returns
from tickmart.functions.clock import DAY_MS, MINUTE_MS, trade_window
from tickmart.operators import series as series_module
from tickmart.operators.asof import asof_join
from tickmart.operators.bars import closing_prices, hourly_bars
from tickmart.operators.components import connected_components
from tickmart.operators.crossing import find_first_crossing
from tickmart.operators.joins import salted_join
from tickmart.operators.ordering import sort_by_range, with_position, with_row_no
from tickmart.operators.quantiles import exact_percentiles
from tickmart.operators.running import with_preceding_max, with_preceding_sum
from tickmart.operators.series import leading_eigenpair
from tickmart.quality import plausibility
from tickmart.quality.plain_sql import PRICE_SPIKES
from tickmart.session import settings
from tickmart.sources.dataset import load

pytestmark = pytest.mark.usefixtures("small_pieces")

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_max_partition_size(df) -> int:
    return max(
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    )


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    values = random.Random(0).choices(range(20), k=500)
    numbered_df = with_row_no(
        with_position(create_df(spark, "x int", zip(values)).repartition(5), desc("x")),
        "n",
    )
    assert_rows_equal(
        numbered_df.select("n", "x"), enumerate(sorted(values, reverse=True), start=1)
    )


def test_range_sort_spreads_duplicate_keys_across_partitions(spark):
    skewed_key = when(col("id") % 2 == 0, 7).otherwise(col("id"))
    df = spark.range(24_000, numPartitions=16).select(skewed_key.alias("x"))
    sizes = collect_rows(sort_by_range(df, "x").groupBy(spark_partition_id()).count())
    assert max(size for _, size in sizes) < 24_000 / 4


def test_running_sums_and_maxima_carry_across_segments(spark):
    values = random.Random(1).choices(range(-50, 50), k=100)
    df = create_df(
        spark,
        "key string, n int, x bigint",
        [(key, n, x) for key in "ab" for n, x in enumerate(values)],
    )
    scan_kwargs = {
        "keys": ["key"],
        "segment": floor(col("n") / 7),
        "order": "n",
        "value": "x",
    }
    result_df = with_preceding_max(
        with_preceding_sum(df, "total", **scan_kwargs), "peak", **scan_kwargs
    )
    expected = list(
        zip(
            range(100),
            [0, *accumulate(values)],
            [None, *accumulate(values, max)],
            strict=False,
        )
    )
    assert_rows_equal(result_df.select("n", "total", "peak"), expected * 2)


def test_exact_percentiles(spark):
    rng, percents = random.Random(2), (1, 50, 99, 100)
    groups = {
        size: [rng.choice((0, rng.randint(-(2**23), 2**23))) for _ in range(size)]
        for size in (1, 2, 100, 777)
    }
    df = create_df(
        spark,
        "key int, x bigint",
        [(key, x) for key, values in groups.items() for x in [*values, None]],
    )
    expected = [
        (n, p, n, sorted(values)[-(-n * p // 100) - 1])
        for n, values in groups.items()
        for p in percents
    ]
    assert_rows_equal(exact_percentiles(df, "key", "x", percents), expected)


def test_closing_prices_match_hourly_bars(spark, rough_dir):
    ticks_df = load(spark, rough_dir, "raw_trades")
    expected_df = hourly_bars(ticks_df).select("symbol", "window_start", "close")
    assert_rows_equal(
        closing_prices(ticks_df, trade_window()).drop("closed_at"), expected_df
    )


def test_salted_join_spreads_hot_key_and_matches_regular_join(spark):
    df = spark.range(24_000).select(
        "id", when(col("id") % 2 == 0, -1).otherwise(col("id") % 500).alias("key")
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = salted_join(
            df, df.groupBy("key").count(), "key", size="count", spread_by="id"
        )
        assert get_max_partition_size(joined_df) < 24_000 / 4
        assert_rows_equal(joined_df, df.join(df.groupBy("key").count(), "key"))


@pytest.mark.parametrize("hot_key", ["no changes", "long unchanged", "changes later"])
def test_asof_join_avoids_skew_for_rows_outside_change_history(spark, hot_key):
    changes = [
        ("long unchanged", -9),
        ("long unchanged", -5),
        ("changes later", 10**9),
        ("changes later", 10**10),
    ]
    df = spark.range(24_000).select(lit(hot_key).alias("key"), col("id").alias("time"))
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = asof_join(
            df,
            create_df(spark, "key string, since bigint", changes),
            "key",
            "time",
            "since",
        )
        assert (
            "SortMergeJoin" in get_physical_plan(joined_df)
            and get_max_partition_size(joined_df) < 24_000 / 6
        )


def test_asof_join(spark):
    timelines = {
        "one": [5],
        "dense": [*range(40), 10**9],
        "sparse": [-(10**11), 0, 10**10],
        "none": [],
    }
    times = [-(10**12), -1, 0, 4, 5, 6, 39, 40, 10**9 - 1, 10**9, 10**10, 10**13]
    changes_df = create_df(
        spark,
        "key string, since bigint",
        [(key, ts) for key, timeline in timelines.items() for ts in timeline],
    )
    rows = [(key, time) for key in timelines for time in times] * 2
    expected = [
        (key, time, max((ts for ts in timelines[key] if ts <= time), default=None))
        for key, time in rows
    ]
    assert_rows_equal(
        asof_join(
            create_df(spark, "key string, time bigint", rows),
            changes_df,
            "key",
            "time",
            "since",
        ),
        expected,
    )


def test_first_crossing(spark):
    rng = random.Random(3)

    def sample_offset_ms() -> int:
        return (
            rng.choice((0, 1, 40, 400)) * DAY_MS
            + rng.choice((0, 5, 600)) * MINUTE_MS
            + rng.randint(-3, 3)
        )

    ticks = [
        tick(n, price=rng.randint(1, 60), at=sample_offset_ms())
        for n in range(100, 300)
    ]
    ticks.sort(key=lambda row: row[4])
    intervals = [(T0 + sample_offset_ms(), T0 + sample_offset_ms()) for _ in range(500)]
    probes = {
        ("ACME", *interval, float(rng.randint(0, 61)), rng.random() < 0.5)
        for interval in intervals
    }
    expected = []
    for probe in probes:
        _, after, until, level, upward = probe
        crossing_times = [
            t[4]
            for t in ticks
            if after < t[4] <= until and (t[2] >= level if upward else t[2] <= level)
        ]
        if crossing_times:
            expected.append(
                (
                    *probe,
                    crossing_times[0],
                    next(t[2] for t in ticks if t[4] == crossing_times[0]),
                )
            )
    schema = "symbol string, after bigint, until bigint, level double, upward boolean"
    assert_rows_equal(
        find_first_crossing(
            create_df(spark, "raw_trades", ticks), create_df(spark, schema, probes)
        ),
        expected,
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(2000, leaf) for leaf in range(1000, 1100)],
        (5000, 5000),
        (2000, 1000),
    ]
    expected = [
        *[(n, 0) for n in range(1, 300)],
        *[(n, 1000) for n in (*range(1001, 1100), 2000)],
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


@pytest.mark.parametrize("hub", [0, 30_000])
def test_connected_components_spreads_hub_edges_across_partitions(
    spark, monkeypatch, hub
):
    def salted_join_spy(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        max_partition_sizes.append(get_max_partition_size(joined_df))
        return joined_df

    max_partition_sizes = []
    edges_df = spark.range(-1, 24_000).select("id", lit(hub).alias("hub"))
    monkeypatch.setattr("tickmart.operators.components.salted_join", salted_join_spy)
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert_rows_equal(
            connected_components(edges_df),
            [(node, -1) for node in {*range(24_000), hub}],
        )
    assert max(max_partition_sizes) < 24_000 / 3


def test_correlations_are_unaffected_by_outliers_outside_overlapping_days(spark):
    noise = np.random.default_rng(5).normal(0, 1, (3, 25))
    series = {
        "plain": dict(enumerate(noise[0] / 100)),
        "flat where it overlaps": dict(enumerate([0.1] * 25 + [*noise[1]] * 2)),
        "faint where it overlaps": dict(enumerate([*noise[2] / 1e9] + [1e6] * 50)),
    }
    expected = []
    for a, b in combinations(sorted(series), 2):
        x, y = np.array(
            [
                (series[a][day], series[b][day])
                for day in series[a].keys() & series[b].keys()
            ]
        ).T
        if np.ptp(x) and np.ptp(y):
            expected.append((a, b, len(x), float(np.corrcoef(x, y)[0, 1])))
    rows = [
        (symbol, day, value)
        for symbol, values in series.items()
        for day, value in values.items()
    ]
    returns_df = create_df(
        spark, "symbol string, trade_date date, daily_return double", rows
    )
    assert len(expected) == 2
    assert_rows_equal(comovement.return_correlations(returns_df), expected)


def test_leading_eigenpair_converges_with_narrow_block_or_raises(spark, monkeypatch):
    matrix = np.random.default_rng(6).normal(1, 1, (30, 12))
    series_df = create_df(
        spark,
        "days array<int>, returns array<double>",
        [(range(12), row) for row in matrix],
    ).repartition(3)
    eigenvalue, eigenvector = leading_eigenpair(series_df, np.arange(12), width=3)
    _, singular_values, singular_vectors = np.linalg.svd(matrix)
    assert eigenvalue == pytest.approx(singular_values[0] ** 2)
    assert abs(eigenvector @ singular_vectors[0]) == pytest.approx(1)
    monkeypatch.setattr(series_module, "MAX_SUBSPACE_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        leading_eigenpair(series_df, np.arange(12), width=3)


@pytest.mark.parametrize("name", ["return_correlations", "correlation_clusters"])
def test_correlation_results_are_independent_of_block_size(spark, sample_dir, name):
    result_df = getattr(comovement, name)(
        compute_daily_returns(load(spark, sample_dir, "raw_trades")), block_symbols=3
    )
    assert_matches_sql(result_df, sample_dir, getattr(analytics_sql, name.upper()))


@pytest.mark.parametrize("name", ["order_flow", "turnover_bars", "target_first_hit"])
def test_results_are_independent_of_segment_size(spark, rough_dir, name):
    assert_matches_sql(
        getattr(analytics, name)(spark, rough_dir),
        rough_dir,
        getattr(analytics_sql, name.upper()),
    )


@pytest.mark.parametrize("block_rows", [3, 16])
def test_price_spikes_are_independent_of_block_size(spark, rough_dir, block_rows):
    spikes_df = plausibility.price_spikes(
        load(spark, rough_dir, "raw_trades"), block_rows=block_rows
    )
    assert_matches_sql(spikes_df, rough_dir, PRICE_SPIKES)
