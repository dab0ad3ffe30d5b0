"""Tests for the ML models: holdout accuracy, recovery of synthetic patterns, and absence of look-ahead bias."""

import random
from datetime import date
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import T0, assert_rows_equal, create_df, collect_rows, run_sql, tick
from tickmart.functions.clock import DAY_MS, HOUR_MS, epoch_ms
from tickmart.learning import (
    anomalies,
    direction,
    next_day,
    queries,
    regimes,
    trading_hours,
)
from tickmart.operators.plain_sql import PRICED_TICKS, TICKS, bars_sql
from tickmart.sources.dataset import load
from tickmart.sources.scratch import materialize
from tickmart.sources.table import Table

DAILY_EXAMPLES_SQL = f"""
SELECT symbol, trade_date, relative_spread, trade_count, relative_spread > 0.03 AS is_volatile,
       lag(relative_spread) OVER days AS previous_spread, lag(trade_count) OVER days AS previous_count
FROM {bars_sql(PRICED_TICKS, "symbol, trade_date")}
WINDOW days AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY row_number() OVER days > 5
"""


def held_out(result_df, data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Check the non-prediction columns against the reference SQL and return the training rows and holdout predictions."""
    examples = run_sql(data_dir, DAILY_EXAMPLES_SQL).to_pandas()
    predictions = result_df.toPandas()
    is_training = examples["trade_date"] < queries.HOLDOUT_START
    known_cols = list(predictions.columns[:-1])
    assert_rows_equal(
        predictions[known_cols].itertuples(index=False),
        examples.loc[~is_training, known_cols].itertuples(index=False),
    )
    return examples[is_training], predictions


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def perturb_future_ticks(ticks_df, cutoff_date: str):
    is_future = col("timestamp") >= epoch_ms(cutoff_date)
    perturbed_df = ticks_df.withColumn(
        "price", col("price") * when(is_future, col("timestamp") % 7 + 2).otherwise(1)
    )
    return perturbed_df.union(perturbed_df.where(is_future))


@pytest.mark.parametrize(
    ("query", "offset"),
    [
        (queries.forecast_daily_spread, next_day.SPREAD_OFFSET),
        (queries.forecast_trade_count, 0),
    ],
)
def test_forecasts_beat_previous_day_and_mean_baselines(
    spark, sample_dir, query, offset
):
    training, predictions = held_out(query(spark, sample_dir), sample_dir)
    actual, previous, predicted = (
        np.log(predictions[name] + offset) for name in predictions.columns[2:]
    )
    mean = np.log(training[predictions.columns[2]] + offset).mean()
    errors = [
        ((forecast - actual) ** 2).mean(skipna=False)
        for forecast in (predicted, previous, mean)
    ]
    assert errors[0] < 0.9 * min(errors[1:])


def test_volatile_day_classifier_beats_baseline_auc_and_brier_score(spark, sample_dir):
    training, predictions = held_out(
        queries.classify_volatile_day(spark, sample_dir), sample_dir
    )
    labels = predictions["is_volatile"]
    assert compute_roc_auc(predictions["probability"], labels) > compute_roc_auc(
        predictions["previous_spread"], labels
    )
    assert ((predictions["probability"] - labels) ** 2).mean() < (
        (training["is_volatile"].mean() - labels) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("query", "greatest"),
    [
        (queries.forecast_daily_spread, 3),
        (queries.forecast_trade_count, 40),
        (queries.classify_volatile_day, 1),
    ],
)
def test_holdout_predictions_are_complete_and_in_range_on_dirty_data(
    spark, rough_dir, query, greatest
):
    _, predictions = held_out(query(spark, rough_dir), rough_dir)
    assert len(predictions) > 100 and predictions.iloc[:, -1].between(0, greatest).all()


def test_next_day_features_do_not_leak_same_day_or_future_data(spark, rough_dir):
    def build_features(df):
        return (
            next_day.build_examples(df)
            .where("trade_date <= '2025-03-05'")
            .select("symbol", "trade_date", "features")
        )

    ticks_df = load(spark, rough_dir, "raw_trades")
    assert sorted(build_features(ticks_df).collect()) == sorted(
        build_features(perturb_future_ticks(ticks_df, "2025-03-05")).collect()
    )


@pytest.mark.parametrize(
    ("forecast_type", "expected"),
    [
        (next_day.SpreadForecast, 0),
        (next_day.TradeCountForecast, 1),
        (next_day.VolatileDayForecast, 0),
    ],
)
def test_saved_model_trained_on_constant_data_scores_future_date(
    spark, tmp_path, forecast_type, expected
):
    ticks_df = create_df(
        spark, "raw_trades", [tick(day, at=day * DAY_MS) for day in range(12)]
    )
    forecast_type(str(tmp_path / "model")).fit(next_day.build_examples(ticks_df))
    (row,) = collect_rows(
        forecast_type(str(tmp_path / "model")).score(
            next_day.build_examples(ticks_df, date(2025, 1, 20))
        )
    )
    assert row[:3] == ("ACME", date(2025, 1, 20), None)
    assert row[-1] == pytest.approx(expected, abs=1e-9)


def test_direction_model_learns_synthetic_momentum_with_monthly_retraining(
    spark, tmp_path
):
    rng, ticks = random.Random(0), []
    for symbol in "ABCDEFGH":
        price, daily_return = 100.0, 0.01
        for day in range(80):
            daily_return *= 1 if rng.random() < 0.85 else -1
            price *= 1 + daily_return
            ticks.append(tick(day, symbol, price, at=day * DAY_MS))
    empty_analyst_dfs = [
        create_df(spark, name, [])
        for name in ("raw_price_targets", "raw_recommendations")
    ]
    inputs = create_df(spark, "raw_trades", ticks), *empty_analyst_dfs
    predictions = direction.predict_walk_forward(
        direction.build_direction_examples(*inputs), str(tmp_path)
    ).toPandas()
    labelled = predictions.dropna()
    assert sorted(model_dir.name for model_dir in tmp_path.iterdir()) == [
        "2025-02",
        "2025-03",
    ]
    assert len(predictions) - len(labelled) == 8
    assert (labelled["predicted_up"] == labelled["went_up"]).mean() > 0.75
    assert (
        predictions["base_rate"].between(0.3, 0.7).all()
        and predictions["base_rate"].nunique() == 2
    )


def test_direction_features_ignore_trades_ingested_on_later_day(spark):
    def collect_features(*ticks):
        empty_analyst_dfs = [
            create_df(spark, name, [])
            for name in ("raw_price_targets", "raw_recommendations")
        ]
        return sorted(
            direction.build_direction_examples(
                create_df(spark, "raw_trades", ticks), *empty_analyst_dfs
            ).collect()
        )

    on_time_ticks = [
        tick(day, price=100 + day % 3, at=day * DAY_MS) for day in range(6)
    ]
    late_tick = tick("late", price=500, at=2 * DAY_MS + 5, stored=3 * DAY_MS)
    epoch_seconds_tick = tick("seconds", price=1, at=T0 // 1000 - T0, stored=DAY_MS)
    assert collect_features(
        *on_time_ticks, late_tick, epoch_seconds_tick
    ) == collect_features(*on_time_ticks)


def test_direction_predictions_ignore_future_trades_and_snapshots(
    spark, rough_dir, tmp_path
):
    def collect_predictions(name, *inputs):
        predictions_df = direction.predict_walk_forward(
            direction.build_direction_examples(*inputs), str(tmp_path / name)
        )
        return collect_rows(
            predictions_df.where("trade_date < '2025-03-02'").drop("went_up")
        )

    ticks_df = load(spark, rough_dir, "raw_trades")
    analyst_dfs = [
        load(spark, rough_dir, name)
        for name in ("raw_price_targets", "raw_recommendations")
    ]
    pre_cutoff_dfs = [
        snapshots_df.where("ingested_at < '2025-03-02'") for snapshots_df in analyst_dfs
    ]
    expected = collect_predictions("real", ticks_df, *analyst_dfs)
    assert len(expected) > 100
    assert_rows_equal(
        collect_predictions(
            "altered", perturb_future_ticks(ticks_df, "2025-03-02"), *pre_cutoff_dfs
        ),
        expected,
        tolerance=1e-6,
    )


def test_trading_hour_clusters_are_converged_compact_and_deterministic(
    spark, sample_dir, tmp_path
):
    counts = (
        run_sql(sample_dir, f"SELECT symbol, hour(window_start) AS hour FROM {TICKS}")
        .to_pandas()
        .value_counts()
    )
    counts = (
        counts.unstack(fill_value=0)
        .sort_index()
        .loc[lambda table: table.sum(axis=1) >= 50]
    )
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    def compute_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(labels):
        for _ in range(30):
            labels = compute_distances(labels).argmin(axis=1)
        return (compute_distances(labels).min(axis=1) ** 2).sum()

    result_df = queries.cluster_trading_hours(spark, sample_dir)
    assignments = result_df.toPandas().set_index("symbol").sort_index()
    assert list(assignments.index) == list(counts.index)
    assert list(assignments["cluster_no"].unique()) == [0, 1, 2, 3, 4]
    assert assignments["distance"].to_numpy() == pytest.approx(
        compute_distances(assignments["cluster_no"].to_numpy()).min(axis=1)
    )
    initial_labels = np.random.default_rng(0).integers(5, size=(200, len(profiles)))
    assert (assignments["distance"] ** 2).sum() <= 1.2 * min(
        map(compute_kmeans_inertia, initial_labels)
    )

    repartitioned_df = trading_hours.build_hourly_profiles(
        load(spark, sample_dir, "raw_trades")
    ).repartition(5)
    assert_rows_equal(
        trading_hours.cluster_profiles(repartitioned_df, Table(spark, str(tmp_path))),
        result_df,
    )


@pytest.mark.parametrize("hours", [[3, 3], [9, 4, 9, 1], [5, 4, 3, 2, *[1] * 40]])
def test_few_distinct_profiles_each_get_a_cluster(spark, tmp_path, hours):
    ticks_df = create_df(
        spark,
        "raw_trades",
        [tick(n, f"S{n:02}", at=hour * HOUR_MS) for n, hour in enumerate(hours)],
    )
    result_df = trading_hours.cluster_profiles(
        trading_hours.build_hourly_profiles(ticks_df, 1), Table(spark, str(tmp_path))
    )
    distinct_hours = list(dict.fromkeys(hours))
    assert_rows_equal(
        result_df,
        [
            (f"S{n:02}", 1, distinct_hours.index(hour), 0.0)
            for n, hour in enumerate(hours)
        ],
    )


def test_anomalies_use_per_symbol_baselines(spark):
    rng = random.Random(1)
    ticks = [
        tick(
            hour,
            symbol,
            100 + rng.gauss(0, 0.2),
            base_volume * rng.uniform(1, 2),
            at=hour * HOUR_MS,
        )
        for symbol, base_volume in (("SMALL", 10), ("LARGE", 50_000), ("NO VOLUME", 0))
        for hour in range(200)
    ]
    ticks.append(tick("block", "SMALL", 100, 75_000, at=200 * HOUR_MS))
    ticks.append(tick("jump", "LARGE", 150, 75_000, at=200 * HOUR_MS))
    bars_df = materialize(
        anomalies.build_bar_features(
            create_df(spark, "raw_trades", [*ticks, tick("only", "RARE")])
        )
    )
    scored_df = materialize(
        anomalies.score_bars(bars_df, anomalies.fit_baselines(bars_df))
    )
    assert_rows_equal(
        scored_df.where("is_anomaly").select("symbol", "most_unusual"),
        [("SMALL", "volume"), ("LARGE", "return")],
    )
    assert collect_rows(
        scored_df.where("is_pooled").select("symbol", "is_anomaly")
    ) == [("RARE", False)]


def test_regime_model_recovers_simulated_states_across_volatility_scales(
    spark, tmp_path
):
    rng, rows, true_labels = random.Random(2), [], []
    for symbol_index in range(20):
        is_turbulent = False
        for day in range(100 + 10 * symbol_index):
            is_turbulent ^= rng.random() < 0.03
            rows.append(
                (
                    f"S{symbol_index:02}",
                    day,
                    rng.gauss(
                        0, (symbol_index + 1) * (0.005 if is_turbulent else 0.001)
                    ),
                )
            )
            true_labels.append("turbulent" if is_turbulent else "calm")
    rows += [("STILL", day, 0.0) for day in range(30)]
    returns_df = create_df(
        spark, "symbol string, trade_date date, daily_return double", rows
    )
    series_df = materialize(regimes.build_scaled_series(returns_df))
    regimes.fit_regimes(series_df).save(spark, str(tmp_path / "model.json"))
    model = regimes.RegimeModel.load(spark, str(tmp_path / "model.json"))
    labels = (
        regimes.label_regimes(series_df, model)
        .toPandas()
        .sort_values(["symbol", "trade_date"])["regime"]
    )
    assert model.persistence == pytest.approx((0.97, 0.97), abs=0.025)
    assert (labels[:-30] == true_labels).mean() > 0.9
    assert set(labels[-30:]) == {"calm"}
    with pytest.raises(ArithmeticError, match="did not settle"):
        regimes.fit_regimes(series_df, max_passes=1)


def test_regime_probabilities_match_sum_over_all_state_paths(spark):
    model = regimes.RegimeModel((0.5, 6.0), (0.9, 0.7))
    returns = [0.2, -3.0, 0.0, 2.5, 0.1]

    def compute_path_weight(path: tuple[int, ...]) -> float:
        weight = regimes.INITIAL_STATE_PROBS[path[0]]
        for prev_state, next_state in pairwise(path):
            weight *= (
                model.persistence[prev_state]
                if prev_state == next_state
                else 1 - model.persistence[prev_state]
            )
        for state, value in zip(path, returns, strict=False):
            weight *= (
                1 + value**2 / (5 * model.variances[state])
            ) ** -3 / model.variances[state] ** 0.5
        return weight

    def compute_turbulent_prob(day: int, observed_days: int) -> float:
        paths = list(product((0, 1), repeat=observed_days))
        return sum(compute_path_weight(path) for path in paths if path[day]) / sum(
            map(compute_path_weight, paths)
        )

    rows = [
        (f"{length} days", range(length), returns[:length], 1.0) for length in (1, 3, 5)
    ]
    series_df = create_df(
        spark,
        "symbol string, days array<int>, returns array<double>, scale double",
        rows,
    ).coalesce(1)
    assert_rows_equal(
        regimes.label_regimes(series_df, model).select(
            "symbol", "turbulent_probability", "live_probability"
        ),
        [
            (
                symbol,
                compute_turbulent_prob(day, len(days)),
                compute_turbulent_prob(day, day + 1),
            )
            for symbol, days, *_ in rows
            for day in days
        ],
    )


def test_every_bar_is_scored_and_every_return_labelled(spark, data_dir):
    bar_count, symbol_day_count, symbol_count = collect_rows(
        run_sql(
            data_dir,
            "SELECT count(DISTINCT (symbol, window_start)), count(DISTINCT (symbol, trade_date)), "
            f"count(DISTINCT symbol) FROM {PRICED_TICKS}",
        )
    )[0]
    scores = (
        queries.detect_anomalous_bars(spark, data_dir)
        .select("anomaly_score")
        .toPandas()
        .squeeze()
    )
    assert len(scores) == bar_count and scores.notna().all()
    assert (scores > anomalies.ANOMALY_DISTANCE).mean() < 0.03
    labels = queries.volatility_regimes(spark, data_dir).toPandas()
    assert (
        len(labels) == symbol_day_count - symbol_count
        and labels["turbulent_probability"].between(0, 1).all()
    )
