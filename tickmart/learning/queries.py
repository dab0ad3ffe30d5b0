"""Queries that fit a model on a dataset and save it to ``model_path``, which defaults to a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmart.analytics.returns import compute_daily_returns
from tickmart.learning import anomalies, direction, next_day, regimes, trading_hours
from tickmart.sources.dataset import load
from tickmart.sources.scratch import materialize, create_scratch_folder
from tickmart.sources.table import Table

HOLDOUT_START = date(2025, 4, 1)


def _resolve_model_path(spark: SparkSession, model_path: str | None) -> str:
    return model_path or f"{create_scratch_folder(spark, 'learning')}/model"


def forecast_daily_spread(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train on the days before ``cutoff`` and forecast next-day relative spreads for the rest."""
    return next_day.SpreadForecast(_resolve_model_path(spark, model_path)).backtest(
        load(spark, data_dir, "raw_trades"), cutoff
    )


def forecast_trade_count(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train on the days before ``cutoff`` and forecast next-day trade counts for the rest."""
    forecast = next_day.TradeCountForecast(_resolve_model_path(spark, model_path))
    return forecast.backtest(load(spark, data_dir, "raw_trades"), cutoff)


def classify_volatile_day(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train on the days before ``cutoff`` and predict the probability of a spread above 3% for the rest."""
    forecast = next_day.VolatileDayForecast(_resolve_model_path(spark, model_path))
    return forecast.backtest(load(spark, data_dir, "raw_trades"), cutoff)


def predict_price_direction(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the probability that the next daily close is higher, retraining the model monthly."""
    inputs = [
        load(spark, data_dir, name)
        for name in ("raw_trades", "raw_price_targets", "raw_recommendations")
    ]
    return direction.predict_walk_forward(
        direction.build_direction_examples(*inputs),
        _resolve_model_path(spark, model_path),
    )


def cluster_trading_hours(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Group symbols into five clusters by their hourly trading profiles."""
    profiles = trading_hours.build_hourly_profiles(load(spark, data_dir, "raw_trades"))
    return trading_hours.cluster_profiles(
        profiles, Table(spark, _resolve_model_path(spark, model_path))
    )


def detect_anomalous_bars(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each hourly bar against its symbol's baseline."""
    bars = materialize(
        anomalies.build_bar_features(load(spark, data_dir, "raw_trades"))
    )
    baseline_table = Table(spark, _resolve_model_path(spark, model_path))
    baseline_table.replace(anomalies.fit_baselines(bars))
    return anomalies.score_bars(bars, baseline_table.read()).drop("measures")


def volatility_regimes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Label each symbol's trading days as calm or turbulent using a hidden Markov model."""
    series = materialize(
        regimes.build_scaled_series(
            compute_daily_returns(load(spark, data_dir, "raw_trades"))
        )
    )
    model = regimes.fit_regimes(series)
    model.save(spark, _resolve_model_path(spark, model_path))
    return regimes.label_regimes(series, model)
