"""Walk-forward prediction of whether a symbol's next daily close will be higher."""

from datetime import date
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    log,
    trunc,
    try_divide,
    zeroifnull,
)

from tickmart.analytics.flow import order_flow
from tickmart.functions.advice import consensus_columns
from tickmart.functions.clock import ingest_date, trade_date, utc_date
from tickmart.functions.prices import has_valid_price
from tickmart.marts.advisor import rating_snapshot, target_snapshot
from tickmart.operators.bars import daily_bars
from tickmart.operators.stacking import union_by_name
from tickmart.session import run_concurrently
from tickmart.sources.schemas import RATING_COUNT_COLUMNS
from tickmart.sources.scratch import materialize

MIN_TRAINING_DAYS = 100

# Returns have a low signal-to-noise ratio, so use strong regularization.
RIDGE_PENALTY = 0.3

# Clip log returns to this bound so that a single bad tick cannot dominate the fit.
MAX_ABS_RETURN = 0.5


def build_direction_examples(
    ticks: DataFrame, targets: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Build end-of-day ``features`` and the next-close label ``went_up`` per symbol and trading day.

    Each day uses only the trades ingested by the end of that day. This excludes late-arriving trades, including
    those whose timestamp is in seconds and parses as 1970. Analyst snapshots apply from their ingestion date.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")

    def clipped_log_ratio(value: Column, base: Column) -> Column:
        log_ratio = zeroifnull(log(try_divide(value, base)))
        return greatest(least(log_ratio, lit(MAX_ABS_RETURN)), lit(-MAX_ABS_RETURN))

    def lag(value: Column, days: int) -> Column:
        return F.lag(value, days).over(symbol_window)

    close = col("close")
    target_median = col("target_median")
    log_count = log("trade_count")
    buy_ratio = try_divide(
        col("strong_buy") + col("buy"), consensus_columns()["total_analyst_ratings"]
    )
    features = [
        *[clipped_log_ratio(close, lag(close, days)) for days in (1, 5, 20)],
        clipped_log_ratio(close, col("avg_price")),
        clipped_log_ratio(col("high"), col("low")),
        log_count - avg(log_count).over(symbol_window.rowsBetween(-20, -1)),
        col("count_imbalance"),
        col("volume_imbalance"),
        clipped_log_ratio(target_median, close),
        clipped_log_ratio(target_median, lag(target_median, 5)),
        buy_ratio - 0.5,
        buy_ratio - lag(buy_ratio, 20),
    ]
    return _build_point_in_time_inputs(
        ticks.filter(ingest_date() <= trade_date()), targets, recommendations
    ).select(
        "symbol",
        "trade_date",
        "close",
        lead("trade_date").over(symbol_window).alias("next_date"),
        (lead(close).over(symbol_window) > close).alias("went_up"),
        array_to_vector(array(*map(zeroifnull, features))).alias("features"),
    )


def predict_walk_forward(
    examples: DataFrame, models_path: str, min_training_days: int = MIN_TRAINING_DAYS
) -> DataFrame:
    """Score each month with a model trained on the labels known before it, saved under ``models_path``.

    Months with insufficient history are skipped. ``went_up`` is null on a symbol's last day, whose outcome
    is not yet known. ``base_rate``, the fraction of positive training labels, is the baseline prediction.
    """
    monthly_examples = materialize(
        examples.withColumn("model_month", trunc("trade_date", "month"))
    )

    def select_output(
        df: DataFrame, probability: Column, base_rate: Column
    ) -> DataFrame:
        prediction_columns = [
            probability.alias("probability_up"),
            base_rate.alias("base_rate"),
            (probability > 0.5).alias("predicted_up"),
        ]
        return df.select(
            "symbol",
            "trade_date",
            "model_month",
            "close",
            *prediction_columns,
            "went_up",
        )

    def fit_and_predict(month: date) -> DataFrame:
        training = monthly_examples.filter(col("next_date") < month).withColumn(
            "label", col("went_up").cast("double")
        )
        path = f"{models_path}/{month:%Y-%m}"
        LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, tol=1e-4).fit(
            training
        ).save(path)
        scored = LogisticRegressionModel.load(path).transform(
            monthly_examples.filter(col("model_month") == month)
        )
        return select_output(
            scored,
            vector_to_array(col("probability"))[1],
            training.agg(avg("label")).scalar(),
        )

    months = _get_months_with_history(monthly_examples, min_training_days)
    predictions = run_concurrently(
        monthly_examples.sparkSession,
        *[partial(fit_and_predict, month) for month in months],
    )
    null_double = lit(None).cast("double")
    return (
        union_by_name(predictions)
        if predictions
        else select_output(
            monthly_examples.filter(lit(False)), null_double, null_double
        )
    )


def _get_months_with_history(examples: DataFrame, min_training_days: int) -> list[date]:
    counts = (
        examples.groupBy("model_month", trunc("next_date", "month")).count().collect()
    )

    def count_labels_before(month: date) -> int:
        return sum(
            count
            for _, label_month, count in counts
            if label_month is not None and label_month < month
        )

    return [
        month
        for month in sorted({row[0] for row in counts})
        if count_labels_before(month) >= min_training_days
    ]


def _build_point_in_time_inputs(
    ticks: DataFrame, targets: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Join daily bars with daily order flow and the latest analyst snapshots ingested by the end of each day."""

    def imbalance(measure: str) -> Column:
        buy_total = F.sum(f"buy_{measure}")
        sell_total = F.sum(f"sell_{measure}")
        return try_divide(buy_total - sell_total, buy_total + sell_total).alias(
            f"{measure}_imbalance"
        )

    def aggregate_daily(
        df: DataFrame, time_column: str, *aggregates: Column
    ) -> DataFrame:
        return df.groupBy("symbol", utc_date(time_column).alias("trade_date")).agg(
            *aggregates
        )

    daily_inputs = [
        daily_bars(ticks.filter(has_valid_price())),
        aggregate_daily(
            order_flow(ticks), "window_start", imbalance("count"), imbalance("volume")
        ),
        aggregate_daily(
            targets, "ingested_at", F.max(target_snapshot()).alias("target")
        ),
        aggregate_daily(
            recommendations, "ingested_at", F.max(rating_snapshot()).alias("rating")
        ),
    ]
    cumulative_window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        reduce(
            lambda left, right: left.join(right, ["symbol", "trade_date"], "full"),
            daily_inputs,
        )
        .withColumns(
            {name: F.max(name).over(cumulative_window) for name in ("target", "rating")}
        )
        .filter(isnotnull("close"))
        .select(
            "*",
            "target.target_median",
            *[f"rating.{name}" for name in RATING_COUNT_COLUMNS],
        )
    )
