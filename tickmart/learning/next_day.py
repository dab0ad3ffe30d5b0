"""Forecast a symbol's next trading day: its spread, its trade count, and whether it is volatile.

One linear model is pooled over all symbols. It uses per-symbol averages over several horizons, as in
Corsi's heterogeneous autoregression (HAR), plus calendar features. The averages use only prior days.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
    weekday,
    when,
)

from tickmart.functions.prices import has_valid_price
from tickmart.operators.bars import daily_bars
from tickmart.sources.scratch import materialize

MIN_HISTORY_DAYS = 5
VOLATILE_SPREAD_THRESHOLD = 0.03

# Added to the spread to avoid log(0) on days with a single trade.
SPREAD_OFFSET = 0.005

# Minimal regularization to keep the fit well-defined when features are collinear, as on short histories.
RIDGE_PENALTY = 1e-3


def build_examples(ticks: DataFrame, forecast_date: date | None = None) -> DataFrame:
    """Build labels and ``features`` for each symbol and trading day with sufficient history.

    If ``forecast_date`` is given, return one unlabelled row per symbol for that date instead.
    """
    bars = daily_bars(ticks.filter(has_valid_price())).select(
        "symbol", "trade_date", "relative_spread", "trade_count"
    )
    if forecast_date is None:
        return _with_features(bars)
    history = bars.filter(col("trade_date") < forecast_date)
    forecast_rows = history.select(
        "symbol", lit(forecast_date).alias("trade_date")
    ).distinct()
    return _with_features(
        history.unionByName(forecast_rows, allowMissingColumns=True)
    ).filter(col("trade_date") == forecast_date)


class Forecast(ABC):
    """Base class for forecasting one daily target. The fitted model is saved to ``model_path``."""

    model_type: type[Model] = LinearRegressionModel
    known_columns: tuple[str, ...]
    predicted_column: str

    def __init__(self, model_path: str):
        self.model_path = model_path

    @abstractmethod
    def label(self) -> Column:
        """Return the training label on the model's scale."""

    @abstractmethod
    def prediction(self) -> Column:
        """Return the model output converted to the reporting scale."""

    def estimator(self) -> Estimator:
        """Return the unfitted estimator."""
        return LinearRegression(solver="normal", regParam=RIDGE_PENALTY)

    def fit(self, training: DataFrame) -> None:
        """Fit on rows from :func:`build_examples` and save the model. An existing model is not overwritten."""
        self.estimator().fit(
            training.select("features", self.label().alias("label"))
        ).save(self.model_path)

    def score(self, examples: DataFrame) -> DataFrame:
        """Score rows from :func:`build_examples` with the saved model."""
        return self._report(
            self.model_type.load(self.model_path).transform(examples), self.prediction()
        )

    def backtest(self, ticks: DataFrame, cutoff: date) -> DataFrame:
        """Fit on the days before ``cutoff`` and score the rest. Return no rows if the training set is empty."""
        examples = materialize(build_examples(ticks))
        training = examples.filter(col("trade_date") < cutoff)
        if training.isEmpty():
            return self._report(training, lit(None).cast("double"))
        self.fit(training)
        return self.score(examples.filter(col("trade_date") >= cutoff))

    def _report(self, df: DataFrame, prediction: Column) -> DataFrame:
        return df.select(
            "symbol",
            "trade_date",
            *self.known_columns,
            prediction.alias(self.predicted_column)
        )


class SpreadForecast(Forecast):
    """Forecasts the daily relative spread."""

    known_columns = ("relative_spread", "previous_spread")
    predicted_column = "predicted_spread"

    def label(self) -> Column:
        return col("log_spread")

    def prediction(self) -> Column:
        return greatest(exp("prediction") - SPREAD_OFFSET, lit(0.0))


class TradeCountForecast(Forecast):
    """Forecasts the daily trade count."""

    known_columns = ("trade_count", "previous_count")
    predicted_column = "predicted_count"

    def label(self) -> Column:
        return col("log_count")

    def prediction(self) -> Column:
        return exp("prediction")


class VolatileDayForecast(Forecast):
    """Forecasts the probability that the daily spread exceeds 3%."""

    model_type = LogisticRegressionModel
    known_columns = ("is_volatile", "previous_spread")
    predicted_column = "probability"

    def estimator(self) -> Estimator:
        return LogisticRegression(
            family="binomial", regParam=10 * RIDGE_PENALTY, tol=1e-4
        )

    def label(self) -> Column:
        return col("is_volatile").cast("double")

    def prediction(self) -> Column:
        return vector_to_array(col("probability"))[1]


def _with_features(bars: DataFrame) -> DataFrame:
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    bars = bars.withColumns(
        {
            "log_spread": log(col("relative_spread") + SPREAD_OFFSET),
            "log_count": log("trade_count"),
            "is_volatile": col("relative_spread") > VOLATILE_SPREAD_THRESHOLD,
            "is_weekend": weekday("trade_date") >= 5,
        }
    )
    is_weekend = col("is_weekend")

    def trailing_mean(value: Column, start: int = Window.unboundedPreceding) -> Column:
        return avg(value).over(symbol_window.rowsBetween(start, -1))

    def build_mean_features(value: Column) -> list[Column]:
        day_type_mean = when(
            is_weekend, trailing_mean(when(is_weekend, value))
        ).otherwise(trailing_mean(when(~is_weekend, value)))
        rolling_means = [trailing_mean(value, -horizon) for horizon in (1, 5, 20)]
        return [
            *rolling_means,
            trailing_mean(value),
            coalesce(day_type_mean, trailing_mean(value)),
        ]

    weekend_indicator = is_weekend.cast("double")
    calendar_features = [
        weekend_indicator,
        # Weekend activity is low for symbols that rarely trade on weekends.
        weekend_indicator * trailing_mean(weekend_indicator),
        log(
            least(
                datediff("trade_date", lag("trade_date").over(symbol_window)), lit(10)
            )
        ),
    ]
    measures = (col("log_spread"), col("log_count"), col("is_volatile").cast("double"))
    features = array(
        *[mean for measure in measures for mean in build_mean_features(measure)],
        *calendar_features
    )
    return (
        bars.withColumns(
            {
                "previous_spread": lag("relative_spread").over(symbol_window),
                "previous_count": lag("trade_count").over(symbol_window),
                "features": features,
                "day_no": row_number().over(symbol_window),
            }
        )
        .filter(col("day_no") > MIN_HISTORY_DAYS)
        .withColumn("features", array_to_vector(col("features")))
    )
