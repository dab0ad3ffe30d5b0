"""Trend and momentum indicators over hourly bars. Hours without trades are skipped.

Ticks are first aggregated to bars in parallel, so a task holds at most 8,784 bars per symbol per
year of history, regardless of trading volume.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    row_number,
    stddev_pop,
    timestamp_millis,
    unix_millis,
    when,
)

from tickmart.functions.clock import trade_window
from tickmart.functions.prices import has_valid_price
from tickmart.operators.bars import closing_prices, hourly_bars
from tickmart.operators.ordering import spread

# MACD values with a magnitude below close / MACD_RESOLUTION are treated as floating-point noise.
MACD_RESOLUTION = 1_000_000


def compute_moving_average_bands(
    ticks: DataFrame, short: int = 20, long: int = 50, num_std: float = 2
) -> DataFrame:
    """Compute short and long SMAs of the close, with Bollinger Bands around the short SMA.

    Each value is null until its lookback window is full.
    """
    window = Window.partitionBy("symbol").orderBy("window_start")

    def compute_rolling(agg_func: Callable[[str], Column], period: int) -> Column:
        return when(
            col("bar_no") >= period,
            agg_func("close").over(window.rowsBetween(1 - period, 0)),
        )

    middle_band = col(f"sma_{short}")
    band_offset = num_std * col("deviation")
    return (
        spread(_get_hourly_closes(ticks), "symbol")
        .withColumn("bar_no", row_number().over(window))
        .withColumns(
            {
                f"sma_{short}": compute_rolling(avg, short),
                f"sma_{long}": compute_rolling(avg, long),
                "deviation": compute_rolling(stddev_pop, short),
            }
        )
        .withColumns(
            {
                "upper_band": middle_band + band_offset,
                "lower_band": middle_band - band_offset,
            }
        )
        .drop("bar_no", "deviation")
    )


def macd(
    ticks: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs of the close, the MACD line and its signal line over the full history."""

    def compute_macd(bars: pd.DataFrame) -> pd.DataFrame:
        close = bars["close"].to_numpy()
        emas = {
            f"ema_{period}": _compute_ema(close, 2 / (period + 1))
            for period in (fast, slow)
        }
        macd_line = emas[f"ema_{fast}"] - emas[f"ema_{slow}"]
        macd_columns = {
            "macd": macd_line,
            "macd_signal": _compute_ema(macd_line, 2 / (signal + 1)),
        }
        tolerance = close / MACD_RESOLUTION
        denoised = {
            name: np.where(abs(values) < tolerance, 0.0, values)
            for name, values in macd_columns.items()
        }
        return bars.assign(**emas, **denoised)

    macd_schema = (
        f"ema_{fast} double, ema_{slow} double, macd double, macd_signal double"
    )
    return _apply_per_symbol(
        _get_hourly_closes(ticks),
        compute_macd,
        f"window_start bigint, close double, {macd_schema}",
    )


def compute_rsi_atr(ticks: DataFrame, period: int = 14) -> DataFrame:
    """Compute the relative strength index (RSI) and average true range (ATR) with Wilder's smoothing.

    Output starts once a symbol has ``period`` bar-to-bar changes.
    """

    def wilder_smooth(values: np.ndarray) -> np.ndarray:
        if len(values) < period:
            return np.empty(0)
        return _compute_ema(
            np.append(values[:period].mean(), values[period:]), 1 / period
        )

    def compute_indicators(bars: pd.DataFrame) -> pd.DataFrame:
        close, high, low = (bars[name].to_numpy() for name in ("close", "high", "low"))
        change = np.diff(close)
        gain = wilder_smooth(np.maximum(change, 0))
        loss = wilder_smooth(np.maximum(-change, 0))
        rsi = np.divide(
            100 * gain, gain + loss, out=np.full(len(gain), 50.0), where=gain + loss > 0
        )
        atr = wilder_smooth(
            np.maximum(high[1:], close[:-1]) - np.minimum(low[1:], close[:-1])
        )
        return bars.iloc[period:].drop(columns=["high", "low"]).assign(rsi=rsi, atr=atr)

    schema = "window_start bigint, close double, rsi double, atr double"
    hourly_df = hourly_bars(ticks.where(has_valid_price())).select(
        "symbol", "window_start", "close", "high", "low"
    )
    return _apply_per_symbol(hourly_df, compute_indicators, schema)


def detect_price_swings(
    ticks: DataFrame, fall_ratio: float = 0.95, rise_ratio: float = 1.05
) -> DataFrame:
    """Detect peaks and troughs in hourly closes (the ZigZag indicator).

    A peak is confirmed when a later close falls to ``fall_ratio`` times its price, and a trough when a
    later close rises to ``rise_ratio`` times its price.
    """

    def find_swings(bars: pd.DataFrame) -> pd.DataFrame:
        turn_indices, confirmation_indices = _find_turning_points(
            bars["close"].tolist(), fall_ratio, rise_ratio
        )
        turn_numbers = np.arange(1, len(turn_indices) + 1)
        turning_points = bars.iloc[turn_indices].rename(
            columns={"window_start": "turn_at", "close": "turn_price"}
        )
        return turning_points.assign(
            turn_no=turn_numbers,
            turn_kind=np.where(turn_numbers % 2 == 1, "peak", "trough"),
            confirmed_at=bars["window_start"].to_numpy()[confirmation_indices],
        )

    schema = "turn_no bigint, turn_kind string, turn_at bigint, turn_price double, confirmed_at bigint"
    return _apply_per_symbol(
        _get_hourly_closes(ticks),
        find_swings,
        schema,
        times=("turn_at", "confirmed_at"),
    )


def _find_turning_points(
    prices: list[float], fall_ratio: float, rise_ratio: float
) -> tuple[list[int], list[int]]:
    turn_indices, confirmation_indices = [], []
    is_uptrend, pivot_index = True, 0
    for index, close in enumerate(prices):
        pivot = prices[pivot_index]
        extends_trend, is_reversal = (
            (close > pivot, close <= pivot * fall_ratio)
            if is_uptrend
            else (close < pivot, close >= pivot * rise_ratio)
        )
        if is_reversal:
            turn_indices.append(pivot_index)
            confirmation_indices.append(index)
            is_uptrend = not is_uptrend
        if extends_trend or is_reversal:
            pivot_index = index
    return turn_indices, confirmation_indices


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute an exponential moving average with smoothing factor ``alpha``, seeded with the first value."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _get_hourly_closes(ticks: DataFrame) -> DataFrame:
    return closing_prices(ticks.where(has_valid_price()), trade_window()).drop(
        "closed_at"
    )


def _apply_per_symbol(
    hourly_df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    times: Sequence[str] = ("window_start",),
) -> DataFrame:
    """Apply ``func`` to each symbol's bars in time order, for recurrences that window functions cannot express.

    ``func`` receives ``window_start`` and returns the ``times`` columns as epoch milliseconds, because a
    bad trade timestamp can fall outside the range that pandas timestamps support.
    """

    def sort_and_apply(bars: pd.DataFrame) -> pd.DataFrame:
        return func(bars.sort_values("window_start", ignore_index=True))

    return (
        spread(
            hourly_df.withColumn("window_start", unix_millis("window_start")), "symbol"
        )
        .groupBy("symbol")
        .applyInPandas(sort_and_apply, f"symbol string, {schema}")
        .withColumns({name: timestamp_millis(name) for name in times})
    )
