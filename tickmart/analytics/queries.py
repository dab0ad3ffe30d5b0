"""Query entry points that run the analytics on a dataset with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tickmart.analytics import (
    activity,
    advice,
    candles,
    comovement,
    flow,
    indicators,
    portfolio,
    sketches,
    strategies,
    targets,
    volatility,
)
from tickmart.analytics.returns import compute_daily_returns
from tickmart.functions.clock import TimestampLike
from tickmart.marts.advisor import current_advice
from tickmart.sources.dataset import load
from tickmart.sources.scratch import create_scratch_folder, scratch_scope
from tickmart.sources.table import Table


def _load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_trades")


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_price_targets")


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_returns(_load_ticks(spark, data_dir))


def ohlcv_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-, 5- and 15-minute OHLCV bars for zoomable candlestick charts."""
    return candles.build_minute_bars(_load_ticks(spark, data_dir))


def ohlcv_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly OHLCV bars with their period-over-period rate of change."""
    return candles.build_calendar_bars(_load_ticks(spark, data_dir))


def ohlcv_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars, forward-filling the last close for up to 72 hours without trades."""
    return candles.build_gap_filled_bars(_load_ticks(spark, data_dir))


def exchange_session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pre-market, regular and after-hours bars for stocks in New York time."""
    return candles.build_session_bars(_load_ticks(spark, data_dir))


def turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dollar bars that close at every 50,000 of cumulative turnover."""
    with scratch_scope(spark) as materialize_result:
        return materialize_result(candles.turnover_bars(_load_ticks(spark, data_dir)))


def chart_downsample(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2025-01-01",
    end: TimestampLike = "2025-05-01",
    buckets: int = 240,
) -> DataFrame:
    """Downsample each symbol's trades for line charts, preserving peaks and troughs."""
    return candles.downsample(_load_ticks(spark, data_dir), start, end, buckets)


def vwap_twap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly average price, VWAP and TWAP."""
    return flow.compute_weighted_prices(_load_ticks(spark, data_dir))


def trailing_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-minute VWAP, high and low at each trade timestamp."""
    return flow.trailing_vwap(_load_ticks(spark, data_dir))


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly buy and sell activity using the tick rule."""
    return flow.order_flow(_load_ticks(spark, data_dir))


def condition_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by symbol and trade condition code."""
    return activity.condition_code_totals(_load_ticks(spark, data_dir))


def category_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by asset category and month, with subtotals and a grand total."""
    return activity.compute_category_turnover(
        _load_ticks(spark, data_dir), load(spark, data_dir, "assets")
    )


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's trading activity and price range by hour of day."""
    return activity.intraday_profile(_load_ticks(spark, data_dir))


def volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most volatile assets per day and category."""
    return volatility.volatility_leaders(
        _load_ticks(spark, data_dir), load(spark, data_dir, "assets")
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from five-minute returns."""
    return volatility.realized_volatility(_load_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp."""
    return volatility.max_drawdown(_load_ticks(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20- and 50-period moving averages of hourly closes, with Bollinger Bands."""
    return indicators.compute_moving_average_bands(_load_ticks(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD from hourly closes."""
    return indicators.macd(_load_ticks(spark, data_dir))


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index and average true range from hourly bars."""
    return indicators.compute_rsi_atr(_load_ticks(spark, data_dir))


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each symbol's price peaks and troughs using a 5% reversal threshold."""
    return indicators.detect_price_swings(_load_ticks(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns."""
    return comovement.return_correlations(_load_daily_returns(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into connected components of the return correlation graph."""
    return comovement.correlation_clusters(_load_daily_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the daily market return."""
    return comovement.compute_market_beta(_load_daily_returns(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor in daily returns."""
    return comovement.compute_factor_loadings(_load_daily_returns(spark, data_dir))


def watchlist_risk(
    spark: SparkSession, data_dir: str, budget: float = 10_000
) -> DataFrame:
    """Compute historical one-day risk metrics for each watchlist as an equal-weighted portfolio."""
    return portfolio.compute_watchlist_risk(
        load(spark, data_dir, "watchlists"),
        _load_daily_returns(spark, data_dir),
        budget,
    )


def risk_parity_budget(
    spark: SparkSession, data_dir: str, budget: float = 10_000
) -> DataFrame:
    """Allocate the budget within each watchlist so that every asset contributes equal risk."""
    return portfolio.allocate_risk_parity(
        load(spark, data_dir, "watchlists"),
        _load_daily_returns(spark, data_dir),
        budget,
    )


def target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of price targets, with validity dates and revision sizes."""
    table = Table(
        spark,
        create_scratch_folder(spark, "target_history"),
        sort_by=("symbol", "version"),
    )
    table.replace(targets.target_history(_load_targets(spark, data_dir)))
    return table.read()


def trades_asof_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest analyst target known at trade time."""
    return targets.join_targets_asof(
        _load_ticks(spark, data_dir), _load_targets(spark, data_dir)
    )


def target_first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the price first reached each analyst target, if it did so within a year."""
    return targets.target_first_hit(
        _load_ticks(spark, data_dir), _load_targets(spark, data_dir)
    )


def target_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trading activity in the three days before and after each target revision."""
    return targets.compute_revision_impact(
        _load_ticks(spark, data_dir), _load_targets(spark, data_dir)
    )


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month consensus rating transitions."""
    return targets.rating_transitions(load(spark, data_dir, "raw_recommendations"))


def advisor_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time snapshots of the advisor's output as of the end of each day."""
    recommendations = load(spark, data_dir, "raw_recommendations")
    return advice.build_daily_history(
        _load_ticks(spark, data_dir), _load_targets(spark, data_dir), recommendations
    )


def advisor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the advisor's three-month estimates against realized gains, by consensus rating."""
    return advice.backtest(advisor_daily_history(spark, data_dir))


def advisor_ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly returns of the dashboard's ten top-ranked assets against an all-asset benchmark."""
    return advice.backtest_top_ranked(
        advice.build_weekly_advice(
            _load_ticks(spark, data_dir), _load_targets(spark, data_dir)
        )
    )


def fit_gain_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fraction of analyst upside realized after 30, 60 and 90 days."""
    return advice.fit_gain_factor(
        advice.build_daily_history(
            _load_ticks(spark, data_dir), _load_targets(spark, data_dir)
        )
    )


def advisor_bulk_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all logged what-if requests against the current advice."""
    advice_df = current_advice(
        _load_ticks(spark, data_dir), _load_targets(spark, data_dir)
    )
    requests = load(spark, data_dir, "advisor_requests")
    watchlists = load(spark, data_dir, "watchlists")
    return advice.evaluate_what_if_requests(requests, watchlists, advice_df)


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and trade size quantiles per symbol."""
    return sketches.estimate_trade_quantiles(_load_ticks(spark, data_dir))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct trade and price level counts per period."""
    table = Table(spark, create_scratch_folder(spark, "daily_sketches"))
    table.replace(sketches.daily_sketches(_load_ticks(spark, data_dir)))
    return sketches.estimate_distinct_activity(table.read())


def approx_common_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent (symbol, trade size) pairs in the feed."""
    return sketches.find_frequent_trade_sizes(_load_ticks(spark, data_dir))


def sample_trades_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic weighted sample of up to 100 trades per symbol."""
    return sketches.sample_per_symbol(_load_ticks(spark, data_dir))


def advisor_gain_odds(
    spark: SparkSession, data_dir: str, target_profit: float = 10
) -> DataFrame:
    """Bootstrap each asset's daily returns to estimate its probability of reaching the target three-month gain."""
    return strategies.bootstrap_gain_probability(
        _load_daily_returns(spark, data_dir), target_profit
    )


def trend_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine trend-following rules per symbol, net of costs, against a buy-and-hold benchmark."""
    return strategies.backtest_trend_rules(_load_ticks(spark, data_dir))
