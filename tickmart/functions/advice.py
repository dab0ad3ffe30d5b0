"""Investment advisor formulas: upside, three-month gain and analyst consensus."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tickmart.functions.prices import percent_change, round_to_hundredths

# Fraction of the one-year upside expected within three months.
QUARTER_GAIN_FACTOR = 0.25

# Thresholds that the bullish or bearish share of all ratings must exceed. The comparison uses
# floating-point multiplication, so 63 of 90 counts as just above 70%.
STRONG_BUY_SHARE = 0.70
BUY_SHARE = 0.50
SELL_SHARE = 0.30

# Consensus ratings from worst to best.
RATING_SCALE = ("Sell", "Hold", "Buy", "Strong Buy")


def upside_percent(price: Column, target: Column) -> Column:
    """Return the percent change from price to target, or null unless both are positive."""
    return when(target > 0, percent_change(price, target))


def outlook_columns() -> dict[str, Column]:
    """Return upside and estimated gain columns from ``current_price`` and ``target_median``, defaulting to 0."""
    upside = coalesce(
        upside_percent(col("current_price"), col("target_median")), lit(0.0)
    )
    return {
        "upside_potential_percent": round_to_hundredths(upside),
        "estimated_gain_3m_percent": round_to_hundredths(upside * QUARTER_GAIN_FACTOR),
    }


def consensus_columns() -> dict[str, Column]:
    """Return total and consensus columns from the five rating counts. With no ratings, the consensus is Hold."""
    bullish = col("strong_buy").cast("long") + col("buy")
    bearish = col("sell").cast("long") + col("strong_sell")
    total = bullish + col("hold") + bearish
    return {
        "total_analyst_ratings": total,
        "consensus_rating": when(bullish > total * STRONG_BUY_SHARE, "Strong Buy")
        .when(bullish > total * BUY_SHARE, "Buy")
        .when(bearish > total * SELL_SHARE, "Sell")
        .otherwise("Hold"),
    }


def position_columns(
    budget: Column, price: Column, gain_percent: Column
) -> dict[str, Column]:
    """Return position size and expected profit columns. Shares are fractional, and null if the price is 0."""
    return {
        "shares_to_buy": try_divide(budget, price),
        "expected_profit": budget * (gain_percent / 100),
    }
