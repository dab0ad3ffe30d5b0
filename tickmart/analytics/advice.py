"""Point-in-time advisor history, backtests and batch evaluation of logged what-if requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tickmart.functions.advice import QUARTER_GAIN_FACTOR, position_columns
from tickmart.functions.clock import utc_date
from tickmart.functions.prices import percent_change
from tickmart.ingest.watchlists import explode_watchlists
from tickmart.marts.advisor import (
    SNAPSHOT_COLUMNS,
    compute_advice,
    newest,
    union_advisor_inputs,
)
from tickmart.operators.running import with_preceding_sum
from tickmart.sources.scratch import materialize

QUARTER_DAYS = 90

# A forecast's outcome is the first available price on or after its horizon, at most this many days later.
OUTCOME_GRACE_DAYS = 7


def build_daily_history(
    ticks: DataFrame, targets: DataFrame, recommendations: DataFrame | None = None
) -> DataFrame:
    """Build an end-of-day advisor snapshot for each symbol and day with ingested trades.

    Each snapshot uses only rows ingested by then. Inputs are reduced to one row per symbol and day
    before the running maximum, so the full history costs no more than a single snapshot.
    """
    as_of_date = utc_date("ingested_at").alias("as_of_date")
    daily = newest(
        union_advisor_inputs(ticks, targets, recommendations), "symbol", as_of_date
    )
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("as_of_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    snapshots = daily.select(
        "symbol",
        "as_of_date",
        isnotnull("trade").alias("has_traded"),
        *[
            F.max(name).over(running_window).alias(name)
            for name in SNAPSHOT_COLUMNS
            if name in daily.columns
        ],
    )
    value_columns = [
        "current_price",
        "target_median",
        "upside_potential_percent",
        "estimated_gain_3m_percent",
    ]
    if recommendations is not None:
        value_columns.append("consensus_rating")
    return compute_advice(snapshots.filter("has_traded")).select(
        "symbol", "as_of_date", *value_columns
    )


def compute_realized_gains(history: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute percent ``realized_gain`` per ``horizon_days`` for :func:`build_daily_history` rows with a target."""
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")

    def build_outcome(days: int) -> Column:
        price = first("current_price").over(
            symbol_window.rangeBetween(days, days + OUTCOME_GRACE_DAYS)
        )
        return struct(lit(days).alias("horizon_days"), price.alias("outcome_price"))

    return (
        history.filter(col("current_price") > 0)
        .withColumn("day_no", unix_date("as_of_date"))
        .withColumn("outcomes", array(*map(build_outcome, horizons)))
        .select(*history.columns, inline("outcomes"))
        .filter((col("target_median") > 0) & isnotnull("outcome_price"))
        .withColumn(
            "realized_gain", percent_change(col("current_price"), col("outcome_price"))
        )
    )


def backtest(history: DataFrame) -> DataFrame:
    """Compare the advisor's three-month estimates with realized gains, by consensus rating."""
    estimated = col("estimated_gain_3m_percent")
    realized = col("realized_gain")
    return (
        compute_realized_gains(history, [QUARTER_DAYS])
        .groupBy("consensus_rating")
        .agg(
            count("*").alias("call_count"),
            count_distinct("symbol").alias("symbol_count"),
            avg(estimated).alias("mean_estimated_gain"),
            avg(realized).alias("mean_realized_gain"),
            avg(F.abs(estimated - realized)).alias("mean_absolute_error"),
            avg((estimated * realized > 0).cast("double")).alias("direction_hit_rate"),
        )
    )


def build_weekly_advice(ticks: DataFrame, targets: DataFrame) -> DataFrame:
    """Build advisor snapshots as of just before each Monday ``week_start``, up to the last ingested trade's week.

    Like the dashboard, this covers every symbol that has ever traded: prices and targets are
    forward-filled through weeks without updates.
    """
    week_start = date_add(trunc(utc_date("ingested_at"), "week"), 7).alias("week_start")
    weekly = materialize(
        newest(union_advisor_inputs(ticks, targets), "symbol", week_start)
    )
    last_week = weekly.filter(isnotnull("trade")).agg(F.max("week_start")).scalar()
    symbol_window = Window.partitionBy("symbol").orderBy("week_start")
    latest = weekly.withColumns(
        {name: F.max(name).over(symbol_window) for name in ("trade", "target")}
    )
    latest = latest.withColumn(
        "until", least(date_sub(lead("week_start").over(symbol_window), 7), last_week)
    )
    weeks = sequence("week_start", "until", expr("INTERVAL 7 DAYS"))
    filled = (
        compute_advice(latest)
        .filter(col("week_start") <= col("until"))
        .withColumn("week_start", explode(weeks))
    )
    return filled.select(
        "symbol",
        "week_start",
        "current_price",
        "target_median",
        "estimated_gain_3m_percent",
    )


def backtest_top_ranked(weekly_advice: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute the weekly percent gain of an equal-weighted portfolio of the ``top_n`` highest-ranked assets.

    Eligible assets are those in :func:`build_weekly_advice` with a price and a target; their mean gain is
    reported as a benchmark. An asset without a new positive price during the week counts as zero gain.
    """
    weekly_advice = weekly_advice.filter(col("current_price") > 0)
    next_week_window = (
        Window.partitionBy("symbol").orderBy(unix_date("week_start")).rangeBetween(7, 7)
    )
    gain = percent_change(
        col("current_price"), first("current_price").over(next_week_window)
    )
    eligible = materialize(
        weekly_advice.withColumn("gain", gain).filter(col("target_median") > 0)
    )

    rank = row_number().over(
        Window.partitionBy("week_start").orderBy(
            desc("estimated_gain_3m_percent"), "symbol"
        )
    )
    mean_gain = avg(zeroifnull("gain"))
    portfolio_gains = (
        eligible.withColumn("rank", rank)
        .filter(col("rank") <= top_n)
        .groupBy("week_start")
        .agg(count("*").alias("pick_count"), mean_gain.alias("picks_gain_percent"))
    )
    return (
        eligible.groupBy("week_start")
        .agg(
            count("*").alias("asset_count"),
            mean_gain.alias("all_gain_percent"),
            count("gain").alias("settled"),
        )
        .filter(col("settled") > 0)
        .drop("settled")
        .join(portfolio_gains, "week_start")
    )


def fit_gain_factor(
    history: DataFrame, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Estimate the realized fraction of analyst upside using least squares through the origin.

    Also report the RMSE of the fit and of the advisor's fixed factor, scaled to the horizon.
    """
    x = col("upside_potential_percent")
    y = col("realized_gain")
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    sum_yy = F.sum(y * y)
    sample_count = count("*")
    fitted_factor = try_divide(sum_xy, sum_xx)
    default_factor = QUARTER_GAIN_FACTOR * col("horizon_days") / QUARTER_DAYS
    fitted_sse = greatest(sum_yy - fitted_factor * sum_xy, lit(0.0))
    return (
        compute_realized_gains(history, horizons)
        .groupBy("horizon_days")
        .agg(
            sample_count.alias("call_count"),
            fitted_factor.alias("fitted_factor"),
            sqrt(fitted_sse / sample_count).alias("fitted_rmse"),
            sqrt(
                (fitted_sse + sum_xx * (fitted_factor - default_factor) ** 2)
                / sample_count
            ).alias("default_rmse"),
        )
        .filter(isnotnull("fitted_factor"))
    )


def evaluate_what_if_requests(
    requests: DataFrame, watchlists: DataFrame, advice: DataFrame
) -> DataFrame:
    """Return the best asset and the number of assets meeting the target for each logged what-if request.

    Avoids joining requests to individual candidates. Each watchlist's best asset is computed once. Its gains
    and requested targets are unioned into descending thresholds, and a running sum counts the qualifying assets.
    """
    scope = coalesce(col("watchlist_id").cast("string"), lit("all assets")).alias(
        "scope"
    )
    gain = col("estimated_gain_3m_percent").alias("gain")
    assets = materialize(
        advice.filter(col("current_price") > 0).select("symbol", "current_price", gain)
    )
    watchlist_assets = explode_watchlists(watchlists).join(assets, "symbol")
    candidates = watchlist_assets.unionByName(assets, allowMissingColumns=True).select(
        scope, *assets.columns
    )
    scoped_requests = requests.select(
        "request_id", scope, "budget", col("target_profit").alias("level")
    )

    best_assets = candidates.groupBy("scope").agg(
        count("*").alias("candidates"),
        F.min(struct(-col("gain"), *assets.columns)).alias("best"),
    )
    thresholds = (
        candidates.select("scope", col("gain").alias("level"), lit(1).alias("assets"))
        .unionByName(
            scoped_requests.select("scope", "level", lit(0).alias("assets")).dropna()
        )
        .groupBy("scope", "level")
        .agg(F.sum("assets").alias("assets"))
    )
    cumulative_counts = with_preceding_sum(
        thresholds,
        "above",
        keys=["scope"],
        segment=floor(-col("level")),
        order=desc("level"),
        value="assets",
    )

    budget = when(col("budget") > 0, col("budget"))
    position = position_columns(budget, col("best.current_price"), col("best.gain"))
    return (
        scoped_requests.distinct()
        .join(best_assets, "scope", "left")
        .join(cumulative_counts, ["scope", "level"], "left")
        .select(
            "request_id",
            zeroifnull("candidates").cast("int").alias("candidate_count"),
            zeroifnull(col("above") + col("assets")).cast("int").alias("pass_count"),
            col("best.symbol").alias("best_symbol"),
            col("best.gain").alias("best_gain"),
            *[value.alias(name) for name, value in position.items()],
        )
    )
