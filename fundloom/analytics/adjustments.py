"""Adjust NAVs for corporate actions and data errors so that they reflect only investment returns."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log,
    log1p,
    median,
    pmod,
    rint,
    signum,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from fundloom.functions import names
from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import semi_join, skew_safe_join
from fundloom.operators.partitions import num_partitions_for
from fundloom.operators.timeseries import (
    preceding_window,
    asof_join_forward,
    ordered_window,
)
from fundloom.runtime import materialize_with_stats

_FUND_KEY = ["amfi_code"]
_INTERVAL_COLUMNS = ["previous_date", "date"]

# A price change by more than this factor is a break (a discontinuity), possibly caused by a rescaling.
_MIN_BREAK_RATIO = 1.5
# A break is a rescaling if its distance from an integer ratio is within this many median absolute returns.
_RESCALING_DEVIATIONS = 4.5
_MIN_TOLERANCE = 0.005
# A tenfold market move is implausible, so powers of ten get a wider tolerance.
_POWER_OF_TEN_TOLERANCE = 0.1

# An inferred payout must exceed both this fraction of the price and this many median absolute excess returns.
_MIN_PAYOUT = 0.003
_PAYOUT_DEVIATIONS = 7
# Quarterly payouts fall on the same weekday, thirteen weeks apart.
_QUARTER_DAYS = 91


def adjusted_prices(
    prices: DataFrame, funds: DataFrame, actions: DataFrame | None = None
) -> DataFrame:
    """Return each observed price with its back-adjusted `adjusted_nav` and any `event` on that date.

    Earlier prices are scaled as if payouts had been reinvested, so any two adjusted prices give a
    total return. Declared corporate `actions` apply from the first price on or after their ex-date and
    are flagged `is_declared`. Declarations are incomplete, so other events are inferred from the prices:

    - A break that matches an integer ratio within the fund's volatility, net of its sibling plans'
      return, is a `face_value_change`, or a `decimal_slip` if the next price reverses it.
    - Such a break on a fund's last date is `unconfirmed`, and any other break is `unexplained`. Neither
      is adjusted, so a real crash remains a loss and the latest price is never restated.
    - A `payout` is a drop in a payout plan's price relative to its benchmark. Irregular payouts that
      are indistinguishable from the fund's noise are not adjusted.
    """
    plans = funds.select(
        "amfi_code",
        "scheme_category",
        names.fund_key("scheme_name").alias("fund_key"),
        names.income_option("scheme_name").alias("income_option"),
    )
    date_window = ordered_window(_FUND_KEY, "date")
    returns = prices.withColumns(
        {
            "previous_date": lag("date").over(date_window),
            "step": log("nav") - log(lag("nav").over(date_window)),
        }
    )
    returns = materialize_with_stats(skew_safe_join(returns, plans, _FUND_KEY))
    num_partitions = num_partitions_for(returns)
    returns = materialize_with_stats(
        _with_rescalings(
            _with_sibling_plan_returns(
                _apply_declared_actions(returns, actions)
            ).repartition(num_partitions, *_FUND_KEY)
        )
    )
    returns = _with_payouts(
        _with_excess_returns(returns).repartition(num_partitions, *_FUND_KEY)
    )
    later_adjustments = F.sum(col("rescaling") + col("payout")).over(
        preceding_window(_FUND_KEY, desc("date"))
    )
    factor = exp(zeroifnull(later_adjustments) - col("slip"))
    event = (
        when(col("slip") != 0, "decimal_slip")
        .when(isnotnull("doubt"), col("doubt"))
        .when(col("rescaling") != 0, "face_value_change")
        .when(col("payout") != 0, "payout")
    )
    is_declared = expr("declared_rescaling != 0 OR declared_payout != 0 AS is_declared")
    events = returns.select(
        *_FUND_KEY,
        "date",
        "nav",
        event.alias("event"),
        is_declared,
        factor.alias("adjustment_factor")
    )
    return events.withColumn("adjusted_nav", col("nav") * col("adjustment_factor"))


def _apply_declared_actions(returns: DataFrame, actions: DataFrame | None) -> DataFrame:
    """Add `declared_rescaling` and `declared_payout` in log terms and subtract them from the log return `step`.

    A declared face value change that the prices do not reflect is ignored, as it would introduce a break.
    """
    if actions is None:
        return returns.withColumns(
            {"declared_rescaling": lit(0.0), "declared_payout": lit(0.0)}
        )
    aligned_actions = asof_join_forward(
        actions, returns.select(*_FUND_KEY, "date"), _FUND_KEY, "ex_date", "date"
    ).dropna(subset=["date"])
    daily_actions = aligned_actions.groupBy(*_FUND_KEY, "date").agg(
        F.sum(log("face_value_ratio")).alias("ratio"),
        F.sum("payout_per_unit").alias("paid"),
    )
    log_return = col("step")
    adjustments = {
        "declared_rescaling": when(
            F.abs(log_return - col("ratio")) < F.abs(log_return), col("ratio")
        ),
        "declared_payout": when(
            log_return.isNotNull(), -log1p(col("paid") / col("nav"))
        ),
    }
    with_actions = skew_safe_join(
        returns, materialize_with_stats(daily_actions), [*_FUND_KEY, "date"]
    )
    with_actions = with_actions.withColumns(
        {name: zeroifnull(value) for name, value in adjustments.items()}
    ).drop("ratio", "paid")
    return with_actions.withColumn(
        "step", log_return - col("declared_rescaling") - col("declared_payout")
    )


def _with_sibling_plan_returns(returns: DataFrame) -> DataFrame:
    """Add `sister_step` to each break: the mean same-interval log return of sibling plans without a break."""
    join_keys = ["fund_key", *_INTERVAL_COLUMNS]
    is_break = F.abs("step") > math.log(_MIN_BREAK_RATIO)
    breaks = materialize_with_stats(
        returns.filter(is_break).select(*join_keys).dropna().distinct()
    )
    sibling_returns = (
        semi_join(returns.filter(~is_break), breaks, join_keys)
        .groupBy(*join_keys)
        .agg(avg("step").alias("sister_step"))
    )
    return skew_safe_join(returns, materialize_with_stats(sibling_returns), join_keys)


def _with_rescalings(returns: DataFrame) -> DataFrame:
    """Decompose each log return into a one-day error (`slip`), a permanent `rescaling` and a residual `move`.

    Unconfirmed and unexplained breaks are flagged in `doubt` instead.
    """
    date_window = ordered_window(_FUND_KEY, "date")
    log_return = col("step")
    jump = col("jump")
    next_jump = lead("jump").over(date_window)
    is_break = F.abs(log_return) > math.log(_MIN_BREAK_RATIO)
    volatility = (
        median(when(~is_break, F.abs(log_return) / _volatility_scale())).over(
            Window.partitionBy(*_FUND_KEY)
        )
        * _volatility_scale()
    )
    with_jumps = returns.withColumn(
        "tolerance", greatest(_RESCALING_DEVIATIONS * volatility, lit(_MIN_TOLERANCE))
    )
    relative_return = log_return - zeroifnull("sister_step")
    with_jumps = with_jumps.withColumn(
        "jump", when(is_break, _nearest_rescaling_ratio(relative_return)).otherwise(0.0)
    )

    # The first price gets the same adjustment whether it is a decimal error or precedes a rescaling.
    decimal_error = (
        when(
            isnull("previous_date") & lead("jump", 2).over(date_window).eqNullSafe(0.0),
            -next_jump,
        )
        .when(next_jump == -jump, jump)
        .otherwise(0.0)
    )
    permanent_jump = jump - col("slip") + lag("slip", default=0.0).over(date_window)
    is_unconfirmed = next_jump.isNull() & (permanent_jump != 0)
    anomaly_type = when(is_unconfirmed, "unconfirmed").when(
        is_break & (jump == 0), "unexplained"
    )
    return with_jumps.withColumn("slip", decimal_error).withColumns(
        {
            "rescaling": when(is_unconfirmed, 0.0).otherwise(permanent_jump)
            + col("declared_rescaling"),
            "doubt": anomaly_type,
            "move": when(
                anomaly_type.isNull(), log_return - jump + col("declared_payout")
            ),
        }
    )


def _nearest_rescaling_ratio(log_return: Column) -> Column:
    """Return the signed log of the roundest integer ratio within `tolerance` of a log return, or 0 if none."""
    abs_return = F.abs(log_return)
    ratio = exp(abs_return)
    log10_ratio = abs_return / math.log(10)
    magnitude = F.pow(10.0, floor(log10_ratio))
    candidates = [
        F.pow(10.0, rint(log10_ratio)),
        rint(ratio / magnitude) * magnitude,
        rint(ratio),
    ]
    candidate_tolerances = [
        (candidate, col("tolerance")) for candidate in candidates
    ] + [(candidates[0], _POWER_OF_TEN_TOLERANCE)]
    matches = (
        when(F.abs(abs_return - log(candidate)) < tolerance, log(candidate))
        for candidate, tolerance in candidate_tolerances
    )
    return signum(log_return) * coalesce(*matches, lit(0.0))


def _volatility_scale() -> Column:
    """Return the volatility multiplier: the square root of the estimated trading days between two prices."""
    return sqrt(greatest(datediff("date", "previous_date") - 2, lit(1)))


def _with_excess_returns(returns: DataFrame) -> DataFrame:
    """Add each payout plan's `excess` return over its benchmark, and the benchmark type in `yardstick`.

    The benchmark is the same-interval return of the fund's own growth plans, which hold the same
    portfolio. It falls back to the category's growth plans, and then to a zero return.
    """
    growth_returns = returns.filter(
        (col("income_option") == "growth") & isnotnull("move")
    )
    is_payout_plan = col("income_option").eqNullSafe("payout")
    payout_returns = returns.filter(is_payout_plan)
    for group_col, benchmark_col in (
        ("fund_key", "sisters"),
        ("scheme_category", "category"),
    ):
        benchmark = (
            growth_returns.dropna(subset=[group_col])
            .groupBy(group_col, *_INTERVAL_COLUMNS)
            .agg(avg("move").alias(benchmark_col))
        )
        payout_returns = skew_safe_join(
            payout_returns, benchmark, [group_col, *_INTERVAL_COLUMNS]
        )
    payout_returns = payout_returns.withColumns(
        {
            "excess": col("move") - coalesce("sisters", "category", lit(0.0)),
            "yardstick": when(isnotnull("sisters"), "sisters").when(
                isnotnull("category"), "category"
            ),
        }
    )
    return union_by_name([payout_returns, returns.filter(~is_payout_plan)])


def _with_payouts(returns: DataFrame) -> DataFrame:
    """Add `payout`, the negative log return attributed to a distribution.

    An undeclared payout is inferred when a negative excess return is significant against the plan's noise,
    either alone or pooled with the same day of other quarters. In the pooled case, the median is used.
    """
    excess = col("excess")
    deviation = (
        median(F.abs(excess) / _volatility_scale()).over(
            Window.partitionBy(*_FUND_KEY, "yardstick")
        )
        * _volatility_scale()
    )
    quarterly_window = Window.partitionBy(
        *_FUND_KEY, pmod(unix_date("date"), _QUARTER_DAYS)
    )
    median_excess = median(excess).over(quarterly_window)
    num_observations = count(excess).over(quarterly_window)

    def is_significant_drop(excess_return: Column, noise: Column) -> Column:
        return -excess_return > greatest(lit(_MIN_PAYOUT), _PAYOUT_DEVIATIONS * noise)

    is_recurring = (num_observations >= 3) & is_significant_drop(
        median_excess, deviation / sqrt(num_observations)
    )
    is_near_median = F.abs(excess - median_excess) < _PAYOUT_DEVIATIONS * deviation
    payout = (
        when(col("declared_payout") != 0, col("declared_payout"))
        .when(is_recurring & is_near_median, median_excess)
        .when(is_significant_drop(excess, deviation), excess)
        .otherwise(0.0)
    )
    return returns.withColumn("payout", payout)
