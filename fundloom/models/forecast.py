"""Forecast each fund's recurring-plan inflow one month ahead."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lag, lead, lit, log, when, zeroifnull

from fundloom.analytics.investors import PLAN_KEY, aggregate_plan_months
from fundloom.functions import exact
from fundloom.functions.dates import month_number
from fundloom.models.outcome import ModelResult
from fundloom.operators.timeseries import ordered_window
from fundloom.runtime import materialize

_BASELINE_MONTHS = 6


def forecast_inflows(
    orders: DataFrame, half_life_months: float = 6, outlier_factor: float = 4
) -> ModelResult:
    """Forecast the latest month from the preceding months, and compare against a six-month mean baseline.

    A fund's forecast is the typical amount paid by its active plans, times a growth factor that
    accounts for new and lapsed plans. The factor is fitted by least absolute error over all funds and
    all earlier months, with weights that halve every `half_life_months`. A payment above `outlier_factor`
    times the plan's previous instalment is treated as a one-off and replaced by that instalment; pass
    infinity to disable this. The target inflows for fitting and evaluation always use unadjusted amounts.
    """
    previous_amount = lag("amount").over(ordered_window(PLAN_KEY, "month"))
    typical_amount = when(
        col("amount") > outlier_factor * previous_amount, previous_amount
    ).otherwise(col("amount"))
    monthly_inflows = materialize(
        aggregate_plan_months(orders)
        .withColumn("usual", typical_amount)
        .groupBy("amfi_code", "month")
        .agg(exact.total("amount").alias("inflow"), exact.total("usual").alias("usual"))
    )
    fund_months = (
        monthly_inflows.dropna(subset=["amfi_code"])
        .withColumn(
            "forecast_month",
            lit(monthly_inflows.agg(F.max("month")).first()[0]).cast("date"),
        )
        .withColumn("back", month_number("forecast_month") - month_number("month"))
    )
    months_back = col("back")
    growth_factor = _estimate_growth_factor(
        fund_months.filter(months_back > 0), half_life_months
    )
    forecasts = (
        fund_months.filter(months_back <= _BASELINE_MONTHS)
        .groupBy("amfi_code", "forecast_month")
        .agg(
            exact.total(when(months_back == 0, col("inflow"))).alias("actual_amount"),
            (
                exact.total(when(months_back > 0, col("inflow"))) / _BASELINE_MONTHS
            ).alias("baseline_amount"),
            (F.max(when(months_back == 1, col("usual"))) * growth_factor).alias(
                "forecast_amount"
            ),
        )
        .dropna(subset=["forecast_amount"])
    )
    error_cols = (
        F.sum(F.abs(col(f"{name}_amount") - col("actual_amount"))).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    )
    return ModelResult(forecasts, forecasts.agg(count("*").alias("funds"), *error_cols))


def _estimate_growth_factor(history: DataFrame, half_life_months: float) -> float:
    """Return the weighted median ratio of next month's inflow to this month's typical amount, or 1 with no history."""
    fund_window = ordered_window(["amfi_code"], "month")
    next_inflow = when(
        lead("back").over(fund_window) == col("back") - 1,
        lead("inflow").over(fund_window),
    ).otherwise(0.0)
    # Bucket ratios at 0.001 on a log scale so the histogram fits in a single task, even with extreme ratios.
    ratio_bucket = zeroifnull(exp(F.round(log(next_inflow / col("usual")), 3)))
    histogram = (
        history.withColumn("ratio", ratio_bucket)
        .filter(col("back") > 1)
        .groupBy("ratio")
        .agg(
            F.sum(col("usual") * F.pow(0.5, col("back") / half_life_months)).alias(
                "weight"
            )
        )
    )
    reaches_median = F.sum("weight").over(Window.orderBy("ratio")) * 2 >= F.sum(
        "weight"
    ).over(Window.partitionBy())
    median = (
        histogram.withColumn("past_half", reaches_median)
        .filter("past_half")
        .agg(F.min("ratio"))
        .first()[0]
    )
    return 1.0 if median is None else median
