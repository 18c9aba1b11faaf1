"""Realised gains using FIFO lot matching, computed without processing orders sequentially.

Each purchase lot and each redemption maps to an interval of the account's cumulative units. A
redemption's cost basis comes from intersecting its interval with the lots' intervals.
All orders on a day share one price, so the intervals are built from daily totals. This limits skew:
even a pooled account with a large share of all orders has only one row per day in any window.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    log10,
    rint,
    struct,
    transform,
    when,
    year,
    zeroifnull,
)

from fundloom.analytics.positions import UNIT_DECIMALS
from fundloom.functions import exact
from fundloom.functions.funds import if_purchase, if_redemption, is_redemption
from fundloom.operators.joins import skew_safe_join, maybe_having_key
from fundloom.operators.ranks import add_exclusive_prefix_sum
from fundloom.operators.timeseries import (
    cumulative_window,
    ordered_window,
    unbounded_window,
)
from fundloom.runtime import materialize_with_stats

_ACCOUNT_KEY = ["investor_id", "amfi_code"]
_ACCOUNT_DAY_KEY = [*_ACCOUNT_KEY, "transaction_date"]

# Interval offsets are measured in ticks: whole thousandths of a unit, stored as decimals.
_TICKS_PER_UNIT = 10**UNIT_DECIMALS
_TICKS_TYPE = "decimal(37, 0)"
# Accounts with a purchase above this many units are scaled down so that cumulative sums do not overflow.
_MAX_UNITS = 1e18
# Redemptions are capped at this many units, which exceeds any account's cumulative purchases.
_UNBOUNDED_UNITS = 1e26
_MONEY_TYPE = "decimal(37, 11)"


def realised_gains(priced_orders: DataFrame) -> DataFrame:
    """Return the matched units, cost basis and realised gain of each priced redemption.

    Within a day, purchases are applied first, then redemptions in id order. Units that earlier lots
    cannot cover stay unmatched and never consume a later lot.
    """
    return _compute_gains(_match_redemptions_to_lots(priced_orders))


def gains_by_holding_period(
    priced_orders: DataFrame, long_term_months: int = 12, first_month: int = 4
) -> DataFrame:
    """Return each investor's realised gains per financial year, split by holding period.

    A financial year starts in `first_month` and is labelled with the calendar year it starts in. Units
    are `long` term once held for more than `long_term_months`. Unmatched units are excluded, and
    amounts are rounded to 2 decimals.
    """
    lots = _allocate_sold_lots(_build_daily_ledger(_with_unit_ticks(priced_orders)))
    is_long_term = col("transaction_date") > add_months("bought_on", long_term_months)
    disposals = lots.select(
        "investor_id",
        year(add_months("transaction_date", 1 - first_month)).alias("financial_year"),
        when(is_long_term, "long").otherwise("short").alias("term"),
        _ticks_to_units(col("end") - col("start")).cast("double").alias("units"),
        "nav",
        "sale_nav",
    )
    return (
        disposals.withColumn("sale_amount", exact.market_value("units", "sale_nav"))
        .withColumn("cost_amount", exact.market_value("units", "nav"))
        .groupBy("investor_id", "financial_year", "term")
        .agg(
            *(
                exact.total(name, decimals=2).alias(name)
                for name in ("sale_amount", "cost_amount")
            )
        )
        .withColumn("realised_gain", exact.difference("sale_amount", "cost_amount"))
    )


def _with_unit_ticks(priced_orders: DataFrame) -> DataFrame:
    """Return priced orders of accounts that may have redemptions, with `ticks` and `nav` per `scale` units.

    The scale is 1 for all but extremely large accounts.
    """
    orders = priced_orders.filter(isnotnull("nav"))
    orders = materialize_with_stats(
        orders.select(
            "transaction_id", "transaction_type", *_ACCOUNT_DAY_KEY, "nav", "units"
        )
    )
    oversized_purchases = orders.filter(
        ~is_redemption() & (col("units") > _MAX_UNITS)
    ).groupBy(*_ACCOUNT_KEY)
    scales = materialize_with_stats(
        oversized_purchases.agg(
            F.pow(10.0, rint(log10(F.max("units") / _MAX_UNITS))).alias("scale")
        )
    )
    candidate_orders = maybe_having_key(
        orders, orders.filter(is_redemption()), _ACCOUNT_KEY
    )
    with_scale = skew_safe_join(candidate_orders, scales, _ACCOUNT_KEY).fillna(
        1.0, ["scale"]
    )
    units = least(col("units") / col("scale"), lit(_UNBOUNDED_UNITS)).cast(
        f"decimal(30, {UNIT_DECIMALS})"
    )
    return with_scale.withColumns(
        {
            "ticks": (units * _TICKS_PER_UNIT).cast(_TICKS_TYPE),
            "nav": col("nav") * col("scale"),
        }
    )


def _ticks_to_units(ticks: Column) -> Column:
    return ticks.cast("decimal(32, 0)") * lit(Decimal(1) / _TICKS_PER_UNIT)


def _match_redemptions_to_lots(priced_orders: DataFrame) -> DataFrame:
    """Return each redemption with `taken`, an array of its allocations from the lots sold that day."""
    orders = _with_unit_ticks(priced_orders)
    redemptions = add_exclusive_prefix_sum(
        orders.filter(is_redemption()),
        _ACCOUNT_DAY_KEY,
        ["transaction_id"],
        col("ticks"),
        "start",
    )

    def allocate_from_lot(lot: Column) -> Column:
        overlap = least(lot["end"], col("start") + col("ticks")) - greatest(
            lot["start"], "start"
        )
        return struct(overlap.alias("ticks"), lot["nav"].alias("nav"))

    lots = collect_list(struct("start", "end", "nav")).alias("lots")
    daily_lots = (
        _allocate_sold_lots(_build_daily_ledger(orders))
        .groupBy(*_ACCOUNT_DAY_KEY)
        .agg(lots)
    )
    allocations = F.filter(
        transform("lots", allocate_from_lot), lambda allocation: allocation["ticks"] > 0
    )
    return skew_safe_join(redemptions, daily_lots, _ACCOUNT_DAY_KEY).withColumn(
        "taken", coalesce(allocations, array())
    )


def _build_daily_ledger(orders: DataFrame) -> DataFrame:
    """Return the cumulative tick intervals bought and sold on each day, for accounts with a redemption."""
    running_window = cumulative_window(_ACCOUNT_KEY, "transaction_date")
    daily_totals = orders.groupBy(*_ACCOUNT_DAY_KEY).agg(
        zeroifnull(F.sum(if_purchase("ticks"))).alias("bought"),
        zeroifnull(F.sum(if_redemption("ticks"))).alias("asked"),
        F.max("nav").alias("nav"),
    )
    has_redemptions = (
        F.max("asked").over(unbounded_window(_ACCOUNT_KEY, "transaction_date")) > 0
    )
    # The unmatched total to date is the running maximum of cumulative redemptions minus cumulative purchases.
    unmatched_ticks = greatest(
        F.max(col("asked_to") - col("bought_to")).over(running_window), lit(0)
    )
    return (
        daily_totals.withColumns(
            {
                "bought_to": F.sum("bought").over(running_window),
                "ever_sold": has_redemptions,
            }
        )
        .filter("ever_sold")
        .withColumn("asked_to", F.sum(least("asked", "bought_to")).over(running_window))
        .withColumn("sold_to", col("asked_to") - unmatched_ticks)
        .withColumns(
            {
                f"{side}_from": lag(f"{side}_to", default=0).over(
                    ordered_window(_ACCOUNT_KEY, "transaction_date")
                )
                for side in ("bought", "sold")
            }
        )
    )


def _allocate_sold_lots(ledger: DataFrame) -> DataFrame:
    """Return the lot segments that each day's redemptions consume, offset from the start of that day's sales."""
    boundaries = ledger.selectExpr(
        *_ACCOUNT_KEY,
        """stack(2,
            IF(bought > 0, bought_from, NULL), struct(transaction_date AS bought_on, nav), NULL,
            IF(sold_to > sold_from, sold_from, NULL), NULL, struct(transaction_date, nav, sold_from, sold_to)
        ) AS (start, lot, sale)""",
    ).filter(isnotnull("start"))
    offset_window = cumulative_window(_ACCOUNT_KEY, "start")
    segments = boundaries.withColumns(
        {
            "lot": last("lot", ignorenulls=True).over(offset_window),
            "sale": last("sale", ignorenulls=True).over(offset_window),
            "next_start": lead("start").over(ordered_window(_ACCOUNT_KEY, "start")),
        }
    ).withColumn("end", least("next_start", "sale.sold_to"))
    return segments.filter(isnotnull("sale") & (col("end") > col("start"))).select(
        *_ACCOUNT_KEY,
        "sale.transaction_date",
        col("sale.nav").alias("sale_nav"),
        "lot.*",
        *(
            (col(bound) - col("sale.sold_from")).alias(bound)
            for bound in ("start", "end")
        ),
    )


def _compute_gains(redemptions: DataFrame) -> DataFrame:
    """Compute cost and gain from the allocations in `taken`, using decimals and falling back to doubles on overflow."""

    def decimal_value(ticks: Column, nav: Column) -> Column:
        # To keep the product within 37 digits, allow either more digits for the units or more for the price.
        wide_units, narrow_units = (
            _ticks_to_units(ticks).try_cast(f"decimal({precision}, {UNIT_DECIMALS})")
            for precision in (19, 13)
        )
        return coalesce(
            wide_units * exact.fixed(nav, 9), narrow_units * exact.fixed(nav, 15)
        )

    def add_exact_cost(acc: Column, allocation: Column) -> Column:
        return (acc + decimal_value(allocation["ticks"], allocation["nav"])).try_cast(
            _MONEY_TYPE
        )

    def add_approx_cost(acc: Column, allocation: Column) -> Column:
        return acc + _ticks_to_units(allocation["ticks"]) * allocation["nav"]

    def add_ticks(acc: Column, allocation: Column) -> Column:
        return (acc + allocation["ticks"]).cast(_TICKS_TYPE)

    with_costs = redemptions.withColumns(
        {
            "matched": aggregate("taken", lit(0).cast(_TICKS_TYPE), add_ticks),
            "exact_cost": aggregate("taken", lit(0).cast(_MONEY_TYPE), add_exact_cost),
            "rough_cost": aggregate("taken", lit(0.0), add_approx_cost),
        }
    )
    matched_ticks = col("matched")
    scale = col("scale")
    exact_gain = decimal_value(matched_ticks, col("nav")) - col("exact_cost")
    approx_gain = _ticks_to_units(matched_ticks) * col("nav") - col("rough_cost")
    is_capped = col("units") / scale > _UNBOUNDED_UNITS
    unmatched_units = when(
        is_capped, col("units") - _ticks_to_units(matched_ticks) * scale
    )
    return with_costs.select(
        "transaction_id",
        *_ACCOUNT_KEY,
        (_ticks_to_units(matched_ticks) * scale).alias("matched_units"),
        unmatched_units.otherwise(
            _ticks_to_units(col("ticks") - matched_ticks) * scale
        ).alias("unmatched_units"),
        coalesce(col("exact_cost").cast("double"), "rough_cost").alias("cost_amount"),
        coalesce(exact_gain.cast("double"), approx_gain).alias("realised_gain"),
    )
