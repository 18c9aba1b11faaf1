"""Data quality checks for price histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lead,
    min_by,
    when,
)

from fundloom.functions import exact
from fundloom.operators.columns import prevent_filter_pushdown, union_by_name
from fundloom.operators.joins import semi_join
from fundloom.operators.timeseries import ordered_window
from fundloom.runtime import materialize_with_stats


def find_price_gaps(prices_df: DataFrame, longer_than_days: int = 7) -> DataFrame:
    """Find gaps of more than `longer_than_days` days between a fund's consecutive observed prices."""
    window = ordered_window(["amfi_code"], "date")
    next_date = lead("date").over(window)
    return prices_df.select(
        "amfi_code",
        date_add("date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "date") - 1).alias("gap_days"),
        col("nav").alias("nav_before"),
        lead("nav").over(window).alias("nav_after"),
    ).filter(col("gap_days") > longer_than_days)


def reconcile_sources(
    fetched_history_df: DataFrame, valid_history_df: DataFrame
) -> DataFrame:
    """Count matching, differing and unmatched days between the documents and stored history for each fetched fund.

    Either side may have duplicate dates; the first valid price is used. The history is filtered to the fetched
    funds first. Both sides are then unioned, so that a single aggregation deduplicates and aligns them.
    """
    fetched_df = prevent_filter_pushdown(fetched_history_df, ["date", "nav"]).select(
        col("scheme_code").alias("amfi_code"),
        when(col("nav") > 0, col("date")).alias("date"),
        "nav",
        "item_no",
    )
    fetched_df = materialize_with_stats(fetched_df)
    stored_df = semi_join(
        valid_history_df,
        materialize_with_stats(fetched_df.select("amfi_code").distinct()),
        ["amfi_code"],
    )
    daily_df = (
        union_by_name(
            [fetched_df, stored_df.select("amfi_code", "date", "nav", "row_no")]
        )
        .groupBy("amfi_code", "date")
        .agg(
            when(isnotnull("date"), min_by("nav", "item_no")).alias("fetched"),
            min_by("nav", "row_no").alias("stored"),
        )
    )
    fetched_nav = col("fetched")
    stored_nav = col("stored")
    is_mismatch = fetched_nav != stored_nav
    return daily_df.groupBy("amfi_code").agg(
        count_if(fetched_nav == stored_nav).alias("equal_days"),
        count_if(is_mismatch).alias("differing_days"),
        count_if(fetched_nav.isNotNull() & stored_nav.isNull()).alias(
            "document_only_days"
        ),
        count_if(fetched_nav.isNull() & stored_nav.isNotNull()).alias(
            "history_only_days"
        ),
        F.min(when(is_mismatch, col("date"))).alias("first_differing_date"),
        F.max(
            when(is_mismatch, F.abs(exact.difference(fetched_nav, stored_nav)))
        ).alias("max_difference"),
    )
