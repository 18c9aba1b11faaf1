"""Summaries of the scheme catalogue and the raw price history.

Duplicates, rows with a null date and zero or negative prices are all included. Rows with a null
grouping key are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    unix_date,
    when,
)

from fundloom.functions import cells
from fundloom.operators.columns import prevent_filter_pushdown, nullify_missing_markers
from fundloom.operators.dedup import keep_first
from fundloom.operators.joins import skew_safe_join, maybe_having_key
from fundloom.runtime import materialize_with_stats


def parse_history(history: DataFrame) -> DataFrame:
    """Parse dates and prices in the raw history and convert missing-value markers to null; other text is unchanged."""
    return nullify_missing_markers(
        history.withColumns(
            {"date": cells.iso_date("date"), "nav": cells.number("nav")}
        )
    )


def house_counts(catalogue: DataFrame) -> DataFrame:
    """Count catalogue entries per fund house, in descending order."""
    counts = (
        catalogue.dropna(subset=["fund_house"])
        .groupBy("fund_house")
        .agg(count("*").alias("scheme_count"))
    )
    return counts.orderBy(desc("scheme_count"), "fund_house")


def category_list(history: DataFrame) -> DataFrame:
    """Return the distinct scheme categories, sorted."""
    return (
        history.select("scheme_category").dropna().distinct().orderBy("scheme_category")
    )


def type_summary(history: DataFrame) -> DataFrame:
    """Return the fund count, price record count and mean price per scheme type."""
    return _price_summary(history, "scheme_type").drop("min_nav", "max_nav")


def category_summary(history: DataFrame) -> DataFrame:
    """Return fund and price record counts and min, max and mean price per category, by descending fund count."""
    return _price_summary(history, "scheme_category").orderBy(
        desc("scheme_count"), "scheme_category"
    )


def completeness(history: DataFrame, order: str) -> DataFrame:
    """Return each fund's first non-null name by `order`, its non-null and null counts, and its date range."""
    return (
        history.dropna(subset=["scheme_code"])
        .groupBy("scheme_code")
        .agg(
            min_by("scheme_name", when(isnotnull("scheme_name"), col(order))).alias(
                "scheme_name"
            ),
            count("nav").alias("total_records"),
            count_if(isnull("nav")).alias("missing_nav"),
            count_if(isnull("date")).alias("missing_date"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
    )


def latest_first_order(order: str) -> list[Column]:
    """Return the sort order for price rows: date descending, nulls last, ties broken by `order`."""
    return [desc_nulls_last("date"), asc(order)]


def get_latest_records(history: DataFrame, order: str) -> DataFrame:
    """Return the full latest record for each fund, even if its price is null."""
    return keep_first(
        history.dropna(subset=["scheme_code"]),
        ["scheme_code"],
        latest_first_order(order),
    )


def fetch_summary(fetched_history: DataFrame) -> DataFrame:
    """Return one row per fetched fund, with its record count and its latest date and price."""
    group_cols = [
        "scheme_code",
        "scheme_label",
        "api_scheme_name",
        "fund_house",
        "scheme_type",
        "scheme_category",
    ]
    # Encode `latest_first_order` as a single integer so that `max_by` can replace a sort.
    recency_key = coalesce(unix_date("date"), lit(-(2**30))).cast(
        "bigint"
    ) * 2**31 - col("item_no")
    return (
        fetched_history.withColumnRenamed("scheme_name", "api_scheme_name")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("records_fetched"),
            F.max("date").alias("latest_date"),
            max_by("nav", recency_key).alias("latest_nav"),
        )
    )


def watch_list(responses: DataFrame) -> DataFrame:
    """Return the funds requested from the NAV endpoint, each with the label from its latest request."""
    nav_requests = responses.filter(
        (col("endpoint") == "nav") & isnotnull("scheme_code")
    )
    return nav_requests.groupBy("scheme_code").agg(
        max_by("scheme_label", "response_id").alias("scheme_key")
    )


def get_watchlist_prices(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the latest raw price record for each fund on the watchlist, with its watchlist label."""
    # Prefilter on each fund's latest date to avoid sorting the full history with its text columns.
    latest_dates = materialize_with_stats(
        history.groupBy("scheme_code").agg(F.max("date").alias("date"))
    )
    candidates = maybe_having_key(
        prevent_filter_pushdown(history, ["date"]), latest_dates, latest_dates.columns
    )
    return skew_safe_join(
        get_latest_records(candidates, "row_no"), watchlist, ["scheme_code"], "inner"
    ).select(
        "scheme_code",
        "scheme_key",
        "date",
        "nav",
        "scheme_name",
        "fund_house",
        "scheme_type",
        "scheme_category",
    )


def _price_summary(history: DataFrame, group_col: str) -> DataFrame:
    return (
        history.dropna(subset=[group_col])
        .groupBy(group_col)
        .agg(
            count_distinct("scheme_code").alias("scheme_count"),
            count("nav").alias("nav_records"),
            F.min("nav").alias("min_nav"),
            F.max("nav").alias("max_nav"),
            avg("nav").alias("avg_nav"),
        )
    )
