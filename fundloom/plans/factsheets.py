"""Fact sheet job: builds one record per fund for a dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    desc,
    sort_array,
    struct,
)

from fundloom import cleaning
from fundloom.analytics.returns import trailing_returns
from fundloom.dataset import FundData
from fundloom.functions import exact
from fundloom.operators.dedup import top_n_per_key
from fundloom.sources import files, raw
from fundloom.warehouse import star


def publish_factsheets(
    spark: SparkSession, source: str, output: str, top_holdings: int = 5
) -> DataFrame:
    """Write each fund's attributes, NAV, returns, expense ratio, folio count, top holdings and benchmarks as JSON.

    Every fund in the fund master gets one record, with nulls and empty arrays for missing data.
    Overwrites previous output. Returns the fact sheets read back from the written files.
    """
    factsheets = _build_factsheets(FundData(spark, source), top_holdings)
    path = f"{output}/fund_factsheets.json"
    files.require_replaceable(spark, path)
    factsheets.write.json(path, mode="overwrite", ignoreNullFields=False)
    return spark.read.json(path, factsheets.schema)


def _build_factsheets(data: FundData, top_holdings: int) -> DataFrame:
    history = data.read(raw.NAV_HISTORY)
    returns = trailing_returns(data.read(raw.FUND_MASTER), history)
    latest_folio_count = F.max(struct("month", "folio_count"))["folio_count"].alias(
        "folio_count"
    )
    benchmarks = sort_array(collect_list("benchmark")).alias("benchmarks")
    sections = [
        cleaning.get_latest_prices(history).withColumnRenamed("date", "nav_date"),
        returns.selectExpr(
            "scheme_code AS amfi_code",
            "one_year_return_percent",
            "three_year_return_percent",
        ),
        data.star_rows(star.FACT_PERFORMANCE, check_funds=False).select(
            "amfi_code", "expense_ratio"
        ),
        data.clean(raw.FOLIO_COUNTS).groupBy("amfi_code").agg(latest_folio_count),
        _top_holdings(data.clean(raw.FUND_HOLDINGS), top_holdings),
        data.clean(raw.FUND_BENCHMARKS).groupBy("amfi_code").agg(benchmarks),
    ]
    # Each section has one row per fund and is already partitioned by fund, so the joins add no shuffle.
    factsheets = data.funds.select(
        "amfi_code", "scheme_name", "fund_house", "scheme_category", "risk_grade"
    )
    for section in sections:
        factsheets = factsheets.join(section, "amfi_code", "left")
    return factsheets.withColumns(
        {name: coalesce(name, array()) for name in ("top_holdings", "benchmarks")}
    )


def _top_holdings(holdings: DataFrame, n: int) -> DataFrame:
    weights = holdings.groupBy("amfi_code", "stock_name").agg(
        exact.total("holding_percent").alias("weight")
    )
    largest_holdings = top_n_per_key(
        weights, ["amfi_code"], [desc("weight"), "stock_name"], n, "place"
    )
    stock_names = sort_array(collect_list(struct("place", "stock_name")))["stock_name"]
    return largest_holdings.groupBy("amfi_code").agg(stock_names.alias("top_holdings"))
