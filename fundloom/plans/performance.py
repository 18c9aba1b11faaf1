"""Performance job: derives the raw scheme performance table from price history."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics.returns import trailing_returns
from fundloom.plans.manifest import check_input_presence
from fundloom.runtime import materialize
from fundloom.sources import raw
from fundloom.sources.csv import write_csv


def derive_performance(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compute trailing returns for each fund in the fund master and write them as the raw performance table.

    Also writes a report of which of the ten raw tables exist in `source` or `output`. Returns the trailing returns.
    """
    fund_master, history = (
        raw.read_raw(spark, source, table)
        for table in (raw.FUND_MASTER, raw.NAV_HISTORY)
    )
    returns = materialize(trailing_returns(fund_master, history))
    write_csv(returns, raw.csv_location(output, raw.SCHEME_PERFORMANCE))
    write_csv(
        check_input_presence(spark, [source, output]), f"{output}/expected_inputs.csv"
    )
    return returns
