"""Fund identity: SCD Type 2 attribute history, and resolution of codes that belong to the same scheme."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    zeroifnull,
)

from fundloom.functions import cells
from fundloom.operators.components import components_by_shared_key
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.timeseries import ordered_window

_SCD2_COLUMNS = ["scheme_name", "fund_house", "scheme_type", "scheme_category"]
ISIN_PATTERN = r"^[A-Z0-9]{12}\z"


def build_attribute_history(prices_with_attributes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 fund dimension with one row per period of unchanged name, house, type and category."""
    date_window = ordered_window(["amfi_code"], "date")
    attributes = struct(*_SCD2_COLUMNS)
    with_change_flag = prices_with_attributes.withColumn(
        "changed", ~attributes.eqNullSafe(lag(attributes).over(date_window))
    )
    next_change_date = lead("date").over(date_window)
    return with_change_flag.filter("changed").select(
        "amfi_code",
        row_number().over(date_window).alias("version_no"),
        *_SCD2_COLUMNS,
        col("date").alias("valid_from"),
        date_sub(next_change_date, 1).alias("valid_to"),
        next_change_date.isNull().alias("is_current"),
    )


def build_lineages(master: DataFrame) -> DataFrame:
    """Group the raw fund master's codes into connected components linked by shared ISINs."""
    schemes = master.withColumnRenamed("scheme_code", "amfi_code").filter(
        isnotnull("amfi_code")
    )
    isins = array(cells.tidied("isin_growth"), cells.tidied("isin_div_reinvestment"))
    edges = schemes.select("amfi_code", explode(isins).alias("isin")).filter(
        col("isin").rlike(ISIN_PATTERN)
    )
    components = components_by_shared_key(edges, "amfi_code", "isin", "lineage_code")
    members = skew_safe_join(
        schemes.select("amfi_code").distinct(), components, ["amfi_code"]
    ).withColumn("lineage_code", coalesce("lineage_code", "amfi_code"))
    non_root_counts = components.groupBy("lineage_code").count()
    return skew_safe_join(members, non_root_counts, ["lineage_code"]).select(
        "amfi_code", "lineage_code", (zeroifnull("count") + 1).alias("lineage_size")
    )
