"""Entity resolution of scheme names from multiple sources to their underlying funds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from fundloom.analytics.identity import ISIN_PATTERN
from fundloom.functions import cells, names
from fundloom.operators.columns import union_by_name
from fundloom.operators.components import components_by_shared_key
from fundloom.operators.joins import anti_join, skew_safe_join
from fundloom.runtime import materialize


def match_variants(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per scheme code across all sources, mapped to its underlying fund.

    `sources` contain `scheme_code` and `scheme_name` and are ordered by priority, highest first. Codes are
    grouped if their full names match after normalizing spelling and removing plan, option and remarks,
    unless only the name of a `fund_house` from any source remains. Renames are handled in two ways: a code
    with two names links both groups, as do codes that share an ISIN (any column named `isin...`)
    and have the same fund house, plan and option. `fund_code` is the lowest code in each group.
    """
    records_df = union_by_name(
        [_extract_source_records(df, rank) for rank, df in enumerate(sources.values())]
    )
    aliases_df = materialize(
        records_df.dropna(subset=["scheme_code"])
        .distinct()
        .withColumn("fund_key", names.fund_key("scheme_name"))
    )
    source_names = array(*map(lit, sources))
    preferred_name = F.min(when(isnotnull("fund_key"), struct("source", "scheme_name")))
    schemes_df = aliases_df.groupBy("scheme_code").agg(
        preferred_name["scheme_name"].alias("scheme_name"),
        array_join(sort_array(collect_set(source_names[col("source")])), ",").alias(
            "sources"
        ),
    )
    grouped_df = skew_safe_join(
        schemes_df,
        components_by_shared_key(
            _build_link_keys(aliases_df), "scheme_code", "link", "fund_code"
        ),
        ["scheme_code"],
    )
    grouped_df = grouped_df.withColumn(
        "fund_code", coalesce("fund_code", "scheme_code")
    )
    # Use the shortest name as the fund name, since it is the least likely to contain a leftover remark.
    name_order = when(isnotnull("name"), struct(length("name"), "scheme_code"))
    base_names_df = grouped_df.withColumn("name", names.base_name("scheme_name"))
    funds_df = base_names_df.groupBy("fund_code").agg(
        min_by("name", name_order).alias("fund_name"), count("*").alias("variant_count")
    )
    return skew_safe_join(grouped_df, funds_df, ["fund_code"]).select(
        "scheme_code",
        "scheme_name",
        "fund_code",
        "fund_name",
        names.plan_kind("scheme_name").alias("plan"),
        names.income_option("scheme_name").alias("income_option"),
        "variant_count",
        "sources",
    )


def _extract_source_records(df: DataFrame, source_rank: int) -> DataFrame:
    isins = [cells.tidied(name) for name in df.columns if name.startswith("isin")]
    house_key = (
        names.normalized_match_key("fund_house")
        if "fund_house" in df.columns
        else lit(None).cast("string")
    )
    return df.select(
        "scheme_code",
        cells.tidied("scheme_name").alias("scheme_name"),
        lit(source_rank).alias("source"),
        array(*isins).cast("array<string>").alias("isins"),
        house_key.alias("house_key"),
    )


def _build_link_keys(aliases_df: DataFrame) -> DataFrame:
    """Return each scheme code with the match keys that link it to other plans of the same fund."""
    name_links_df = aliases_df.select("scheme_code", col("fund_key").alias("link"))
    house_keys_df = aliases_df.select(col("house_key").alias("link")).distinct()
    first_word = names.normalized_match_key(
        regexp_extract("scheme_name", r"(?U)\w+", 0)
    )
    plan_key = concat_ws(
        "|",
        "isin",
        first_word,
        names.plan_kind("scheme_name"),
        names.income_option("scheme_name"),
    )
    valid_isins_df = aliases_df.withColumn("isin", explode("isins")).filter(
        col("isin").rlike(ISIN_PATTERN)
    )
    isin_links_df = valid_isins_df.dropna(subset=["fund_key"]).select(
        "scheme_code", plan_key
    )
    return anti_join(name_links_df, house_keys_df, ["link"]).union(isin_links_df)
