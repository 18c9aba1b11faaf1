"""Market extracts job: ten CSV files covering the scheme list, the watch list funds and the daily feed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import summaries
from fundloom.operators.columns import create_literal_df
from fundloom.runtime import run_concurrently, materialize_all, materialize_with_stats
from fundloom.sources import documents, feed, raw
from fundloom.sources.csv import read_csv, write_csv


def publish_extracts(
    spark: SparkSession,
    source: str,
    output: str,
    fail_on_malformed: bool = False,
    watch_list: DataFrame | None = None,
) -> DataFrame:
    """Write the ten market extracts and the list of skipped responses, overwriting previous output.

    An optional `watch_list` of codes and labels filters the extracts built from price documents.
    Returns each extract's row count, read back from the written files.
    """
    responses = raw.read_raw(spark, source, raw.API_RESPONSES)
    feed_lines = raw.read_raw(spark, source, raw.NAV_FEED_LINES)
    pages = documents.parse_list_responses(responses, fail_on_malformed)
    prices = documents.parse_price_responses(
        documents.filter_by_watch_list(responses, watch_list), fail_on_malformed
    )
    pages, prices = materialize_all(
        {"pages": pages, "prices": documents.drop_superseded(prices)}
    ).values()
    catalogue = documents.scheme_catalogue(pages)
    extracts = {
        "fund_master": catalogue,
        "fund_houses": summaries.house_counts(catalogue),
        **build_price_extracts(prices),
        "amfi_latest_nav": feed.parse_feed_records(feed_lines),
    }
    write_csv(
        documents.skipped(pages).union(documents.skipped(prices)),
        f"{output}/skipped_responses.csv",
    )
    return write_extracts(spark, extracts, output)


def build_price_extracts(parsed_responses: DataFrame) -> dict[str, DataFrame]:
    """Build the seven extracts from the latest price documents, reading and flattening their items only once."""
    history = materialize_with_stats(
        documents.price_history(documents.filter_valid_responses(parsed_responses))
    )
    return {
        "nav_history": history,
        "latest_nav": summaries.get_latest_records(history, "item_no"),
        "selected_schemes": summaries.fetch_summary(history),
        "fund_categories": summaries.category_list(history),
        "scheme_type_summary": summaries.type_summary(history),
        "scheme_category_summary": summaries.category_summary(history),
        "nav_quality_report": summaries.completeness(history, "item_no"),
    }


def write_extracts(
    spark: SparkSession, extracts: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Write each extract as CSV and return the row counts read back from the written files."""

    def write_and_count(name: str) -> tuple[str, int]:
        write_csv(extracts[name], f"{output}/{name}.csv")
        return name, read_csv(spark, f"{output}/{name}.csv").count()

    row_counts = run_concurrently(
        spark, [partial(write_and_count, name) for name in extracts]
    )
    return create_literal_df(spark, row_counts, "extract_name string, row_count bigint")
