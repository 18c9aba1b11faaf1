"""Ingest only the funds on a watch list and report the status of each entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when, zeroifnull

from fundloom.plans.extracts import build_price_extracts, write_extracts
from fundloom.plans.ingest import write_ingest_outputs
from fundloom.runtime import materialize, materialize_with_stats
from fundloom.sources import documents, raw
from fundloom.sources.csv import read_csv, write_csv


def ingest_watch_list(
    spark: SparkSession, source: str, output: str, watch_list: DataFrame
) -> DataFrame:
    """Ingest and publish the funds on a watch list using its labels, and report each fund's ingestion status.

    `watch_list` has `scheme_code` and `scheme_label` columns. Each run overwrites the ingest job's outputs,
    the price extracts (under `extracts`) and the list of funds without data, all in `output`.
    Returns one row per listed fund, with the status `ingested`, `failed` or `not_fetched`.
    """
    funds_df = materialize_with_stats(documents.deduplicate_watch_list(watch_list))
    responses_df = documents.filter_by_watch_list(
        raw.read_raw(spark, source, raw.API_RESPONSES), funds_df
    )
    parsed_df = materialize(
        documents.drop_superseded(documents.parse_price_responses(responses_df))
    )
    summary_df = write_ingest_outputs(parsed_df, output).select(
        "scheme_code", "latest_date", "latest_nav"
    )
    write_extracts(spark, build_price_extracts(parsed_df), f"{output}/extracts")

    history_df = read_csv(spark, raw.csv_location(output, raw.NAV_HISTORY))
    history_counts_df = history_df.groupBy(
        col("scheme_code").cast("bigint").alias("scheme_code")
    ).agg(count("*").alias("rows"))
    response_counts_df = responses_df.groupBy("scheme_code").agg(
        count("*").alias("responses")
    )
    status = (
        when(isnotnull("rows"), "ingested")
        .when(isnotnull("responses"), "failed")
        .otherwise("not_fetched")
    )
    for stats_df in (response_counts_df, history_counts_df, summary_df):
        funds_df = funds_df.join(stats_df, "scheme_code", "left")
    report_df = materialize_with_stats(
        funds_df.select(
            "scheme_code",
            "scheme_label",
            status.alias("status"),
            zeroifnull("responses").alias("response_count"),
            zeroifnull("rows").alias("history_rows"),
            "latest_date",
            "latest_nav",
        )
    )
    write_csv(
        report_df.filter("status != 'ingested'"), f"{output}/funds_without_data.csv"
    )
    return report_df
