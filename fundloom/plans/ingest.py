"""Ingestion job: builds the raw fund master and price history from landed price documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from fundloom.analytics import summaries
from fundloom.runtime import run_concurrently, materialize
from fundloom.sources import documents, raw
from fundloom.sources.csv import write_csv


def ingest_documents(
    spark: SparkSession,
    source: str,
    output: str,
    fail_on_malformed: bool = False,
    watch_list: DataFrame | None = None,
) -> DataFrame:
    """Parse landed price documents into a fund master, a price history and a fetch summary.

    Also writes per-fund histories and the list of skipped responses to `output`, which other jobs
    can use as their `source`. Every run overwrites these outputs. An optional `watch_list` of codes
    and labels filters the funds. Returns the summary.
    """
    responses = documents.filter_by_watch_list(
        raw.read_raw(spark, source, raw.API_RESPONSES), watch_list
    )
    parsed_responses = materialize(
        documents.drop_superseded(
            documents.parse_price_responses(responses, fail_on_malformed)
        )
    )
    return write_ingest_outputs(parsed_responses, output)


def write_ingest_outputs(parsed_responses: DataFrame, output: str) -> DataFrame:
    """Write the ingestion outputs from checkpointed, non-superseded responses and return the summary."""
    valid_responses = documents.filter_valid_responses(parsed_responses)
    history = documents.price_history(valid_responses)
    by_fund_path = f"{output}/nav_by_fund"
    summary = summaries.fetch_summary(history).withColumn(
        "output_file",
        concat(lit(f"{by_fund_path}/fund="), col("scheme_code").cast("string")),
    )
    run_concurrently(
        parsed_responses.sparkSession,
        [
            partial(write_fund_histories, valid_responses, by_fund_path),
            partial(
                write_csv,
                documents.fund_master(valid_responses),
                raw.csv_location(output, raw.FUND_MASTER),
            ),
            partial(write_csv, history, raw.csv_location(output, raw.NAV_HISTORY)),
            partial(write_csv, summary, f"{output}/fetch_summary.csv"),
            partial(
                write_csv,
                documents.skipped(parsed_responses),
                f"{output}/skipped_responses.csv",
            ),
        ],
    )
    return summary


def write_fund_histories(current_documents: DataFrame, location: str) -> None:
    """Write the price history partitioned by fund, sorted by descending date with null dates last."""
    # File creation dominates the write cost, so fix the partition count to prevent coalescing by data size.
    num_partitions = int(
        current_documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    history = documents.price_history(
        current_documents.repartition(num_partitions, "scheme_code")
    )
    sorted_history = history.withColumn(
        "fund", col("scheme_code")
    ).sortWithinPartitions("fund", *summaries.latest_first_order("item_no"))
    write_csv(sorted_history, location, folder_per="fund")
