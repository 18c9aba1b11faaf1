"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fundloom import cleaning, runtime
from fundloom.analytics import oversight
from fundloom.dataset import FundData
from fundloom.operators.dedup import keep_first
from fundloom.operators.joins import skew_safe_join
from fundloom.quality import profiles
from fundloom.quality.prices import reconcile_sources
from fundloom.sources import documents, files, raw


@pytest.fixture
def data(spark, sample):
    return FundData(spark, sample)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures the physical plan as text (only the final plan if the query has run)."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_orders_are_deduplicated_map_side_before_single_shuffle(data, plan_of):
    after_shuffle, before_shuffle = plan_of(data.orders).split("Exchange")
    assert (
        re.search(r"WindowGroupLimit.*Partial", before_shuffle)
        and "WindowGroupLimit" in after_shuffle
    )


def test_cells_and_documents_are_parsed_once(data, plan_of):
    assert (
        plan_of(
            data.orders.filter("amount > 5 AND year(transaction_date) = 2024")
        ).count("regexp_extract(")
        == 2
    )
    assert (
        plan_of(documents.price_history(data.price_documents)).count("from_json(") == 1
    )


@pytest.mark.parametrize("table", raw.FILE_TABLES, ids=lambda table: table.name)
def test_csv_cleaning_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path, configure, capsys, table
):
    configure({"spark.sql.adaptive.enabled": "false"})
    (tmp_path / f"{table.name}.csv").write_text(
        ",".join([*table.columns, *raw.LANDING_COLUMNS])
    )
    FundData(spark, str(tmp_path)).clean(table).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_scans_use_column_pruning_and_predicate_pushdown(data, plan_of):
    assert "scheme_name" not in plan_of(
        data.clean(raw.NAV_HISTORY).select("amfi_code", "date", "nav")
    )
    assert "kyc_status" not in plan_of(data.orders.select("amount"))
    assert "EqualTo(endpoint,scheme_list)" in plan_of(data.catalogue)
    assert "EqualTo(scheme_code,7)" in plan_of(data.prices.filter("amfi_code = 7"))


def test_latest_prices_and_profiles_do_not_shuffle_by_date_or_cell_value(data, plan_of):
    history_df = data.read(raw.NAV_HISTORY)
    assert not re.search(
        r"Exchange.*date", plan_of(cleaning.get_latest_prices(history_df))
    )
    assert not re.search(
        r"Exchange.*scheme_name",
        plan_of(profiles.table_profile(raw.source_cells(history_df))),
    )


def test_reconciliation_filters_out_unfetched_funds_before_shuffle(data, plan_of):
    fetched_df = documents.price_history(data.price_documents)
    history_df = cleaning.get_valid_prices(data.read(raw.NAV_HISTORY))
    assert (
        "LeftSemi"
        in plan_of(reconcile_sources(fetched_df, history_df)).split(
            "Exchange hashpartitioning"
        )[-1]
    )


def test_audit_sample_scans_orders_once(data, plan_of):
    sample = oversight.audit_sample(data.orders)
    sample.collect()
    assert plan_of(sample).count("FileScan") == 1


def test_skew_safe_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key", "md5(string(id)) AS text"
    )
    lookup_df = keep_first(
        spark.range(2000).selectExpr("id % 1000 AS key", "id AS value"),
        ["key"],
        ["value"],
    )
    totals_df = (
        skew_safe_join(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.sum("value"))
    )
    assert len(totals_df.collect()) == 1000
    assert "skew=true" in plan_of(totals_df)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert runtime.scratch_folder(spark, "x").startswith(runtime.shared_folder(spark))
    assert runtime.scratch_folder(spark, "x") != runtime.scratch_folder(spark, "x")


def test_disposable_scratch_removes_only_folders_created_in_its_context(spark):
    outer_path = runtime.scratch_folder(spark, "result")
    with runtime.disposable_scratch(spark):
        inner_path = runtime.scratch_folder(spark, "step")
        result_df = runtime.write_and_read(
            runtime.write_and_read(spark.range(3), inner_path), outer_path
        )
    assert not files.exists(spark, inner_path) and result_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(cluster_session)
