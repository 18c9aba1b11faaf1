"""Tests for reading and writing CSV files, JSON documents, the NAV feed and stored tables."""

import json
from collections import Counter
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id, upper

from fundloom import cleaning
from fundloom.dataset import FundData
from fundloom.operators.columns import create_literal_df
from fundloom.sources import csv, documents, feed, raw
from fundloom.sources.stored import StoredTable
from tests.building import document, make_raw_df, response_row, sorted_tuples

ORDER_HEADER = (
    "transaction_id,investor_id,scheme_code,transaction_type,transaction_date,amount"
)
VALID_BODY = document(("1-1-2024", "10"))


def test_csv_round_trips_special_characters_and_overwrites_previous_output(
    spark, tmp_path
):
    # Synthetic edge-case values.
    texts = [
        " pad ",
        "  ",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash\\",
        "two\nlines",
        "a\r\nb",
        "#hash",
        "निधि",
        None,
    ]
    df = create_literal_df(spark, list(enumerate(texts)), "n int, text string")
    for _ in range(2):
        csv.write_csv(df, f"{tmp_path}/out")
    assert sorted_tuples(
        csv.read_csv(spark, f"{tmp_path}/out"), col("n").cast("int"), "text"
    ) == list(enumerate(texts))


def test_csv_overwrites_incomplete_output_but_not_unrelated_files(spark, tmp_path):
    df = create_literal_df(spark, [(1,)], "n int")
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    csv.write_csv(df, f"{tmp_path}/stopped")
    (tmp_path / "mine.csv").write_text("kept")
    for path in (tmp_path / "mine.csv", tmp_path):
        with pytest.raises(FileExistsError):
            csv.write_csv(df, str(path))
    assert (tmp_path / "mine.csv").read_text() == "kept"


def test_csv_raises_on_missing_path_or_header(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        csv.read_csv(spark, f"{tmp_path}/absent.csv")
    (tmp_path / "empty.csv").touch()
    with pytest.raises(csv.MissingHeaderError):
        csv.read_csv(spark, f"{tmp_path}/empty.csv")


def test_csv_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path):
    (tmp_path / "short.csv").write_text("a,b\n1\n\n2,3\n", encoding="utf-8-sig")
    assert sorted_tuples(csv.read_csv(spark, f"{tmp_path}/short.csv"), "a", "b") == [
        ("1", None),
        ("2", "3"),
    ]
    (tmp_path / "long.csv").write_text("id,amount\nT1,1,250\n")
    with pytest.raises(PySparkException, match="Too many cells.*T1,1,250"):
        csv.read_csv(spark, f"{tmp_path}/long.csv").collect()


def test_csv_rejects_folder_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        csv.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("note", ["plain", '"two\nlines"'])
def test_csv_is_splittable_only_in_single_line_mode(spark, tmp_path, configure, note):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            csv.SINGLE_LINE_SETTING: str(note == "plain"),
        }
    )
    lines = [f"T{n},{note},1,BUY,2024-01-01,{n}" for n in range(300)]
    (tmp_path / "08_transactions.csv").write_text("\n".join([ORDER_HEADER, *lines]))
    partitions_df = (
        raw.read_landed(spark, str(tmp_path), raw.FUND_TRANSACTIONS)
        .select(spark_partition_id())
        .distinct()
    )
    assert (partitions_df.count() > 1) == (note == "plain")
    ordered_rows = sorted_tuples(
        raw.read_raw(spark, str(tmp_path), raw.FUND_TRANSACTIONS), "row_no", "amount"
    )
    assert [int(amount) for _, amount in ordered_rows] == list(range(300))


@pytest.mark.parametrize("single_line", [False, True])
@pytest.mark.parametrize("body", ["1,x\n   \n2,y\n", "1,x\r\n2,y\r\n", "1,x\ry\n"])
def test_csv_parsing_is_independent_of_file_and_split_size(
    spark, tmp_path, configure, body, single_line
):
    def count_parsed_rows(copies):
        (tmp_path / f"{copies}.csv").write_bytes(f"a,b\n{body * copies}".encode())
        return Counter(
            sorted_tuples(csv.read_csv(spark, f"{tmp_path}/{copies}.csv", single_line))
        )

    expected = {row: 1000 * count for row, count in count_parsed_rows(1).items()}
    configure({"spark.sql.files.maxPartitionBytes": "997"})
    assert count_parsed_rows(1000) == expected


def test_deduplication_without_row_numbers_keeps_first_line_of_first_file(
    spark, tmp_path
):
    folder = tmp_path / "with space" / "01_fund_master.csv"
    folder.mkdir(parents=True)
    header = ",".join(raw.FUND_MASTER.columns)
    (folder / "a.csv").write_text(
        f"{header}\r\n12.0,first,,,,,,\r\n12,second,,,,,,\r\nabc,bad,,,,,,\r\n"
    )
    (folder / "b.csv").write_text(
        f"{header}\r\n" + "12.7,later and larger,,,,,,\r\n" * 50
    )
    funds_df = cleaning.clean_funds(
        raw.read_raw(spark, str(folder.parent), raw.FUND_MASTER)
    )
    assert sorted_tuples(funds_df, "amfi_code", "scheme_label") == [(12, "first")]


def test_deliveries_are_unioned_by_column_name(spark, tmp_path):
    (tmp_path / "old").write_text(f"{ORDER_HEADER}\nT1,ann,1,BUY,2024-01-01,5\n")
    reversed_header = ",".join(reversed(ORDER_HEADER.split(",")))
    (tmp_path / "new").write_text(
        f"sales.channel,kyc_status,{reversed_header}\nx,Verified,6,2024-01-01,BUY,1,ann,T1\n"
        " web ,Verified,7,2024-01-01,BUY,1,ann,T2\n"
    )
    combined_df = raw.read_deliveries(
        spark, [f"{tmp_path}/old", f"{tmp_path}/new"], raw.FUND_TRANSACTIONS
    )
    assert sorted_tuples(
        cleaning.ORDER_RULES.clean(combined_df),
        "amount",
        "kyc_status",
        "state",
        "`sales.channel`",
    ) == [
        (5.0, "Pending", None, None),
        (7.0, "Verified", None, "web"),
    ]
    (tmp_path / "short").write_text("transaction_id,amount\nT3,1\n")
    with pytest.raises(raw.MissingColumnsError, match="investor_id"):
        raw.read_deliveries(
            spark, [f"{tmp_path}/old", f"{tmp_path}/short"], raw.FUND_TRANSACTIONS
        )


def test_defaults_apply_only_to_missing_columns(spark, tmp_path):
    (tmp_path / "08_transactions.csv").write_text(
        f"{ORDER_HEADER},kyc_status\nT1,ann,1,BUY,2024-01-01,5,\n"
    )
    defaults = {"kyc_status": lit("Verified"), "state": upper("investor_id")}
    df = raw.read_raw(spark, str(tmp_path), raw.FUND_TRANSACTIONS, defaults)
    assert sorted_tuples(df, "kyc_status", "state") == [(None, "ANN")]


def test_invalid_responses_are_tagged_with_failure_reason(spark):
    # Synthetic response bodies, deliberately corrupted.
    malformed = [
        None,
        "",
        "<html>",
        "null",
        VALID_BODY[:-1],
        VALID_BODY + "x",
        VALID_BODY + "}",
        VALID_BODY + "]}",
        f"{VALID_BODY},{VALID_BODY}",
        f"[{VALID_BODY}]",
        VALID_BODY.replace('"', "'"),
        '{"data": 5}',
    ]
    cases = [(1, body, 200, "malformed") for body in malformed] + [
        (1, VALID_BODY, 500, "failed"),
        (1, VALID_BODY, None, "failed"),
        (None, VALID_BODY, 200, "no_code"),
        (1, document(), 200, "empty"),
        (1, "{}", 200, "empty"),
        (1, f"\n {VALID_BODY}\n", 399, None),
        (1, '{"data": [{}], "corrupt": "just a field"}', 200, None),
    ]
    rows = [
        response_row(index, code, body, status=status)
        for index, (code, body, status, _) in enumerate(cases)
    ]
    parsed_df = documents.parse_price_responses(
        make_raw_df(spark, raw.API_RESPONSES, rows)
    )
    assert [
        problem for _, problem in sorted_tuples(parsed_df, "response_id", "problem")
    ] == [case[3] for case in cases]


def test_mutated_json_is_flagged_malformed_only_when_invalid(spark):
    # Truncate a synthetic document, delete one character and insert one character at every position.
    valid_json = '{"meta": {"scheme_name": "A \\"b\\""}, "x": [1.5, {"y": null}], "data": [{"nav": 10}, {"nav": "2"}]}'
    positions = range(len(valid_json) + 1)
    bodies = [valid_json[:pos] for pos in positions] + [
        valid_json[:pos] + valid_json[pos + 1 :] for pos in positions
    ]
    bodies += [
        valid_json[:pos] + char + valid_json[pos:]
        for pos in positions
        for char in '{}[],"0\n'
    ]
    rows = [response_row(index, 1, body) for index, body in enumerate(bodies)]
    parsed_df = documents.parse_price_responses(
        make_raw_df(spark, raw.API_RESPONSES, rows)
    )
    for index, problem in sorted_tuples(parsed_df, "response_id", "problem"):
        try:
            json.loads(bodies[index])
        except ValueError:
            assert problem == "malformed", bodies[index]
        else:
            assert problem != "malformed", bodies[index]


def test_fail_on_malformed_raises_for_malformed_documents(spark):
    rows = [response_row(1, 1, VALID_BODY), response_row(2, 1, "<html>", status=502)]

    def collect_latest_documents(responses):
        parsed_df = documents.parse_price_responses(
            make_raw_df(spark, raw.API_RESPONSES, responses), fail_on_malformed=True
        )
        return documents.latest_documents(parsed_df).collect()

    assert len(collect_latest_documents(rows)) == 1
    with pytest.raises(PySparkException, match="Response 3 has a malformed body"):
        collect_latest_documents([*rows, response_row(3, 1, VALID_BODY[:-1])])


def test_latest_valid_document_is_flattened_without_dropping_records(spark):
    latest_body = document(
        ("3-6-2024", 1.5),
        ("31-02-2024", "N.A."),
        ("3-6-2024", "-1"),
        scheme_name=" NA",
        scheme_code=9,
    )
    rows = [
        response_row(1, 7, document(("1-1-2024", "1"), fund_house="Older"), hour=5),
        response_row(2, 7, latest_body, hour=5),
        response_row(3, 7, VALID_BODY, hour=4),
        response_row(4, 7, VALID_BODY[:-1], hour=6),
    ]
    latest_df = documents.latest_documents(
        documents.parse_price_responses(make_raw_df(spark, raw.API_RESPONSES, rows))
    )
    assert sorted_tuples(documents.fund_master(latest_df)) == [
        (7, "label 2", None, None, None, " NA", None, None)
    ]
    assert sorted_tuples(
        documents.price_history(latest_df), "item_no", "date", "nav"
    ) == [
        (0, date(2024, 6, 3), 1.5),
        (1, None, None),
        (2, date(2024, 6, 3), -1.0),
    ]


def test_reads_saved_json_files_as_response_table(spark, tmp_path):
    folder = tmp_path / "api_responses.json" / "monday"
    folder.mkdir(parents=True)
    (folder / "7_Alder Giants.json").write_text(
        json.dumps(json.loads(VALID_BODY), indent=1)
    )
    (folder / "8.json").write_text(VALID_BODY)
    (folder / "list.json").write_text('[{"schemeCode": 9}]')
    data = FundData(spark, str(tmp_path))
    assert sorted_tuples(data.price_documents, "scheme_code", "scheme_label") == [
        (7, "Alder Giants"),
        (8, None),
    ]
    assert sorted_tuples(data.catalogue, "scheme_code") == [(9,)]


def test_catalogue_derives_fund_house_and_flags_from_scheme_name(spark):
    names = ["Alder DIRECT growth", " Birch", "Cedar\xa0Fund", None]
    page = json.dumps(
        [{"schemeCode": code, "schemeName": name} for code, name in enumerate(names)]
    )
    bodies = [page, page[:-1], '{"schemeCode": 9}']
    rows = [
        response_row(index, None, body, endpoint="scheme_list")
        for index, body in enumerate(bodies)
    ]
    pages_df = documents.parse_list_responses(
        make_raw_df(spark, raw.API_RESPONSES, rows)
    )
    assert sorted_tuples(documents.scheme_catalogue(pages_df)) == [
        (0, names[0], "Alder", True, True),
        (1, names[1], "", False, False),
        (2, names[2], names[2], False, False),
        (3, None, None, False, False),
    ]


def test_parses_feed_records_from_text_file(spark, tmp_path):
    lines = [
        " Scheme Code;a;b;c;d;e",
        "A title",
        "",
        "1;2;3;4;5",
        "1;2;3;4;5;6;7",
        '12.0; - ;;"Fund ;N.A.;3-JUN-2024',
        ";;;;0;",
    ]
    (tmp_path / "nav_feed_lines.txt").write_text("\n".join(lines))
    records_df = feed.parse_feed_records(
        raw.read_raw(spark, str(tmp_path), raw.NAV_FEED_LINES)
    )
    assert [row[1:] for row in sorted_tuples(records_df)] == [
        (12, "-", "", '"Fund', None, date(2024, 6, 3)),
        (None, "", "", "", 0.0, None),
    ]


class TestStoredTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: StoredTable(
            spark, str(tmp_path), "k int, v string", col("k") % 2
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *keys: create_literal_df(
            spark, [(str(key), key) for key in keys], "v string, k int"
        )

    def test_merge_rewrites_only_affected_partitions(self, open_table, rows):
        table = open_table()
        table.replace(rows(1, 2))
        even_files = table.read([0]).inputFiles()
        table.merge(
            rows(3), lambda existing_df, new_df: existing_df.unionByName(new_df)
        )
        assert sorted_tuples(open_table().read()) == [(1, "1"), (2, "2"), (3, "3")]
        assert open_table().read([0]).inputFiles() == even_files

    def test_merge_is_idempotent_per_batch(self, open_table, rows):
        for _ in range(2):
            open_table().merge(
                rows(1),
                lambda existing_df, new_df: existing_df.unionByName(new_df),
                batch=0,
            )
        assert open_table().read().count() == 1

    def test_rejects_stale_batch_id_after_checkpoint_reset(self, open_table, rows):
        open_table().replace(rows(1), batch=5)
        with pytest.raises(ValueError, match="past batch 0"):
            open_table().merge(rows(3), lambda existing_df, new_df: new_df, batch=0)

    def test_replace_can_empty_target_partition_but_rejects_rows_outside_it(
        self, open_table, rows
    ):
        table = open_table()
        table.replace(rows(1, 2))
        with pytest.raises(ValueError, match="not being replaced"):
            table.replace(rows(4), parts=[1])
        table.replace(rows(), parts=[1])
        assert sorted_tuples(table.read(), "k") == [(2,)]

    def test_failed_write_is_not_visible_to_readers(self, open_table, rows):
        open_table().replace(rows(1))
        with pytest.raises((Py4JJavaError, PySparkException)):
            open_table().replace(
                rows(2, 3).repartition(2).filter(assert_true(col("k") < 3).isNull())
            )
        assert sorted_tuples(open_table().read(), "k") == [(1,)]

    def test_rejects_concurrent_writer(self, open_table, rows):
        first_writer = open_table()
        second_writer = open_table()
        first_writer.replace(rows(1))
        with pytest.raises(FileExistsError):
            second_writer.replace(rows(2))
        (orphaned_folder,) = open_table().superseded_folders()
        assert not any(
            orphaned_folder in file for file in open_table().read().inputFiles()
        )
