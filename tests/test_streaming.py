"""Tests for the streaming jobs, covering restarts between input batches and recovery from mid-batch failures."""

import os
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundloom.functions.dates import date_key
from fundloom.streaming import prices
from tests.building import (
    arrow_table,
    day,
    document,
    order,
    price_row,
    response_row,
    count_rows_written,
    sorted_tuples,
)

LONG_HISTORY = [
    price_row(code, day_number, 10) for code in range(40) for day_number in range(200)
]


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Return a function that writes one Parquet file per input and runs a new job instance to completion.

    Later files get older modification times, which must not affect the result. With `fail_once`, the job
    first fails after writing the batch but before committing it to the checkpoint, and is then restarted.
    """
    configure({"spark.sql.shuffle.partitions": "2"})
    file_counter = count(1)

    def run(job_class, *inputs, fail_once=False):
        file_number = next(file_counter)
        job = job_class(spark, f"{tmp_path}/out")
        for table, rows in zip(job.inputs, inputs):
            (tmp_path / table.name).mkdir(exist_ok=True)
            file_path = tmp_path / table.name / f"{file_number}.parquet"
            pq.write_table(arrow_table(table, rows, 100_000 * file_number), file_path)
            os.utime(file_path, (0, 1.7e9 / file_number))
        if fail_once:
            job._take_in = partial(store_then_die, job._take_in)
            with pytest.raises(StreamingQueryException, match="killed"):
                job.start(str(tmp_path)).awaitTermination()
            job = job_class(spark, f"{tmp_path}/out")
        job.start(str(tmp_path)).awaitTermination()
        return job

    return run


def store_then_die(take_in, rows, batch):
    take_in(rows, batch)
    raise RuntimeError("killed")


def test_newer_documents_take_precedence_regardless_of_arrival_order(deliver):
    newer = document(("2-1-2024", "0"), ("3-1-2024", "31"), ("3-1-2024", "32"))
    older = document(("2-1-2024", "20"), ("3-1-2024", "30"))
    deliver(
        prices.DocumentPrices,
        [response_row(1, 7, newer, hour=9), response_row(2, 7, newer[:-1])],
    )
    job = deliver(
        prices.DocumentPrices,
        [response_row(3, 7, older, hour=8), response_row(4, 8, older, status=500)],
        fail_once=True,
    )
    assert sorted_tuples(job.read()) == [(7, day(2), 20.0, 3), (7, day(3), 31.0, 1)]
    assert sorted_tuples(job.skipped.read(), "response_id", "problem") == [
        (2, "malformed"),
        (4, "failed"),
    ]


def test_latest_price_is_updated_by_corrections_but_not_by_late_data(deliver):
    def make_line_rows(*lines):
        return [{"line_text": line} for line in lines]

    deliver(
        prices.LatestPrices,
        make_line_rows(
            "1;;;A;10;2-Jan-2024", "2;;;B;20;2-Jan-2024", "3;;;C;30;2-Jan-2024"
        ),
    )
    updates = make_line_rows(
        "1;;;A2;11;2-Jan-2024", "2;;;B2;19;1-Jan-2024", "3;;;C;0;3-Jan-2024"
    )
    assert sorted_tuples(
        deliver(prices.LatestPrices, updates, fail_once=True).read()
    ) == [
        (1, "A2", 11.0, day(2), 2),
        (2, "B", 20.0, day(2), 2),
        (3, "C", 30.0, day(2), 1),
    ]


def test_late_prices_insert_update_and_delete_alerts(deliver):
    def read_alerts(job):
        return [
            (code, nav, previous_nav)
            for code, _, nav, _, previous_nav, _ in sorted_tuples(job.read())
        ]

    initial_rows = [
        price_row(code, day_number, nav)
        for code in (1, 2)
        for day_number, nav in ((1, 100), (100, 119))
    ]
    initial_rows += [
        price_row(3, 1, "1.1"),
        price_row(3, 2, "1.21"),
        price_row(4, 100, 50),
    ]
    assert read_alerts(deliver(prices.JumpAlerts, initial_rows)) == [
        (1, 119.0, 100.0),
        (2, 119.0, 100.0),
    ]
    late_rows = [
        price_row(1, 50, 109),
        price_row(2, 50, 105),
        price_row(3, 200, 2),
        price_row(4, 50, 10),
        price_row(4, 100, 10),
    ]
    assert read_alerts(deliver(prices.JumpAlerts, late_rows, fail_once=True)) == [
        (2, 119.0, 105.0),
        (3, 2.0, 1.21),
        (4, 50.0, 10.0),
    ]


def test_missing_row_numbers_fail_the_job(deliver):
    with pytest.raises(StreamingQueryException, match="rows without row_no"):
        deliver(prices.JumpAlerts, [price_row(1, 1, 10, row_no=None)])


def test_new_document_does_not_rewrite_other_funds(deliver, tmp_path):
    body = document(*[(f"{day_number}-1-2024", "10") for day_number in range(1, 31)])
    deliver(
        prices.DocumentPrices, [response_row(code, code, body) for code in range(50)]
    )
    deliver(prices.DocumentPrices, [response_row(99, 1, body, hour=1)])
    assert count_rows_written(tmp_path) == 51 * 30
