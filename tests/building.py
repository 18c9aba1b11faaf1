"""Builders for small test inputs. All funds, investors and values in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fundloom import cleaning
from fundloom.operators.columns import create_literal_df
from fundloom.sources import raw

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(day_number):
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(day_number)


def fund(code, **overrides):
    return {
        "scheme_code": code,
        "scheme_name": f"Fund {code}",
        "fund_house": "Alder",
        **overrides,
    }


def price_row(code, when, nav, **overrides):
    return {
        "scheme_code": code,
        "date": str(day(when) if isinstance(when, int) else when),
        "nav": str(nav),
        **overrides,
    }


def order(
    order_id, when=1, amount=100, kind="BUY", investor="ann", code=1, **overrides
):
    return {
        "transaction_id": order_id,
        "investor_id": investor,
        "scheme_code": code,
        "transaction_type": kind,
        "transaction_date": str(day(when) if isinstance(when, int) else when),
        "amount": str(amount),
        **overrides,
    }


def document(*prices, **meta):
    """Build a JSON price payload from (day-first date, price) pairs."""
    return json.dumps(
        {
            "meta": meta,
            "data": [{"date": nav_date, "nav": nav} for nav_date, nav in prices],
        }
    )


def response_row(response_id, code, body, hour=0, status=200, endpoint="nav"):
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "scheme_code": code,
        "scheme_label": f"label {response_id}",
        "fetched_at": datetime(2024, 6, 1, hour),
        "http_status": status,
        "body": body,
    }


def arrow_table(table, rows, first_row_no=1):
    """Build an Arrow table with a raw table's schema; omitted columns without a default are null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, table.schema.split(", "))
        ]
    )
    numbered_rows = [
        {"row_no": first_row_no + index, "load_date": day(1), **row}
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_raw_df(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows))


def write_raw_tables(folder, **rows_by_table):
    """Write all raw tables to `folder` as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in raw.ALL_TABLES:
        pq.write_table(
            arrow_table(table, rows_by_table.get(table.name, [])),
            f"{folder}/{table.name}.parquet",
        )
    return str(folder)


def make_orders_df(spark, rows):
    return cleaning.ORDER_RULES.clean(make_raw_df(spark, raw.FUND_TRANSACTIONS, rows))


def make_funds_df(spark, rows):
    return cleaning.clean_funds(make_raw_df(spark, raw.FUND_MASTER, rows))


def make_prices_df(spark, rows):
    """Build a DataFrame of observed prices from (code, date, price) tuples."""
    return create_literal_df(spark, rows, "amfi_code bigint, date date, nav double")


def sorted_tuples(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def count_rows_written(folder):
    """Count the rows in all change files written by the stored tables under `folder`."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(folder).glob("**/change-*/**/part-*.parquet")
    )
