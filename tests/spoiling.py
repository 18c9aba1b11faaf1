"""Generate deliberately corrupted, reordered and skewed copies of the sample tables for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from fundloom.sources import raw

_PRESERVED_COLUMNS = {
    "row_no",
    "load_date",
    "response_id",
    "endpoint",
    "fetched_at",
    "body",
    "file_name",
    "line_text",
}
_EDGE_CASE_CELLS = (
    " ",
    "\t{}\N{IDEOGRAPHIC SPACE}",
    "{}\n",
    "~{}",
    "{}é",
    " NA ",
    " None",
    "\N{GRINNING FACE}",
    "1e1",
    ".5",
    "0.005",
    "2024-02",
    "2024-02-29",
    "2024-02-29 24:00:00",
    "1677-12-31",
)


def write_corrupted_copy(source_dir, target_dir):
    """Write corrupted copies of the raw tables in `source_dir` to `target_dir` and return the target path."""
    rng = random.Random(9)
    for table in raw.ALL_TABLES:
        source_table = pq.read_table(f"{source_dir}/{table.name}.parquet")
        rows = source_table.to_pylist()
        if table is raw.FUND_TRANSACTIONS:
            _skew_orders(rows, rng)
        if table.ordered:
            for row, row_no in zip(
                rows, rng.sample(range(-len(rows), len(rows)), len(rows))
            ):
                row["row_no"] = row_no
        for row in rows:
            for column in [
                column
                for column in row
                if column not in _PRESERVED_COLUMNS and rng.random() < 0.05
            ]:
                edge_case = (
                    rng.choice(_EDGE_CASE_CELLS).format(row[column])
                    if isinstance(row[column], str)
                    else None
                )
                row[column] = rng.choice([None, edge_case, rng.choice(rows)[column]])
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            f"{target_dir}/{table.name}.parquet",
            row_group_size=9000,
        )
    return str(target_dir)


def _skew_orders(rows, rng):
    """Skew keys in place: one hot account, several pooled accounts and a few IDs duplicated thousands of times."""
    hot_scheme_code = rows[0]["scheme_code"]
    for row in rows:
        random_value = rng.random()
        if random_value < 0.03:
            row.update(investor_id="busy", scheme_code=hot_scheme_code)
            if random_value < 0.01:
                row["transaction_date"] = "2025-06-02"
        elif random_value < 0.1:
            row["investor_id"] = f"pool {rng.randrange(7)}"
        elif random_value < 0.4:
            row["transaction_id"] = f"resent {rng.randrange(3)}"
