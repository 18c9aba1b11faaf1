"""Table and column profiling on raw values, with no prior trimming or parsing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from fundloom.functions import cells
from fundloom.operators.columns import create_literal_df, union_by_name

_DOMAIN_COLUMNS = ("fund_house", "scheme_type", "scheme_category")


def table_size(rows: DataFrame) -> DataFrame:
    """Return a single row with `row_count`, `column_count` and `null_cells`."""
    return rows.agg(
        F.count("*").alias("row_count"),
        lit(len(rows.columns)).alias("column_count"),
        zeroifnull(F.sum(_row_null_count(rows))).alias("null_cells"),
    )


def table_profile(rows: DataFrame) -> DataFrame:
    """Return a single row with the table's size, `duplicate_rows` (excluding first occurrences) and `columns`.

    Each entry in `columns` has a `name`, `inferred_type` and `null_count`. The table is scanned twice,
    but rows are compared by a 128-bit hash, so no cell values are shuffled.
    """
    quoted_names = [cells.quoted(name) for name in rows.columns]
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    hashes_df = rows.select(
        *(
            xxhash64(lit(salt), *quoted_names, *map(isnull, quoted_names))
            for salt in range(2)
        )
    )
    distinct_count = hashes_df.toDF("high", "low").distinct().agg(F.count("*")).scalar()

    def describe_column(name: str) -> Column:
        column = col(cells.quoted(name))
        inferred_type = _inferred_type(F.count(column), F.count(cells.number(name)))
        return struct(
            lit(name).alias("name"),
            inferred_type,
            count_if(column.isNull()).alias("null_count"),
        )

    return rows.agg(
        F.count("*").alias("row_count"),
        lit(len(quoted_names)).alias("column_count"),
        (F.count("*") - distinct_count).alias("duplicate_rows"),
        zeroifnull(F.sum(_row_null_count(rows))).alias("null_cells"),
        array(*map(describe_column, rows.columns)).alias("columns"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, distinct and numeric counts for every column, scanning each table once.

    Cells are pre-aggregated by value, so each column is distributed across all tasks and each
    distinct value is parsed only once.
    """
    unpivoted_df = union_by_name(
        [
            _unpivot_cells(df, df.columns).withColumn("table_name", lit(name))
            for name, df in tables.items()
        ]
    )
    keys = ["table_name", "column_name"]
    aggregations = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(isnull("column_value"), col("count"))),
        "distinct_count": F.count("column_value"),
        "numeric_count": F.sum(
            when(cells.number("column_value").isNotNull(), col("count"))
        ),
    }
    value_counts_df = unpivoted_df.groupBy(*keys, "column_value").count()
    profile_df = value_counts_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )

    table_columns = [
        (name, column) for name, df in tables.items() for column in df.columns
    ]
    columns_df = create_literal_df(
        unpivoted_df.sparkSession,
        table_columns,
        "table_name string, column_name string",
    )
    inferred_type = _inferred_type(
        col("row_count") - col("null_count"), col("numeric_count")
    )
    return (
        columns_df.join(profile_df, keys, "left")
        .fillna(0)
        .select(*keys, inferred_type, *aggregations)
    )


def risk_columns(master_df: DataFrame) -> list[str]:
    """Return the column names that contain "risk", ignoring case."""
    return [name for name in master_df.columns if "risk" in name.lower()]


def domain_profile(master_df: DataFrame) -> DataFrame:
    """Count the rows for each fund house, scheme type, category and risk value in a fund master."""
    column_names = [
        name for name in _DOMAIN_COLUMNS if name in master_df.columns
    ] + risk_columns(master_df)
    return (
        _unpivot_cells(master_df, column_names)
        .dropna()
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("row_count"))
    )


def preview(rows: DataFrame, count: int = 5) -> list[str]:
    """Return the first `count` rows as JSON strings, without a full table scan."""
    return [
        row
        for (row,) in rows.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).take(count)
    ]


def _inferred_type(non_null_count: Column, numeric_count: Column) -> Column:
    type_name = (
        when(non_null_count == 0, "empty")
        .when(numeric_count == non_null_count, "number")
        .otherwise("text")
    )
    return type_name.alias("inferred_type")


def _unpivot_cells(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
    if not column_names:
        return create_literal_df(
            rows.sparkSession, [], "column_name string, column_value string"
        )
    strings_df = rows.select(
        *(col(cells.quoted(name)).cast("string").alias(name) for name in column_names)
    )
    return strings_df.unpivot([], None, "column_name", "column_value")


def _row_null_count(rows: DataFrame) -> Column:
    return F.expr(
        " + ".join(
            ["0", *(f"int({cells.quoted(name)} IS NULL)" for name in rows.columns)]
        )
    )
