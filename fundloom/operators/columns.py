"""Column and schema utilities for DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.functions import cells


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a pushdown barrier so downstream filters do not recompute expensive columns.

    Spark pushes a filter below a projection by inlining the projected expression, so a parsed
    column that is used in two predicates and then selected is parsed three times. Filters are not
    pushed through a generator, and this one yields exactly one row per input row.
    """
    other_columns = [cells.quoted(name) for name in df.columns if name not in columns]
    barrier_expr = f"inline(array(struct({', '.join(map(cells.quoted, columns))})))"
    return df.selectExpr(*other_columns, barrier_expr).selectExpr(
        *map(cells.quoted, df.columns)
    )


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    return df.withColumns({name: cells.as_read(name) for name in string_columns(df)})


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return union_by_name(tables[:middle]).unionByName(
        union_by_name(tables[middle:]), allowMissingColumns=True
    )


def conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select and cast columns by name to match a DDL schema (`name type, ...`)."""
    schema = StructType.fromDDL(schema_ddl)
    return df.selectExpr(
        *(f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as statuses or counts, without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
