"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.llm import arrays
from fundloom.operators.joins import skew_safe_join
from fundloom.runtime import (
    disposable_scratch,
    release_finished_queries,
    scratch_folder,
)
from fundloom.sources import files

Columns = Mapping[str, np.ndarray | pa.Array]
TextKernel = Callable[[pa.Array], Columns]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 << 20
_CHUNK_BYTES = 1_200_000

# Small row groups keep write buffers small and let downstream scans split the files evenly. The
# tables hold mostly hashes and texts, which do not benefit from dictionary encoding.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "compression": "snappy",
}
_COMPACT_WRITE_OPTIONS = {
    **_SCRATCH_WRITE_OPTIONS,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 repaired so that Arrow accepts it."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets it. This does not affect results."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def with_text_columns(
    documents: DataFrame,
    kernel: TextKernel,
    schema_ddl: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in `schema_ddl`, computed by a `kernel` that returns one row per text.

    The kernel receives complete texts in chunks of about `chunk_bytes`. Only the text column leaves the JVM.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(kernel(texts[chunk]), arrow_schema)
            for chunk in _iter_chunks(texts, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    limit_arrow_batch_size(documents.sparkSession)
    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    result_column = _unique_column_name("results", documents)
    with_results = documents.withColumn(
        result_column, apply_kernel.asNondeterministic()(sanitized_text())
    )
    return with_results.withColumns(
        {name: col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def explode_texts(
    documents: DataFrame, keys: list[str], kernel: TextKernel, schema_ddl: str
) -> DataFrame:
    """Return zero or more rows per text, with its `keys` and the `schema_ddl` columns computed by `kernel`.

    The kernel must also return `row`, the index of each result's source text within the kernel's input.
    """
    projected = documents.select(*keys, sanitized_text().alias("text"))
    spark_schema = StructType(
        [*projected.schema.fields[:-1], *StructType.fromDDL(schema_ddl).fields]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch["text"], _CHUNK_BYTES):
                results = kernel(batch["text"][chunk])
                key_columns = {
                    name: batch[name][chunk].take(results["row"]) for name in keys
                }
                yield _to_record_batch({**key_columns, **results}, arrow_schema)

    limit_arrow_batch_size(documents.sparkSession)
    return projected.mapInArrow(explode_batches, spark_schema)


def join_on_expressions(
    rows: DataFrame, keys: Mapping[str, Column], lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup` to `rows`. `keys` maps each `lookup` join key to an expression on `rows`."""
    aliases = {name: _unique_column_name(name, rows) for name in keys}
    keyed = rows.withColumns(
        {aliases[name]: expression for name, expression in keys.items()}
    )
    keyed = keyed.drop(*(name for name in lookup.columns if name not in keys))
    return skew_safe_join(
        keyed, lookup.withColumnsRenamed(aliases), list(aliases.values()), how
    ).drop(*aliases.values())


def stored(rows: DataFrame, purpose: str, compact: bool = False) -> DataFrame:
    """Materialize `rows` as a table in shared scratch storage, so that it survives executor loss.

    Setting `compact` uses stronger compression, which saves disk space but takes slightly longer.
    """
    return _written(rows, scratch_folder(rows.sparkSession, purpose), compact)


@contextmanager
def stored_for_now(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary scratch table, and delete only that table on exit."""
    location = scratch_folder(rows.sparkSession, purpose)
    try:
        yield _written(rows, location)
    finally:
        filesystem, path = files.resolve_hadoop_path(rows.sparkSession, location)
        filesystem.delete(path, True)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch tables it created."""
    location = scratch_folder(spark, purpose)
    with disposable_scratch(spark):
        return _written(compute(), location)


def _written(rows: DataFrame, location: str, compact: bool = False) -> DataFrame:
    rows.write.options(
        **(_COMPACT_WRITE_OPTIONS if compact else _SCRATCH_WRITE_OPTIONS)
    ).parquet(location)
    release_finished_queries(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _iter_chunks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    yield from arrays.chunk_slices(pc.binary_length(texts).to_numpy(), max_bytes)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _unique_column_name(prefix: str, rows: DataFrame) -> str:
    """Return a name that avoids collisions by being longer than every column name in `rows`."""
    return prefix + "_" * max(map(len, rows.columns))
