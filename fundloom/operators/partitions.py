"""Partition counts that scale with the data, for stages whose memory use far exceeds their input size.

Adaptive query execution coalesces partitions by compressed size, ignoring downstream sorts and
hash tables. It does not override an explicit partition count passed to `repartition`.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fundloom.sources import files

_FILE_BYTES_PER_TASK = 8 << 20
_ROWS_PER_TASK = 1 << 19


def num_partitions_for(rows: DataFrame) -> int:
    """Return a partition count of one per 8 MiB of input files, and at least one per core.

    Falls back to the session's shuffle partition count if `rows` has no input files.
    """
    spark = rows.sparkSession
    input_uris = rows.inputFiles()
    if not input_uris:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = sum(files.size(spark, unquote(uri)) for uri in input_uris)
    return max(
        total_bytes // _FILE_BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )


def num_partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a partition count of about one per half million narrow rows, and at least one per core."""
    return max(rows // _ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism)
