"""Read and write UTF-8 CSV with a header, preserving whitespace, quotes, delimiters and newlines in values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, concat, isnotnull, lit

from fundloom.functions import cells
from fundloom.sources import files

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CORRUPT_RECORD_COLUMN = "_misfit_line"

# Multiline CSV is not splittable, so cap each output file at a size that a single task can read.
_ROWS_PER_FILE = 2_000_000

# On a local or mounted filesystem, Hadoop writes a hidden checksum file per output file and may fork a process
# to set each file's permissions. With many small files, this overhead exceeds the cost of writing the data.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Session config key that callers set to declare that every CSV input has one record per line.
SINGLE_LINE_SETTING = "spark.fundloom.csv.singleLine"


class MissingHeaderError(ValueError):
    """Raised when a CSV input has no header row."""


def write_csv(
    rows: DataFrame,
    location: str,
    folder_per: str | None = None,
    compressed: bool = False,
) -> None:
    """Overwrite `location` with CSV files, optionally partitioned by the `folder_per` column.

    With `compressed`, files are gzipped and end in `.csv.gz`. They are read the same way as uncompressed files.
    """
    files.require_replaceable(rows.sparkSession, location)
    writer = rows.write.options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )
    if folder_per:
        writer = writer.partitionBy(folder_per).options(**_NO_CHECKSUM_OPTIONS)
    writer.csv(location, mode="overwrite", compression="gzip" if compressed else None)


def read_csv(
    spark: SparkSession, location: str, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory as string columns, taking column names from the header.

    The read fails if headers differ between files; columns are never matched by position. Rows with too few
    fields are padded with nulls. Rows with too many fields raise an error when all columns are read.

    By default, quoted values may span lines, the line separator is detected from the header, and each file is
    read by one task. With `single_line`, any line break ends a record, blank lines are skipped, and files are
    split across tasks. The result never depends on file size or split size.
    """
    if not files.exists(spark, location):
        raise FileNotFoundError(f"No CSV at {location}")
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=not single_line, enforceSchema=False
    )
    schema = reader.csv(location).schema
    if not schema.names:
        raise MissingHeaderError(f"No header in {location}")

    has_extra_fields = isnotnull(_CORRUPT_RECORD_COLUMN) & isnotnull(
        cells.quoted(schema.names[-1])
    )
    df = reader.csv(
        location,
        schema.add(_CORRUPT_RECORD_COLUMN, "string"),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    error_message = concat(
        lit(f"Too many cells in {location}: "), _CORRUPT_RECORD_COLUMN
    )
    return df.filter(assert_true(~has_extra_fields, error_message).isNull()).drop(
        _CORRUPT_RECORD_COLUMN
    )


def inputs_are_single_line(spark: SparkSession) -> bool:
    """Return whether the session config declares that raw CSV inputs have no multiline values."""
    return spark.conf.get(SINGLE_LINE_SETTING, "false").lower() == "true"
