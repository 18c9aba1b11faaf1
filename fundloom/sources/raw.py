"""Raw table schemas, and functions to locate and read the tables in a landing folder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    row_number,
    url_decode,
    when,
    xxhash64,
)

from fundloom.functions import cells
from fundloom.operators.columns import nullify_missing_markers, union_by_name
from fundloom.sources import files
from fundloom.sources.csv import inputs_are_single_line, read_csv

# Ingestion metadata: the row's position in its source (the only ordering used to pick a "first" row) and its load date.
LANDING_COLUMNS = {"row_no": "bigint", "load_date": "date"}

# A generated `row_no` uses 30 bits for the input split and, like `monotonically_increasing_id`, 33 for the row.
_MAX_SPLITS = 2**30
_ROWS_PER_TASK = 2**33


class MissingColumnsError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True, eq=False)
class RawTable:
    """A raw table definition. `scheme_code` is a bigint; other columns are strings unless listed in `types`."""

    name: str
    file_stem: str
    columns: Sequence[str]
    optional: Sequence[str] = ()
    ordered: bool = False
    types: Mapping[str, str] = field(default_factory=dict)
    formats: Sequence[str] = ("parquet", "csv")

    def type_of(self, column: str) -> str:
        """Return the declared data type of a column."""
        return {"scheme_code": "bigint", **LANDING_COLUMNS, **self.types}.get(
            column, "string"
        )

    @property
    def order(self) -> str:
        """The column that defines arrival order, for tables that can be streamed."""
        return "row_no" if self.ordered else "response_id"

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string, for readers that cannot infer it."""
        column_names = [*self.columns, *(LANDING_COLUMNS if self.ordered else ())]
        return ", ".join(f"{name} {self.type_of(name)}" for name in column_names)


PRICE_TEXT_COLUMNS = (
    "scheme_label",
    "scheme_name",
    "fund_house",
    "scheme_type",
    "scheme_category",
)
PERFORMANCE_MEASURES = (
    "latest_nav",
    "first_nav",
    "one_year_return_percent",
    "three_year_return_percent",
    "total_return_percent",
    "expense_ratio",
)

FUND_MASTER = RawTable(
    "fund_master",
    "01_fund_master",
    (
        "scheme_code",
        "scheme_label",
        "fund_house",
        "scheme_type",
        "scheme_category",
        "scheme_name",
        "isin_growth",
        "isin_div_reinvestment",
    ),
    ordered=True,
)
NAV_HISTORY = RawTable(
    "nav_history",
    "02_nav_history",
    ("scheme_code", *PRICE_TEXT_COLUMNS, "date", "nav"),
    optional=PRICE_TEXT_COLUMNS,
    ordered=True,
)
HOUSE_AUM = RawTable(
    "house_aum", "03_aum_by_fund_house", ("fund_house", "aum_crore", "month")
)
MONTHLY_SIP = RawTable(
    "monthly_sip",
    "04_monthly_sip",
    ("month", "sip_contribution_crore", "sip_accounts_lakh"),
)
CATEGORY_INFLOWS = RawTable(
    "category_inflows",
    "05_category_inflows",
    (
        "scheme_category",
        "month",
        "gross_inflow_crore",
        "gross_outflow_crore",
        "net_inflow_crore",
    ),
)
FOLIO_COUNTS = RawTable(
    "folio_counts",
    "06_folio_count",
    ("scheme_code", "scheme_name", "fund_house", "folio_count", "month"),
)
SCHEME_PERFORMANCE = RawTable(
    "scheme_performance",
    "07_scheme_performance",
    ("scheme_code", *PERFORMANCE_MEASURES),
    optional=("expense_ratio",),
    ordered=True,
)
FUND_TRANSACTIONS = RawTable(
    "fund_transactions",
    "08_transactions",
    (
        "transaction_id",
        "investor_id",
        "scheme_code",
        "transaction_type",
        "transaction_date",
        "amount",
        "kyc_status",
        "state",
    ),
    optional=("kyc_status", "state"),
    ordered=True,
)
FUND_HOLDINGS = RawTable(
    "fund_holdings",
    "09_holdings",
    ("scheme_code", "scheme_name", "stock_name", "sector", "holding_percent"),
)
FUND_BENCHMARKS = RawTable(
    "fund_benchmarks",
    "10_benchmark",
    (
        "scheme_code",
        "scheme_name",
        "benchmark",
        "benchmark_return_1y_percent",
        "benchmark_return_3y_percent",
    ),
    ordered=True,
)
API_RESPONSES = RawTable(
    "api_responses",
    "api_responses",
    (
        "response_id",
        "endpoint",
        "scheme_code",
        "scheme_label",
        "fetched_at",
        "http_status",
        "body",
    ),
    types={"response_id": "bigint", "fetched_at": "timestamp", "http_status": "int"},
    formats=("parquet", "csv", "json"),
)
NAV_FEED_LINES = RawTable(
    "nav_feed_lines",
    "nav_feed_lines",
    ("file_name", "line_text"),
    optional=("file_name",),
    ordered=True,
    formats=("parquet", "csv", "txt"),
)
FUND_ACTIONS = RawTable(
    "fund_actions",
    "fund_actions",
    (
        "scheme_code",
        "action_type",
        "ex_date",
        "payout_per_unit",
        "old_face_value",
        "new_face_value",
    ),
    ordered=True,
)

FILE_TABLES = (
    FUND_MASTER,
    NAV_HISTORY,
    HOUSE_AUM,
    MONTHLY_SIP,
    CATEGORY_INFLOWS,
    FOLIO_COUNTS,
    SCHEME_PERFORMANCE,
    FUND_TRANSACTIONS,
    FUND_HOLDINGS,
    FUND_BENCHMARKS,
)
# These have one row per price or order, and are many times larger as plain text than in storage.
LARGE_TABLES = (NAV_HISTORY, FUND_TRANSACTIONS)
ALL_TABLES = (*FILE_TABLES, API_RESPONSES, NAV_FEED_LINES, FUND_ACTIONS)


def csv_location(folder: str, table: RawTable) -> str:
    """Return the CSV output path where downstream jobs look for a raw table."""
    return f"{folder}/{table.file_stem}.csv"


def locate(spark: SparkSession, folder: str, table: RawTable) -> str | None:
    """Find the table's file or folder by table name or file stem. Return None if it does not exist."""
    stems = table.name, table.file_stem
    candidates = (
        f"{folder}/{stem}.{suffix}" for suffix in table.formats for stem in stems
    )
    return next(
        (location for location in candidates if files.exists(spark, location)), None
    )


def read_landed(spark: SparkSession, folder: str, table: RawTable) -> DataFrame:
    """Read the table as is, without applying its declared schema."""
    return _read_files(spark, _require_table_location(spark, folder, table))


def read_raw(
    spark: SparkSession,
    folder: str,
    table: RawTable,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read the table with its declared columns first, cast to their declared types.

    Missing optional columns are filled from `defaults`, or with null; undeclared columns pass
    through. If an ordered table has no `row_no`, it is taken from the `item_no` of ingested
    prices, or else generated from the row's position in the files.
    """
    return _read_with_declared_schema(
        spark, _require_table_location(spark, folder, table), table, defaults or {}
    )


def read_deliveries(
    spark: SparkSession, locations: Sequence[str], table: RawTable
) -> DataFrame:
    """Read deliveries with differing headers and union them by column name.

    Pass `locations` oldest first: rows without a `row_no` are numbered in that order.
    """
    max_splits = _MAX_SPLITS // len(locations)
    return union_by_name(
        [
            _read_with_declared_schema(spark, location, table, {}, index * max_splits)
            for index, location in enumerate(locations)
        ]
    )


def try_cast_column(name: str, source_type: str, target_type: str) -> Column:
    """Cast a column from `source_type` to `target_type`, returning null where the cast fails."""
    if source_type == "string" and target_type in ("int", "bigint"):
        return cells.whole_number(name).try_cast(target_type)
    return col(name).try_cast(target_type)


def source_cells(raw_df: DataFrame) -> DataFrame:
    """Drop the ingestion metadata columns and replace missing-value markers with null."""
    return nullify_missing_markers(raw_df.drop(*LANDING_COLUMNS))


def _require_table_location(spark: SparkSession, folder: str, table: RawTable) -> str:
    location = locate(spark, folder, table)
    if location is None:
        raise FileNotFoundError(f"No {table.name} table in {folder}")
    return location


def _read_files(spark: SparkSession, location: str) -> DataFrame:
    if location.endswith(".txt"):
        return spark.read.text(location).select(
            "_metadata.file_name", col("value").alias("line_text")
        )
    if location.endswith(".json"):
        return _read_downloads(spark, location)
    if location.endswith(".parquet"):
        return spark.read.parquet(location)
    return read_csv(spark, location, inputs_are_single_line(spark))


def _read_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read downloaded response bodies as API response rows.

    Files named `<code>.json` or `<code>_<label>.json` are price documents; all others are scheme list pages.
    """
    file_name = url_decode(regexp_replace("_metadata.file_name", r"\+", "%2B"))
    code, label = (
        nullif(regexp_extract(file_name, r"^(\d+)(?:_(.*))?\.json$", group), lit(""))
        for group in (1, 2)
    )
    return spark.read.text(location, wholetext=True, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        when(code.isNull(), "scheme_list").otherwise("nav").alias("endpoint"),
        code.alias("scheme_code"),
        label.alias("scheme_label"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def _read_with_declared_schema(
    spark: SparkSession,
    location: str,
    table: RawTable,
    defaults: Mapping[str, Column],
    split_offset: int = 0,
) -> DataFrame:
    df = _read_files(spark, location)
    source_types = dict(df.dtypes)
    missing_columns = [name for name in table.columns if name not in source_types]
    if missing_required := [
        name for name in missing_columns if name not in table.optional
    ]:
        raise MissingColumnsError(
            f"{location} lacks the columns {', '.join(missing_required)}"
        )
    if table.ordered and "row_no" not in source_types:
        if "item_no" in source_types:
            df = df.withColumnRenamed("item_no", "row_no")
        else:
            df = _with_file_order(df, location, split_offset)

    cast_exprs = {
        name: defaults.get(name, lit(None)).cast(table.type_of(name))
        for name in missing_columns
    }
    for name, dtype in df.dtypes:
        if (
            name in table.columns or name in LANDING_COLUMNS
        ) and dtype != table.type_of(name):
            cast_exprs[name] = try_cast_column(name, dtype, table.type_of(name))
    extra_columns = [
        cells.quoted(name) for name in df.columns if name not in table.columns
    ]
    return (df.withColumns(cast_exprs) if cast_exprs else df).selectExpr(
        *table.columns, *extra_columns
    )


def _with_file_order(df: DataFrame, location: str, split_offset: int) -> DataFrame:
    """Add a monotonically increasing `row_no`, ordered by file path and then by position in the file.

    Spark does not assign input splits in file order, so they are numbered explicitly. The broadcast
    is bounded by the number of splits, which Spark already holds in memory to plan the scan.
    """
    spark = df.sparkSession
    split_columns = ["_metadata.file_path", "_metadata.file_block_start"]
    if location.endswith((".parquet", ".txt")) or inputs_are_single_line(spark):
        splits_df = df.select(*split_columns).distinct()
    else:
        splits_df = (
            spark.read.format("binaryFile").load(location).select(*split_columns)
        )
    numbered_splits_df = splits_df.withColumn(
        "_split_no",
        row_number().over(Window.orderBy(*splits_df.columns)) + split_offset,
    )
    return (
        df.select(
            "*",
            *split_columns,
            (monotonically_increasing_id() % _ROWS_PER_TASK).alias("row_no"),
        )
        .join(broadcast(numbered_splits_df), splits_df.columns)
        .withColumn("row_no", col("_split_no") * _ROWS_PER_TASK + col("row_no"))
        .drop(*numbered_splits_df.columns)
    )
