"""Cleaning rules and transformations for the ten raw tables.

Every table goes through the same steps: parse its columns, drop invalid rows, then deduplicate.
Validation runs first, so an invalid earlier duplicate never displaces a valid later one. Columns
not covered by the rules are trimmed, have their null markers replaced, and are passed through.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    first,
    isnotnull,
    isnull,
    min_by,
    struct,
    upper,
    when,
    xxhash64,
)

from fundloom.functions import cells, funds
from fundloom.operators.columns import (
    prevent_filter_pushdown,
    union_by_name,
    string_columns,
)
from fundloom.operators.dedup import keep_first
from fundloom.operators.joins import split_by_bloom_filter
from fundloom.operators.partitions import num_partitions_for
from fundloom.operators.timeseries import (
    forward_fill_days,
    fill_nulls,
    cumulative_window,
)
from fundloom.runtime import materialize_with_stats
from fundloom.sources import raw


@dataclass(frozen=True)
class CleaningRules:
    """Parsing, validation and deduplication rules for one table.

    `readers` maps non-string columns to their parsers. A row is valid if its `required` columns
    are not null and its `positive` columns are greater than 0. The first valid row per `key` is kept;
    without a key, only exact duplicates are removed.
    """

    readers: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    required: Sequence[str] = ()
    positive: Sequence[str] = ()
    key: Sequence[str] = ()

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse the columns of every raw row and rename `scheme_code` to `amfi_code`."""
        return self._read_untested(self._read_tested(df))

    def is_valid(self) -> Column:
        """Return the validation predicate for parsed rows. It never evaluates to null."""
        not_null_checks = [
            f"{name} IS NOT NULL" for name in (*self.required, *self.positive)
        ]
        return expr(
            " AND ".join([*not_null_checks, *(f"{name} > 0" for name in self.positive)])
        )

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the parsed, valid rows without deduplicating. Supports streaming DataFrames."""
        return self.typed(df).filter(self.is_valid())

    def clean(self, df: DataFrame) -> DataFrame:
        """Return the valid rows, deduplicated. Keyed tables retain their landing columns."""
        if self.key:
            valid_df = self._read_tested(df).filter(self.is_valid())
            return self._read_untested(keep_first(valid_df, self.key, ["row_no"]))
        return drop_landing_columns(self.valid(df)).distinct()

    def clean_in_bulk(self, df: DataFrame) -> DataFrame:
        """Return the same result as `clean`, optimized for large tables with mostly unique keys.

        Eagerly counts the keys, then sorts and shuffles full rows only for keys that may be duplicated.
        """
        keyed_df = df.withColumnRenamed("scheme_code", "amfi_code")
        string_cols = string_columns(keyed_df)
        key_exprs = {
            f"_key_{name}": self._reading(name) if name in string_cols else col(name)
            for name in self.key
        }
        keyed_df = prevent_filter_pushdown(
            keyed_df.withColumns(key_exprs), list(key_exprs)
        )
        duplicate_keys_df = materialize_with_stats(
            keyed_df.groupBy(*key_exprs).count().filter("count > 1").drop("count")
        )
        possible_duplicates_df, unique_df = (
            split_df.drop(*key_exprs)
            for split_df in split_by_bloom_filter(
                keyed_df, duplicate_keys_df, list(key_exprs)
            )
        )
        return self.valid(unique_df).union(self.clean(possible_duplicates_df))

    def _read_tested(self, df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed("scheme_code", "amfi_code")
        # Block pushdown only for columns that need parsing, so filters on the others still reach the scan.
        cols_to_parse = [
            name
            for name in string_columns(df)
            if name in (*self.required, *self.positive)
        ]
        return (
            prevent_filter_pushdown(self._read(df, cols_to_parse), cols_to_parse)
            if cols_to_parse
            else df
        )

    def _read_untested(self, df: DataFrame) -> DataFrame:
        return self._read(df, set(df.columns).difference(self.required, self.positive))

    def _read(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        parse_exprs = {
            name: self._reading(name) for name in string_columns(df) if name in columns
        }
        return df.withColumns(parse_exprs) if parse_exprs else df

    def _reading(self, name: str) -> Column:
        return self.readers.get(name, cells.tidied)(name)


FUND_RULES = CleaningRules(required=["amfi_code"], key=["amfi_code"])
PRICE_RULES = CleaningRules(
    readers={"date": cells.iso_date, "nav": cells.number},
    required=["amfi_code", "date"],
    positive=["nav"],
    key=["amfi_code", "date"],
)
HOUSE_AUM_RULES = CleaningRules(
    readers={"month": cells.iso_month, "aum_crore": cells.number},
    required=["fund_house", "month"],
    positive=["aum_crore"],
)
MONTHLY_SIP_RULES = CleaningRules(
    readers={
        "month": cells.iso_month,
        "sip_contribution_crore": cells.number,
        "sip_accounts_lakh": cells.number,
    },
    required=["month"],
    positive=["sip_contribution_crore", "sip_accounts_lakh"],
)
CATEGORY_INFLOW_RULES = CleaningRules(
    readers={
        "month": cells.iso_month,
        "gross_inflow_crore": cells.number,
        "gross_outflow_crore": cells.number,
        "net_inflow_crore": cells.number,
    },
    required=["scheme_category", "month"],
)
FOLIO_COUNT_RULES = CleaningRules(
    readers={"month": cells.iso_month, "folio_count": cells.whole_number},
    required=["amfi_code", "month"],
    positive=["folio_count"],
)
PERFORMANCE_RULES = CleaningRules(
    readers=dict.fromkeys(raw.PERFORMANCE_MEASURES, cells.number),
    required=["amfi_code"],
    key=["amfi_code"],
)
ORDER_RULES = CleaningRules(
    readers={
        "transaction_type": funds.order_type,
        "transaction_date": cells.iso_date,
        "amount": cells.number,
        "kyc_status": funds.kyc_status,
    },
    required=[
        "transaction_id",
        "investor_id",
        "amfi_code",
        "transaction_type",
        "transaction_date",
    ],
    positive=["amount"],
    key=["transaction_id"],
)
HOLDING_RULES = CleaningRules(
    readers={"holding_percent": cells.number},
    required=["amfi_code", "stock_name", "sector"],
    positive=["holding_percent"],
)
BENCHMARK_RULES = CleaningRules(
    readers={
        "benchmark_return_1y_percent": cells.number,
        "benchmark_return_3y_percent": cells.number,
    },
    required=["amfi_code", "benchmark"],
    key=["amfi_code", "benchmark"],
)
CORPORATE_ACTION_RULES = CleaningRules(
    readers={
        "ex_date": cells.iso_date,
        "payout_per_unit": cells.number,
        "old_face_value": cells.number,
        "new_face_value": cells.number,
    },
    required=["amfi_code", "ex_date", "action_type"],
    key=["amfi_code", "ex_date", "action_type"],
)

# Date columns that support custom formats, by table.
DATE_COLUMNS = {raw.NAV_HISTORY: "date", raw.FUND_TRANSACTIONS: "transaction_date"}


def normalize_dates(
    df: DataFrame, table: raw.RawTable, formats: Sequence[str] | None
) -> DataFrame:
    """Convert raw price or order dates from `formats` to ISO strings. No-op if no formats are given."""
    if not formats:
        return df
    return df.withColumn(
        DATE_COLUMNS[table],
        cells.formatted_date(DATE_COLUMNS[table], formats).cast("string"),
    )


def drop_landing_columns(df: DataFrame) -> DataFrame:
    """Drop the landing metadata columns from cleaned rows before publishing."""
    return df.drop(*raw.LANDING_COLUMNS)


def clean_funds(master: DataFrame) -> DataFrame:
    """Return one row per fund, deriving `risk_grade` from the category if the input lacks that column."""
    cleaned_df = FUND_RULES.clean(master)
    if "risk_grade" in cleaned_df.columns:
        return cleaned_df
    return cleaned_df.withColumn("risk_grade", funds.risk_grade("scheme_category"))


def get_valid_prices(history: DataFrame) -> DataFrame:
    """Return valid raw prices as `amfi_code`, `date`, `nav` and `row_no`. Supports streaming DataFrames."""
    return PRICE_RULES.valid(history.select("scheme_code", "date", "nav", "row_no"))


def observed_prices(history: DataFrame) -> DataFrame:
    """Return the first valid price per fund and date."""
    return deduplicate_prices(get_valid_prices(history))


def deduplicate_prices(prices_df: DataFrame) -> DataFrame:
    """Keep the first parsed price per fund and date. No string columns are aggregated, so no sort is needed."""
    return prices_df.groupBy(*PRICE_RULES.key).agg(
        min_by("nav", "row_no").alias("nav"), F.min("row_no").alias("row_no")
    )


def get_latest_prices(history: DataFrame) -> DataFrame:
    """Return the latest observed price for each fund. Only one row per fund and task is shuffled."""
    latest_price = F.max(struct("date", bitwise_not("row_no"), "nav")).alias("last")
    return (
        get_valid_prices(history)
        .groupBy("amfi_code")
        .agg(latest_price)
        .select("amfi_code", "last.date", "last.nav")
    )


def get_prices_with_attributes(history: DataFrame) -> DataFrame:
    """Return observed prices with fund attributes, filling null attributes from the fund's other rows.

    The attributes make up most of a row and rarely change, so each fund's distinct combinations are
    materialized eagerly. Prices are shuffled with a hash instead, which is resolved after partitioning by fund.
    """
    attribute_cols = raw.PRICE_TEXT_COLUMNS
    # xxhash64 skips nulls, so include null indicators in the hash.
    hashed_df = history.withColumn(
        "_wording", xxhash64(*attribute_cols, *map(isnull, attribute_cols))
    )
    hashed_df = hashed_df.withColumnRenamed("scheme_code", "amfi_code")
    attributes_df = materialize_with_stats(
        hashed_df.select("amfi_code", "_wording", *attribute_cols).distinct()
    )
    attributes_df = attributes_df.withColumn(
        "_texts", struct(*(cells.tidied(name).alias(name) for name in attribute_cols))
    )
    prices_df = drop_landing_columns(PRICE_RULES.clean(hashed_df.drop(*attribute_cols)))
    combined_df = union_by_name(
        [prices_df, attributes_df.drop(*attribute_cols)]
    ).repartition(num_partitions_for(history), "amfi_code")
    # Attribute rows have a null date, so they sort before their price rows.
    combined_df = combined_df.withColumn(
        "_texts",
        first("_texts").over(cumulative_window(["amfi_code", "_wording"], "date")),
    )
    observed_df = (
        combined_df.filter(isnotnull("date"))
        .select("*", "_texts.*")
        .drop("_wording", "_texts")
    )
    return fill_nulls(observed_df, ["amfi_code"], "date", attribute_cols)


def forward_fill_prices(observed_df: DataFrame) -> DataFrame:
    """Forward-fill prices over missing days, up to each fund's last observed date."""
    return forward_fill_days(observed_df, ["amfi_code"], "date", "nav_filled_flag")


def clean_price_history(
    history: DataFrame, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Return one price with attributes per fund and calendar day. Extra columns are null on filled days."""
    daily_df = forward_fill_prices(
        get_prices_with_attributes(
            normalize_dates(history, raw.NAV_HISTORY, date_formats)
        )
    )
    known_cols = [
        "amfi_code",
        "date",
        *raw.PRICE_TEXT_COLUMNS,
        "nav",
        "nav_filled_flag",
    ]
    is_observed = ~col("nav_filled_flag")
    extra_cols = [
        when(is_observed, col(cells.quoted(name))).alias(name)
        for name in daily_df.columns
        if name not in known_cols
    ]
    return daily_df.select(*known_cols, *extra_cols)


def clean_orders(
    transactions: DataFrame, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Return valid, deduplicated orders with a normalized order type and KYC status."""
    return ORDER_RULES.clean(
        normalize_dates(transactions, raw.FUND_TRANSACTIONS, date_formats)
    )


def clean_performance(reported: DataFrame) -> DataFrame:
    """Return one fact-sheet row per fund. Anomalous values are flagged, not dropped."""
    return PERFORMANCE_RULES.clean(reported).withColumns(
        {
            "return_anomaly_flag": funds.is_return_anomaly("total_return_percent"),
            "expense_ratio_anomaly_flag": funds.is_expense_anomaly("expense_ratio"),
        }
    )


def clean_corporate_actions(raw_df: DataFrame) -> DataFrame:
    """Return the first valid action per fund, ex-date and type, with `payout_per_unit` or `face_value_ratio` (new / old)."""
    parsed_df = CORPORATE_ACTION_RULES.valid(raw_df).withColumn(
        "action_type", upper("action_type")
    )
    actions_df = parsed_df.selectExpr(
        *CORPORATE_ACTION_RULES.key,
        "row_no",
        "if(action_type = 'PAYOUT' AND payout_per_unit > 0, payout_per_unit, NULL) AS payout_per_unit",
        """if(action_type = 'FACE VALUE' AND old_face_value > 0 AND new_face_value > 0,
              new_face_value / old_face_value, NULL) AS face_value_ratio""",
    )
    valid_df = actions_df.dropna("all", subset=["payout_per_unit", "face_value_ratio"])
    return drop_landing_columns(
        keep_first(valid_df, CORPORATE_ACTION_RULES.key, ["row_no"])
    )


CLEANERS: Mapping[raw.RawTable, Callable[[DataFrame], DataFrame]] = {
    raw.FUND_MASTER: clean_funds,
    raw.NAV_HISTORY: clean_price_history,
    raw.HOUSE_AUM: HOUSE_AUM_RULES.clean,
    raw.MONTHLY_SIP: MONTHLY_SIP_RULES.clean,
    raw.CATEGORY_INFLOWS: CATEGORY_INFLOW_RULES.clean,
    raw.FOLIO_COUNTS: FOLIO_COUNT_RULES.clean,
    raw.SCHEME_PERFORMANCE: clean_performance,
    raw.FUND_TRANSACTIONS: clean_orders,
    raw.FUND_HOLDINGS: HOLDING_RULES.clean,
    raw.FUND_BENCHMARKS: BENCHMARK_RULES.clean,
}
