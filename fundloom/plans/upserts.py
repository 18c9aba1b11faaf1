"""Idempotent upserts into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from fundloom import cleaning
from fundloom.dataset import FundData
from fundloom.functions.dates import month_key
from fundloom.functions.funds import risk_grade
from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.timeseries import ordered_window
from fundloom.runtime import materialize, materialize_with_stats
from fundloom.sources import documents, feed, raw
from fundloom.sources.changes import ChangeTable
from fundloom.sources.csv import write_csv
from fundloom.sources.stored import StoredTable
from fundloom.warehouse import star

_PRICE_KEY = ["amfi_code", "date"]
_DAILY_VALUE_COLUMNS = ("nav", "nav_filled_flag", "row_no", "is_last")
_FUND_ATTRIBUTES = [name for name in raw.FUND_MASTER.columns if name != "scheme_code"]

# Clamp partitions to this range, since one mistyped year forward-fills every month up to the real prices.
_MONTH_PARTITION_RANGE = (199001, 205912)
_FINAL_PARTITION = 999999


def merge_feed(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert the daily feed into a stored price table, initialised from the observed price history.

    The last valid record per fund and date is used, and this feed's invalid records are quarantined. Rows
    keep the historical price as `previous_nav`, so the returned table shows what feeds have changed.
    """
    data = FundData(spark, source)
    schema = "amfi_code bigint, date date, nav double, previous_nav double"
    price_table = StoredTable(spark, f"{output}/prices", schema, month_key("date"))
    records_df = materialize(feed.validate_feed_records(data.read(raw.NAV_FEED_LINES)))
    if not price_table.exists:
        price_table.replace(data.prices.withColumn("previous_nav", col("nav")))
    write_csv(
        records_df.filter(~col("is_valid")).drop("is_valid"),
        f"{output}/rejected_records.csv",
    )

    def upsert_prices(stored_df: DataFrame, valid_df: DataFrame) -> DataFrame:
        latest_df = valid_df.groupBy(*_PRICE_KEY).agg(
            max_by("net_asset_value", "row_no").alias("fed_nav")
        )
        return stored_df.join(latest_df, _PRICE_KEY, "full").withColumn(
            "nav", coalesce("fed_nav", "nav")
        )

    price_table.merge(
        records_df.filter("is_valid").withColumnRenamed("scheme_code", "amfi_code"),
        upsert_prices,
    )
    change_type = when(isnull("previous_nav"), "inserted").when(
        col("nav") != col("previous_nav"), "updated"
    )
    return price_table.read().withColumn(
        "change_type", change_type.otherwise("unchanged")
    )


def update_funds(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert fund attributes from the price documents into a dimension initialised from the cleaned master.

    Non-null values overwrite stored ones (SCD type 1), nulls leave them unchanged, and no fund is deleted.
    Returns the dimension with each fund's `change_type` for this update.
    """
    data = FundData(spark, source)
    fund_table = StoredTable(
        spark, f"{output}/funds", f"{star.DIM_FUND.columns}, change_type string"
    )
    fetched_df = cleaning.FUND_RULES.valid(documents.fund_master(data.price_documents))
    if not fund_table.exists:
        fund_table.replace(data.funds.withColumn("change_type", lit("inserted")))

    updates_df = fetched_df.select(
        "amfi_code", struct(*_FUND_ATTRIBUTES).alias("update")
    )
    merged_columns = {
        name: coalesce(f"update.{name}", name) for name in _FUND_ATTRIBUTES
    }
    is_unchanged = array(*merged_columns.values()).eqNullSafe(array(*_FUND_ATTRIBUTES))
    change_type = (
        when(isnull("change_type"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged_df = (
        fund_table.read()
        .join(updates_df, "amfi_code", "full")
        .withColumns({**merged_columns, "change_type": change_type})
    )
    fund_table.replace(
        merged_df.withColumn("risk_grade", risk_grade("scheme_category"))
    )
    return fund_table.read()


def refresh_series(
    spark: SparkSession, source: str, output: str, recent_days: int = 30
) -> DataFrame:
    """Incrementally update a stored daily series with the price rows loaded since the last refresh.

    The first run initialises the series as of `recent_days` before the latest load date, then
    applies the remaining rows. Returns the days that were `added` or `revised`.
    """
    history_df = raw.read_raw(spark, source, raw.NAV_HISTORY)
    series = DailySeries(spark, f"{output}/daily_series")
    latest_load_day = history_df.agg(zeroifnull(unix_date(F.max("load_date")))).first()[
        0
    ]
    if series.landed_through is None:
        cutoff = latest_load_day - recent_days
        series.start_from(
            history_df.filter(col("load_date") <= date_from_unix_date(lit(cutoff))),
            cutoff,
        )
    # Reprocess the watermark date in case its load was incomplete; reapplying rows is a no-op.
    incremental_df = history_df.filter(
        col("load_date") >= date_from_unix_date(lit(series.landed_through))
    )
    return series.apply(incremental_df, latest_load_day)


class DailySeries:
    """Forward-filled daily prices, updated incrementally with new and late-arriving rows.

    Each price keeps its source `row_no`, so the result matches a full rebuild even if raw rows arrive
    out of order or are replayed. Rows are partitioned by month, except that each fund's last day goes
    in a separate final partition, so that a refresh skips the months before a fund's new rows.
    Only changed days are written.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = "amfi_code bigint, date date, nav double, nav_filled_flag boolean, row_no bigint, is_last boolean"
        clamped_month = least(
            greatest(month_key("date"), lit(_MONTH_PARTITION_RANGE[0])),
            lit(_MONTH_PARTITION_RANGE[1]),
        )
        partition_key = when(col("is_last"), _FINAL_PARTITION).otherwise(clamped_month)
        self._days = ChangeTable(
            spark, location, schema, [*_PRICE_KEY, "is_last"], partition_key
        )

    @property
    def landed_through(self) -> int | None:
        """The watermark: the load date recorded with the latest change, in days since the Unix epoch."""
        return self._days.last_batch

    def start_from(
        self, history_df: DataFrame, landed_through: int | None = None
    ) -> None:
        """Overwrite the stored series with one built from the given raw history."""
        self._days.append(
            _fill_daily_prices(cleaning.observed_prices(history_df)),
            landed_through,
            replace=True,
        )

    def apply(
        self, incremental_df: DataFrame, landed_through: int | None = None
    ) -> DataFrame:
        """Merge new raw rows into the series and return the days that were `added` or `revised`.

        Each fund is forward-filled again only from its earliest new price onwards.
        """
        incoming_df = materialize(cleaning.observed_prices(incremental_df))
        tail_df = materialize(self._tails(incoming_df))
        existing_prices_df = tail_df.filter(
            isnull("tail_day") | ~col("nav_filled_flag")
        )
        refilled_df = _fill_daily_prices(
            cleaning.deduplicate_prices(
                union_by_name([existing_prices_df, incoming_df])
            )
        )

        previous_df = tail_df.select(
            *_PRICE_KEY, struct(*_DAILY_VALUE_COLUMNS, "tail_day").alias("old")
        )
        is_revised = (col("nav") != col("old.nav")) | (
            col("nav_filled_flag") != col("old.nav_filled_flag")
        )
        needs_update = isnotnull("old.tail_day") & (
            is_revised | (col("row_no") != col("old.row_no"))
        )
        changes_df = materialize_with_stats(
            refilled_df.join(previous_df, _PRICE_KEY, "left")
            .filter(
                isnull("old") | needs_update | (col("is_last") != col("old.is_last"))
            )
            .withColumn("previous_nav", col("old.nav"))
            .withColumn(
                "change_type", when(isnull("old"), "added").when(is_revised, "revised")
            )
            .withColumn("was_last", col("old.is_last"))
            .drop("old")
        )
        tombstones_df = changes_df.filter("was_last AND NOT is_last").withColumn(
            "is_last", lit(True)
        )
        change_dfs = [
            changes_df.withColumn("removed", lit(False)),
            tombstones_df.withColumn("removed", lit(True)),
        ]
        self._days.append(union_by_name(change_dfs), landed_through)
        return changes_df.filter(isnotnull("change_type")).drop(
            "row_no", "is_last", "was_last"
        )

    def read(self) -> DataFrame:
        """Read the stored series."""
        return self._days.read().drop("row_no", "is_last")

    def _tails(self, incoming_df: DataFrame) -> DataFrame:
        """Return each affected fund's stored rows from its earliest new price onwards, keyed by `tail_day`.

        Of the earlier rows, only the latest is kept, with a null `tail_day`, to seed the forward fill.
        """
        earliest_df = materialize_with_stats(
            incoming_df.groupBy("amfi_code").agg(F.min("date").alias("earliest"))
        )
        tail_day = when(col("date") >= col("earliest"), col("date"))
        lower_bounds_df = earliest_df.withColumns(
            {"date": date_sub("earliest", 1), "is_last": lit(False)}
        )
        return (
            skew_safe_join(
                self._days.read_from(lower_bounds_df),
                earliest_df,
                ["amfi_code"],
                "inner",
            )
            .groupBy("amfi_code", tail_day.alias("tail_day"))
            .agg(
                *(
                    max_by(name, "date").alias(name)
                    for name in ("date", *_DAILY_VALUE_COLUMNS)
                )
            )
        )


def _fill_daily_prices(observed_df: DataFrame) -> DataFrame:
    is_last = lead("date").over(ordered_window(["amfi_code"], "date")).isNull()
    return cleaning.forward_fill_prices(observed_df.withColumn("is_last", is_last))
