"""Streaming jobs for fund prices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, min_by, struct

from fundloom import cleaning
from fundloom.functions import exact
from fundloom.functions.dates import month_key
from fundloom.operators.columns import prevent_filter_pushdown, union_by_name
from fundloom.operators.dedup import keep_first
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.timeseries import ordered_window
from fundloom.runtime import materialize_with_stats
from fundloom.sources import documents, feed, raw
from fundloom.streaming.job import DatePart, StreamingJob


class DocumentPrices(StreamingJob):
    """Maintain a price table from price documents, where newer fetches supersede older ones.

    Each batch appends its prices without reading stored data. Rows are deduplicated on read, keeping the latest fetch.
    """

    inputs = (raw.API_RESPONSES,)

    _KEY = ("scheme_code", "date")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "scheme_code bigint, date date, nav double, response_id bigint, fetched_at timestamp"
        keep_latest = partial(
            keep_first, keys=self._KEY, order=documents.newest_first_order()
        )
        self._prices = self._table("prices", schema, self._KEY, settle=keep_latest)
        self.skipped = self._side_output("skipped_responses")

    def read(self) -> DataFrame:
        """Return the current prices, each with the ID of its source response."""
        return self._prices.read().drop("fetched_at")

    def _prepare(self, responses_df: DataFrame) -> DataFrame:
        return documents.parse_price_responses(responses_df)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_responses_df = documents.filter_valid_responses(batch_df).select(
            "scheme_code", "response_id", "fetched_at", "data"
        )
        valid_prices_df = prevent_filter_pushdown(
            documents.explode_price_items(valid_responses_df), ["date", "nav"]
        ).filter("date IS NOT NULL AND nav > 0")
        self.skipped.append(documents.skipped(batch_df), batch_id)
        self._prices.append_once(
            keep_first(
                valid_prices_df, self._KEY, [*documents.newest_first_order(), "item_no"]
            ),
            batch_id,
        )


class LatestPrices(StreamingJob):
    """Track each fund's latest price in the daily feed.

    A correction for the same date overwrites the price; a late-arriving price for an earlier date does not.
    """

    inputs = (raw.NAV_FEED_LINES,)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "scheme_code bigint, scheme_name string, net_asset_value double, date date, records_seen bigint"
        self._latest = self._table("latest_prices", schema, ["scheme_code"])

    def read(self) -> DataFrame:
        """Return the latest price and the number of valid records seen for each fund."""
        return self._latest.read()

    def _prepare(self, lines_df: DataFrame) -> DataFrame:
        latest_record = F.max(
            struct("date", "row_no", "scheme_name", "net_asset_value")
        )
        return (
            feed.validate_feed_records(lines_df)
            .filter("is_valid")
            .groupBy("scheme_code")
            .agg(latest_record.alias("latest"), count("*").alias("records_seen"))
            .select("scheme_code", "latest.*", "records_seen")
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._latest.append_once(batch_df, batch_id)


class JumpAlerts(StreamingJob):
    """Alert on prices that differ by more than `threshold_percent` from the fund's previous price by date.

    Each stored row includes the previous price, and each fund has a sentinel row holding its latest
    price. A new price can therefore find its previous and next prices without scanning earlier
    partitions, and an outlier early date extends the lookback for that fund only.
    """

    inputs = (raw.NAV_HISTORY,)

    _KEY = ("amfi_code", "date")
    _CLOSING_DATE = "9999-12-31"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        threshold_percent: int = 10,
        partition_fn: DatePart = month_key,
    ):
        super().__init__(spark, output)
        self._limit_percent = threshold_percent
        schema = "amfi_code bigint, date date, nav double, previous_date date, previous_nav double"
        self._steps = self._table(
            "price_steps", schema, self._KEY, part=partition_fn("date")
        )
        self._alerts = self._table(
            "alerts", f"{schema}, change_percent double", self._KEY
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read()

    def _prepare(self, history_df: DataFrame) -> DataFrame:
        return cleaning.get_valid_prices(history_df)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._steps.has_batch(batch_id):
            return
        steps_df = materialize_with_stats(self._changed_steps(batch_df))
        nav = exact.fixed("nav")
        previous_nav = exact.fixed("previous_nav")
        change_percent = exact.percent_change("nav", "previous_nav")
        is_jump = coalesce(
            F.abs(nav - previous_nav) * 100 > previous_nav * self._limit_percent,
            F.abs(change_percent) > self._limit_percent,
        )
        alert_changes_df = steps_df.withColumns(
            {"change_percent": change_percent, "removed": ~is_jump}
        ).filter("nav IS NOT NULL AND NOT (is_new AND removed)")
        # Commit the price steps last: until they are stored, a replayed batch computes the same alert changes.
        self._alerts.append_once(alert_changes_df, batch_id)
        self._steps.append(steps_df, batch_id)

    def _changed_steps(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose price or previous price is new in this batch."""
        min_dates_df = batch_df.groupBy("amfi_code").agg(
            F.min("date").alias("earliest")
        )
        stored_df = skew_safe_join(
            self._steps.read_from(batch_df), min_dates_df, ["amfi_code"], "inner"
        ).filter("date >= earliest")
        existing_prices_df = stored_df.select(
            *self._KEY, col("nav").alias("known_nav")
        ).union(
            stored_df.filter("previous_date < earliest").select(
                "amfi_code", "previous_date", "previous_nav"
            )
        )
        sentinel_df = min_dates_df.select(
            "amfi_code", lit(self._CLOSING_DATE).cast("date").alias("date")
        )
        prices_df = (
            union_by_name([existing_prices_df, batch_df, sentinel_df])
            .groupBy(*self._KEY)
            .agg(
                F.max("known_nav").alias("known_nav"),
                min_by("nav", "row_no").alias("nav"),
            )
            .selectExpr(
                *self._KEY,
                "coalesce(known_nav, nav) AS nav",
                "isnull(known_nav) AND isnotnull(nav) AS is_new",
            )
        )
        fund_window = ordered_window(["amfi_code"], "date")
        steps_df = prices_df.withColumns(
            {
                f"previous_{name}": lag(name).over(fund_window)
                for name in ("date", "nav", "is_new")
            }
        )
        return steps_df.filter("is_new OR previous_is_new")
