"""Operators on time series with at most one row per key and day.

This grain bounds window partition size by the number of calendar days, however many raw rows a
key had. Reduce the input to this grain first, with an aggregation or `keep_first`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    min_by,
    months_between,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fundloom.functions.dates import month_number
from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.partitions import num_partitions_for

_ROWS_PER_LANE = 1 << 18


def ordered_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    """Return a window partitioned by `keys` and sorted by `order`."""
    return Window.partitionBy(*keys).orderBy(*order)


def cumulative_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    """Return a window over a key's rows up to and including the current row."""
    return ordered_window(keys, *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    """Return a window over a key's rows before the current row."""
    return ordered_window(keys, *order).rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    """Return a window over all of a key's rows, sharing a sort with other frames that use the same ordering."""
    return ordered_window(keys, *order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def previous_month_value(value_col: str, keys: Sequence[str], month: str) -> Column:
    """Return the previous calendar month's value, or null if that month has no row."""
    window = ordered_window(keys, month)
    return when(
        lag(month).over(window) == add_months(month, -1), lag(value_col).over(window)
    )


def fill_nulls(
    series: DataFrame, keys: Sequence[str], day: str, names: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in each named column, and back-fill leading nulls from the first non-null value."""
    cumulative = cumulative_window(keys, day)
    unbounded = unbounded_window(keys, day)
    return series.withColumns(
        {
            name: coalesce(
                last(name, ignorenulls=True).over(cumulative),
                first(name, ignorenulls=True).over(unbounded),
            )
            for name in names
        }
    )


def forward_fill_days(
    series: DataFrame, keys: Sequence[str], day: str, flag_col: str
) -> DataFrame:
    """Resample each series to daily frequency by forward-filling rows; `flag_col` marks the filled rows."""
    last_day = coalesce(
        date_sub(lead(day).over(ordered_window(keys, day)), 1), col(day)
    )
    return (
        series.withColumn("_repeats", datediff(last_day, day))
        .withColumn("_step", explode(sequence(lit(0), "_repeats")))
        .withColumns({day: date_add(day, "_step"), flag_col: col("_step") > 0})
        .drop("_repeats", "_step")
    )


def fill_missing_months(
    series: DataFrame, keys: Sequence[str], month: str, measures: Sequence[str]
) -> DataFrame:
    """Fill gaps in each monthly series, setting `measures` to 0 in the added rows."""
    months_to_next = months_between(
        lead(month).over(ordered_window(keys, month)), month
    ).cast("int")
    zero_filled = {
        name: when(col("_step") == 0, col(name)).otherwise(0) for name in measures
    }
    return (
        series.withColumn("_repeats", zeroifnull(months_to_next - 1))
        .withColumn("_step", explode(sequence(lit(0), "_repeats")))
        .withColumns({month: add_months(month, "_step"), **zero_filled})
        .drop("_repeats", "_step")
    )


def asof_join_forward(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    day: str,
    series_day: str,
    tolerance_days: int | None = None,
) -> DataFrame:
    """As-of join each row to the first `series` row on or after its day, with nulls if there is none.

    Each series row is exploded over the days it covers, which makes this an equi-join. `df` can
    have any grain and never enters a window, so a hot key is distributed across its days. The first
    row of a series covers all earlier days and is joined on the key alone.

    With `tolerance_days`, a match must be at most that many days later. Each side is then shuffled
    only once, and the result is range-partitioned by month.
    """
    if tolerance_days is not None:
        return _asof_join_forward_within(
            df, series, keys, day, series_day, tolerance_days
        )
    value_cols = [name for name in series.columns if name not in keys]
    first_record = struct(
        *(min_by(name, series_day).alias(name) for name in value_cols)
    )
    first_records = series.groupBy(*keys).agg(first_record.alias("_first"))
    previous_day = lag(series_day).over(ordered_window(keys, series_day))
    daily_lookup = (
        series.withColumn(
            "_repeats", zeroifnull(datediff(series_day, previous_day) - 1)
        )
        .withColumn("_step", explode(sequence(lit(0), "_repeats")))
        .select(
            *keys,
            date_sub(series_day, "_step").alias(day),
            struct(*value_cols).alias("_next")
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so a broadcast is unsafe.
    joined = skew_safe_join(
        skew_safe_join(df, daily_lookup.hint("merge"), [*keys, day]),
        first_records,
        keys,
    )
    fallback_match = when(col(day) < col("_first")[series_day], col("_first"))
    return (
        joined.withColumn("_next", coalesce("_next", fallback_match))
        .select("*", "_next.*")
        .drop("_next", "_first")
    )


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add the session number `run_no`, shared by spans that overlap or are at most `max_gap` apart.

    `start` and `end` are integers in any unit, such as days or months.
    """
    is_session_start = coalesce(
        start - F.max(end).over(preceding_window(keys, start, end)) > max_gap, lit(True)
    )
    flagged = spans.withColumn("_opens_run", is_session_start)
    # Use a range frame so identical spans get the same session number, whichever one was flagged.
    return flagged.withColumn(
        "run_no", count_if("_opens_run").over(ordered_window(keys, start, end))
    ).drop("_opens_run")


def _asof_join_forward_within(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    day: str,
    series_day: str,
    tolerance_days: int,
) -> DataFrame:
    """Union the rows with their candidate series rows, then match them in descending date order per key and month.

    A skewed month is salted into buckets of bounded size, with its series rows replicated to each bucket.
    """
    partition_cols = ["_month", *keys]
    value_cols = [name for name in series.columns if name not in keys]
    payload_cols = [name for name in value_cols if name != series_day]
    left_df = df.withColumn("_month", month_number(day))
    skewed_months = (
        left_df.groupBy(*partition_cols)
        .agg(ceil(count("*") / _ROWS_PER_LANE).alias("_lanes"))
        .filter("_lanes > 1")
    )
    covered_months = sequence(
        month_number(date_sub(series_day, tolerance_days)), month_number(series_day)
    )
    right_df = series.select(
        *keys,
        *payload_cols,
        col(series_day).alias(day),
        explode(covered_months).alias("_month")
    )
    # Safe to broadcast: there is at most one skewed month per `_ROWS_PER_LANE` rows.
    unioned = skew_safe_join(
        union_by_name([left_df, right_df.withColumn("_answers", lit(True))]),
        broadcast(skewed_months),
        partition_cols,
    )

    num_buckets = coalesce("_lanes", lit(1))
    left_salt = array(pmod(xxhash64(*df.columns), num_buckets))
    salt = explode(
        when(col("_answers"), sequence(lit(0), num_buckets - 1)).otherwise(left_salt)
    )
    salted = unioned.withColumn("_lane", salt).repartitionByRange(
        num_partitions_for(unioned), *partition_cols, "_lane"
    )
    series_record = when(
        col("_answers"), struct(col(day).alias(series_day), *payload_cols)
    )
    descending_window = cumulative_window(
        [*partition_cols, "_lane"], desc(day), desc_nulls_last("_answers")
    )
    joined = salted.withColumn(
        "_next", last(series_record, ignorenulls=True).over(descending_window)
    ).filter(isnull("_answers"))
    valid_match = when(
        datediff(col("_next")[series_day], day) <= tolerance_days, col("_next")
    )
    return joined.select(
        *df.columns, *(valid_match[name].alias(name) for name in value_cols)
    )
