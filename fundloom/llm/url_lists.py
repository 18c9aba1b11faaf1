"""Point-in-time matching of web captures against the blocklists and allowlists in effect at fetch time.

A pattern is a host with an optional path. It matches that host's subdomains and anything under the
path, on whole labels and segments only. Scheme, user, port, query and fragment are ignored. Hosts
are compared in lowercase, and paths after percent-decoding and resolving dot segments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_first,
    expr,
    greatest,
    lead,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    try_url_decode,
    when,
    zeroifnull,
)

from fundloom.llm.frames import join_on_expressions, stored
from fundloom.operators.columns import prevent_filter_pushdown
from fundloom.operators.dedup import keep_first
from fundloom.operators.joins import skew_safe_join, maybe_having_key

# Captures the host and path of a URL. The scheme is optional.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
_MICROS_PER_DAY = 86_400_000_000


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list change events into intervals of `list_name`, `verdict`, `pattern`, `valid_from` and `valid_to`.

    An entry has a `list_name`, a `verdict` (block or allow), a `pattern`, an `action` (add or remove),
    `effective_at` and a nullable `expires_at`. An add is valid from its effective time up to, but not
    including, its expiry or the list's next entry for that pattern and verdict. A null `valid_to` is
    open-ended. On equal timestamps a remove takes precedence, then the later expiry. Entries are
    deduplicated, and those with no host, no effective time, or an unknown verdict or action are dropped.
    """
    keys = ["list_name", "verdict", "pattern"]
    valid_entries = entries.filter(
        "verdict IN ('block', 'allow') AND action IN ('add', 'remove')"
    ).select(
        "list_name",
        "verdict",
        _build_pattern(_host_labels("pattern"), _segments("pattern")).alias("pattern"),
        "action",
        col("effective_at").try_cast("timestamp").alias("valid_from"),
        col("expires_at").try_cast("timestamp").alias("expires_at"),
    )
    valid_entries = valid_entries.filter(
        "valid_from IS NOT NULL AND NOT startswith(pattern, '/')"
    )
    events = keep_first(
        valid_entries,
        [*keys, "valid_from"],
        [desc("action"), desc_nulls_first("expires_at")],
    )
    superseded_at = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    intervals = events.withColumn("valid_to", least(superseded_at, "expires_at"))
    return intervals.filter(
        "action = 'add' AND (valid_from < valid_to) IS NOT FALSE"
    ).drop("action", "expires_at")


def apply_url_lists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add a `kept` flag to every row, plus the columns of the best-matching interval (null if none matches).

    A capture has a `url` and a `fetched_at` timestamp, and `intervals` comes from `build_validity_intervals`.
    Among the intervals that match both, precedence is longest host, then longest path, then block over
    allow, then list name. A row is kept unless its best match is a block, so it is kept if it has no host
    or timestamp, or if there are no intervals. Duplicate rows are each evaluated, and URLs may be of any
    length. Other columns pass through unless their names collide with the output columns.

    Each capture is joined only to the intervals that overlap its fetch day, so neither a hot host nor
    a pattern with a long history causes join explosion or skews the work onto a single task.
    """
    depth_cols = {
        "labels": size(split(substring_index("pattern", "/", 1), r"\.")),
        "segments": regexp_count("pattern", lit("/[^/]")),
    }
    intervals = stored(intervals.withColumns(depth_cols), "list-intervals")
    max_depths = intervals.agg(
        zeroifnull(F.max("labels")), zeroifnull(F.max("segments"))
    ).first()
    join_keys = {
        "url": col("url"),
        "fetched_at": col("fetched_at").try_cast("timestamp"),
    }
    capture_keys = captures.select(
        *(key.alias(name) for name, key in join_keys.items())
    ).dropna()
    candidates = maybe_having_key(
        _explode_candidate_patterns(capture_keys, *max_depths), intervals, ["pattern"]
    )
    candidates = stored(
        candidates.withColumn("day", _epoch_day("fetched_at")), "url-probes"
    )

    pattern_days = skew_safe_join(
        candidates.select("pattern", "day").distinct(), intervals, ["pattern"], "inner"
    )
    daily_intervals = pattern_days.filter(
        col("day").between(
            _epoch_day("valid_from"), coalesce(_epoch_day("valid_to"), "day")
        )
    )
    matches = skew_safe_join(candidates, daily_intervals, ["pattern", "day"], "inner")
    matches = matches.filter(
        "valid_from <= fetched_at AND (fetched_at < valid_to) IS NOT FALSE"
    )
    best_matches = keep_first(
        matches,
        list(join_keys),
        [desc("labels"), desc("segments"), desc("verdict"), "list_name"],
    )
    best_matches = best_matches.select(
        *join_keys, "verdict", "list_name", "pattern", "valid_from", "valid_to"
    )
    return join_on_expressions(captures, join_keys, best_matches).withColumn(
        "kept", ~col("verdict").eqNullSafe("block")
    )


def _explode_candidate_patterns(
    capture_keys: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return one row per `pattern` that could match each capture, up to the maximum depth found in the lists."""
    parsed = capture_keys.withColumns(
        {"host": _host_labels("url"), "path": _segments("url")}
    )
    parsed = prevent_filter_pushdown(parsed, ["host", "path"]).filter("size(host) > 0")
    exploded = parsed.selectExpr(
        "*", f"explode(sequence(1, least(size(host), {max(max_labels, 1)}))) AS labels"
    )
    exploded = exploded.selectExpr(
        "*", f"explode(sequence(0, least(size(path), {max_segments}))) AS segments"
    )
    pattern = _build_pattern(
        expr("slice(host, -labels, labels)"), expr("slice(path, 1, segments)")
    )
    return exploded.select(*capture_keys.columns, pattern.alias("pattern"))


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _segments(url_col: str) -> Column:
    path = regexp_extract(url_col, _URL_PATTERN, 2)
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = array_remove(array_remove(split(decoded, "/"), ""), ".")

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return when(decoded.contains("/.."), resolved).otherwise(segments)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat(array_join(labels, "."), lit("/"), array_join(segments, "/"))


def _epoch_day(timestamp_col: str) -> Column:
    return expr(f"unix_micros({timestamp_col}) div {_MICROS_PER_DAY}")
