"""Parse raw API responses: JSON price documents and scheme list pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    desc,
    expr,
    format_string,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    raise_error,
    substring_index,
    when,
    zeroifnull,
)

from fundloom.functions import cells
from fundloom.functions.funds import contains_word
from fundloom.operators.columns import prevent_filter_pushdown
from fundloom.operators.dedup import keep_first
from fundloom.operators.joins import skew_safe_join
from fundloom.sources import raw

_PRICE_DOCUMENT_SCHEMA = """struct<
    meta: struct<
        fund_house: string, scheme_type: string, scheme_category: string, scheme_name: string,
        isin_growth: string, isin_div_reinvestment: string>,
    data: array<struct<date: string, nav: string>>>"""
_LIST_PAGE_SCHEMA = "array<struct<schemeCode: bigint, schemeName: string>>"

_REQUEST_COLUMNS = (
    "response_id",
    "endpoint",
    "scheme_code",
    "fetched_at",
    "http_status",
)

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def deduplicate_watch_list(watch_list: DataFrame) -> DataFrame:
    """Deduplicate a watch list by `scheme_code`, keeping the minimum `scheme_label` and dropping null codes."""
    code = raw.try_cast_column(
        "scheme_code", dict(watch_list.dtypes)["scheme_code"], "bigint"
    ).alias("scheme_code")
    funds = watch_list.groupBy(code).agg(
        F.min("scheme_label").cast("string").alias("scheme_label")
    )
    return funds.dropna(subset=["scheme_code"])


def filter_by_watch_list(
    responses: DataFrame, watch_list: DataFrame | None
) -> DataFrame:
    """Return price responses for the funds on `watch_list`, using its labels, or all price responses if it is None."""
    price_responses = responses.filter(col("endpoint") == "nav")
    if watch_list is None:
        return price_responses
    return skew_safe_join(
        price_responses.drop("scheme_label"),
        deduplicate_watch_list(watch_list),
        ["scheme_code"],
        "inner",
    )


def parse_price_responses(
    responses: DataFrame, fail_on_malformed: bool = False
) -> DataFrame:
    """Parse price responses into metadata fields and `data` items, setting `problem` on invalid responses.

    The scheme code and label come from the request, because the body may identify the wrong fund.
    `problem` is `failed`, `malformed`, `no_code` or `empty`. With `fail_on_malformed`, a successful
    response with a malformed body fails the job instead. Also supports streaming DataFrames.
    """
    is_empty = zeroifnull(array_size("document.data")) == 0
    problem = (
        _classify_problem(fail_on_malformed)
        .when(isnull("scheme_code"), "no_code")
        .when(is_empty, "empty")
    )
    return _parse_body(responses, "nav", _PRICE_DOCUMENT_SCHEMA).select(
        *_REQUEST_COLUMNS,
        "scheme_label",
        "document.meta.*",
        "document.data",
        problem.alias("problem"),
    )


def parse_list_responses(
    responses: DataFrame, fail_on_malformed: bool = False
) -> DataFrame:
    """Parse scheme list responses into a `document` column, setting `problem` on invalid responses."""
    return _parse_body(responses, "scheme_list", _LIST_PAGE_SCHEMA).withColumn(
        "problem", _classify_problem(fail_on_malformed)
    )


def filter_valid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses whose `problem` is null."""
    return parsed_df.filter(isnull("problem"))


def skipped(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid responses with their skip reason so that the requests can be retried."""
    return parsed_df.filter(isnotnull("problem")).select(*_REQUEST_COLUMNS, "problem")


def newest_first_order() -> list[Column]:
    """Return the sort order that ranks a fund's responses from newest to oldest."""
    return [desc("fetched_at"), desc("response_id")]


def drop_superseded(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid price responses to the latest per fund, keeping all invalid responses."""
    keyed_df = parsed_df.withColumn(
        "_apart", when(isnotnull("problem"), col("response_id"))
    )
    return keep_first(keyed_df, ["scheme_code", "_apart"], newest_first_order()).drop(
        "_apart"
    )


def latest_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid price document for each fund."""
    return keep_first(
        filter_valid_responses(parsed_df), ["scheme_code"], newest_first_order()
    )


def fund_master(documents: DataFrame) -> DataFrame:
    """Select the raw fund master columns from the latest price documents."""
    return documents.select(*raw.FUND_MASTER.columns)


def explode_price_items(documents: DataFrame) -> DataFrame:
    """Explode `data` into one row per item, with a zero-based `item_no` and nulls for unparseable values."""
    return (
        documents.select("*", posexplode("data").alias("item_no", "item"))
        .select("*", "item.*")
        .drop("data", "item")
        .withColumns({"date": cells.day_first_date("date"), "nav": cells.number("nav")})
    )


def price_history(documents: DataFrame) -> DataFrame:
    """Extract the raw NAV history from the latest price documents, including invalid and duplicate items."""
    return explode_price_items(documents).select(
        "scheme_code", "item_no", *raw.PRICE_TEXT_COLUMNS, "date", "nav"
    )


def scheme_catalogue(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per scheme list entry, with fund house and plan flags inferred from the scheme name.

    `fund_house` here is only the first word of the name and must not be used as a join key to the fund master.
    """
    return (
        filter_valid_responses(parsed_pages)
        .select(inline("document"))
        .select(
            col("schemeCode").alias("scheme_code"),
            col("schemeName").alias("scheme_name"),
            substring_index("schemeName", " ", 1).alias("fund_house"),
            contains_word("schemeName", "direct").alias("is_direct_plan"),
            contains_word("schemeName", "growth").alias("is_growth_plan"),
        )
    )


def _parse_body(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Parse `body` into `document`, which is null unless the body is exactly one JSON value matching `schema`."""
    # `from_json` ignores trailing text after the first value, so wrap the body in an envelope
    # whose final sentinel field is only parsed if the body terminates correctly.
    envelope = from_json(
        concat(lit('{"bodies":['), "body", lit('],"closed":true}')),
        f"bodies array<{schema}>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = (
        responses.filter(col("endpoint") == endpoint)
        .withColumn("envelope", envelope)
        .drop("body")
    )
    is_well_formed = expr(
        "envelope.closed AND envelope.corrupt IS NULL AND array_size(envelope.bodies) = 1"
    )
    return (
        prevent_filter_pushdown(parsed_df, ["envelope"])
        .withColumn("document", when(is_well_formed, get("envelope.bodies", 0)))
        .drop("envelope")
    )


def _classify_problem(fail_on_malformed: bool) -> Column:
    on_malformed = lit("malformed")
    if fail_on_malformed:
        on_malformed = raise_error(
            format_string("Response %d has a malformed body", "response_id")
        )
    is_failed = isnull("http_status") | (col("http_status") >= 400)
    return when(is_failed, "failed").when(isnull("document"), on_malformed)
