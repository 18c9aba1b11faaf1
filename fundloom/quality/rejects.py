"""Rejection reasons for order rows dropped during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, struct, when

from fundloom import cleaning
from fundloom.operators.columns import union_by_name
from fundloom.operators.dedup import find_duplicate_candidates
from fundloom.operators.joins import skew_safe_join
from fundloom.runtime import materialize_with_stats
from fundloom.sources import raw

# Rejection reasons in reporting order, each mapped to the SQL predicate that detects it on a typed row.
_REJECT_RULES = {
    "missing_id": "transaction_id IS NULL",
    "missing_investor": "investor_id IS NULL",
    "missing_code": "amfi_code IS NULL",
    "bad_type": "transaction_type IS NULL",
    "bad_date": "transaction_date IS NULL",
    "bad_amount": "amount IS NULL OR amount <= 0",
}


def validate_orders(transactions_df: DataFrame) -> DataFrame:
    """Parse each raw row, adding its `raw_cells` and, if invalid, its rejection `reasons`. Supports streaming DataFrames."""
    typed_df = cleaning.ORDER_RULES.typed(
        transactions_df.withColumn("raw_cells", struct(*raw.FUND_TRANSACTIONS.columns))
    )
    reasons = concat_ws(
        ",",
        *(when(expr(predicate), reason) for reason, predicate in _REJECT_RULES.items())
    )
    return typed_df.withColumn(
        "reasons", when(~cleaning.ORDER_RULES.is_valid(), reasons)
    )


def rejected_orders(transactions_df: DataFrame) -> DataFrame:
    """Return the invalid and duplicate rows that cleaning drops. For duplicates, `kept_row_no` identifies the retained row."""
    validated_df = validate_orders(transactions_df)
    is_valid = cleaning.ORDER_RULES.is_valid()
    columns = ["row_no", "transaction_id", "reasons"]
    key = ["transaction_id"]
    candidates_df = materialize_with_stats(
        find_duplicate_candidates(validated_df.filter(is_valid), key).select(
            *columns, "raw_cells"
        )
    )
    first_rows_df = candidates_df.groupBy(*key).agg(
        F.min("row_no").alias("kept_row_no")
    )
    duplicates_df = (
        skew_safe_join(candidates_df, first_rows_df, key)
        .filter("row_no != kept_row_no")
        .withColumn("reasons", lit("duplicate"))
    )
    invalid_df = validated_df.filter(~is_valid).select(*columns, "raw_cells")
    return union_by_name([duplicates_df, invalid_df]).select(
        *columns, "kept_row_no", "raw_cells"
    )
