"""Business rules for funds and orders, as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    try_element_at,
    upper,
    when,
)

from fundloom.functions import cells

# Canonical order types and their uppercase aliases.
ORDER_TYPES = {
    "Lumpsum": ("BUY", "PURCHASE", "LUMPSUM", "LUMP SUM"),
    "SIP": ("SIP",),
    "Redemption": ("SELL", "REDEEM", "REDEMPTION"),
}

# Valid KYC (know your customer) statuses, and the default when none is given.
KYC_STATUSES = ("Verified", "Pending", "Rejected")
DEFAULT_KYC_STATUS = "Pending"

# Expected ranges in percent, bounds inclusive.
TOTAL_RETURN_RANGE = (-100.0, 1000.0)
EXPENSE_RATIO_RANGE = (0.1, 2.5)

CRORE = 10_000_000


def order_type(name: str) -> Column:
    """Map a raw value to its canonical order type, or null if it is unrecognized."""
    map_entries = ", ".join(
        f"'{alias}', '{canonical_type}'"
        for canonical_type in ORDER_TYPES
        for alias in ORDER_TYPES[canonical_type]
    )
    return try_element_at(expr(f"map({map_entries})"), upper(cells.stripped(name)))


def kyc_status(name: str) -> Column:
    """Parse a KYC status, defaulting to pending unless the trimmed value matches exactly."""
    map_entries = ", ".join(f"'{status}', '{status}'" for status in KYC_STATUSES)
    matched_status = try_element_at(expr(f"map({map_entries})"), cells.stripped(name))
    return coalesce(matched_status, lit(DEFAULT_KYC_STATUS))


def contains_word(text: Column | str, word: str) -> Column:
    """Check whether the text contains `word`, ignoring case; false for null. `word` must be lowercase."""
    return coalesce(lower(text).contains(word), lit(False))


def risk_grade(category: Column | str) -> Column:
    """Derive a coarse risk grade from keywords in the fund category."""
    return (
        when(contains_word(category, "equity"), "Very High")
        .when(contains_word(category, "debt"), "Low to Moderate")
        .otherwise("Not Available")
    )


def is_return_anomaly(total_return: str) -> Column:
    """Check whether a total return is out of range. Nulls are not flagged."""
    return coalesce(~col(total_return).between(*TOTAL_RETURN_RANGE), lit(False))


def is_expense_anomaly(expense_ratio: str) -> Column:
    """Check whether an expense ratio is out of range. Nulls are flagged."""
    return coalesce(~col(expense_ratio).between(*EXPENSE_RATIO_RANGE), lit(True))


def is_redemption() -> Column:
    """Check whether a cleaned order is a redemption; all other orders are purchases."""
    return col("transaction_type") == "Redemption"


def is_sip() -> Column:
    """Check whether a cleaned order is a systematic investment plan (SIP) instalment."""
    return col("transaction_type") == "SIP"


def if_purchase(name: str) -> Column:
    """Return the column value for purchases and null for redemptions."""
    return when(~is_redemption(), col(name))


def if_redemption(name: str) -> Column:
    """Return the column value for redemptions and null for purchases."""
    return when(is_redemption(), col(name))
