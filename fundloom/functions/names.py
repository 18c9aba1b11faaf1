"""Parsing of scheme names into the underlying fund, sales plan and income option.

The full name is used. Only historical remarks and word sequences that solely identify a plan
or option are removed. Ambiguous words are kept, since a missed match is less harmful than a false match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# Keywords for sales plans, payout options and payout frequencies, plus stop words.
_PLAN_TYPES = "direct|regular|retail|institutional"
_PAYOUT_OPTIONS = (
    "payout|dividend|idcw|reinvestment|bonus|income distribution cum capital withdrawal"
)
_FREQUENCIES = r"daily|weekly|fortnightly|monthly|quarterly|half\W?yearly|annual|yearly"
_FUND_WORDS = "fund|portfolio|scheme"
_PLAN_WORDS = "plan|option|units"
_STOP_WORDS = f"{_FUND_WORDS}|{_PLAN_WORDS}|mutual|the|and"

# Keywords that start a parenthesized remark about a scheme's history or status.
_REMARK_KEYWORDS = "revised|renamed|formerly|erstwhile|earlier|previously|once|closed to|suspended|discontinued"

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüý"
_PLAIN = "aaaaaaceeeeiiiinooooouuuuy"

_REMARK_PATTERN = rf"(?iU)\(\W{{0,3}}(?:{_REMARK_KEYWORDS})\b[^()]*+\)?"
_VARIANT_WORD_PATTERN = (
    rf"(?:{_PLAN_TYPES}|growth|{_PAYOUT_OPTIONS}|{_FREQUENCIES}|{_PLAN_WORDS})\b"
)
# A variant follows a separator, a number or a word such as "fund", or starts with a plan type. It ends at a separator
# or the end of the name, and must not have "fund" anywhere after it. This keeps "Growth Fund" and "Dividend Yield" intact.
_SEPARATOR_PATTERN = r'[-–(),;:"/\\\r\n]'
_VARIANT_START_PATTERN = rf"(?<={_SEPARATOR_PATTERN}|\d|\b(?:{_FUND_WORDS}))\s*+\b|\b(?=direct\b|(?:{_PLAN_TYPES})\s++plan\b)"
_VARIANT_END_PATTERN = (
    rf"(?=\h*+(?:{_SEPARATOR_PATTERN}|$))(?!.*\b(?:fund|portfolio)\b)"
)
_VARIANT_PATTERN = rf"(?isU)(?:{_VARIANT_START_PATTERN}){_VARIANT_WORD_PATTERN}(?:\W++{_VARIANT_WORD_PATTERN}){{0,15}}{_VARIANT_END_PATTERN}"


def base_name(name: Column | str) -> Column:
    """Remove the plan, option and remarks from a cleaned name and normalize its whitespace."""
    stripped_name = regexp_replace(_strip_remarks(name), _VARIANT_PATTERN, " ")
    return btrim(
        regexp_replace(
            stripped_name, r"(?U)(?:[\s()]|(?<!\w)[-–/]|[-–/](?!\w))++", " "
        ),
        lit(' ,"'),
    )


def fund_key(name: Column | str) -> Column:
    """Return a match key shared by all plans and spellings of a fund, or null if the base name has under two words."""
    base = base_name(name)
    return when(base.rlike(r"(?U)\w\W++\w"), normalized_match_key(base))


def normalized_match_key(text: Column | str) -> Column:
    """Lowercase the text and remove accents, punctuation, whitespace and stop words; null if nothing remains."""
    normalized_text = translate(lower(text), _ACCENTED, _PLAIN)
    return nullif(
        regexp_replace(normalized_text, rf"(?U)\b(?:{_STOP_WORDS})\b|\W", ""), lit("")
    )


def plan_kind(name: Column | str) -> Column:
    """Extract the lowercase plan type, such as `direct`, or null if the name has none."""
    return nullif(
        regexp_extract(_extract_variant(name), rf"\b({_PLAN_TYPES})\b", 1), lit("")
    )


def income_option(name: Column | str) -> Column:
    """Return `payout` if the plan distributes its income, `growth` if it accumulates it, otherwise null."""
    variant = _extract_variant(name)
    return when(variant.rlike(rf"\b(?:{_PAYOUT_OPTIONS})\b"), "payout").when(
        variant.rlike(r"\bgrowth\b"), "growth"
    )


def _strip_remarks(name: Column | str) -> Column:
    return regexp_replace(name, _REMARK_PATTERN, " ")


def _extract_variant(name: Column | str) -> Column:
    return lower(
        array_join(
            regexp_extract_all(_strip_remarks(name), lit(_VARIANT_PATTERN), 0), " "
        )
    )
