"""Arithmetic on amounts and prices without floating-point rounding error.

Inputs and outputs are doubles, but calculations use their decimal representation.
So 0.1 + 0.2 is 0.3, ties follow commercial rounding, and sums do not depend on how
rows are partitioned. Values with more than 15 integer digits or 8 decimal places fall back to
double arithmetic instead of failing the job or being dropped.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    rint,
    signum,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)

_INTEGER_DIGITS = 15
_DECIMALS = 8
_DECIMAL_TYPE = f"decimal({_INTEGER_DIGITS + _DECIMALS}, {_DECIMALS})"
_TICKS_PER_UNIT = 10.0**_DECIMALS
# Below this magnitude, a value expressed in ticks (units of 1e-8) fits in a double's 15 significant digits.
_MAX_TICK_SAFE_VALUE = 1e15 / _TICKS_PER_UNIT


def fixed(
    value: Column | str,
    integer_digits: int = _INTEGER_DIGITS,
    decimals: int = _DECIMALS,
) -> Column:
    """Cast to a decimal of the given size, or return null if the cast would be lossy."""
    value = _to_column(value)
    decimal = value.try_cast(f"decimal({integer_digits + decimals}, {decimals})")
    return when(_fits_decimal(value, integer_digits, decimals), decimal)


def total(
    value: Column | str, *, over: WindowSpec | None = None, decimals: int | None = None
) -> Column:
    """Return the sum over a group or the window `over`, or 0 if there are no values.

    If `decimals` is given, the sum is rounded half away from zero. Integer parts and ticks (units of 1e-8)
    are summed separately as whole numbers, which is as exact as a decimal sum and twice as fast.
    """
    value = _to_column(value)
    sums = F.sum(rint(value)), F.sum(_ticks_from_nearest_integer(value))
    integer_sum, tick_sum = (agg if over is None else agg.over(over) for agg in sums)
    carry = rint(tick_sum / _TICKS_PER_UNIT)
    integer_sum = integer_sum + carry
    tick_sum = tick_sum - carry * _TICKS_PER_UNIT
    if decimals is not None:
        # Round the ticks before combining the parts, to avoid rounding twice.
        sign = signum(integer_sum * _TICKS_PER_UNIT + tick_sum)
        step = 10.0 ** (_DECIMALS - decimals)
        tick_sum = sign * floor(sign * tick_sum / step + 0.5) * step
    # Each branch yields the nearest double for the magnitudes it handles.
    combined = when(
        F.abs(integer_sum) < _MAX_TICK_SAFE_VALUE,
        (integer_sum * _TICKS_PER_UNIT + tick_sum) / _TICKS_PER_UNIT,
    )
    return (
        zeroifnull(combined.otherwise(integer_sum + tick_sum / _TICKS_PER_UNIT)) + 0.0
    )


def difference(left: Column | str, right: Column | str) -> Column:
    """Subtract `right` from `left`."""
    return coalesce(
        (fixed(left) - fixed(right)).cast("double"),
        _to_column(left) - _to_column(right),
    )


def decimal_market_value(units: Column | str, price: Column | str) -> Column:
    """Return units (3 decimal places) times price as a decimal, or null if that needs more than 38 digits."""
    return fixed(units, 14, 3) * fixed(price, 10, _DECIMALS)


def market_value(
    units: Column | str, price: Column | str, *, decimals: int | None = None
) -> Column:
    """Return units (3 decimal places) times price, rounded half away from zero if `decimals` is given."""
    exact_value = decimal_market_value(units, price)
    approx_value = _to_column(units) * _to_column(price)
    if decimals is not None:
        exact_value = F.round(exact_value, decimals)
        approx_value = F.round(approx_value, decimals)
    return coalesce(exact_value.cast("double"), approx_value)


def divide_and_round(
    dividend: Column | str, divisor: Column | str, decimals: int, *, times: int = 1
) -> Column:
    """Return `times` * `dividend` / `divisor`, rounded half away from zero, or null if `divisor` is 0.

    Rounding uses doubles unless the quotient is close to a tie. Only then is the remainder
    computed with decimal arithmetic, which is much slower.
    """
    dividend = _to_column(dividend)
    divisor = _to_column(divisor).cast("double")
    scale_factor = times * 10**decimals
    ratio = try_divide(dividend, divisor)
    scaled = F.abs(ratio) * scale_factor
    rounded_down = rint(scaled - 0.5)
    is_near_tie = F.abs(scaled - rounded_down - 0.5) < least(scaled * 1e-14, lit(0.25))
    exact_divisor = F.abs(fixed(divisor))
    should_round_up = (
        try_mod(F.abs(fixed(dividend)) * scale_factor, exact_divisor) * 2
        >= exact_divisor
    )
    rounded = coalesce(
        when(is_near_tie, rounded_down + should_round_up.cast("double")), rint(scaled)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return signum(ratio) * rounded / 10**decimals + 0.0


def percent_change(current: Column | str, base: Column | str) -> Column:
    """Return the percentage change from `base` using double arithmetic, or null if `base` is 0."""
    return try_divide(_to_column(current) - _to_column(base), _to_column(base)) * 100


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double by scaling it, rounding half to even, and scaling back."""
    return rint(value * 10**decimals) / 10**decimals


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _ticks_from_nearest_integer(value: Column) -> Column:
    """Return the signed offset of the decimal value from its nearest integer, in ticks (units of 1e-8)."""
    nearest_integer = rint(value)
    approx_ticks = (value - nearest_integer) * _TICKS_PER_UNIT
    exact_ticks = when(F.abs(value) < _MAX_TICK_SAFE_VALUE, rint(approx_ticks))
    exact_ticks = exact_ticks.otherwise(
        (
            (value.try_cast(_DECIMAL_TYPE) - nearest_integer.try_cast(_DECIMAL_TYPE))
            * int(_TICKS_PER_UNIT)
        ).cast("double")
    )
    return when(_fits_decimal(value), exact_ticks).otherwise(approx_ticks)


def _fits_decimal(
    value: Column, integer_digits: int = _INTEGER_DIGITS, decimals: int = _DECIMALS
) -> Column:
    magnitude = F.abs(value)
    scale_factor = 10.0**decimals
    # A double holds 15 significant digits, so large values cannot have excess decimal places.
    fits_scale = (rint(value * scale_factor) / scale_factor == value) | (
        magnitude >= 1e15 / scale_factor
    )
    return (magnitude < 10.0**integer_digits) & fits_scale
