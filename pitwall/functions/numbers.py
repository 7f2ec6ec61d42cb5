"""Exact numeric parsing and rounding, free of binary floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = r"\A *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"
_PLAIN_INTEGER_PATTERN = r"\A-?\d++\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?\d{1,18}+(?:\.\d{1,18}+)?\z"
# Appending this many zeros already overflows a bigint, so padding is capped for larger exponents.
_OVERFLOW_ZEROS = 19


def parse_integer(text: Column) -> Column:
    """Parse a numeric string as a bigint, truncating any fraction; null if invalid or on overflow.

    A sign, an exponent and surrounding spaces are allowed.
    """
    digits = F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text).otherwise(
        _shift_decimal_point(text, 0)
    )
    return digits.try_cast("bigint")


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse like ``parse_integer``, but to a decimal of up to 18 digits with HALF_UP rounding."""
    with_guard_digit = F.concat(
        _shift_decimal_point(text, scale + 1), F.lit(f"e-{scale + 1}")
    )
    digits = F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text).otherwise(
        with_guard_digit
    )
    return digits.try_cast(f"decimal({precision},{scale})")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers to 18 decimal places, returning null if the denominator is 0.

    This is precise enough to round exactly for any denominator below 10**15. Doubles are not:
    they round 23/80 to 28.7% instead of 28.8%.
    """
    return F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(17,0)")
    )


def exact_mean(column: str) -> Column:
    """Aggregate non-null integers to a decimal mean suitable for ``round`` or ``bround``."""
    return safe_ratio(F.sum(column), F.count(column))


def conditional_rate(condition: str) -> Column:
    """Aggregate to the percentage of all rows matching a SQL condition. Null counts as false."""
    return safe_ratio(F.expr(f"100 * count_if({condition})"), F.expr("count(*)"))


def _shift_decimal_point(text: Column, places: int) -> Column:
    """Multiply by ``10 ** places`` and return the integer part as a string; null if not numeric."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0)) + places
    width = F.length(integer_part) + F.least(
        shift, F.length(fraction) + _OVERFLOW_ZEROS
    )
    digits = F.rpad(
        F.concat(integer_part, fraction), F.greatest(width, F.lit(0)).cast("int"), "0"
    )
    return F.when(text.rlike(_NUMBER_PATTERN), F.concat(sign, F.lit("0"), digits))
