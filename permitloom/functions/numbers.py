"""Number parsing from free text, and exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIGITS = 15
# Larger unit counts are data entry errors, such as a phone number in the wrong column.
MAX_PLAUSIBLE_UNITS = 9999
# The sales team's estimates per dwelling unit.
BATHROOMS_PER_UNIT = 2
SQUARE_FEET_PER_UNIT = 1000


def first_digits(text: Column) -> Column:
    """Extract the first digit sequence verbatim; ``'0'`` if there is none and ``''`` for null.

    Signs and separators end a sequence, so ``'1,200'`` returns ``'1'``.
    """
    text_with_default = F.concat(text, F.lit(" 0"))
    return F.coalesce(F.regexp_extract(text_with_default, "[0-9]+", 0), F.lit(""))


def first_number(text: Column) -> Column:
    """Parse ``first_digits`` as a bigint; 0 for null input and null above ``MAX_DIGITS`` digits."""
    value = F.concat(F.lit("0"), first_digits(text)).try_cast(
        f"decimal({MAX_DIGITS},0)"
    )
    return value.cast("bigint")


def parse_dwelling_units(dwelling_info: Column) -> Column:
    """Parse the dwelling unit count, returning null if it is missing or out of range."""
    units = first_number(dwelling_info)
    return F.when(units.between(1, MAX_PLAUSIBLE_UNITS), units)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    return int_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half-even to one decimal, or 0 if ``total`` is 0."""
    tenths = int_div(part * 1000, total)
    doubled_remainder = (part * 1000) % total * 2
    should_round_up = doubled_remainder + tenths % 2 > total
    return F.when(total == 0, 0.0).otherwise(
        (tenths + should_round_up.cast("int")) / 10.0
    )
