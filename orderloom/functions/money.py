"""Expressions for parsing monetary amounts, summing them exactly and formatting unit prices."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import ColumnOrName, to_column

NUMBER_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,14})?\z"
AMOUNT_TYPE = "decimal(18,4)"
SUM_TYPE = "decimal(28,4)"
CENT = Decimal("0.01")
PRICE_DIGITS = 14


def is_number(text: ColumnOrName) -> Column:
    """Check whether the entire string is a plain decimal number. False for null."""
    return F.coalesce(to_column(text).rlike(NUMBER_PATTERN), F.lit(False))


def as_number(text: ColumnOrName, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse a number, returning null for malformed input such as ``$5``, ``5,00`` or ``n/a``."""
    text = to_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0 and cast to ``SUM_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(SUM_TYPE)


def decimal_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts as a decimal, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def is_within_rounding_tolerance(difference: ColumnOrName) -> Column:
    """Check whether the absolute difference is at most one cent. False for null."""
    return F.coalesce(F.abs(difference) <= CENT, F.lit(False))


def unit_price(amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Compute the unit price and format it as a string for the feeds.

    Returns ``0`` if the amount is not a positive number. Otherwise, returns null if the quantity
    is zero or not a number.
    """
    total = as_number(amount, "double")
    price = F.try_divide(total, as_number(quantity, "double"))
    return F.when(total > 0, format_significant_digits(price)).otherwise("0")


def format_significant_digits(value: Column) -> Column:
    """Format a non-zero double to 14 significant digits, with no exponent or trailing zeros.

    Uses ``format_number`` because it rounds the exact binary value. ``format_string`` and ``round``
    start from the shortest decimal representation, so they get the last digit of some prices wrong.
    """
    decimal_places = (PRICE_DIGITS - 1 - F.floor(F.log10(F.abs(value)))).cast("int")
    fixed_pattern = F.concat(F.lit("0."), F.repeat(F.lit("#"), decimal_places))
    sci_pattern = F.lit("0." + "#" * (PRICE_DIGITS - 1) + "E0")
    # Whole numbers must be formatted as integers for rounding ties to break correctly.
    integer = F.when(value == F.rint(value), value.try_cast("bigint"))
    sci_text = F.coalesce(
        _format_number(integer, sci_pattern), _format_number(value, sci_pattern)
    )
    return F.when(decimal_places > 0, _format_number(value, fixed_pattern)).otherwise(
        sci_text.try_cast("decimal(38,0)").cast("string")
    )


def _format_number(value: Column, pattern: Column) -> Column:
    return F.call_function("format_number", value, pattern)
