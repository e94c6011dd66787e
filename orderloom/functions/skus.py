"""Expressions for parsing and normalizing SKUs.

A product SKU may contain the marker ``-reg`` or ``-sub``, as in ``VM:200-sub``. A variation SKU may
have subscription terms after a slash: ``VM:200A/5m+1`` means five paid months and one bonus month.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import ColumnOrName, or_empty, split_part, to_column

REGULAR_MARKER = "-reg"
SUBSCRIPTION_MARKER = "-sub"
SHIPPING_SKU = "SHIPPING - FLAT"


def marks_subscription(sku: ColumnOrName) -> Column:
    """Check whether the SKU contains the subscription marker at any position."""
    return or_empty(sku).contains(SUBSCRIPTION_MARKER)


def without_markers(sku: ColumnOrName) -> Column:
    """Remove all regular markers, then all subscription markers, even mid-word."""
    return F.replace(
        F.replace(or_empty(sku), F.lit(REGULAR_MARKER)), F.lit(SUBSCRIPTION_MARKER)
    )


def without_terms(sku: ColumnOrName) -> Column:
    """Return the SKU up to its first slash. SKUs with a leading slash are returned unchanged."""
    sku = to_column(sku)
    return F.when(sku.startswith("/"), sku).otherwise(F.substring_index(sku, "/", 1))


def warehouse_code(model: ColumnOrName) -> Column:
    """Convert an item code to the warehouse format by replacing colons with hyphens."""
    return F.replace(model, F.lit(":"), F.lit("-"))


def parse_subscription_terms(sku: ColumnOrName) -> dict[str, Column]:
    """Parse ``months`` and ``bonus`` columns from a SKU. Missing or invalid parts default to 0."""
    terms = split_part(sku, "/", 2)
    return {
        "months": _parse_leading_int(split_part(terms, "m+", 1)),
        "bonus": _parse_leading_int(split_part(terms, "m+", 2)),
    }


def _parse_leading_int(text: Column) -> Column:
    digits = F.regexp_extract(text, r"\A[0-9]{1,9}(?![0-9])", 0)
    return F.coalesce(digits.try_cast("int"), F.lit(0))
