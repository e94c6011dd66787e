"""Expressions for customer roles, display names and card brands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import ColumnOrName, or_empty, split_part, to_column

WHOLESALE_ROLE = "wholesale_subscriber"

# Maps lowercased payment gateway card types to brand names.
CARD_BRANDS = {
    "mc": "MasterCard",
    "mastercard": "MasterCard",
    "visa": "Visa",
    "amex": "American Express",
}


def first_role(role_map: ColumnOrName) -> Column:
    """The first key of a serialised map such as ``a:1:{s:8:"customer";b:1;}``, or empty."""
    return F.replace(
        F.substring_index(split_part(role_map, ":", 5), ";", 1), F.lit('"')
    )


def is_wholesale(role: ColumnOrName) -> Column:
    """Check for the wholesale role. All other customers, including guests, are retail."""
    return to_column(role) == WHOLESALE_ROLE


def printed_name(*parts: ColumnOrName) -> Column:
    """Join name parts with spaces. Null parts keep their separator, as feed consumers expect."""
    return F.concat_ws(" ", *map(or_empty, parts))


def card_brand(card_type: ColumnOrName) -> Column:
    """Look up the brand for a card type (case-insensitive), returning null if unknown."""
    brand_map = F.create_map(
        *[F.lit(text) for entry in CARD_BRANDS.items() for text in entry]
    )
    return F.try_element_at(brand_map, F.lower(card_type))
