"""String helpers for parsing shop attributes, which are all stored as free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Up to 18 digits always fit in a bigint. Unlike $, \z rejects a trailing newline.
ID_PATTERN = r"\A[0-9]{1,18}\z"


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sql_text(text: str) -> str:
    """Quote a string as a SQL literal. Very wide projections are much faster to build from SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return F.trim(or_empty(text)) == ""


def split_part(text: ColumnOrName, delimiter: str, position: int) -> Column:
    """Split on a literal delimiter and return the part at 1-based ``position``, or ``""``."""
    return F.split_part(or_empty(text), F.lit(delimiter), F.lit(position))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def simplified(text: ColumnOrName) -> Column:
    """Lowercase and remove spaces, periods and commas, returning null if the result is empty."""
    return null_if_empty(F.translate(F.lower(text), " .,", ""))


def as_id(text: ColumnOrName) -> Column:
    """Parse a numeric ID as a bigint, allowing leading zeros. Returns null for invalid input."""
    text = to_column(text)
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def quoted(column: str) -> str:
    """Quote a column name with backticks so it can be selected despite special characters."""
    return "`" + column.replace("`", "``") + "`"
