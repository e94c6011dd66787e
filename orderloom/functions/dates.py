"""Date and time expressions for timezone-naive timestamps.

The shop's timestamps have no time zone. ``date_format``, ``date_trunc`` and ``timestamp_diff``
convert them through the session time zone, which shifts times that fall in a daylight-saving gap,
so this module avoids those functions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import ColumnOrName, to_column

UNDATED = "undated"
SECONDS_PER_DAY = 24 * 60 * 60


def timestamp_ntz_lit(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def to_calendar_date(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return to_column(moment).cast("date")


def month_of(moment: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_calendar_date(moment), "month")


def hour_of(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    day_and_hour = F.substring_index(to_column(moment).cast("string"), ":", 1)
    return F.concat(day_and_hour, F.lit(":00:00")).cast("timestamp_ntz")


def clock_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(to_column(moment).cast("string"), ".", 1)


def format_day(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``, or ``undated`` if null."""
    return F.coalesce(to_calendar_date(moment).cast("string"), F.lit(UNDATED))


def month_label(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``, or ``undated`` if null."""
    return F.substring_index(format_day(moment), "-", 2)


def calendar_months_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return ``later - earlier`` in exact fractional seconds. The result may be negative."""
    return (to_column(later) - to_column(earlier)).cast("decimal(20,6)")
