"""Date expressions. These avoid timestamp conversions, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for malformed or invalid dates."""
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading date of a timestamp string, returning null if it is invalid."""
    return parse_day(F.substring(text, 1, 10))


def format_date(date: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return date.cast("string")


def year_text(date_str: Column) -> Column:
    """Extract the four-digit year from a valid yyyy-MM-dd string. Statements are keyed by this string."""
    return F.substring(date_str, 1, 4)


def month_text(date_str: Column) -> Column:
    """Extract yyyy-MM from a valid yyyy-MM-dd string."""
    return F.substring(date_str, 1, 7)


def epoch_seconds(date: Column) -> Column:
    """Convert a date to epoch seconds at UTC midnight, using a double to avoid overflow after 2038."""
    return F.unix_date(date).cast("double") * SECONDS_PER_DAY


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def count_days(start_date: Column, end_date: Column) -> Column:
    """Count the calendar days in an inclusive range, returning 0 if the range is reversed."""
    return F.greatest(F.datediff(end_date, start_date) + 1, F.lit(0))


def calendar_days(start_date: Column, end_date: Column) -> Column:
    """Return all dates in an inclusive range, including weekends, or an empty array if the range is reversed."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date)).otherwise(
        F.array()
    )
