"""Date and timestamp functions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeloom.functions.evaluation import ColumnOrName
from chargeloom.functions.text import extract, trim

SECONDS_PER_DAY = 86_400

_ISO_DATE_PATTERN = r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T].*)?"
_US_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone.")
    return F.lit(timestamp)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD or M/D/YYYY string; return null if it is not a valid date."""
    trimmed = trim(text)

    def extract_part(iso_group: int, us_group: int) -> Column:
        iso = extract(trimmed, _ISO_DATE_PATTERN, iso_group)
        us = extract(trimmed, _US_DATE_PATTERN, us_group)
        return F.coalesce(iso, us)

    year = extract_part(1, 3)
    month = extract_part(2, 1)
    day = extract_part(3, 2)
    return F.when(year != "0000", F.concat_ws("-", year, month, day)).try_cast("date")
