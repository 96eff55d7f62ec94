"""Date and timestamp expressions that return UTC results regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# An RFC 3339 date-time: seconds are required, the fraction is optional, the offset is at most 18:00.
DATE_TIME = (
    r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))\z"
)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    return F.trunc(utc_date(timestamp), "month")


def utc_midnight(day: date) -> Column:
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def parse_timestamp(text: Column) -> Column:
    """Parse a full RFC 3339 date-time. Return null for other formats and invalid dates."""
    return F.when(text.rlike(DATE_TIME), text.try_cast("timestamp"))
