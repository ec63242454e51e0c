"""Date arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
PERIOD_YEARS = 5
# 9999-12-31T23:59:59Z
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Check that epoch seconds fall in the years 1970 to 9999. This rejects present-day millisecond timestamps."""
    return seconds.between(0, MAX_EPOCH_SECONDS)


def epoch_year(seconds: Column, time_zone: str = "UTC") -> Column:
    """Extract the calendar year in ``time_zone`` from epoch seconds."""
    if time_zone == "UTC":
        return F.year(
            F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))
        )
    utc_timestamp = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.year(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp))


def period_start(seconds: Column, time_zone: str = "UTC") -> Column:
    """Return the first year of the five-year period that contains the timestamp."""
    return (F.floor(epoch_year(seconds, time_zone) / PERIOD_YEARS) * PERIOD_YEARS).cast(
        "int"
    )
