"""Time column expressions. All of them assume a UTC session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC text: whole seconds or up to six fraction digits, then 'Z'.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
# Ten-digit hour stamp of hourly readings.
HOUR_STAMP_PATTERN = "yyyyMMddHH"


def strict(parsed: Column, raw: Column, what: str) -> Column:
    """Fail the job when non-null text does not parse; null stays null."""
    fault = F.raise_error(F.concat(F.lit(f"unparsable {what}: "), raw))
    # Naming ``parsed`` once has each text parsed once.
    return F.coalesce(parsed, F.when(raw.isNotNull(), fault))


def iso_timestamp(c: Column) -> Column:
    """Parse ISO-8601 UTC text ending in Z; bad text fails the job."""
    return strict(F.try_to_timestamp(c, F.lit(ISO_UTC_PATTERN)), c, "timestamp")


def hour_stamp(c: Column) -> Column:
    """Parse a yyyyMMddHH stamp as a UTC hour; bad text fails the job."""
    return strict(F.try_to_timestamp(c, F.lit(HOUR_STAMP_PATTERN)), c, "hour stamp")


def day(c: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(c)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, keeping microseconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def elapsed_micros(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
