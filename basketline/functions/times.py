"""Conversions between epoch values, timestamps and UTC dates."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketline.clock import DAY, to_epoch_seconds


def millis_to_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1_000)))


def epoch_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a date."""
    return F.to_date(F.timestamp_seconds(seconds))


def epoch_to_month_start(seconds: Column | str) -> Column:
    """Convert epoch seconds to the first day of the month."""
    return F.trunc(epoch_to_date(seconds), "month")


def epoch_to_midnight_millis(seconds: Column | str) -> Column:
    """Convert epoch seconds to the start of the day in epoch milliseconds (the CRM date format)."""
    return F.unix_date(epoch_to_date(seconds)).cast("bigint") * (DAY * 1_000)


def days_since(seconds: Column | str, as_of: datetime) -> Column:
    """Return the number of calendar days from an epoch timestamp in seconds to ``as_of``."""
    return F.datediff(
        epoch_to_date(F.lit(to_epoch_seconds(as_of))), epoch_to_date(seconds)
    )


def midnight_days_before(timestamp: Column | str, days: int) -> Column:
    """Subtract ``days`` days from a timestamp and truncate it to midnight."""
    return F.date_sub(F.to_date(timestamp), days).cast("timestamp")
