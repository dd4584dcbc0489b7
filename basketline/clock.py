"""The as-of timestamp and cutoffs derived from it. No job reads the wall clock."""

from datetime import UTC, datetime

HOUR = 3_600
DAY = 86_400

# Reporting timestamp used when the caller does not provide one.
DEFAULT_AS_OF = datetime(2024, 1, 31, 12, 30, tzinfo=UTC)


def to_epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to epoch seconds. Naive datetimes are treated as UTC, not local time."""
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())


def cutoff(as_of: datetime, lookback_seconds: int, granularity: int = 1) -> int:
    """Return ``as_of`` minus ``lookback_seconds`` in epoch seconds, floored to ``granularity``.

    Comparing a stored epoch column with this value preserves Parquet predicate pushdown.
    """
    return (to_epoch_seconds(as_of) - lookback_seconds) // granularity * granularity
