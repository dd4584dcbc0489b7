"""Export modes, which determine a feed's lookback window."""

from enum import StrEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


class Mode(StrEnum):
    """Feed export mode. ``Mode(name)`` defaults to ``INCREMENTAL`` if missing or unknown."""

    ALL = "all"
    INCREMENTAL = "incremental"
    DAY = "day"
    MONTH = "month"

    @classmethod
    def _missing_(cls, value: object) -> "Mode":
        return cls.INCREMENTAL


def changed_since(since: int, *columns: str) -> Column:
    """Check whether any of the epoch ``columns`` is at or after ``since``. Nulls never match."""
    return reduce(or_, (F.col(column) >= since for column in columns))
