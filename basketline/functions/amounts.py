"""Arithmetic on money and counts, where null usually means zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def coalesce_zero(*values: Column | str) -> Column:
    """Return the first non-null value, or 0 if all are null."""
    return F.coalesce(*values, F.lit(0))


def coalesce_false(flag: Column | str) -> Column:
    """Return a nullable boolean with null replaced by false."""
    return F.coalesce(flag, F.lit(False))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def money_total(value: Column | str) -> Column:
    """Sum a column with ``total`` and cast the result to ``MONEY_TYPE``."""
    return total(value).cast(MONEY_TYPE)
