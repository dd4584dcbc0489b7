"""Array expressions whose cost is near-linear in document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers 0 to ``count`` - 1, or an empty array unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running sums of non-negative numbers.

    Each pass doubles the stride (Hillis-Steele scan). Appending one total at a time would copy the
    array once per element.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            index_range(F.ceil(F.log2(F.size(initial)))), initial, scan_step
        )

    return bind_once(values, scan)
