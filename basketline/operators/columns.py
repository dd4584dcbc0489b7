"""Helpers for reshaping columns and aligning schemas."""

import re
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def snake_case(name: str) -> str:
    """Convert to snake case: ``mailboxId`` to ``mailbox_id``, ``Utm source`` to ``utm_source``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[. ]", "_", name).lower()


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs by one level and rename all columns to snake case, e.g. ``created_by_id``."""
    paths = []
    for field in df.schema:
        if isinstance(field.dataType, StructType):
            paths += [
                f"{field.name}.{nested_name}" for nested_name in field.dataType.names
            ]
        else:
            paths.append(field.name)
    return df.select(*paths).toDF(*map(snake_case, paths))
