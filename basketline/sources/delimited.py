"""Read and write delimited UTF-8 files with a header, so that any text round-trips unchanged.

The one exception is inherent in the format: empty strings and nulls both become an empty field.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

STAGING_SEPARATOR = "|"

# Files with multiline fields are not splittable, so keep them small.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = "\t",
    *,
    append: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a directory of part files, overwriting it unless ``append`` is set.

    Nested values are serialized as JSON. Timestamps are formatted as ``yyyy-MM-dd HH:mm:ss`` plus
    any fractional seconds.
    """
    serialized_columns = {}
    for field in df.schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            serialized_columns[field.name] = F.to_json(field.name)
        elif field.dataType.typeName() == "timestamp":
            serialized_columns[field.name] = F.col(field.name).cast("string")
    (
        df.withColumns(serialized_columns)
        .write.mode("append" if append else "overwrite")
        .partitionBy(*partition_by)
        .options(**_CSV_OPTIONS, sep=separator, emptyValue="")
        .options(maxRecordsPerFile=MAX_ROWS_PER_FILE, partitionOverwriteMode="static")
        .csv(path)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = "\t"
) -> DataFrame:
    """Read files by column position. A row that does not match ``schema`` fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, sep=separator, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
