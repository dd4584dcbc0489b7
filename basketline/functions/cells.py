"""Expressions that split a column of delimited text into records and fields.

A field may be enclosed in double quotes, with embedded quotes doubled. Whitespace is not trimmed
and backslash is not an escape character. Unlike ``from_csv``, these expressions expose each
record's field count and its raw values before casting, which validation needs.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in the field length.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def _record_pattern(separator: str) -> str:
    sep = re.escape(separator)
    field_pattern = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^{sep}\r\n]++|\r(?!\n))*+"
    return rf"({field_pattern}(?:{sep}{field_pattern})*+)\r?\n"


def split_records(text: Column | str, separator: str = ",") -> Column:
    """Split file content into records without line endings. Quoted fields may span lines."""
    return F.regexp_extract_all(
        F.concat(text, F.lit("\n")), F.lit(_record_pattern(separator)), 1
    )


def extract_first_record(text: Column | str, separator: str = ",") -> Column:
    """Return the first record of ``split_records`` without parsing the rest."""
    return F.regexp_extract(F.concat(text, F.lit("\n")), _record_pattern(separator), 1)


def split_fields(record: Column | str, separator: str = ",") -> Column:
    """Split a record into raw fields, preserving their quotes."""
    sep = re.escape(separator)
    field_pattern = f"({_QUOTED_FIELD_PATTERN}|[^{sep}]*+){sep}"
    return F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(field_pattern), 1
    )


def cell_text(cell: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.like('"%"'), unquoted)
        .otherwise(cell)
    )
