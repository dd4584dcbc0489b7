"""Parse landed report files into typed, validated lines.

Each file is a single row, so numbering lines and locating sections needs no shuffle.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.amounts import MONEY_TYPE
from basketline.functions.cells import cell_text, split_fields

FILE_KEY = ("account_id", "file_path")

# Validation regex for non-empty cells of each type. A cast alone would be too permissive.
CELL_PATTERNS = {
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "int": r"\d{1,4}",
    "bigint": r"\d{1,18}",
    MONEY_TYPE: r"\d{1,12}(\.\d{1,2})?",
}
# Number of header lines between a section marker and the section's data.
SECTION_HEADER_LINES = 2


@dataclass(frozen=True)
class Layout:
    """A report's schema. ``cells`` maps names to types in file order. Dates are always required."""

    leading_lines: int
    cells: Mapping[str, str]
    required: tuple[str, ...] = ()
    separator: str = ","


def filter_files_by_prefix(files_df: DataFrame, prefix: str = "") -> DataFrame:
    """Return the files whose path starts with ``prefix``, excluding directory markers."""
    path = F.col("file_path")
    files = files_df.filter(~path.endswith("/"))
    return files.filter(path.startswith(prefix)) if prefix else files


def read_report(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse report files into one row per non-empty line, skipping the header lines.

    Adds ``line_no``, ``line_text``, the typed cells and ``reason``, which is null for a valid line
    and otherwise the first failed check: ``cell_count``, ``bad_date`` or ``bad_number``.
    """
    lines = _explode_data_lines(
        _with_lines(files).withColumn("_skip", F.lit(layout.leading_lines))
    )
    return _parse_cells(lines, split_fields("line_text", layout.separator), layout)


def read_sectioned_report(files: DataFrame, layout: Layout, marker: str) -> DataFrame:
    """Like ``read_report``, for files whose sections start with a ``<marker>: yyyyMMdd`` line.

    Only the last section is read. Its lines omit the layout's last cell, a date, which is filled
    from the first marker. A file without markers is parsed as a plain report.
    """
    marker_line_numbers = F.filter(
        F.transform(
            "_lines", lambda line, index: F.when(line.startswith(marker), index + 1)
        ),
        F.isnotnull,
    )
    first_marker = F.try_element_at("_lines", F.array_min("_markers"))
    marker_pattern = rf"(?s)\A{re.escape(marker)}: (\d{{4}})(\d\d)(\d\d)(\D.*)?\z"
    sectioned_df = (
        _with_lines(files)
        .withColumn("_markers", marker_line_numbers)
        .withColumns(
            {
                "_start": F.regexp_replace(first_marker, marker_pattern, "$1-$2-$3"),
                "_skip": F.coalesce(
                    F.array_max("_markers") + SECTION_HEADER_LINES,
                    F.lit(layout.leading_lines),
                ),
            }
        )
        .drop("_markers")
    )
    cells = split_fields("line_text", layout.separator)
    start_date = F.col("_start")
    all_cells = F.when(start_date.isNull(), cells).otherwise(
        F.array_append(cells, start_date)
    )
    return _parse_cells(_explode_data_lines(sectioned_df), all_cells, layout).drop(
        "_start"
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return lines.filter(F.col("reason").isNull())


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the location, text and rejection reason of each line that failed validation."""
    invalid_df = lines.filter(F.col("reason").isNotNull())
    return invalid_df.select(*FILE_KEY, "line_no", "line_text", "reason")


def _with_lines(files: DataFrame) -> DataFrame:
    return files.withColumn("_lines", F.split("file_text", r"\r?\n")).drop("file_text")


def _explode_data_lines(files: DataFrame) -> DataFrame:
    return (
        files.select("*", F.posexplode_outer("_lines").alias("_index", "line_text"))
        .filter((F.col("_index") >= F.col("_skip")) & (F.col("line_text") != ""))
        .withColumn("line_no", F.col("_index") + 1)
        .drop("_lines", "_index", "_skip")
    )


def _cast_cell(name: str, dtype: str) -> Column:
    """Cast a cell's text to ``dtype``, returning null if it is invalid for that type."""
    if dtype == "string":
        return F.col(name)
    return F.when(
        F.col(name).rlike(rf"\A{CELL_PATTERNS[dtype]}\z"), F.col(name).try_cast(dtype)
    )


def _parse_cells(lines: DataFrame, cells: Column, layout: Layout) -> DataFrame:
    date_cols = [name for name, dtype in layout.cells.items() if dtype == "date"]
    numeric_cols = [
        name for name, dtype in layout.cells.items() if dtype not in ("date", "string")
    ]
    parsed = F.struct(
        F.size("_cells").alias("_count"),
        F.struct(*(F.isnotnull(name).alias(name) for name in numeric_cols)).alias(
            "_filled"
        ),
        *(_cast_cell(name, dtype).alias(name) for name, dtype in layout.cells.items()),
    )

    reason = F.when(F.col("_count") != len(layout.cells), "cell_count")
    for name in date_cols:
        reason = reason.when(F.isnull(name), "bad_date")
    for name in numeric_cols:
        expects_value = (
            F.lit(True) if name in layout.required else F.col(f"_filled.{name}")
        )
        reason = reason.when(expects_value & F.isnull(name), "bad_number")

    # Emit the cells from a generator to block predicate pushdown. Otherwise a downstream filter
    # on `reason` would re-parse the line for every cell it references.
    return (
        lines.withColumn("_cells", cells)
        .withColumns(
            {name: cell_text(F.get("_cells", i)) for i, name in enumerate(layout.cells)}
        )
        .select(*lines.columns, F.inline(F.array(parsed)))
        .select(*lines.columns, *layout.cells, reason.alias("reason"))
    )
