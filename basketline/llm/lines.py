"""Deduplicate runs of consecutive lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in each window as a
fingerprint. Duplicate runs contain the same windows, so they always share a fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.documents import document_key, pack_documents, unpack_documents
from basketline.llm.expressions import bind_once, index_range
from basketline.operators.joins import join_aggregate
from basketline.scratch import materialize

# Reference SQL for ``remove_repeated_runs`` with default arguments. It compares all runs as text.
TEXTS_WITHOUT_REPEATED_RUNS_SQL = """
WITH all_lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM all_lines WHERE content <> ''
), ahead AS (
    SELECT doc_id, number, list(content) OVER next AS contents, list(number) OVER next AS numbers
    FROM filled
    WINDOW next AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, number AS first_line, numbers[n] AS last_line
    FROM ahead, (VALUES (1), (2), (3)) AS lengths(n)
    WHERE n <= len(contents) AND (n = 3 OR length(array_to_string(contents[1:n], '')) >= 100)
    QUALIFY row_number() OVER (PARTITION BY contents[1:n] ORDER BY doc_id, number) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone
    FROM later_runs
), rebuilt AS (
    SELECT doc_id, count(gone) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM all_lines LEFT JOIN deleted USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 100
) -> DataFrame:
    """Remove from ``text`` every long run of lines that duplicates an earlier run.

    A run is long if it has at least ``min_lines`` lines or ``min_chars`` characters, so a copied
    paragraph is removed but a single "Yours sincerely" is kept. Occurrences are ordered by
    ``doc_id``, then by starting line. The first occurrence of a line is never removed. Lines are
    compared by hash and length after trimming spaces, tabs and carriage returns. Blank lines are
    ignored when comparing and are removed only if they fall inside a removed run.

    Adds ``n_removed_lines`` and ``removed_runs``, which holds the zero-based ``first`` and ``last``
    line numbers of each removed range.

    All rows are returned. Null and empty texts are unchanged, and a text with all its lines removed
    becomes empty. Long texts are not truncated. Null IDs sort last, and different texts with the
    same ID are ordered by hash. Duplicate rows are treated as one document and get the same result.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A run has at least one line and one character.")
    finder = _LongRunFinder(min_lines, min_chars)

    hashed_df = materialize(
        docs.select(document_key().alias("doc"), _hash_lines().alias("lines"))
    )
    fingerprints_df = hashed_df.select("doc", F.inline(finder.winnow(F.col("lines"))))
    duplicates_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches_df = join_aggregate(
        fingerprints_df, duplicates_df, ["fingerprint"], "left_semi"
    )

    # Group identical extended runs instead of comparing them pairwise: a run shared by a million
    # documents costs a million rows, and its first occurrence is found with partial aggregation.
    runs_df = materialize(
        matches_df.select("doc", F.inline(finder.extend(F.col("around"), F.col("at"))))
    )
    position = F.struct("doc", "first")
    run_keys = ["run_hash", "run_chars"]
    first_seen_df = runs_df.groupBy(run_keys).agg(
        F.min(position).alias("origin"), F.count("*").alias("seen")
    )
    removals_df = (
        join_aggregate(runs_df, first_seen_df.filter("seen > 1"), run_keys, "inner")
        .filter(position > F.col("origin"))
        .select("doc", F.explode(F.sequence("first", "last")).alias("number"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )

    text = F.col("row.text")
    removed_lines = F.coalesce("removed", F.array())
    return unpack_documents(
        join_aggregate(pack_documents(docs, doc=document_key()), removals_df, ["doc"]),
        text=F.when(
            F.size(removed_lines) > 0, _remove_lines(text, removed_lines)
        ).otherwise(text),
        n_removed_lines=F.size(removed_lines).cast("bigint"),
        removed_runs=_to_contiguous_ranges(removed_lines),
    )


def _hash_lines() -> Column:
    """Return a struct of ``hash``, ``number`` and ``chars`` for each non-blank line of ``text``."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            line_number.alias("number"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["chars"] > 0
    )


def _count_run_chars(run: Column) -> Column:
    return F.aggregate(run["chars"], F.lit(0), lambda acc, chars: acc + chars)


class _LongRunFinder:
    """Finds runs of hashed lines that meet the minimum length for deduplication."""

    def __init__(self, min_lines: int, min_chars: int):
        self._min_lines = min_lines
        self._min_chars = min_chars
        # Single-line runs would not overlap, so blank lines between them would be missed.
        self._longest = max(min_lines, 2)

    def _is_long(self, run: Column) -> Column:
        return (F.size(run) >= self._min_lines) | (
            _count_run_chars(run) >= self._min_chars
        )

    def winnow(self, lines: Column) -> Column:
        """Select the minimum line hash of each window as a ``fingerprint``.

        A window is the shortest long run starting at a given line. Each result also includes the
        context lines (``around``) and the selected line's index within them (``at``).
        """
        context_radius = self._longest - 1

        def find_min_hash_index(start: Column) -> Column:
            lengths = F.sequence(F.lit(1), F.lit(self._min_lines))
            runs = F.transform(
                lengths, lambda length: F.slice(lines, start + 1, length)
            )
            window = F.get(F.filter(runs, self._is_long), 0)["hash"]
            offset = bind_once(
                window, lambda hashes: F.array_position(hashes, F.array_min(hashes))
            )
            return (start + offset - 1).cast("int")

        def attach_context(index: Column) -> Column:
            anchor_index = F.least(index, F.lit(context_radius))
            return F.struct(
                lines[index]["hash"].alias("fingerprint"),
                F.slice(
                    lines, index - anchor_index + 1, anchor_index + 1 + context_radius
                ).alias("around"),
                anchor_index.alias("at"),
            )

        selected_indices = F.transform(index_range(F.size(lines)), find_min_hash_index)
        return F.transform(
            F.array_distinct(F.array_compact(selected_indices)), attach_context
        )

    def extend(self, context: Column, anchor_index: Column) -> Column:
        """Return the long runs in ``context`` that include the line at ``anchor_index``.

        Runs are capped at ``max(min_lines, 2)`` lines. Longer duplicates are still found in full
        because they consist of overlapping runs that each contain a fingerprint.
        """

        def build_runs_from(start: Column) -> Column:
            max_length = F.least(F.size(context) - start, F.lit(self._longest))
            lengths = F.sequence(anchor_index - start + 1, max_length)
            return F.transform(
                lengths, lambda length: F.slice(context, start + 1, length)
            )

        def to_run_struct(run: Column) -> Column:
            return F.struct(
                F.xxhash64(run["hash"]).alias("run_hash"),
                _count_run_chars(run).alias("run_chars"),
                F.array_min(run["number"]).alias("first"),
                F.array_max(run["number"]).alias("last"),
            )

        runs = F.flatten(F.transform(index_range(anchor_index + 1), build_runs_from))
        return F.transform(F.filter(runs, self._is_long), to_run_struct)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), line_numbers)
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return bind_once(F.split(text, "\n"), join_remaining)


def _to_contiguous_ranges(numbers: Column) -> Column:
    """Collapse sorted numbers into contiguous ranges with inclusive ``first`` and ``last``."""
    return F.zip_with(
        F.array_except(numbers, F.transform(numbers, lambda number: number + 1)),
        F.array_except(numbers, F.transform(numbers, lambda number: number - 1)),
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )
