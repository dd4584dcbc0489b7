"""Detect licenses by sentence matching (German, Manabe and Inoue, 2010)."""

import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.documents import sanitize_text
from basketline.llm.expressions import bind_once
from basketline.llm.license_catalog import (
    CUE_KEYWORDS,
    LEGAL_KEYWORDS,
    GRANTED_LICENSE_PATTERN,
    PREAMBLE_IDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)

# Sentence IDs for legal text that is not in the catalog and for non-legal prose, respectively.
UNKNOWN, _PROSE = "Unknown", "-"

_COMMENT_MARKER_PATTERN = r"(?m)^[ \t/*#;%>!-]++"
# A license tag line is treated as a separate sentence.
_TAG_LINE_PATTERN = r"(?im)^(?:spdx-license-identifier|licen[sc]e):.*"
# Split at terminal punctuation (except in "v. 2" or "Inc."), before a list of conditions, at blank
# lines, and before a line that starts a notice. Other line breaks are treated as line wrapping.
_SENTENCE_END_PATTERN = (
    r"(?i)[.!?](?<!\bv\.|\binc\.|\bltd\.)\s|:(?<=conditions:|met:)|\n\r?\n"
    r"|\n(?=copyright [(©0-9]|©|licen[sc]ed under|released under|all rights)"
    r"|\n(?=permission (?:is|to)|redistributions? |this (?:work|file|program|library) is)"
)
_NORMALIZATIONS = (
    ("©", " copyright "),
    ("licence", "license"),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?:[^\p{L}\p{N}.]|(?<![0-9])\.|\.(?![0-9]))++", " "),
    (r"(?:\bversion |\bv ?|(?<=gpl)v)(?=[0-9])|(?<=[0-9])\.0(?![.0-9])", ""),
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, Sequence[str]]] = LICENSE_RULES,
    cue_words: Sequence[str] = CUE_KEYWORDS,
) -> DataFrame:
    """Add ``sentence_ids`` (the legal sentences in ``text``, in order) and sorted ``licenses``.

    Each sentence containing a legal keyword or one of ``cue_words`` is normalized and assigned the
    ID of the first matching pattern in ``sentences``. Unmatched legal sentences are labeled
    ``Unknown`` for manual review. ``rules`` map consecutive sentence IDs to a license; any other
    sentence in between prevents the match. Case, punctuation, comment markers and line wrapping are
    ignored. A multi-license grant such as "MIT OR Apache-2.0" counts as one sentence per license.

    Rows are processed independently, including duplicates, and only ``text`` is read. Null and
    empty texts produce empty arrays. Long texts are not truncated.
    """

    def has_keyword(text: Column, prefixes: Sequence[str]) -> Column:
        return text.rlike(f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, prefixes))})")

    def has_cue(text: Column) -> Column:
        return has_keyword(text, [*LEGAL_KEYWORDS, *cue_words])

    def match_sentence_id(normal: Column) -> Column:
        cases = (
            F.when(normal.rlike(pattern), name) for name, pattern in sentences.items()
        )
        return F.coalesce(
            *cases, F.when(has_keyword(normal, LEGAL_KEYWORDS), UNKNOWN), F.lit(_PROSE)
        )

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = F.transform(
            bind_once(_normalize_sentence(sentence), _expand_license_tags),
            match_sentence_id,
        )
        # Fragments with no words, such as clause numbers, do not count as sentences.
        fallback_ids = F.when(sentence.rlike(r"\p{L}{2}"), F.lit([_PROSE])).otherwise(
            F.array()
        )
        return F.when(has_cue(sentence), matched_ids).otherwise(fallback_ids)

    def extract_sentence_ids(text: Column) -> Column:
        uncommented = F.regexp_replace(text, _COMMENT_MARKER_PATTERN, "")
        raw_sentences = F.split(
            F.regexp_replace(uncommented, _TAG_LINE_PATTERN, "\n$0\n\n"),
            _SENTENCE_END_PATTERN,
        )
        return F.when(
            has_cue(text), F.flatten(F.transform(raw_sentences, classify_sentence))
        )

    scanned_df = docs.withColumn(
        "sentence_ids", bind_once(sanitize_text(), extract_sentence_ids)
    )
    sentence_ids = F.col("sentence_ids")
    legal_ids = F.coalesce(F.array_remove(sentence_ids, _PROSE), F.array())
    licenses = F.when(
        F.size(legal_ids) > 0, _match_rules(sentence_ids, rules)
    ).otherwise(F.array())
    return scanned_df.withColumns({"sentence_ids": legal_ids, "licenses": licenses})


def _normalize_sentence(sentence: Column) -> Column:
    sentence = F.translate(sentence, ascii_uppercase, ascii_lowercase)
    for pattern, replacement in _NORMALIZATIONS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _expand_license_tags(normal: Column) -> Column:
    """Return one tag per license if a normalized sentence grants several, else ``[normal]``."""
    license_names = F.regexp_extract_all(normal, F.lit(GRANTED_LICENSE_PATTERN))
    tags = F.transform(license_names, lambda name: F.concat(F.lit("license "), name))
    return bind_once(
        tags, lambda arr: F.when(F.size(arr) > 1, arr).otherwise(F.array(normal))
    )


def _match_rules(
    sentence_ids: Column, rules: Sequence[tuple[str, Sequence[str]]]
) -> Column:
    """Return the sorted, distinct licenses whose rules match ``sentence_ids``.

    The IDs are serialized as ``<a><b>``, and each rule replaces its matches with ``{name}``.
    """

    def to_patterns(ids: Sequence[str]) -> list[str]:
        return [re.escape(f"<{sentence_id}>") for sentence_id in ids]

    # Match a preamble only from its first sentence, so long preambles take linear time.
    preamble_token = "|".join(to_patterns(PREAMBLE_IDS))
    preamble = f"(?:(?<!{preamble_token})(?:{preamble_token})++)?"
    replacements = [
        [preamble + "".join(to_patterns(ids)), f"{{{name}}}"] for name, ids in rules
    ]
    rewritten = F.aggregate(
        F.lit(replacements).cast("array<array<string>>"),
        F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")),
        lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1]),
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\{([^}]+)\}")))
    )
