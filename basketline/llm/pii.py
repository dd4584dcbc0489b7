"""Detect and redact PII using regex matching, checksum validation and context-based scoring."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.documents import sanitize_text
from basketline.llm.expressions import bind_once, running

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT_BONUS, _DOUBT_PENALTY = 0.35, 0.2
# Context words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_PATTERN = "order|invoice|serial|sku|isbn|version|build|tracking|imei"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    products = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(products, F.lit(0), lambda acc, product: acc + product) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN, given without spaces, has valid mod-97 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _make_card_number_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: _make_digit_count_validator(min_digits, max_digits)(
        value
    ) & passes_luhn(_extract_digits(value))


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_ipv6(value: Column) -> Column:
    num_groups = F.regexp_count(value, F.lit("[^:]+"))
    num_double_colons = F.regexp_count(value, F.lit(":(?=:)"))
    return ((num_groups == 8) & (num_double_colons == 0)) | (
        num_groups.between(3, 7) & (num_double_colons == 1)
    )


# Country codes keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one ``kind`` of PII.

    Leftmost, non-overlapping matches of ``pattern`` that pass the ``confirm`` validator get the
    base ``score``, which is boosted if a ``context`` word is nearby. ``clue`` is a cheap prefilter
    regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] | None = None
    clue: str = "[0-9]"


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long
# alphanumeric runs. These four formats are distinctive enough to be reported in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|mail|contact|courriel|correo",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip|host|server|client",
        _is_valid_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        0.8,
        "card|visa|mastercard|credit|debit|karte|kreditkarte|carte|tarjeta",
        _make_card_number_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        "phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono",
        _make_digit_count_validator(8, 15),
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        0.85,
        "iban|account|bank|konto|compte|cuenta",
        lambda value: passes_mod_97(F.replace(value, F.lit(" "))),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        "ip|ipv6|host|server|client",
        _is_valid_ipv6,
    ),
    # The following formats are prone to false positives, so they require supporting context.
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.4,
        "card|amex|american express|diners|visa|credit|debit|karte|kreditkarte|carte|tarjeta",
        _make_card_number_validator(13, 15),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?[0-9])",
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"[+(]?[0-9][ ().0-9-]{5,}[0-9]",
        0.3,
        "phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono",
        lambda value: _make_digit_count_validator(9, 11)(value)
        & ~value.rlike(r"^\+|^[0-9]{1,3}(\.[0-9]{1,3}){3}$"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``score`` of PII found in ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are ordered by
    recognizer, then by start; spans of different kinds may overlap. A match that fails validation
    is dropped, and its substrings are not retried. The context window covers 40 characters before
    and 20 after a match, but stops at another match of the same kind. Spans scoring below
    ``min_score`` are filtered out.

    Rows are processed independently, including duplicates, and only ``text`` is read. Null and
    empty texts have no spans. Long texts are not truncated.
    """

    def find_spans(text: Column) -> Column:
        prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

        def apply_recognizers(prefilter_hits: Column) -> Column:
            span_arrays = [
                F.when(
                    prefilter_hits[prefilters.index(recognizer.clue)],
                    _spans(text, recognizer),
                ).otherwise(F.array())
                for recognizer in recognizers
            ]
            return F.filter(
                F.concat(*span_arrays), lambda span: span["score"] >= min_score
            )

        return bind_once(F.array(*map(text.rlike, prefilters)), apply_recognizers)

    return docs.withColumn("spans", bind_once(sanitize_text(), find_spans))


def _spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one span per match, with a null score if the match fails validation.

    Spark does not return match offsets, so they are computed from the cumulative lengths of the
    matches and the gaps between them.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            before = F.right(gaps[index], F.lit(_CHARS_BEFORE))
            after = F.left(gaps[index + 1], F.lit(_CHARS_AFTER))
            score = bind_once(
                F.concat_ws(" ", before, after),
                lambda context: _score_match(context, recognizer),
            )
            if recognizer.confirm:
                score = F.when(recognizer.confirm(matches[index]), score)
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                score.alias("score"),
            )

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(running(offset_deltas, operator.add), build_span)

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    gaps = F.split(text, recognizer.pattern)
    return bind_once(
        F.struct(matches.alias("matches"), gaps.alias("gaps")), build_spans
    )


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def has_keyword(pattern: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{pattern})\b").cast("int")

    adjustment = _SUPPORT_BONUS * has_keyword(recognizer.context)
    adjustment -= _DOUBT_PENALTY * has_keyword(_NEGATIVE_CONTEXT_PATTERN)
    return F.round(F.least(adjustment + recognizer.score, F.lit(1.0)), 2)


def redact_pii(detected_df: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with placeholders for their kind, such as ``<email>``.

    Overlapping spans are merged and use the first span's placeholder. Null texts remain null.
    """

    def replace_spans(inputs: Column) -> Column:
        spans = inputs["spans"]

        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width (four bytes), so slicing needs no scan from the start of the text.
            encoded_slice = F.substring(
                inputs["wide"], 4 * start + 1, 4 * (end - start)
            )
            return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), encoded_slice), "UTF-32")

        def render_segment(cursor: Column, index: Column) -> Column:
            span = F.get(spans, index)
            placeholder = F.concat(F.lit("<"), span["kind"], F.lit(">"))
            return F.when(span.isNull(), slice_text(cursor, inputs["chars"])).when(
                span["start"] >= cursor,
                F.concat(slice_text(cursor, span["start"]), placeholder),
            )

        cursors = running(F.array_prepend(spans["end"], 0), F.greatest)
        return F.array_join(F.transform(cursors, render_segment), "")

    inputs = F.struct(
        F.sort_array(F.arrays_zip("spans.start", "spans.end", "spans.kind")).alias(
            "spans"
        ),
        F.encode(sanitize_text(), "UTF-32").alias("wide"),
        F.length(sanitize_text()).alias("chars"),
    )
    redacted = F.when(F.size("spans") > 0, bind_once(inputs, replace_spans)).otherwise(
        F.col("text")
    )
    return detected_df.withColumn("text", redacted)
