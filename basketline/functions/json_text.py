"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_SURROGATE_PAIR_PATTERN = r"\\u[Dd][89ABab]\p{XDigit}{2}\\u[Dd][C-Fc-f]\p{XDigit}{2}"


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse a JSON document, returning null unless the whole text is valid and of ``data_type``.

    Plain ``from_json`` ignores trailing content and coerces an object, such as an error response,
    to a single-element array. Wrapping the document in an envelope prevents both. The envelope is
    parsed as a map, so trailing content appears as an extra entry. The value is keyed by a hash of
    the text, so the text cannot embed that key to spoof the envelope.
    """
    hash_key = F.xxhash64(text).cast("string")
    envelope = F.from_json(
        F.concat(
            F.format_string('{"entries":{"%s":', hash_key),
            text,
            F.format_string(',"/%s":null}}', hash_key),
        ),
        f"entries map<string, {data_type}>, flawed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        # The parser also recovers from some syntax errors. Reparse only the corrupt records to
        # distinguish those errors from field type mismatches, which just leave the field null.
        is_valid_json = (
            parsed["flawed"].isNull() | F.try_parse_json(parsed["flawed"]).isNotNull()
        )
        is_single_value = F.map_keys(parsed["entries"]) == F.array(
            hash_key, F.concat(F.lit("/"), hash_key)
        )
        return F.when(
            is_single_value & is_valid_json, F.map_values(parsed["entries"])[0]
        )

    # Bind the envelope through a single-element array so it is parsed once, not per field access.
    return F.transform(F.array(envelope), unwrap_if_valid)[0]


def unescape_surrogate_pairs(json: Column) -> Column:
    """Replace escaped surrogate pairs in JSON text with the characters they encode.

    Spark escapes characters outside the Basic Multilingual Plane when it keeps a nested value as
    a string.
    """
    segments = F.regexp_extract_all(
        json, F.lit(rf"{_SURROGATE_PAIR_PATTERN}|\\.|[^\\]+"), 0
    )

    def unescape(segment: Column) -> Column:
        character = F.decode(F.unhex(F.replace(segment, F.lit("\\u"))), "UTF-16BE")
        return F.when(segment.rlike(_SURROGATE_PAIR_PATTERN), character).otherwise(
            segment
        )

    unescaped = F.array_join(F.transform(segments, unescape), "")
    return F.when(json.contains("\\u"), unescaped).otherwise(json)
