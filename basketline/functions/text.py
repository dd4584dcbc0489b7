"""String column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_value(value: Column | str, mapping: Mapping[str, str | int]) -> Column:
    """Look up a value by exact match, including case and whitespace. Return null if unmapped."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, value)


def build_image_url(base_url: str, file_name: Column | str) -> Column:
    """Build an image URL, using the first two characters of the file name as its directory."""
    return F.concat(
        F.lit(base_url), F.substring(file_name, 1, 2), F.lit("/"), file_name
    )
