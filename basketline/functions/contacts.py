"""Normalization of names, email addresses, phone numbers and postal codes for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country names that select the Spanish and Romanian postal code formats.
SPAIN_NAMES = ("Spain", "España")
ROMANIA = "Romania"


def full_name(first_name: Column | str, surname: Column | str) -> Column:
    """Join both names with a space and trim the result, which is empty if both are null."""
    return F.trim(F.concat_ws(" ", first_name, surname))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if it is blank."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def extract_phone_digits(phone: Column | str) -> Column:
    """Return the ASCII digits of a phone number, or null if it has none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(""))


def normalize_phone(phone: Column | str) -> Column:
    """Return the phone digits for identity matching, or null for an all-zero placeholder."""
    return F.when(F.regexp_like(phone, F.lit("[1-9]")), extract_phone_digits(phone))


def normalize_postcode(postcode: Column, country: Column) -> Column:
    """Restore the leading zeros of Spanish (five digits) and Romanian (six digits) codes.

    Codes that are invalid for their country become null. Other countries' codes are unchanged.
    """
    numeric_code = F.regexp_extract(postcode, r"\A *([0-9]{1,9}) *\z", 1).try_cast(
        "int"
    )
    spanish_code = F.when(numeric_code.between(1_000, 99_999), numeric_code)
    return (
        F.when(country.isin(*SPAIN_NAMES), F.lpad(spanish_code.cast("string"), 5, "0"))
        .when(
            country == ROMANIA,
            F.lpad((numeric_code % 1_000_000).cast("string"), 6, "0"),
        )
        .otherwise(postcode)
    )
