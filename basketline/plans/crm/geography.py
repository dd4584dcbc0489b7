"""Cart delivery locations and shop service coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketline.functions.amounts import coalesce_false
from basketline.functions.contacts import ROMANIA, normalize_postcode
from basketline.functions.text import map_value
from basketline.operators.joins import force_shuffle_join
from basketline.plans.carts import get_non_deleted_carts
from basketline.sources.tables import Tables

# Countries that appear in the postal code table only as data errors.
INVALID_COUNTRIES = ("Singapur", "Estados Unidos")
# Per-city overrides used when imputing a missing country.
CITY_COUNTRIES = {"Bucharest": ROMANIA}
# Operational areas that map to a country. The CRM spells RO as "Romani"; postal codes are not
# normalized under that spelling.
AREA_COUNTRIES = {"ES": "Spain", "RO": "Romani", "HU": "Hungary"}
# Operational areas that are reported under another city.
AREA_CITIES = {"Cluj": "Bucharest"}


def get_addresses(tables: Tables) -> DataFrame:
    """Return the postal code table with imputed countries and both raw and normalized codes.

    This is a static lookup table. Using a window instead of a self-join preserves Spark's size
    estimate, so the table can be broadcast when joined to the carts.
    """
    country = F.col("country")
    candidate_country = F.coalesce(
        map_value("city", CITY_COUNTRIES),
        F.replace(country, F.lit("España"), F.lit("Spain")),
    )
    is_valid_candidate = F.col("city").isNotNull() & ~country.isin(*INVALID_COUNTRIES)
    city_country = F.min(F.when(is_valid_candidate, candidate_country)).over(
        Window.partitionBy("city")
    )
    return (
        tables.keyed("postalcodes", "postalcode_id")
        .withColumnRenamed("postal_code", "raw_code")
        .withColumn("country", F.coalesce(country, city_country, F.lit("")))
        .withColumn("postal_code", normalize_postcode(F.col("raw_code"), country))
    )


def get_serviceable_postcodes(tables: Tables) -> DataFrame:
    """Return the distinct raw postal codes served by at least one active shop."""
    active_shops_df = tables["shops"].filter(F.col("is_active") == 1)
    return active_shops_df.select(
        F.explode("postal_codes").alias("postal_code")
    ).distinct()


def with_location(df: DataFrame, tables: Tables) -> DataFrame:
    """Add city, country, postal code and ``serviceable``, keeping only rows of existing users.

    ``df`` must have a ``user_id`` and the ``postalcode_id`` of a delivery address. A missing area
    or postal code falls back to the user's home address.
    """
    users_df = tables.keyed("app_users", "user_id").select(
        "user_id", F.col("postalcode_id").alias("home_id")
    )
    home_addresses_df = tables["postalcodes"].select(
        F.col("id").alias("home_id"),
        F.col("area_name").alias("home_area"),
        F.col("postal_code").alias("home_code"),
    )
    addresses_df = get_addresses(tables).select(
        "postalcode_id", "area_name", "country", "raw_code"
    )
    serviceable_df = get_serviceable_postcodes(tables).withColumn(
        "serviceable", F.lit(True)
    )

    area = F.coalesce("area_name", "home_area")
    country = F.coalesce(map_value(area, AREA_COUNTRIES), "country", F.lit(""))
    return (
        df.join(force_shuffle_join(users_df), "user_id")
        .join(home_addresses_df, "home_id", "left")
        .join(addresses_df, "postalcode_id", "left")
        .select(
            *df.columns,
            F.coalesce(map_value(area, AREA_CITIES), area).alias("city"),
            country.alias("country"),
            normalize_postcode(F.coalesce("raw_code", "home_code"), country).alias(
                "postal_code"
            ),
        )
        .join(serviceable_df, "postal_code", "left")
        .withColumn("serviceable", coalesce_false("serviceable"))
    )


def clean_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postal codes with missing countries imputed by city and leading zeros restored."""
    return get_addresses(Tables(spark, data_dir)).select(
        F.col("postalcode_id").alias("id"), "city", "country", "postal_code"
    )


def cart_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer cart's location and whether an active shop serves its postal code."""
    tables = Tables(spark, data_dir)
    cart_locations_df = with_location(
        get_non_deleted_carts(tables).select("cart_id", "user_id", "postalcode_id"),
        tables,
    )
    return cart_locations_df.select(
        "cart_id", "user_id", "city", "country", "postal_code", "serviceable"
    )
