"""Contactable users and identity resolution of duplicate accounts for the CRM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.contacts import normalize_email, normalize_phone
from basketline.operators.graph import connected_components
from basketline.operators.joins import join_aggregate
from basketline.sources.tables import Tables


def get_contactable_users(tables: Tables) -> DataFrame:
    """Return users with a non-null email or phone, even if it is an empty string."""
    return tables.keyed("app_users", "user_id").filter(
        F.col("email").isNotNull() | F.col("phone").isNotNull()
    )


def get_contact_points(tables: Tables) -> DataFrame:
    """Return one row per ``user_id`` and ``channel`` (email or phone) with a valid ``address``."""
    return (
        tables.keyed("app_users", "user_id")
        .withColumns(
            {"email": normalize_email("email"), "phone": normalize_phone("phone")}
        )
        .unpivot("user_id", ["email", "phone"], "channel", "address")
        .dropna(subset="address")
    )


def duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or phone, directly or transitively, into one contact.

    ``contact_id`` is the minimum user ID in the group and ``accounts`` is the group size.
    """
    tables = Tables(spark, data_dir)
    contact_points = get_contact_points(tables)
    # Linking each account to the minimum user ID at its address takes one edge per account, not per pair.
    shared_addresses = (
        contact_points.groupBy("channel", "address")
        .agg(F.min("user_id").alias("first_id"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = join_aggregate(
        contact_points, shared_addresses, ["channel", "address"], "inner"
    )
    components = connected_components(edges.select("user_id", "first_id"))
    return (
        tables.keyed("app_users", "node")
        .join(components, "node", "left")
        .select(
            F.col("node").alias("user_id"),
            F.coalesce("component", "node").alias("contact_id"),
            F.coalesce("size", F.lit(1)).alias("accounts"),
        )
    )
