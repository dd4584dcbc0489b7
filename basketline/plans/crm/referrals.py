"""Member-get-member referrals: deliveries paid in part with another customer's personal code."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DAY, DEFAULT_AS_OF, cutoff
from basketline.functions.times import epoch_to_midnight_millis
from basketline.operators.graph import find_roots
from basketline.operators.joins import force_shuffle_join
from basketline.plans.carts import get_delivered_carts, get_personal_coupons
from basketline.plans.crm.history import filter_to_existing_users
from basketline.scratch import materialize
from basketline.sources.tables import Tables

RECENT_DAYS = 7


def get_referred_carts(tables: Tables) -> DataFrame:
    """Return delivered carts that used a personal coupon of another existing user.

    There is one row per redemption, with the coupon's owner as ``referrer_id``.
    """
    referral_coupons_df = filter_to_existing_users(
        get_personal_coupons(tables), tables
    ).select("coupon_id", F.col("user_id").alias("referrer_id"))
    return (
        get_delivered_carts(tables, "date_delivered")
        .join(force_shuffle_join(tables["cart_coupons"]), "cart_id")
        .join(force_shuffle_join(referral_coupons_df), "coupon_id")
        .filter(F.col("user_id") != F.col("referrer_id"))
    )


def get_latest_referrals(tables: Tables, as_of: datetime) -> DataFrame:
    """Return the latest referral date (``date_mgm``) in the last week per referring ``user_id``."""
    return (
        get_referred_carts(tables)
        .filter(F.col("date_delivered") >= cutoff(as_of, RECENT_DAYS * DAY, DAY))
        .groupBy(F.col("referrer_id").alias("user_id"))
        .agg(epoch_to_midnight_millis(F.max("date_delivered")).alias("date_mgm"))
    )


def recent_referrals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return customers whose code was used on another customer's order in the last week."""
    return get_latest_referrals(Tables(spark, data_dir), as_of)


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first referrer, and their root and depth in the referral chain.

    A customer with no referrer is their own root at depth 0. Root and depth are null if the chain
    leads into a cycle.
    """
    tables = Tables(spark, data_dir)
    first_referrer = F.min(F.struct("date_delivered", "cart_id", "referrer_id"))[
        "referrer_id"
    ]
    referrers_df = (
        get_referred_carts(tables)
        .groupBy("user_id")
        .agg(first_referrer.alias("referrer_id"))
    )
    referrers_df = materialize(filter_to_existing_users(referrers_df, tables))
    roots_df = find_roots(referrers_df.toDF("node", "parent")).withColumnRenamed(
        "node", "user_id"
    )

    is_root = F.col("referrer_id").isNull()
    return (
        tables.keyed("app_users", "user_id")
        .join(referrers_df, "user_id", "left")
        .join(roots_df, "user_id", "left")
        .select(
            "user_id",
            "referrer_id",
            F.when(is_root, F.col("user_id")).otherwise(F.col("root")).alias("root_id"),
            F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
        )
    )
