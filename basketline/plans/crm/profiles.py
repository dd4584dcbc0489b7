"""The customer profile feed: all CRM attributes of each contactable customer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DAY, DEFAULT_AS_OF, HOUR, cutoff
from basketline.functions.amounts import coalesce_false, coalesce_zero
from basketline.functions.contacts import full_name
from basketline.functions.times import epoch_to_midnight_millis
from basketline.operators.columns import union_all
from basketline.operators.joins import (
    broadcast_if_small,
    force_shuffle_join,
    enable_skew_split,
)
from basketline.plans.carts import (
    get_non_deleted_carts,
    get_personal_coupons,
    filter_cart_details,
)
from basketline.plans.crm import customers
from basketline.plans.crm.contacts import get_contactable_users
from basketline.plans.crm.modes import Mode, changed_since
from basketline.plans.crm.referrals import get_latest_referrals
from basketline.scratch import materialize, materialize_selection
from basketline.sources.tables import Tables

# The columns that the CRM imports, in the order it expects.
PROFILE_COLUMNS = """
    user_id service_available city postal_code ors first_order_date last_order_date last_deal_date
    price discount gmv device_method avg_cart coupon_code last_rating phone email email_subscribed
    email_verified date_joined full_name locale wallet wallet_currency member_get_member_code
    days_without_ors multitienda last_with_markup express last_not_otd last_canceled
    last_order_incidence date_mgm last_rating_5 date_last_rating
""".split()

# Per mode: (lookback, granularity the cart and registration cutoff is floored to), in seconds.
# The cutoff for visits and referrals is always floored to the hour.
LOOKBACKS = {
    Mode.INCREMENTAL: (6 * HOUR, HOUR),
    Mode.DAY: (DAY, DAY),
    Mode.MONTH: (30 * DAY, DAY),
}


def customer_profiles(
    tables: Tables, as_of: datetime, mode: Mode, recent: DataFrame | None = None
) -> DataFrame:
    """Build the profile feed. ``mode`` filters customers; metrics always cover their full history.

    Pass ``recent`` to reuse the changed customers already computed for a longer lookback.
    """
    if mode is Mode.ALL:
        return _build_profiles(
            tables, as_of, get_latest_referrals(tables, as_of)
        ).select(*PROFILE_COLUMNS)
    if recent is None:
        recent = _get_changed_customers(tables, as_of, mode)
    changed_df = recent.filter(_has_changed(as_of, mode))
    return _build_profiles(
        _filter_tables_to_customers(tables, changed_df), as_of, changed_df
    ).select(*PROFILE_COLUMNS)


def profiles_per_mode(tables: Tables, as_of: datetime) -> dict[Mode, DataFrame]:
    """Build the profile feed for every mode, filtering the full feed for day and month modes."""
    recent = _get_changed_customers(tables, as_of, Mode.MONTH)
    profiles_df = _build_profiles(tables, as_of, recent)
    full_feed_df = materialize(
        profiles_df.select(*PROFILE_COLUMNS, "changed_at", "seen_at")
    )
    feeds_by_mode = {
        Mode.ALL: full_feed_df,
        Mode.INCREMENTAL: customer_profiles(tables, as_of, Mode.INCREMENTAL, recent),
        **{
            mode: full_feed_df.filter(_has_changed(as_of, mode))
            for mode in (Mode.DAY, Mode.MONTH)
        },
    }
    return {
        mode: feed_df.select(*PROFILE_COLUMNS)
        for mode, feed_df in feeds_by_mode.items()
    }


def _build_profiles(
    tables: Tables, as_of: datetime, referrals_df: DataFrame
) -> DataFrame:
    """Build profiles for all contactable customers in ``tables``, joined to ``referrals_df``."""
    users_df = get_contactable_users(tables)
    satisfied_df = customers.get_satisfied_customers(tables).withColumn(
        "last_rating_5", F.lit(True)
    )
    profiles_df = (
        users_df.join(
            force_shuffle_join(customers.build_order_summaries(tables)),
            "user_id",
            "left",
        )
        .join(force_shuffle_join(referrals_df), "user_id", "left")
        .join(force_shuffle_join(satisfied_df), "user_id", "left")
        .withColumns(
            {
                "date_joined": epoch_to_midnight_millis("date_joined"),
                "full_name": full_name("first_name", "surname"),
                "days_without_ors": customers.days_without_orders(as_of),
                "last_rating_5": coalesce_false("last_rating_5"),
            }
        )
    )
    return _with_wallets(profiles_df, users_df, get_personal_coupons(tables))


def _get_cutoffs(as_of: datetime, mode: Mode) -> tuple[int, int]:
    """Return the mode's cart and registration cutoff, and its visit and referral cutoff."""
    lookback, granularity = LOOKBACKS[mode]
    return cutoff(as_of, lookback, granularity), cutoff(as_of, lookback, HOUR)


def _has_changed(as_of: datetime, mode: Mode) -> Column:
    """Check whether any timestamp from ``_get_changed_customers`` is within the mode's lookback."""
    since, since_hour = _get_cutoffs(as_of, mode)
    return (
        changed_since(since, "changed_at")
        | changed_since(since_hour, "seen_at")
        | changed_since(since_hour * 1_000, "date_mgm")
    )


def _get_changed_customers(tables: Tables, as_of: datetime, mode: Mode) -> DataFrame:
    """Return the customers with activity in the mode's lookback window or a recent referral.

    Each ``user_id`` has its latest cart change or registration (``changed_at``), visit
    (``seen_at``) and referral (``date_mgm``). Timestamps before the mode's cutoff may be null.
    """
    since, since_hour = _get_cutoffs(as_of, mode)
    user_activity_df = (
        tables["app_users"]
        .filter(
            changed_since(since, "date_registered")
            | changed_since(since_hour, "last_access")
        )
        .select("id", "date_registered", "last_access")
        .toDF("user_id", "changed_at", "seen_at")
    )
    cart_activity_df = (
        get_non_deleted_carts(tables)
        .filter(changed_since(since, "last_update", "date_delivered"))
        .select(
            "user_id", F.greatest("last_update", "date_delivered").alias("changed_at")
        )
    )
    return materialize(
        union_all(
            [cart_activity_df, user_activity_df, get_latest_referrals(tables, as_of)]
        )
        .groupBy("user_id")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("changed_at", "seen_at", "date_mgm")
            )
        )
    )


def _filter_tables_to_customers(tables: Tables, customers_df: DataFrame) -> Tables:
    """Filter the tables to ``customers_df`` before aggregating. Only cart IDs are materialized."""
    user_ids_df = broadcast_if_small(customers_df.select("user_id"))
    carts_df = tables["carts"].join(user_ids_df, "user_id", "left_semi")
    cart_ids_df = materialize_selection(carts_df.select("id"))
    users_df = tables["app_users"].join(user_ids_df.toDF("id"), "id", "left_semi")
    return filter_cart_details(tables, cart_ids_df).replacing(
        carts=carts_df, app_users=users_df
    )


def _with_wallets(
    profiles_df: DataFrame, users_df: DataFrame, coupons_df: DataFrame
) -> DataFrame:
    """Expand each profile to one row per personal coupon, adding the wallet columns.

    Customers with no cart or no coupon get one empty wallet. Adding a placeholder wallet for every
    user allows an inner join, whose skewed partitions Spark can split when one user owns a large
    share of the coupons.
    """
    wallets_df = coupons_df.select(
        "user_id",
        F.lit(True).alias("has_wallet"),
        F.col("pending").alias("wallet"),
        F.col("currency").alias("wallet_currency"),
        F.col("code").alias("member_get_member_code"),
    )
    placeholder_wallets_df = users_df.select(
        "user_id", F.lit(False).alias("has_wallet")
    )
    wallet_owners_df = wallets_df.groupBy("user_id").agg(
        F.lit(True).alias("has_wallet")
    )
    flagged_profiles_df = profiles_df.join(
        force_shuffle_join(wallet_owners_df), "user_id", "left"
    ).withColumn("has_wallet", coalesce_false("has_wallet") & F.col("ors").isNotNull())
    return (
        wallets_df.unionByName(placeholder_wallets_df, allowMissingColumns=True)
        .join(
            force_shuffle_join(enable_skew_split(flagged_profiles_df)),
            ["user_id", "has_wallet"],
        )
        .withColumn("wallet", coalesce_zero("wallet"))
    )


def customer_profile_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the CRM profiles of all customers with an email or phone.

    Each has lifetime totals, the last order, service flags, wallet, referral and rating. For a
    customer without carts the order columns are null, not 0 or false.
    """
    return customer_profiles(Tables(spark, data_dir), as_of, Mode.ALL)


def customer_profile_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    mode: str | None = None,
) -> DataFrame:
    """Return the CRM profiles of recently changed customers, by default from the last six hours."""
    return customer_profiles(Tables(spark, data_dir), as_of, Mode(mode))
