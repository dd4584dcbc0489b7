"""The order feed: delivered carts of contactable customers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DAY, DEFAULT_AS_OF, HOUR, cutoff
from basketline.functions.amounts import MONEY_TYPE, coalesce_zero
from basketline.functions.times import epoch_to_midnight_millis
from basketline.operators.joins import force_shuffle_join
from basketline.operators.repeats import repeat_rows
from basketline.plans import carts
from basketline.plans.crm.contacts import get_contactable_users
from basketline.plans.crm.geography import get_addresses
from basketline.plans.crm.modes import Mode, changed_since
from basketline.scratch import materialize
from basketline.sources.tables import Tables

# Per mode: (lookback, granularity the cutoff is floored to), both in seconds.
LOOKBACKS = {
    Mode.INCREMENTAL: (HOUR, HOUR),
    Mode.DAY: (DAY, 1),
    Mode.MONTH: (30 * DAY, 1),
}


def get_priced_orders(delivered_df: DataFrame, tables: Tables) -> DataFrame:
    """Filter ``delivered_df`` to contactable buyers and add their email and the order amounts.

    Unlike in the profile feed, a null delivery fee or fee discount propagates to the amounts.
    """
    price = coalesce_zero(carts.basket_value()) + F.col("delivery_price")
    discount = coalesce_zero("total_price_discount") + F.col("delivery_price_discount")
    amounts = {"price": price, "discount": discount, "gmv": price - discount}
    buyers_df = get_contactable_users(tables).select(
        "user_id", F.col("email").alias("user_email")
    )
    priced_df = delivered_df.withColumns(
        {name: amount.cast(MONEY_TYPE) for name, amount in amounts.items()}
    )
    return priced_df.join(force_shuffle_join(buyers_df), "user_id")


def with_location_and_retailer(orders_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``postal_code`` and ``city`` of the delivery address, and the shop's ``company``."""
    addresses_df = get_addresses(tables).select("postalcode_id", "postal_code", "city")
    return (
        orders_df.join(addresses_df, "postalcode_id", "left")
        .join(carts.get_retailers(tables), "shop_id", "left")
        .withColumnRenamed("company_name", "company")
    )


def _expand_per_bill(orders_df: DataFrame, tables: Tables) -> DataFrame:
    """Expand each order to one row per bill of its shopper, with the bill's ``rating``.

    An order without bills keeps one row. Bills are pre-aggregated to counts per rating, so rows
    are replicated only after the final shuffle.
    """
    rating_counts_df = (
        tables["shopper_bills"].groupBy("cart_id", "shopper_id", "rating").count()
    )
    bills_df = materialize(
        rating_counts_df.toDF("billed_cart", "biller", "rating", "bills")
    )
    # Use BETWEEN because a second equi-join key would prevent reusing the coupon join's shuffle.
    same_shopper = F.col("biller").between(F.col("shopper_id"), F.col("shopper_id"))
    same_cart = F.col("cart_id") == F.col("billed_cart")
    with_bills_df = orders_df.join(
        force_shuffle_join(bills_df), same_cart & same_shopper, "left"
    )
    (max_bill_count,) = bills_df.agg(F.max("bills")).first()
    return repeat_rows(
        with_bills_df, F.coalesce("bills", F.lit(1)), max_bill_count or 1
    )


def build_order_feed(
    tables: Tables, since: int | None, *extra_columns: Column
) -> DataFrame:
    """Build the order feed for carts updated or delivered at or after ``since`` (epoch seconds).

    If ``since`` is None, no time filter applies. ``extra_columns`` are computed from the cart and
    appended after the feed's own columns.
    """
    if since is not None:
        is_changed_order = carts.is_delivered() & changed_since(
            since, "last_update", "date_delivered"
        )
        tables = carts.filter_tables_to_carts(
            tables, tables["carts"].filter(is_changed_order)
        )
    orders_df = with_location_and_retailer(
        get_priced_orders(carts.get_delivered_carts(tables), tables), tables
    )
    with_coupon_df = orders_df.join(
        carts.get_coupon_per_cart(tables), "cart_id", "left"
    )
    return _expand_per_bill(with_coupon_df, tables).select(
        "cart_id",
        "user_id",
        "postal_code",
        "currency",
        "device_method",
        "status",
        "city",
        F.coalesce("num_products_taken", "num_products").alias("products"),
        "company",
        "coupon_code",
        "price",
        "discount",
        "gmv",
        epoch_to_midnight_millis("last_update").alias("last_update"),
        "rating",
        epoch_to_midnight_millis("date_delivered").alias("delivered_date"),
        "user_email",
        *extra_columns,
    )


def delivered_orders(tables: Tables, as_of: datetime, mode: Mode) -> DataFrame:
    """Build the order feed for the given export mode."""
    since = None if mode is Mode.ALL else cutoff(as_of, *LOOKBACKS[mode])
    return build_order_feed(tables, since)


def orders_per_mode(tables: Tables, as_of: datetime) -> dict[Mode, DataFrame]:
    """Build the order feed for every mode, filtering the full feed for the day and month modes."""
    # The feed's own timestamps are truncated to midnight, which is too coarse for the cutoffs.
    changed_at = F.greatest("last_update", "date_delivered").alias("changed_at")
    full_feed_df = materialize(build_order_feed(tables, None, changed_at))
    feeds_by_mode = {
        Mode.ALL: full_feed_df,
        Mode.INCREMENTAL: delivered_orders(tables, as_of, Mode.INCREMENTAL),
    }
    for mode in (Mode.DAY, Mode.MONTH):
        feeds_by_mode[mode] = full_feed_df.filter(
            changed_since(cutoff(as_of, *LOOKBACKS[mode]), "changed_at")
        )
    return {mode: feed_df.drop("changed_at") for mode, feed_df in feeds_by_mode.items()}


def delivered_orders_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full CRM order feed: one row per bill of a cart's shopper, or one if none."""
    return build_order_feed(Tables(spark, data_dir), None)


def delivered_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    mode: str | None = None,
) -> DataFrame:
    """Return the CRM feed of changed orders, by default since the start of the previous hour."""
    return delivered_orders(Tables(spark, data_dir), as_of, Mode(mode))
