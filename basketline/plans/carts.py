"""Shared business rules for carts: delivery status, punctuality, complaints and order value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.clock import HOUR
from basketline.functions.amounts import MONEY_TYPE, coalesce_false, coalesce_zero
from basketline.operators.joins import (
    broadcast_if_small,
    prune_below_min_key,
    force_shuffle_join,
    enable_skew_split,
)
from basketline.scratch import materialize_selection
from basketline.sources.tables import Tables

# Complaints that count as a service incident; any other complaint is an "other" incident.
LISTED_PROBLEM_TYPES = (
    "cold_chain_break",
    "item_damaged",
    "item_lost_but_paid",
    "item_missed_but_charged",
    "late",
    "late_delivery",
    "no_call",
    "wrong_item",
)
# The coupon type that serves as both a customer's wallet and their referral code.
PERSONAL_COUPON_TYPE = "person"
EXPRESS_HOURS = 2


def is_delivered() -> Column:
    """True if the cart was delivered to the customer."""
    return F.col("status") == "delivered"


def is_short_notice() -> Column:
    """True if the slot starts at most two clock hours after checkout (10:59 to 13:00 counts as three)."""
    hours = F.floor(F.col("slot_start") / HOUR) - F.floor(
        F.col("finish_datetime") / HOUR
    )
    return hours <= EXPRESS_HOURS


def is_express() -> Column:
    """True if delivered at short notice; null for a delivered cart missing either timestamp."""
    return is_delivered() & is_short_notice()


def is_on_time() -> Column:
    """True if delivered strictly before the slot ends; null if either timestamp is missing."""
    return F.col("date_delivered") < F.col("slot_finish")


def has_complaint() -> Column:
    """True if the customer reported a problem of any type."""
    return coalesce_false(F.exists("problem_types", lambda problem: problem != ""))


def has_listed_complaint() -> Column:
    """True if the customer reported one of the ``LISTED_PROBLEM_TYPES``."""
    return coalesce_false(
        F.arrays_overlap("problem_types", F.lit(list(LISTED_PROBLEM_TYPES)))
    )


def was_rescheduled() -> Column:
    """True if the cart's slot start time changed. A shopper change alone does not count."""
    return coalesce_false(
        F.exists(
            "reassignments", lambda change: change.previous_start != change.new_start
        )
    )


def basket_value() -> Column:
    """Return the value of the picked goods, falling back to the ordered value."""
    return F.coalesce("shopper_total_price", "total_price")


def charged_price() -> Column:
    """Return the value of the picked goods plus the delivery fee, or 0 if not delivered."""
    return _amount_if_delivered(
        coalesce_zero("shopper_total_price") + coalesce_zero("delivery_price")
    )


def granted_discount() -> Column:
    """Return the total discount on goods and the delivery fee, or 0 if not delivered."""
    return _amount_if_delivered(
        coalesce_zero("total_price_discount") + coalesce_zero("delivery_price_discount")
    )


def _amount_if_delivered(amount: Column) -> Column:
    return F.when(is_delivered(), amount).otherwise(0).cast(MONEY_TYPE)


def get_non_deleted_carts(tables: Tables) -> DataFrame:
    """Return the carts that count toward customer history: those whose status is not null or deleted."""
    return tables.keyed("carts", "cart_id").filter(F.col("status") != "deleted")


def get_delivered_carts(tables: Tables, *required_cols: str) -> DataFrame:
    """Return delivered carts with no nulls in ``required_cols``."""
    return (
        tables.keyed("carts", "cart_id")
        .filter(is_delivered())
        .dropna(subset=list(required_cols))
    )


def filter_tables_to_carts(tables: Tables, selected_carts: DataFrame) -> Tables:
    """Restrict ``tables`` to ``selected_carts`` and their bills, coupon redemptions and line items."""
    selected_carts = materialize_selection(selected_carts)
    return filter_cart_details(tables, selected_carts).replacing(
        carts=broadcast_if_small(selected_carts)
    )


def filter_cart_details(tables: Tables, selected_carts: DataFrame) -> Tables:
    """Restrict bills, coupon redemptions and line items to the materialized ``selected_carts``.

    If there are few carts, their IDs are broadcast and the detail tables are filtered as they are
    scanned, so an incremental feed shuffles only the changed data.
    """
    cart_ids = selected_carts.select(F.col("id").alias("cart_id"))
    hinted_ids = broadcast_if_small(cart_ids)

    def filter_table(name: str) -> DataFrame:
        pruned = prune_below_min_key(tables[name], cart_ids, "cart_id")
        return enable_skew_split(pruned.join(hinted_ids, "cart_id", "left_semi"))

    details = {
        name: filter_table(name)
        for name in ("shopper_bills", "cart_coupons", "cart_products")
    }
    return tables.replacing(**details)


def get_retailers(tables: Tables) -> DataFrame:
    """Return the ``company_id`` and ``company_name`` for each ``shop_id``."""
    return tables.keyed("shops", "shop_id").select(
        "shop_id", "company_id", "company_name"
    )


def get_personal_coupons(tables: Tables) -> DataFrame:
    """Return the coupons that serve as a customer's wallet and referral code."""
    return tables.keyed("coupons", "coupon_id").filter(
        F.col("coupon_type") == PERSONAL_COUPON_TYPE
    )


def get_coupon_per_cart(tables: Tables) -> DataFrame:
    """Return one ``coupon_code`` per cart, taking the maximum if it used several."""
    redemptions = tables["cart_coupons"].join(
        force_shuffle_join(tables.keyed("coupons", "coupon_id")), "coupon_id"
    )
    return force_shuffle_join(
        redemptions.groupBy("cart_id").agg(F.max("code").alias("coupon_code"))
    )


def with_product_incidence(carts: DataFrame, tables: Tables) -> DataFrame:
    """Add ``has_product_incidence``, which is true if any of the cart's line items has an incident."""
    affected_carts = (
        tables["cart_products"]
        .filter(F.col("incidents") > 0)
        .groupBy("cart_id")
        .agg(F.lit(True).alias("has_product_incidence"))
    )
    flagged = carts.join(force_shuffle_join(affected_carts), "cart_id", "left")
    return flagged.withColumn(
        "has_product_incidence", coalesce_false("has_product_incidence")
    )


def get_product_lines(carts: DataFrame, tables: Tables) -> DataFrame:
    """Return the line items of ``carts`` that match a known product, with user ID and delivery time."""
    products = (
        tables.keyed("shop_products", "product_shop_id")
        .select("product_shop_id", "product_id")
        .dropna()
    )
    return (
        tables["cart_products"]
        .join(
            force_shuffle_join(carts.select("cart_id", "user_id", "date_delivered")),
            "cart_id",
        )
        .join(force_shuffle_join(products), "product_shop_id")
    )
