"""Per-customer summaries of the cart history.

Carts are aggregated before any join on ``user_id``, and the latest cart is selected with ``max``
over a sort key instead of a window. This limits skew: partial aggregation reduces even a customer
with a third of all carts to a few rows per task before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DEFAULT_AS_OF
from basketline.functions.amounts import MONEY_TYPE, money_total, coalesce_false, total
from basketline.functions.times import days_since, epoch_to_midnight_millis
from basketline.operators.joins import force_shuffle_join
from basketline.operators.ranking import nulls_greatest_fields, top_k_per_group
from basketline.plans import carts
from basketline.plans.crm.geography import with_location
from basketline.plans.crm.history import (
    delivery_recency_key,
    expected_delivery_recency_key,
    filter_to_existing_users,
)
from basketline.sources.tables import Tables

# Retailers whose products are sold at shelf price.
RETAILERS_WITHOUT_MARKUP = ("Lidl", "Carrefour", "Makro")
# The CRM counts idle days up to a limit and uses a sentinel beyond it or if there are no orders.
MAX_IDLE_DAYS = 100
LONG_IDLE_SENTINEL = 999
TOP_RATING = 5

Aggregates = Mapping[str, Callable[[str], Column]]
# Each function can also merge its own partial results, which allows two-stage aggregation.
_TOTAL_AGGREGATES: Aggregates = {
    "ors": total,
    "first_order_date": F.min,
    "last_order_date": F.max,
    "last_deal_date": F.max,
    "price": money_total,
    "discount": money_total,
    "least_retailer": F.min,
    "greatest_retailer": F.max,
}


def days_without_orders(as_of: datetime) -> Column:
    """Return the calendar days from ``last_order_date`` to ``as_of``, or the CRM's sentinel."""
    days = days_since(F.col("last_order_date") / 1_000, as_of)
    return F.when(days <= MAX_IDLE_DAYS, days).otherwise(LONG_IDLE_SENTINEL)


def compute_lifetime_totals(tables: Tables) -> DataFrame:
    """Compute order count, amounts, first and last dates and a multi-retailer flag per user.

    As in the order feed, a cart counts once per bill of its shopper, and once if it has none.
    """
    return _finalize_totals(
        _with_total_inputs(tables)
        .groupBy("user_id")
        .agg(*_build_aggregate_columns(_TOTAL_AGGREGATES))
    )


def get_last_orders(tables: Tables) -> DataFrame:
    """Return the last order of each existing user with carts, plus flags over all their carts."""
    last_carts_df = _get_last_carts(
        _build_cart_facts(tables), tables, carried=(), totals={}
    )
    return _enrich_last_order(_with_bills_and_retailer(last_carts_df, tables), tables)


def build_order_summaries(tables: Tables) -> DataFrame:
    """Build each user's last order and lifetime totals in one pass over the carts and bills."""
    last_carts_df = _get_last_carts(
        _with_total_inputs(tables),
        tables,
        ("last_rating", "company_name"),
        _TOTAL_AGGREGATES,
    )
    return _enrich_last_order(_finalize_totals(last_carts_df), tables)


def _build_cart_facts(tables: Tables) -> DataFrame:
    """Return non-deleted carts, deriving scalar amounts and flags before any shuffle."""
    return carts.get_non_deleted_carts(tables).withColumns(
        {
            "price": carts.charged_price(),
            "discount": carts.granted_discount(),
            "express": carts.is_express(),
            "delayed": coalesce_false(~carts.is_on_time() | carts.was_rescheduled()),
            "complained": carts.has_complaint(),
        }
    )


def _with_bills_and_retailer(df: DataFrame, tables: Tables) -> DataFrame:
    join_keys = ["cart_id", "shopper_id"]
    bill_aggs = F.count("*").alias("bills"), F.max("rating").alias("last_rating")
    with_bills_df = df.join(
        force_shuffle_join(tables["shopper_bills"].groupBy(*join_keys).agg(*bill_aggs)),
        join_keys,
        "left",
    )
    return with_bills_df.join(carts.get_retailers(tables), "shop_id", "left")


def _with_total_inputs(tables: Tables) -> DataFrame:
    """Return non-deleted carts with the input columns for ``_TOTAL_AGGREGATES``."""
    multiplier = F.coalesce("bills", F.lit(1))
    retailer_id = F.when(carts.is_delivered(), F.col("company_id"))
    return _with_bills_and_retailer(_build_cart_facts(tables), tables).withColumns(
        {
            "ors": F.when(carts.is_delivered(), multiplier),
            "first_order_date": F.col("date_delivered"),
            "last_order_date": F.col("date_delivered"),
            "last_deal_date": F.col("last_update"),
            "price": F.col("price") * multiplier,
            "discount": F.col("discount") * multiplier,
            "least_retailer": retailer_id,
            "greatest_retailer": retailer_id,
        }
    )


def _build_aggregate_columns(aggregates: Aggregates) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggregates.items()]


def _finalize_totals(totals: DataFrame) -> DataFrame:
    date_columns = ("first_order_date", "last_order_date", "last_deal_date")
    return (
        totals.withColumns(
            {name: epoch_to_midnight_millis(name) for name in date_columns}
        )
        .withColumn(
            "multitienda",
            coalesce_false(F.col("least_retailer") < F.col("greatest_retailer")),
        )
        .withColumn("gmv", (F.col("price") - F.col("discount")).cast(MONEY_TYPE))
        .withColumn("avg_cart", F.try_divide("gmv", "ors").cast(MONEY_TYPE))
    )


def _get_last_carts(
    cart_facts_df: DataFrame, tables: Tables, carried: Sequence[str], totals: Aggregates
) -> DataFrame:
    """Aggregate carts by user and address, add the location, then aggregate to one row per user."""
    cart_struct = F.struct(
        delivery_recency_key().alias("recency"),
        *("shop_id", "shopper_id", "device_method", "delayed", "complained", *carried),
    )
    outcome_struct = F.struct(
        expected_delivery_recency_key(),
        (F.col("status") == "canceled").alias("canceled"),
    )
    lifetime_aggs = _build_aggregate_columns(
        {"outcome": F.max, "express": F.bool_or, **totals}
    )
    per_address_df = (
        cart_facts_df.withColumn("outcome", outcome_struct)
        .groupBy("user_id", "postalcode_id")
        .agg(F.max(cart_struct).alias("cart"), *lifetime_aggs)
    )
    return (
        with_location(per_address_df, tables)
        .groupBy("user_id")
        .agg(
            F.max(F.struct("cart.*", "city", "postal_code")).alias("last"),
            F.bool_or("serviceable").alias("service_available"),
            *lifetime_aggs,
        )
        .withColumns(
            {
                "last_canceled": F.col("outcome.canceled"),
                "express": coalesce_false("express"),
            }
        )
        .select("*", "last.*", "last.recency.cart_id", "last.recency.delivered")
        .drop("last", "recency", "outcome")
    )


def _enrich_last_order(last_carts_df: DataFrame, tables: Tables) -> DataFrame:
    is_delivered = F.col("delivered")
    has_incident = F.col("complained") | F.col("has_product_incidence")
    has_markup = ~F.col("company_name").isin(*RETAILERS_WITHOUT_MARKUP)
    return (
        carts.with_product_incidence(last_carts_df, tables)
        .join(carts.get_coupon_per_cart(tables), "cart_id", "left")
        .withColumns(
            {
                "last_not_otd": is_delivered & F.col("delayed"),
                "last_order_incidence": is_delivered & has_incident,
                "last_with_markup": F.when(is_delivered, has_markup),
            }
        )
    )


def get_satisfied_customers(tables: Tables, last_n: int = 1) -> DataFrame:
    """Return users whose ``last_n`` ratings are all ``TOP_RATING``, with their latest rating date.

    Every rated bill counts, regardless of shopper. A bill with a null date sorts as the latest.
    """
    cart_owners_df = (
        tables.keyed("carts", "cart_id").select("cart_id", "user_id").dropna()
    )
    rated_bills_df = (
        tables["shopper_bills"]
        .dropna(subset="rating")
        .join(force_shuffle_join(cart_owners_df), "cart_id")
    )
    recency_key = F.struct(*nulls_greatest_fields("bill_date"), "id", "rating")
    satisfied_df = (
        rated_bills_df.groupBy("user_id")
        .agg(F.max(recency_key).alias("latest"), F.max("bill_date").alias("bill_date"))
        .filter(F.col("latest.rating") == TOP_RATING)
        .select(
            "user_id", epoch_to_midnight_millis("bill_date").alias("date_last_rating")
        )
    )
    if last_n == 1:
        return satisfied_df
    streaks_df = (
        top_k_per_group(rated_bills_df, ["user_id"], [recency_key.desc()], last_n)
        .groupBy("user_id")
        .agg(F.count_if(F.col("rating") == TOP_RATING).alias("top_marks"))
        .filter(F.col("top_marks") == last_n)
    )
    return satisfied_df.join(streaks_df, "user_id", "left_semi")


def customer_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the lifetime order count (``ors``), spend and dates of every customer with a cart.

    ``multitienda`` is true if the deliveries came from more than one retailer.
    """
    tables = Tables(spark, data_dir)
    return filter_to_existing_users(compute_lifetime_totals(tables), tables).select(
        "user_id",
        "ors",
        "first_order_date",
        "last_order_date",
        "last_deal_date",
        "price",
        "discount",
        "gmv",
        "avg_cart",
        days_without_orders(as_of).alias("days_without_ors"),
        "multitienda",
    )


def customer_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, device, coupon and rating of every customer's last order.

    Missing values stay null; they are never filled from an older cart.
    """
    return get_last_orders(Tables(spark, data_dir)).select(
        "user_id",
        "cart_id",
        "city",
        "postal_code",
        "device_method",
        "coupon_code",
        "last_rating",
    )


def customer_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-customer flags for service coverage, express use and last-order issues."""
    return get_last_orders(Tables(spark, data_dir)).select(
        "user_id",
        "service_available",
        "express",
        "last_not_otd",
        "last_order_incidence",
        "last_with_markup",
        "last_canceled",
    )


def top_raters(spark: SparkSession, data_dir: str, last_n: int = 1) -> DataFrame:
    """Return customers whose ``last_n`` ratings are five stars, for public review requests."""
    return get_satisfied_customers(Tables(spark, data_dir), last_n)
