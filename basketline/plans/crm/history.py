"""Cart-level customer history and the two sort keys used to select the latest cart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import coalesce_zero
from basketline.operators.joins import (
    skew_safe_left_join,
    join_aggregate,
    force_shuffle_join,
)
from basketline.operators.ranking import nulls_greatest_fields, rank_per_group
from basketline.plans import carts
from basketline.scratch import materialize
from basketline.sources.tables import Tables


def delivery_recency_key() -> Column:
    """Return a sort key whose maximum is a customer's last order. Delivered carts sort highest."""
    return F.struct(
        carts.is_delivered().alias("delivered"),
        coalesce_zero("slot_start").alias("slot_start"),
        *nulls_greatest_fields("date_delivered", "last_update"),
        "cart_id",
    )


def expected_delivery_recency_key() -> Column:
    """Return a sort key whose maximum is the latest expected delivery, regardless of status."""
    return F.struct(
        *nulls_greatest_fields("expected_delivering_time", "last_update"), "cart_id"
    )


def filter_to_existing_users(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep the rows whose ``user_id`` exists in ``app_users``."""
    return df.join(
        force_shuffle_join(tables.keyed("app_users", "user_id")), "user_id", "left_semi"
    )


def with_shopper_bills(df: DataFrame, tables: Tables) -> DataFrame:
    """Left join each cart to its assigned shopper's bills: one row per bill, or one if none."""
    bills_df = tables.keyed("shopper_bills", "bill_id").drop("bill_date")
    return skew_safe_left_join(df, bills_df, ["cart_id", "shopper_id"])


def cart_service_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the express, on-time, incident and reschedule flags of every customer cart."""
    tables = Tables(spark, data_dir)
    flags_df = carts.get_non_deleted_carts(tables).select(
        "cart_id",
        "user_id",
        carts.is_express().alias("express"),
        carts.is_on_time().alias("otd"),
        carts.has_listed_complaint().alias("has_incidence"),
        (carts.has_complaint() & ~carts.has_listed_complaint()).alias(
            "has_other_incidence"
        ),
        carts.was_rescheduled().alias("has_reschedules"),
    )
    return carts.with_product_incidence(
        filter_to_existing_users(flags_df, tables), tables
    ).select(
        "cart_id",
        "user_id",
        "express",
        "otd",
        "has_incidence",
        "has_other_incidence",
        "has_product_incidence",
        "has_reschedules",
    )


def ranked_customer_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's carts by latest delivery and by latest expected delivery.

    A cart appears once per bill of its shopper. These rows tie, leaving a gap as in SQL ``RANK``.
    """
    tables = Tables(spark, data_dir)
    priced_df = carts.get_non_deleted_carts(tables).withColumns(
        {"price": carts.charged_price(), "discount": carts.granted_discount()}
    )
    with_bills_df = filter_to_existing_users(
        with_shopper_bills(priced_df, tables), tables
    )
    history_df = materialize(
        join_aggregate(with_bills_df, carts.get_coupon_per_cart(tables), ["cart_id"])
        .join(carts.get_retailers(tables), "shop_id", "left")
        .select(
            "cart_id",
            "bill_id",
            "user_id",
            "status",
            "rating",
            "company_name",
            "coupon_code",
            "price",
            "discount",
            delivery_recency_key().alias("delivered"),
            expected_delivery_recency_key().alias("expected"),
        )
    )
    for sort_column in ("delivered", "expected"):
        history_df = rank_per_group(
            history_df,
            ["user_id"],
            F.col(sort_column),
            f"rank_{sort_column}",
            descending=True,
            share_ties=True,
        ).drop(sort_column)
    return history_df
