"""Coupon performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import money_total, coalesce_zero
from basketline.operators.joins import join_aggregate
from basketline.plans.carts import basket_value, get_delivered_carts
from basketline.sources.tables import Tables


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers, first orders and basket value per coupon, including unused ones.

    An order with multiple coupons counts in full for each of them.
    """
    tables = Tables(spark, data_dir)
    first_orders = (
        get_delivered_carts(tables, "date_delivered")
        .groupBy("user_id")
        .agg(
            F.min(F.struct("date_delivered", "cart_id"))["cart_id"].alias(
                "first_cart_id"
            )
        )
    )
    redemptions = (
        tables["cart_coupons"].distinct().join(get_delivered_carts(tables), "cart_id")
    )
    metrics = (
        join_aggregate(redemptions, first_orders, ["user_id"])
        .groupBy("coupon_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
            F.count_if(F.col("cart_id") == F.col("first_cart_id")).alias(
                "first_orders"
            ),
            money_total(basket_value()).alias("basket_value"),
        )
    )
    coupons = tables.keyed("coupons", "coupon_id").select(
        "coupon_id", "code", "coupon_type"
    )
    return coupons.join(metrics, "coupon_id", "left").withColumns(
        {name: coalesce_zero(name) for name in metrics.drop("coupon_id").columns}
    )
