"""Customer retention reports: abandoned cart recovery and monthly cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketline.clock import DAY
from basketline.functions.amounts import coalesce_zero
from basketline.functions.times import epoch_to_month_start
from basketline.operators.joins import semi_join
from basketline.operators.nearest import asof_join_forward
from basketline.plans.carts import get_delivered_carts
from basketline.scratch import materialize
from basketline.sources.tables import Tables

RECOVERY_WINDOW = 7 * DAY


def abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open cart to the customer's next order within a week and count shared products."""
    tables = Tables(spark, data_dir)
    open_carts = (
        tables.keyed("carts", "cart_id")
        .filter(F.col("status") == "started")
        .select("cart_id", "user_id", F.col("last_update").alias("second"))
        .dropna()
    )
    orders = get_delivered_carts(tables).select(
        "user_id",
        F.col("finish_datetime").alias("second"),
        F.struct("cart_id", "finish_datetime").alias("match"),
    )
    recoveries = materialize(
        asof_join_forward(open_carts, orders, ["user_id"], RECOVERY_WINDOW).select(
            "cart_id",
            "user_id",
            F.col("match.cart_id").alias("recovered_cart_id"),
            (F.col("match.finish_datetime") - F.col("second")).alias(
                "seconds_to_recovery"
            ),
        )
    )

    is_recovered = F.col("recovered_cart_id").isNotNull()
    shared_counts = _count_shared_products(recoveries.filter(is_recovered), tables)
    return recoveries.join(shared_counts, "cart_id", "left").withColumn(
        "shared_products", F.when(is_recovered, coalesce_zero("shared_products"))
    )


def _count_shared_products(cart_pairs: DataFrame, tables: Tables) -> DataFrame:
    """Count the distinct product listings each ``cart_id`` shares with its ``recovered_cart_id``.

    Pairs with no products in common are omitted.
    """
    cart_ids = cart_pairs.select(
        F.explode(F.array("cart_id", "recovered_cart_id")).alias("cart_id")
    )
    all_line_items = tables["cart_products"].select("cart_id", "product_shop_id")
    line_items = materialize(
        semi_join(all_line_items, cart_ids, ["cart_id"]).distinct()
    )
    ordered_items = line_items.withColumnRenamed("cart_id", "recovered_cart_id")
    return (
        cart_pairs.join(line_items, "cart_id")
        .join(ordered_items, ordered_items.columns)
        .groupBy("cart_id")
        .agg(F.count("*").alias("shared_products"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort of first-time buyers.

    Orders are pre-aggregated by user and month, so each window partition has at most one row per
    month.
    """
    monthly_orders = (
        get_delivered_carts(Tables(spark, data_dir), "user_id", "date_delivered")
        .groupBy("user_id", epoch_to_month_start("date_delivered").alias("month"))
        .count()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        monthly_orders.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.sum("count").alias("orders"), F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
