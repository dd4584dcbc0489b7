"""Data quality checks for the commerce tables and the feeds derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import MONEY_TYPE, money_total, total
from basketline.operators.columns import union_all
from basketline.plans.carts import charged_price, get_delivered_carts, granted_discount
from basketline.plans.crm.history import with_shopper_bills
from basketline.plans.crm.orders import get_priced_orders
from basketline.sources.tables import Tables

# Maps each foreign key column to the table whose id it references.
FOREIGN_KEYS = {
    "app_users.postalcode_id": "postalcodes",
    "carts.user_id": "app_users",
    "carts.shop_id": "shops",
    "carts.postalcode_id": "postalcodes",
    "cart_products.cart_id": "carts",
    "cart_products.product_shop_id": "shop_products",
    "shopper_bills.cart_id": "carts",
    "coupons.user_id": "app_users",
    "cart_coupons.cart_id": "carts",
    "cart_coupons.coupon_id": "coupons",
}


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting null and dangling references per foreign key."""
    tables = Tables(spark, data_dir)
    is_dangling = F.col("value").isNotNull() & F.col("id").isNull()

    def audit_foreign_key(foreign_key: str) -> DataFrame:
        table, column = foreign_key.split(".")
        # Aggregate before the join so that a hot key is looked up only once.
        key_counts = tables[table].groupBy(F.col(column).alias("value")).count()
        parent_ids = tables[FOREIGN_KEYS[foreign_key]].select("id")
        return key_counts.join(parent_ids, F.col("value") == F.col("id"), "left").agg(
            F.lit(foreign_key).alias("link"),
            total("count").alias("row_count"),
            total(F.when(F.isnull("value"), F.col("count"))).alias("null_rows"),
            total(F.when(is_dangling, F.col("count"))).alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_values"),
        )

    return union_all(map(audit_foreign_key, FOREIGN_KEYS))


def feed_gmv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose profile and order-feed GMV differ, or who have orders with null GMV.

    The two feeds handle null amounts differently. Both use the same rows, one per delivered cart
    and bill, so both totals are computed in a single pass.
    """
    tables = Tables(spark, data_dir)
    orders = get_priced_orders(
        with_shopper_bills(get_delivered_carts(tables), tables), tables
    )
    return (
        orders.withColumn("profile_gmv", charged_price() - granted_discount())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.isnull("gmv")).alias("null_gmv_orders"),
            money_total("gmv").alias("orders_gmv"),
            money_total("profile_gmv").alias("profile_gmv"),
        )
        .withColumn(
            "difference", (F.col("orders_gmv") - F.col("profile_gmv")).cast(MONEY_TYPE)
        )
        .filter((F.col("difference") != 0) | (F.col("null_gmv_orders") > 0))
    )
