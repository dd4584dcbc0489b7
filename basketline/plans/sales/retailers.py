"""Sales per retailer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import money_total
from basketline.plans.carts import basket_value, get_delivered_carts, get_retailers
from basketline.plans.crm.orders import get_priced_orders, with_location_and_retailer
from basketline.sources.tables import Tables

PERCENTILES = (50, 90, 99)
# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def retailer_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order-feed sales by currency, retailer and city. Subtotals never span currencies."""
    tables = Tables(spark, data_dir)
    group_cols = ["currency", "company", "city"]
    level = F.lit(["city", "company", "currency"])[
        F.grouping("city") + F.grouping("company")
    ]
    return (
        with_location_and_retailer(
            get_priced_orders(get_delivered_carts(tables), tables), tables
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("customers"),
            money_total("gmv").alias("gmv"),
        )
        .select("level", *group_cols, "orders", "customers", "gmv")
    )


def approx_basket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value per retailer and currency."""
    tables = Tables(spark, data_dir)
    estimates = F.percentile_approx(
        "value", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        get_delivered_carts(tables)
        .withColumn("value", basket_value())
        .dropna(subset="value")
        .join(get_retailers(tables), "shop_id", "left")
        .groupBy("company_id", "currency")
        .agg(
            F.count("*").alias("baskets"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(PERCENTILES)),
        )
    )
