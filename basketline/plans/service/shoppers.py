"""Performance metrics for the shoppers who pick and deliver orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import total
from basketline.functions.times import epoch_to_month_start
from basketline.plans.carts import (
    get_delivered_carts,
    is_on_time,
    with_product_incidence,
)
from basketline.sources.tables import Tables


def shopper_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries, delays, incidents, pick rate and ratings by shopper and month."""
    tables = Tables(spark, data_dir)
    ratings = (
        tables["shopper_bills"]
        .dropna(subset="rating")
        .groupBy("cart_id", "shopper_id")
        .agg(F.count("*").alias("ratings"), F.sum("rating").alias("stars"))
    )
    num_picked = F.when(F.isnotnull("num_products"), F.col("num_products_taken"))
    num_ordered = F.when(F.isnotnull("num_products_taken"), F.col("num_products"))
    return (
        with_product_incidence(
            get_delivered_carts(tables, "shopper_id", "date_delivered"), tables
        )
        .join(ratings, ["cart_id", "shopper_id"], "left")
        .groupBy(
            "shopper_id", epoch_to_month_start("date_delivered").alias("delivery_month")
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(~is_on_time()).alias("late"),
            F.count_if("has_product_incidence").alias("with_incident"),
            F.try_divide(F.sum(num_picked), F.sum(num_ordered)).alias("pick_rate"),
            total("ratings").alias("ratings"),
            (F.sum("stars") / F.sum("ratings")).alias("avg_rating"),
        )
    )
