"""Product sales, incident rates and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.amounts import money_total, total
from basketline.operators.pairs import find_frequent_pairs
from basketline.operators.ranking import top_k_per_group
from basketline.plans.carts import get_delivered_carts, get_product_lines
from basketline.scratch import materialize
from basketline.sources.tables import Tables

DEFAULT_TOP_N = 8
MIN_SHARED_BASKETS = 3

# A frequent-items sketch of this size overestimates by less than 0.025% of all lines. A 0.075%
# threshold therefore includes every listing with at least 0.1% and none with less than 0.05%.
SKETCH_MAX_ITEMS = 10_000
MIN_REPORTED_SHARE = 0.00075
SKETCH_MERGE_TASKS = 256


def product_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered sales totals and the incident rate per product, across all its listings."""
    tables = Tables(spark, data_dir)
    return (
        get_product_lines(get_delivered_carts(tables), tables)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("cart_id").alias("carts"),
            total("quantity").alias("units"),
            money_total("total_price").alias("revenue"),
            F.count_if(F.col("incidents") > 0).alias("incident_lines"),
        )
        .withColumn("incident_rate", F.col("incident_lines") / F.col("lines"))
    )


def customer_favourite_products(
    spark: SparkSession, data_dir: str, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each customer's most frequently ordered products, for reorder emails."""
    tables = Tables(spark, data_dir)
    purchase_stats = (
        get_product_lines(get_delivered_carts(tables, "user_id"), tables)
        .groupBy("user_id", "product_id")
        .agg(
            F.count_distinct("cart_id").alias("orders"),
            total("quantity").alias("units"),
            F.timestamp_seconds(F.max("date_delivered")).alias("last_bought"),
        )
    )
    sort_order = [F.desc("orders"), F.desc("units"), F.asc("product_id")]
    return top_k_per_group(purchase_stats, ["user_id"], sort_order, top).select(
        "user_id", "position", "product_id", "orders", "units", "last_bought"
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Find product pairs that frequently co-occur in delivered carts, for cross-selling.

    ``lift`` is the ratio of a pair's observed count to its expected count under independence.
    """
    tables = Tables(spark, data_dir)
    lines = get_product_lines(get_delivered_carts(tables), tables)
    items = materialize(
        lines.select("cart_id", "product_id").distinct().toDF("basket", "item")
    )
    num_baskets = items.agg(F.count_distinct("basket").cast("double")).scalar()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        find_frequent_pairs(items, min_baskets)
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .withColumn("lift", F.col("together") * num_baskets / lift_denominator)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line counts for listings that account for about 0.1% or more of all cart lines.

    Each task builds one fixed-size sketch, so no lines or listings are shuffled. Sketches are
    merged in two levels so that no single task receives the sketches of the whole cluster.
    """
    max_results = F.lit(int(1 / MIN_REPORTED_SHARE) * 2)
    sketch = F.call_function(
        "approx_top_k_accumulate", "product_shop_id", F.lit(SKETCH_MAX_ITEMS)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(SKETCH_MAX_ITEMS)
    )
    return (
        Tables(spark, data_dir)["cart_products"]
        .filter(F.col("product_shop_id").isNotNull())
        .select(
            "product_shop_id",
            (F.spark_partition_id() % SKETCH_MERGE_TASKS).alias("merger"),
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        # Group by a constant so that an empty table, which has no sketch to merge, yields no row.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", "sketch", max_results)),
            "total_lines",
        )
        .toDF("product_shop_id", "estimated_lines", "total_lines")
        .filter(F.col("estimated_lines") >= F.col("total_lines") * MIN_REPORTED_SHARE)
    )
