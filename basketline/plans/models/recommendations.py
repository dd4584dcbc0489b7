"""Product recommendations based on association rules and popularity."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import to_epoch_seconds
from basketline.functions.amounts import total
from basketline.operators.columns import union_all
from basketline.operators.joins import (
    tiled_join,
    join_aggregate,
    force_shuffle_join,
    estimate_task_count,
)
from basketline.operators.pairs import find_frequent_pairs
from basketline.operators.ranking import rank_per_group, top_k_per_group
from basketline.plans.carts import get_delivered_carts, get_product_lines
from basketline.scratch import materialize
from basketline.sources.tables import Tables

DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

# These five hyperparameters had the most hits in backtests on the two months before the default
# cutoff. An association rule must meet thresholds for support count, lift and strength
# (co-occurrences above the expected count, as a share of the antecedent's baskets).
MIN_SHARED_BASKETS = 3
MIN_LIFT = 1.5
MIN_STRENGTH = 0.05
# Basket pseudo-count added to the strength denominator to down-weight rules for rare products.
SHRINKAGE = 10
# Weight of global popularity relative to a customer's rule-based score.
POPULARITY_WEIGHT = 0.05

_RANK_BLOCK_SIZE = 1_024
_PRODUCTS_PER_SLICE = 256


def association_rules(items: DataFrame) -> DataFrame:
    """Mine association rules ``bought`` -> ``product_id`` from distinct (basket, item) rows.

    An antecedent's rule strengths sum to less than the mean size of its baskets, so
    ``MIN_STRENGTH`` also bounds its number of rules, regardless of its popularity.
    """
    size = F.col("count").cast("double")
    pair_probability = (
        items.groupBy("basket").count().agg(F.sum(size * (size - 1)) / F.sum(size) ** 2)
    )
    excess_count = F.col("together") - F.col("expected")
    directed_rules = [
        F.struct(
            F.col(f"item_{antecedent}").alias("bought"),
            F.col(f"item_{consequent}").alias("product_id"),
            (excess_count / (F.col(f"baskets_{antecedent}") + SHRINKAGE)).alias(
                "strength"
            ),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    return (
        find_frequent_pairs(items, MIN_SHARED_BASKETS)
        .withColumn(
            "expected",
            pair_probability.scalar() * F.col("baskets_a") * F.col("baskets_b"),
        )
        .filter(F.col("together") > MIN_LIFT * F.col("expected"))
        .select(F.inline(F.array(*directed_rules)))
        .filter(F.col("strength") >= MIN_STRENGTH)
    )


def _popular_candidates(
    customers: DataFrame, popularity: DataFrame, top_k: int, num_partitions: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``top_k`` unpurchased ones.

    Ranks are generated in blocks to avoid skew from customers with very many products.
    """
    max_rank = F.col("products") + top_k
    rank_block = F.sequence(
        "first_rank", F.least(F.col("first_rank") + _RANK_BLOCK_SIZE - 1, max_rank)
    )
    sort_key = F.struct((-F.col("buyers")).alias("fewer_buyers"), "product_id")
    ranked = rank_per_group(popularity, [], sort_key, "rank")
    top_products = ranked.filter(
        F.col("rank") <= customers.agg(F.max(max_rank)).scalar()
    )
    return (
        customers.withColumn(
            "first_rank",
            F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANK_BLOCK_SIZE))),
        )
        .repartition(num_partitions, "user_id", "first_rank")
        .select("user_id", "products", F.explode(rank_block).alias("rank"))
        .join(materialize(top_products), "rank")
        .select("user_id", "products", "product_id", "prior")
    )


def _to_fixed_point(score: Column) -> Column:
    """Scale a score component by 1e9 and cast to bigint, so sums are independent of row order."""
    return (score * 1e9).cast("bigint")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF, top: int = 8
) -> DataFrame:
    """Recommend each customer the ``top`` products they had not bought before ``cutoff``, ranked.

    A product's score is its mean rule strength over the customer's purchases, plus a small prior
    based on its share of all buyers. Products with no matching rule rank by popularity alone, so
    scoring only the most popular of them still gives the exact top results for the full catalogue.
    """
    tables = Tables(spark, data_dir)
    history = get_delivered_carts(tables, "user_id").filter(
        F.col("date_delivered") < to_epoch_seconds(cutoff)
    )
    purchases = materialize(
        get_product_lines(history, tables)
        .select("user_id", "cart_id", "product_id")
        .distinct()
    )
    purchase_counts = materialize(
        purchases.groupBy("user_id", "product_id").agg(F.count("*").alias("times"))
    )
    customer_aggs = F.count("*").alias("products"), F.sum("times").alias("purchases")
    customers = materialize(purchase_counts.groupBy("user_id").agg(*customer_aggs))
    buyer_share = F.col("buyers") / customers.agg(F.count("*")).scalar()
    popularity = materialize(
        purchase_counts.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .withColumn("prior", _to_fixed_point(POPULARITY_WEIGHT * buyer_share))
    )

    # Do all lookup joins before the rule join fans out, so the expanded rows are shuffled only once.
    rules = association_rules(
        purchases.select("cart_id", "product_id").toDF("basket", "item")
    )
    rules = materialize(
        rules.join(force_shuffle_join(popularity.drop("buyers")), "product_id")
    )
    purchased = materialize(
        join_aggregate(purchase_counts, force_shuffle_join(customers), ["user_id"])
    )
    buyer_counts = popularity.select(F.col("product_id").alias("bought"), "buyers")
    rule_tasks = estimate_task_count(
        rules.join(force_shuffle_join(buyer_counts), "bought"), F.col("buyers")
    )
    rule_score = _to_fixed_point(
        F.col("strength") * F.col("times") / F.col("purchases")
    )
    rule_candidates = tiled_join(
        rules,
        purchased.withColumnRenamed("product_id", "bought"),
        ["bought"],
        tasks=rule_tasks,
    ).select("user_id", "products", "product_id", "prior", rule_score.alias("evidence"))
    popular_tasks = estimate_task_count(customers, F.col("products") + top)
    popular_candidates = _popular_candidates(customers, popularity, top, popular_tasks)

    # Each customer is scored in one task, which emits only the top rows. Customers with many
    # products are salted across tasks to avoid skew.
    salt = F.pmod(
        F.xxhash64("product_id"), F.ceil(F.col("products") / _PRODUCTS_PER_SLICE)
    )
    scored = (
        union_all([rule_candidates, popular_candidates, purchased])
        .withColumn("slice", salt)
        # Purchased rows are fewer than popular candidates, so 2 * popular_tasks covers both.
        .repartition(rule_tasks + 2 * popular_tasks, "user_id", "slice")
        .groupBy("user_id", "slice", "product_id")
        .agg(
            (total("evidence") + F.max("prior")).alias("score"),
            F.max("times").alias("times"),
        )
        .filter(F.isnull("times"))
    )
    recommendations = top_k_per_group(
        scored, ["user_id"], [F.desc("score"), F.asc("product_id")], top
    )
    return recommendations.select("user_id", "position", "product_id")
