"""Exact co-occurrence counts for frequent item pairs in baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.amounts import coalesce_zero
from basketline.operators.joins import (
    ROWS_PER_TASK,
    anti_join,
    join_aggregate,
    force_shuffle_join,
    estimate_task_count,
)
from basketline.operators.ranking import top_k_per_group
from basketline.scratch import materialize

TILE_ITEMS = 256


def find_frequent_pairs(
    items: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that occur ``together`` in at least ``min_support`` baskets.

    ``items`` must have distinct ``basket`` and ``item`` rows. The result also includes each item's
    basket count as ``baskets_a`` and ``baskets_b``. Nothing is capped; three lossless optimizations
    avoid enumerating every pair in every basket and distribute the remaining work:

    * Items below the minimum support cannot be in a frequent pair and are pruned.
    * Each item's ``min_support - 1`` largest oversized baskets are deferred: they generate no
      candidate pairs for it, since a frequent pair must share another basket (prefix filtering).
      They only add to the counts of existing candidates, so the largest basket is never self-joined.
    * The remaining oversized baskets are split into tiles of about ``tile_items`` squared pairs.
    """
    support = items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent = force_shuffle_join(support.filter(F.col("baskets") >= min_support))
    sizes = force_shuffle_join(items.groupBy("basket").agg(F.count("*").alias("size")))
    hot_flags = frequent.select("item", (F.col("baskets") > ROWS_PER_TASK).alias("hot"))
    basket_items = materialize(
        join_aggregate(
            join_aggregate(items, hot_flags, ["item"], "inner"), sizes, ["basket"]
        )
    )

    oversized = basket_items.filter(F.col("size") > tile_items)
    if oversized.isEmpty():
        counts = _count_pairs_tiled(basket_items, tile_items)
    else:
        largest_first = [F.desc("size"), F.desc("basket")]
        deferred = materialize(
            top_k_per_group(oversized, ["item"], largest_first, min_support - 1)
        )
        candidates = _count_pairs_tiled(
            anti_join(basket_items, deferred, ["basket", "item"]), tile_items
        )
        counts = _add_deferred_basket_counts(
            materialize(candidates), deferred, oversized
        )

    pairs = counts.filter(F.col("together") >= min_support)
    for side in "ab":
        pairs = join_aggregate(
            pairs, frequent.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    return pairs.select("item_a", "item_b", "together", "baskets_a", "baskets_b")


def _count_pairs_tiled(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Count pairs by hashing each basket's items into blocks and joining each block pair separately.

    The number of tasks that generate and count pairs scales with the estimated number of pairs.
    """
    tile_keys = ["basket", "block_a", "block_b"]
    pair_keys = ["item_a", "item_b"]
    num_tasks = estimate_task_count(basket_items, (F.col("size") - 1) / 2)
    num_blocks = F.ceil(F.col("size") / tile_items)
    block_id = F.pmod(F.xxhash64("item"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def build_join_side(suffix: str, block_a: Column, block_b: Column) -> DataFrame:
        return basket_items.select(
            "basket",
            F.col("item").alias(f"item_{suffix}"),
            F.col("hot").alias(f"hot_{suffix}"),
            block_a.alias("block_a"),
            block_b.alias("block_b"),
        ).repartition(num_tasks, *tile_keys)

    def count_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*pair_keys).agg(F.count("*").alias("together"))

    # A broadcast join would limit parallelism to the few tasks that read a small input.
    left = build_join_side("a", block_id, all_block_ids)
    right = build_join_side("b", all_block_ids, block_id)
    pairs = (
        force_shuffle_join(left)
        .join(right, tile_keys)
        .filter(F.col("item_a") < F.col("item_b"))
    )
    # Only a pair of two hot items can overload a task, so pre-aggregate those before the shuffle.
    is_hot = F.col("hot_a") & F.col("hot_b")
    return count_pairs(pairs.filter(~is_hot).repartition(num_tasks, *pair_keys)).union(
        count_pairs(pairs.filter(is_hot))
    )


def _add_deferred_basket_counts(
    candidates: DataFrame, deferred: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets that were deferred for one item and contain the other."""
    pair_keys = ["item_a", "item_b"]

    def find_shared_baskets(deferred_col: str, other_col: str) -> DataFrame:
        return (
            candidates.join(
                deferred.select("basket", F.col("item").alias(deferred_col)),
                deferred_col,
            )
            .join(
                oversized.select("basket", F.col("item").alias(other_col)),
                ["basket", other_col],
            )
            .select(*pair_keys, "basket")
        )

    deferred_counts = (
        find_shared_baskets(*pair_keys)
        .union(find_shared_baskets(*reversed(pair_keys)))
        .distinct()
        .groupBy(*pair_keys)
        .count()
    )
    return candidates.join(deferred_counts, pair_keys, "left").select(
        *pair_keys, (F.col("together") + coalesce_zero("count")).alias("together")
    )
