"""Graph algorithms that run in a logarithmic number of joins.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor loss to one iteration. Both algorithms run to convergence, with no limit on path
length.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.amounts import coalesce_zero
from basketline.operators.joins import join_aggregate
from basketline.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``node`` to ``parent`` edges (one per node) and return ``node, root, depth``.

    Nodes in or leading into a cycle have no root and are omitted. Pointer jumping doubles the
    distance covered in each iteration. Depths are contiguous, so once an iteration resolves no new
    nodes, only those rootless nodes remain.
    """
    unresolved = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("settled"),
    )
    resolved = unresolved.limit(0)
    while True:
        next_hops = unresolved.union(resolved).toDF(
            "root", "next_root", "next_depth", "next_settled"
        )
        updated = unresolved.join(next_hops, "root", "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + coalesce_zero("next_depth")).alias("depth"),
            F.coalesce("next_settled", F.lit(True)).alias("settled"),
        )
        updated = materialize(updated)
        newly_resolved = updated.filter("settled")
        if newly_resolved.isEmpty():
            return resolved.drop("settled")
        resolved = resolved.union(newly_resolved)
        unresolved = updated.filter(~F.col("settled"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` connected to another node.

    ``edges`` must have two columns. Each component is identified by its smallest node. This uses
    randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the neighbour with the smallest hash, which shrinks any
    graph by a constant factor per iteration.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings: list[DataFrame] = []
    for seed in count():
        mapping = materialize(_choose_leaders(edges, seed))
        mappings.append(mapping)
        for endpoint in "ab":
            edges = edges.join(
                mapping.toDF(endpoint, f"leader_{endpoint}"), endpoint
            ).drop(endpoint)
        edges = materialize(_deduplicate_edges(edges))
        if edges.isEmpty():
            break

    # Compose in reverse, starting from the last and smallest mapping, so each is joined only once.
    node_leaders = materialize(reduce(_compose_mappings, reversed(mappings)))
    components = node_leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_aggregate(node_leaders, components, ["leader"]).drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least(*edges.columns), F.greatest(*edges.columns)
    ).toDF("a", "b")
    return canonical_edges.filter(F.col("a") < F.col("b")).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``leader``: whichever of it and its neighbours has the smallest hash."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    edge_leader = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), edge_leader.alias("leader")
        )
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("leader"))
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each node in ``earlier`` to its final leader after applying the ``later`` mapping."""
    joined = earlier.join(later.toDF("leader", "final_leader"), "leader", "left")
    return joined.select("node", F.coalesce("final_leader", "leader").alias("leader"))
