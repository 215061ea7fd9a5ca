"""Iterative graph algorithms as DataFrame loops: connected components and PageRank.

Both keep their state as a small table that is checkpointed to the session's
shared checkpoint folder every few rounds, which cuts the lineage and lets a
job that loses an executor resume from the last checkpoint instead of
recomputing every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kfoodtext.operators.skew import lookup_join
from kfoodtext.session import work_root


def _checkpoint(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.checkpoint(eager=True)


def hub_links(memberships: DataFrame) -> DataFrame:
    """Links between nodes that share a hub, as a star per hub.

    ``memberships``: rows ``node, hub`` (a node belongs to a hub, such as an
    article key to its url). Each hub links its nodes to the smallest of them,
    so a hub of n nodes gives n - 1 links instead of all pairs, and a hub of one
    node none. The nodes of a very large hub stay where they are. Output: ``a, b``.
    """
    members = _checkpoint(memberships.select("node", "hub"))
    centre = members.groupBy("hub").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n"))
    return lookup_join(members, centre, "hub", "n", members.count()).where(F.col("node") != F.col("b")).select(F.col("node").alias("a"), "b")


def _to_smallest(rows: DataFrame) -> DataFrame:
    """``rows`` (u, v) with ``m``, the smallest v of each u; frequent nodes are joined without a shuffle."""
    smallest = rows.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    return lookup_join(rows, smallest, "u", "n", rows.count()).drop("n")


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of an undirected graph given as rows ``a, b``.

    Alternates two steps until the links no longer change. The large-star step
    links every larger neighbour of a node to the node's smallest neighbour;
    the small-star step does the same for the smaller neighbours. The number
    of links never grows, and a chain shortens by a constant factor each
    round, so the rounds grow with the logarithm of the longest chain. The
    result labels each component by its smallest node. Links with a null end
    or from a node to itself are ignored; nodes without a link do not appear.
    Output: ``node, component``.
    """
    edges = _checkpoint(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    for _ in range(max_rounds):
        both = _checkpoint(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        large = _to_smallest(both).where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")
        )
        edges = _checkpoint(large.distinct())
        small = _to_smallest(edges)
        edges = _checkpoint(
            small.select("u", F.col("m").alias("v"))
            .unionByName(small.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            parents = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return parents.unionByName(roots)
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def pagerank(weights: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-7, max_rounds: int = 500) -> DataFrame:
    """PageRank over a weighted directed graph, as the fixed point of
    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + sum_{W(u)=0} r(u) / N)``.

    ``weights``: ``src, dst, w`` (w > 0); ``nodes``: ``node``. The mass of
    nodes without out-weight is spread evenly, so ranks sum to 1. Each round is
    a join and an aggregation over the graph, and its ranks are checkpointed.
    They have settled when none changed by more than ``tol`` of itself; if that
    takes over ``max_rounds``, this is an error. Output: ``node, rank``.
    """
    node_rows = nodes.select("node").distinct()
    out = weights.groupBy("src").agg(F.sum("w").alias("w_out"))
    shares = _checkpoint(weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")))
    senders = shares.select(F.col("src").alias("node"), F.lit(True).alias("sends")).distinct()
    ranks = _checkpoint(node_rows.join(senders, "node", "left").select("node", F.coalesce("sends", F.lit(False)).alias("sends")))
    n = ranks.count()
    if n == 0:
        return ranks.select("node", F.lit(0.0).alias("rank"))
    ranks = ranks.withColumn("rank", F.lit(1.0 / n))
    idle = ranks.where(~F.col("sends")).count() / n
    for _ in range(max_rounds):
        inflow = (
            shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        rank = (1.0 - damping) / n + damping * (F.coalesce("inflow", F.lit(0.0)) + F.lit(idle / n))
        ranks = _checkpoint(
            ranks.join(inflow, "node", "left").select("node", "sends", rank.alias("rank"), F.abs(rank / F.col("rank") - 1).alias("change"))
        )
        change, idle = ranks.agg(F.max("change"), F.coalesce(F.sum(F.when(~F.col("sends"), F.col("rank"))), F.lit(0.0))).first()
        if change <= tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
