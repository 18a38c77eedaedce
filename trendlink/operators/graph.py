"""Iterative algorithms on the link graph, as repeated DataFrame joins and
aggregations.

Nodes are URL strings. Each round joins the edge list with the current node
values on the edge's source (or target) and aggregates per node; a hub with
millions of in-links is summed map-side, and adaptive execution splits a
skewed join partition. Edges are pre-aggregated to (source, target, weight)
once and persisted. Every round's node table is written and its lineage is
cut with a reliable checkpoint every round (below the session's
``spark.checkpoint.dir``), so a lost executor recomputes at most one round. The only driver-side values are per-round scalars (a residual, a
norm, a dangling-mass sum).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.session import checkpoint_root


class _Rounds:
    """Materializes each round's node table with a reliable checkpoint.

    A round's table is read two or three times by the next round, so without
    cutting lineage the logical plan would grow geometrically; persisting
    alone does not shorten the plan. The checkpoint also bounds recomputation
    after a lost executor to one round."""

    def __init__(self, spark):
        checkpoint_root(spark)
        self.round = 0

    def advance(self, df: DataFrame) -> DataFrame:
        self.round += 1
        return df.checkpoint(eager=True)


def weighted_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, w): edge multiplicities, persisted for reuse by every round."""
    return (edges.groupBy(F.col("source").alias("src"), F.col("target").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w"))
            .persist(StorageLevel.MEMORY_AND_DISK))


def graph_nodes(wedges: DataFrame) -> DataFrame:
    return (wedges.select(F.col("src").alias("node"))
            .union(wedges.select(F.col("dst").alias("node"))).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_rounds: int = 200) -> DataFrame:
    """(node, rank): the PageRank vector with uniform teleport, dangling mass
    spread evenly and edge multiplicity as weight; ranks sum to 1.

    Iterates until the L1 change of a round is below ``tol``."""
    spark = edges.sparkSession
    wedges = weighted_edges(edges)
    out_w = wedges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (wedges.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    nodes = (graph_nodes(wedges).join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("has_out")),
                                      "node", "left")
             .select("node", F.col("has_out").isNull().alias("dangling"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    rounds = _Rounds(spark)
    ranks = rounds.advance(nodes.select("node", "dangling", F.lit(1.0 / n).alias("r")))
    dangling_mass = ranks.where("dangling").agg(F.sum("r")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = (trans.join(ranks.select(F.col("node").alias("src"), "r"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("r")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(contrib, "node", "left")
               .select("node", "dangling", F.col("r").alias("r_old"),
                       (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("r")))
        new = rounds.advance(new)
        stats = new.agg(F.sum(F.abs(F.col("r") - F.col("r_old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("r"))).alias("d")).first()
        ranks = new.drop("r_old")
        dangling_mass = stats["d"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    return ranks.select("node", F.col("r").alias("rank"))


def hits(edges: DataFrame, tol: float = 1e-10, max_rounds: int = 500) -> DataFrame:
    """(node, hub, authority): Kleinberg's hub and authority scores with edge
    multiplicity as weight, each vector scaled to Euclidean length 1 every
    round, from all-ones start vectors; iterates until neither vector moves
    by more than ``tol`` (L1)."""
    spark = edges.sparkSession
    wedges = weighted_edges(edges)
    nodes = graph_nodes(wedges).persist(StorageLevel.MEMORY_AND_DISK)
    if nodes.count() == 0:
        return spark.createDataFrame([], "node string, hub double, authority double")
    rounds = _Rounds(spark)
    scores = rounds.advance(nodes.select("node", F.lit(1.0).alias("hub"), F.lit(1.0).alias("auth")))
    for _ in range(max_rounds):
        auth = (wedges.join(scores.select(F.col("node").alias("src"), "hub"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("w") * F.col("hub")).alias("a")))
        auth = rounds.advance(auth)
        a_norm = auth.agg(F.sqrt(F.sum(F.col("a") * F.col("a")))).first()[0] or 1.0
        auth = auth.select("node", (F.col("a") / a_norm).alias("a"))
        hub = (wedges.join(auth.select(F.col("node").alias("dst"), "a"), "dst")
               .groupBy(F.col("src").alias("node")).agg(F.sum(F.col("w") * F.col("a")).alias("h")))
        new = (scores.join(auth, "node", "left").join(hub, "node", "left")
               .select("node", F.col("hub").alias("hub_old"), F.col("auth").alias("auth_old"),
                       F.coalesce("h", F.lit(0.0)).alias("h_raw"),
                       F.coalesce("a", F.lit(0.0)).alias("auth")))
        new = rounds.advance(new)
        h_norm = new.agg(F.sqrt(F.sum(F.col("h_raw") * F.col("h_raw")))).first()[0] or 1.0
        new = new.withColumn("hub", F.col("h_raw") / h_norm)
        stats = new.agg(F.sum(F.abs(F.col("hub") - F.col("hub_old"))).alias("dh"),
                        F.sum(F.abs(F.col("auth") - F.col("auth_old"))).alias("da")).first()
        scores = new.select("node", "hub", "auth")
        if max(stats["dh"], stats["da"]) < tol:
            break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    return scores.select("node", "hub", F.col("auth").alias("authority"))


def weakly_connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(node, component, size): component = smallest node string (code-point
    order) reachable along edges in either direction.

    Minimum-label propagation over the undirected edges, with a
    pointer-jumping step each round (a node adopts its label's label), which
    shortens long chains; stops when no label changes."""
    spark = edges.sparkSession
    und = (edges.select(F.col("source").alias("a"), F.col("target").alias("b"))
           .union(edges.select(F.col("target").alias("a"), F.col("source").alias("b")))
           .where(F.col("a") != F.col("b")).distinct()
           .persist(StorageLevel.MEMORY_AND_DISK))
    nodes = (edges.select(F.col("source").alias("node"))
             .union(edges.select(F.col("target").alias("node"))).distinct())
    rounds = _Rounds(spark)
    labels = rounds.advance(nodes.select("node", F.col("node").alias("label")))
    for _ in range(max_rounds):
        offered = (und.join(labels.select(F.col("node").alias("a"), F.col("label").alias("l")), "a")
                   .groupBy(F.col("b").alias("node")).agg(F.min("l").alias("m")))
        step = (labels.join(offered, "node", "left")
                .select("node", F.col("label").alias("old"),
                        F.least("label", F.coalesce("m", "label")).alias("label")))
        jumped = (step.join(step.select(F.col("node").alias("label"), F.col("label").alias("ll")),
                            "label", "left")
                  .select("node", "old", F.least("label", F.coalesce("ll", "label")).alias("label")))
        jumped = rounds.advance(jumped)
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select("node", F.col("label").alias("component"), "size"))


def hops_to(edges: DataFrame, goal: str, max_rounds: int = 10_000) -> DataFrame:
    """(node, hops): fewest edges on a path from each node to ``goal``
    (following edges in their direction); nodes that cannot reach it get no
    row. A breadth-first search backwards from the goal: each round joins the
    frontier with the edges ending in it and drops nodes already reached."""
    spark = edges.sparkSession
    rev = (edges.select(F.col("target").alias("node"), F.col("source").alias("prev"))
           .distinct().persist(StorageLevel.MEMORY_AND_DISK))
    present = rev.where(F.col("node") == goal).limit(1).count() + \
        rev.where(F.col("prev") == goal).limit(1).count()
    if present == 0:
        return spark.createDataFrame([], "node string, hops int")
    rounds = _Rounds(spark)
    reached = rounds.advance(spark.createDataFrame([(goal, 0)], "node string, hops int"))
    frontier = reached
    for depth in range(1, max_rounds + 1):
        nxt = (rev.join(frontier.select("node"), "node").select(F.col("prev").alias("node"))
               .distinct().join(reached, "node", "left_anti"))
        nxt = nxt.select("node", F.lit(depth).alias("hops")).checkpoint(eager=True)
        if nxt.isEmpty():
            break
        reached = rounds.advance(reached.unionByName(nxt))
        frontier = nxt
    return reached
