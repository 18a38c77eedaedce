"""Merkle manifest of a dataset: one digest for the whole table, one for each
group of rows, and for every row the sibling digests that prove it belongs.

Rows are ranked within their group. The base-3 digits of a rank are the way
from the tree's top to the row, so a tree is built by grouping the lowest digit
away, then the next, each time nesting the child structs in their parent. A
block of ``BLOCK`` neighbouring nodes is built inside one partition after one
shuffle; its top is a single node of the next, much smaller tier. On the way
back down each block is unfolded with ``transform`` and ``explode``, so rows
never meet their siblings in a join: blocks only look up the proof of their
own top, one row for ``BLOCK`` nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlink.llm.storage import stored

FANOUT, LEVELS = 3, 6
BLOCK = FANOUT ** LEVELS


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row's values, each written as its number
    of UTF-8 bytes, a colon and the value; null is written as ``-``."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
               for v in values]
    return F.sha2(F.concat(*written), 256)


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number rows from 0 within ``_group``, in the order given, and add the
    group's size. Rows are dealt by range, so a large group is numbered in many
    tasks; only each task's row counts are added up."""
    placed = stored(rows.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
                    .withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("_at", 33)
    runs = placed.groupBy(task.alias("_task"), F.col("_group").alias("_name")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    within = Window.partitionBy("_name")
    earlier = F.sum("_rows").over(within.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("_task", "_name", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(within).alias("_size"))
    return (placed.join(runs, (task == F.col("_task")) & F.col("_group").eqNullSafe(F.col("_name")))
            .withColumn("_rank", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_name", "_shift"))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """Blocks of one tier: ``_group``, ``_block``, ``_size`` and the nested
    ``node`` at their top. ``nodes`` has ``_group``, ``_rank``, ``_size`` and
    ``node``, a struct with a ``digest``."""
    digits = [f"_digit{level}" for level in range(LEVELS)]
    table = nodes.select("_group", "_size", F.floor(F.col("_rank") / BLOCK).alias("_block"), "node",
                         *[(F.floor(F.col("_rank") / FANOUT ** level) % FANOUT).cast("int").alias(d)
                           for level, d in enumerate(digits)])
    table = table.repartition("_group", "_block")
    for level, digit in enumerate(digits):
        run = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "node")))
        table = table.groupBy("_group", "_block", "_size", *digits[level + 1:]).agg(run.alias("run"))
        digests = F.transform("run", lambda child: child.node.digest)
        children = F.transform("run", lambda child, i: F.struct(
            child.node.alias("node"),
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
            F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "").alias("right")))
        # A group that is down to one node stays as it is.
        digest = F.when(F.col("_size") > FANOUT ** level, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0])
        table = table.select("_group", "_block", "_size", *digits[level + 1:],
                             F.struct(digest.alias("digest"), children.alias("children")).alias("node"))
    return table


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The nodes at the foot of each block, with their ``path``: what lies left
    and right of them on every level up to the root."""
    levels = sum((F.col("_size") > FANOUT ** level).cast("int") for level in range(LEVELS))

    def feet(node: Column, steps: list[Column]) -> Column:
        if len(steps) == LEVELS:
            path = F.concat(F.slice(F.array(*steps), F.lit(1), levels), F.col("path"))
            return F.array(F.struct(node.alias("node"), path.alias("path")))
        return F.flatten(F.transform(node.children, lambda child: feet(
            child.node, [F.struct(child.left.alias("left"), child.right.alias("right")), *steps])))

    return (blocks.select("_group", "known", F.explode(feet(F.col("node"), [])).alias("foot"))
            .select("_group", "known", "foot.node", "foot.path"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every tier, from the rows up to one block a group."""
    tiers, largest = [], nodes.agg(F.max("_size")).first()[0] or 0
    while True:
        tiers.append(stored(_rolled_up(nodes), "manifest-blocks"))
        if largest <= BLOCK:
            return tiers
        largest = -(-largest // BLOCK)
        nodes = tiers[-1].select("_group", F.col("_block").alias("_rank"), F.ceil(F.col("_size") / BLOCK).alias("_size"),
                                 F.struct("node.digest", F.col("_block").alias("place")).alias("node"))


def _walked_down(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes at the foot of a tree. ``tops`` names each group (``name``),
    its ``path`` from there on, and what is ``known`` of all its rows."""
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        feet = _unfolded(tier.join(above, F.col("_group").eqNullSafe(F.col("name")) & (F.col("_block") == F.col("place"))))
        if tier is not tiers[0]:
            above = feet.select(F.col("_group").alias("name"), "path", "known", "node.place")
    return feet


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to by its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))


def merkle_manifest(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """Prove every row: ``row`` (the given row as a struct), ``subroot`` of its
    group, ``root`` of the table and ``path``, an array of ``left`` and
    ``right`` sibling digests from the row up to the root.

    Rows of a group are ordered by ``key``, then ``digest``; groups by name in
    UTF-8 byte order. Null keys come first, and a null group is a group of its
    own. ``digest`` must not be null. Repeated rows are leaves of their own. An
    empty table gives no rows.
    """
    leaves = rows.select(F.col(group).alias("_group"), F.col(key).alias("_key"), F.col(digest).alias("_digest"),
                         F.struct(F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row")).alias("node"))
    tiers = _tiers(_ranked(leaves, ["_key", "_digest"]))
    groups = tiers[-1].select(F.lit("").alias("_group"), F.col("_group").alias("_key"),
                              F.struct("node.digest", F.col("_group").alias("name")).alias("node"))
    top = _tiers(_ranked(groups, ["_key"]))
    nowhere = F.array().cast("array<struct<left:string,right:string>>")
    root = top[-1].select(F.col("_group").alias("name"), nowhere.alias("path"), F.struct("node.digest").alias("known"))
    subroots = _walked_down(top, root).select("node.name", "path", F.struct(F.col("node.digest").alias("subroot"),
                                                                            F.col("known.digest").alias("root")).alias("known"))
    return _walked_down(tiers, subroots).select("node.row", "known.subroot", "known.root", "path")
