"""Sorting and top-k.

``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its k best rows
and only those reach the final merge, so no range shuffle of all rows. The
grouped form uses ``row_number() <= k``, which Spark turns into a
``WindowGroupLimit`` on both sides of the shuffle: only k rows per group and
task cross the network, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlink.session import checkpoint_root


def _order(score: str, tie: str):
    return [F.col(score).desc(), F.col(tie).asc()]


def top_k(df: DataFrame, k: int, score: str = "n", tie: str = "word",
          rank: str = "rank") -> DataFrame:
    """The k rows with the highest ``score``, ties by ``tie`` ascending (code
    points; Spark's binary collation compares UTF-8 bytes, which orders code
    points the same). A tie at the cut is not extended."""
    best = df.orderBy(*_order(score, tie)).limit(k)
    # The window below sees at most k rows.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*_order(score, tie))))


def top_k_per_group(df: DataFrame, group: Iterable[str], k: int, score: str = "n",
                    tie: str = "word", rank: str = "rank") -> DataFrame:
    """Top k rows of every group, with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*_order(score, tie))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def numbered(df: DataFrame, order: Iterable[Column], pos: str = "pos") -> DataFrame:
    """Every row with its 1-based position in ``order``; rows come back in
    that order.

    Positions come from a distributed sort, not from a window over a single
    partition: the range-partitioned sort is checkpointed (so both passes
    below see the same partitions), each row's index inside its partition is
    read off ``monotonically_increasing_id`` (partition id in the upper bits,
    row index in the lower 33), and a table of partition sizes - one row per
    partition, so its size is bounded by the partition count - supplies each
    partition's offset through a broadcast join.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(part, 33)
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(pos, (F.col("_offset") + local + 1).cast("long"))
            .drop("_part", "_mid", "_offset"))


def sort_by_count(counts: DataFrame, score: str = "n", tie: str = "word",
                  pos: str = "pos") -> DataFrame:
    """Every row ordered by ``score`` descending then ``tie`` ascending, with
    its 1-based position in that order; rows come back in position order."""
    return numbered(counts, _order(score, tie), pos)


def place_in_group(df: DataFrame, group: list[str], order: Iterable[Column], place: str) -> DataFrame:
    """Every row with its 1-based place within its group. One sort over all
    rows serves every group, so a very large group is spread over many tasks."""
    placed = numbered(df, [*[F.col(c) for c in group], *order], "_at")
    first = placed.groupBy(*group).agg(F.min("_at").alias("_first"))
    return placed.join(first, group).withColumn(place, F.col("_at") - F.col("_first") + 1).drop("_at", "_first")


def exact_percentiles(df: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group the number of its rows as ``records`` and, under each name of
    ``percents``, the smallest value that so many percent of the rows do not
    exceed. Values are exact and groups of any size are spread over tasks."""
    placed = numbered(df.select(*group, value), [F.col(c) for c in [*group, value]], "_at")
    spans = placed.groupBy(*group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("records"))
    at = lambda percent: F.col("_at") - F.col("_first") + 1 == F.ceil(F.col("records") * percent / 100)
    return placed.join(spans, group).groupBy(*group, "records").agg(
        *[F.max(F.when(at(percent), F.col(value))).alias(name) for name, percent in percents.items()])
