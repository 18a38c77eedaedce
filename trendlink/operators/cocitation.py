"""Pages that are linked together: the similarity of two pages by the pages
that link to both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.operators.ranking import top_k_per_group

BLOCK = 256                    # links of one page that are paired in one group


def co_linked_pairs(links: DataFrame, least_common: int = 2, block: int = BLOCK) -> DataFrame:
    """Pairs of targets that at least ``least_common`` sources link to:
    ``a`` < ``b``, their numbers of sources ``in_a`` and ``in_b``, ``common``.

    ``links`` has distinct ``source`` and ``target``. Targets with too few
    sources are left out before pairing. The links of a source are dealt to
    blocks, and each pair of blocks is a group of its own, so a page with very
    many links is paired in many tasks.
    """
    inbound = links.groupBy("target").agg(F.count(F.lit(1)).alias("n_in")).where(F.col("n_in") >= least_common)
    kept = links.join(inbound, "target")
    blocks = kept.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = kept.join(blocks, "source").withColumn("own", F.pmod(F.xxhash64("target"), "blocks").cast("int"))
    left = dealt.select("source", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"),
                        F.col("target").alias("x"), F.col("n_in").alias("in_x"))
    right = dealt.select("source", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"),
                         F.col("target").alias("y"), F.col("n_in").alias("in_y"))
    first = F.col("x") < F.col("y")
    pairs = left.join(right, ["source", "i", "j"]).where((F.col("i") < F.col("j")) | first).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"),
        F.when(first, F.col("in_x")).otherwise(F.col("in_y")).alias("in_a"), F.when(first, F.col("in_y")).otherwise(F.col("in_x")).alias("in_b"))
    return pairs.groupBy("a", "b", "in_a", "in_b").agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= least_common)


def most_related(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Per page the ``k`` pages of highest Jaccard similarity between their
    sources, ties by key: ``page``, ``rank``, ``related``, ``common``,
    ``similarity``."""
    similarity = F.col("common") / (F.col("in_a") + F.col("in_b") - F.col("common"))
    scored = pairs.select("a", "b", "common", similarity.alias("similarity"))
    both = scored.select(F.col("a").alias("page"), F.col("b").alias("related"), "common", "similarity").unionByName(
        scored.select(F.col("b").alias("page"), F.col("a").alias("related"), "common", "similarity"))
    return top_k_per_group(both, ["page"], k, score="similarity", tie="related").select(
        "page", F.col("rank").cast("int").alias("rank"), "related", "common", "similarity")
