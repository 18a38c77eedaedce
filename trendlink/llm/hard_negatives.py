"""Hard negatives for contrastive training: vectors of another label that come
near an anchor, though clearly less near than its positive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlink.llm.split_tree import WINDOWS, VectorIndex
from trendlink.llm.storage import stored

ANY = 1 << 62


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor its best ``positives`` of the same label, and for each of
    these the best ``negatives`` of other labels that score at least
    ``least_percent`` and at most ``most_percent`` of the positive:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Scores are inner products; equal scores go to the smaller id. ``vectors``
    is as :class:`VectorIndex` takes it, ``anchors`` a condition on its
    ``vec_id``. A positive without matches gives no rows.
    """
    index = VectorIndex(vectors)
    if index.rows is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asked = index.rows.where(anchors)
    anything = F.array(F.struct(F.lit(0).alias("positive_id"), F.lit(0).alias("positive_score"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")))
    near = stored(index.search(asked.withColumn("windows", anything.cast(WINDOWS)), positives, same_label=True), "positives")
    score = F.col("score")
    window = F.struct(F.col("vec_id").alias("positive_id"), score.alias("positive_score"),
                      F.ceil(score * least_percent / F.lit(100)).alias("low"), F.floor(score * most_percent / F.lit(100)).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).cast(WINDOWS).alias("windows"))
    found = index.search(asked.join(windows, "vec_id"), negatives, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
