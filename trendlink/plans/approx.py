"""Approximate summaries of the stored stream, each with a stated bound.

Every function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlink.operators.records import RECORD_KEY, distinct_records
from trendlink.operators.tokens import count_words
from trendlink.operators.trends import topic_words
from trendlink.sources.tables import stream_records

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_words(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """(topic, est): distinct words per topic from a HyperLogLog++ sketch of
    fixed size (2^16 registers at the default ``rsd``: a standard error of
    0.5%, so the 3% bound is six standard errors). Sketches merge map-side
    and do not depend on input order or partitioning."""
    toks = topic_words(stream_records(spark, base_dir), None, None, extra=["topic"])
    return toks.groupBy("topic").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("est"))


def approx_heavy_hitters(spark: SparkSession, base_dir: str, support: float = 0.005,
                         tracked: int = 20_000) -> DataFrame:
    """(topic, word, est): the words holding more than ``support`` of their
    topic's word occurrences, with estimated counts.

    One pass keeps a frequent-items sketch per topic that tracks at most
    ``tracked`` words, however many there are; sketches merge map-side. An
    estimate is off by less than 5 / ``tracked`` of the topic's words, and the
    cut lies half way between ``support`` and half of it."""
    toks = topic_words(stream_records(spark, base_dir), None, None, extra=["topic"])
    found = toks.groupBy("topic").agg(F.count(F.lit(1)).alias("total"),
                                      F.call_function("approx_top_k", F.col("word"), F.lit(int(4 / support)), F.lit(tracked)).alias("items"))
    return (found.select("topic", "total", F.inline("items")).where(F.col("count") >= F.col("total") * support * 0.75)
            .select("topic", F.col("item").alias("word"), F.col("count").cast("double").alias("est")))


def approx_length_quantiles(spark: SparkSession, base_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """(topic, q, bytes) for q in 0.5, 0.9, 0.99: body-length quantiles per
    topic from Spark's mergeable quantile summary (rank error 1/accuracy)."""
    sizes = distinct_records(stream_records(spark, base_dir).where(F.col("value").isNotNull())
                             .select(*RECORD_KEY, F.octet_length("value").alias("size")))
    qs = sizes.groupBy("topic").agg(F.percentile_approx("size", list(QUANTILES), accuracy).alias("v"))
    return qs.select("topic", F.posexplode("v").alias("i", "bytes")).select(
        "topic", F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("bytes").cast("long").alias("bytes"))
