"""What lies behind the trending words: who pushes them, what they are about,
and when they start. Every function takes ``(spark, base_dir)`` and returns a
DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlink.functions.text import ascii_words_of_bytes, decode_utf8
from trendlink.operators.association import tied_words
from trendlink.operators.records import distinct_records, select_topics
from trendlink.operators.trends import batch_top_k, batch_word_counts, topic_words
from trendlink.plans.trend_jobs import trend_job_live_batches
from trendlink.sources.tables import stream_records, trend_cells

QUIET_BATCHES = 300            # 10 minutes of 2-second batches


def trend_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, n, producers, top_key, top_n): for every word that was in the top
    10 of a batch of tweets, how often it occurs in all tweets, how many
    producers use it, and the one that uses it most. Records without a key
    count in ``n`` only."""
    tokens = topic_words(stream_records(spark, base_dir), ["tweets"], extra=["key"])
    trending = batch_top_k(batch_word_counts(tokens)).select("word").distinct()
    # Summed by producer first: a hot word brings one row for each producer.
    used = tokens.groupBy("word", "key").agg(F.count(F.lit(1)).alias("n")).join(trending, "word", "left_semi")
    named = F.col("key").isNotNull()
    top = F.min(F.when(named, F.struct((-F.col("n")).alias("n"), "key")))
    return (used.groupBy("word").agg(F.sum("n").alias("n"), F.count("key").alias("producers"), top.alias("top"))
            .select("word", "n", "producers", F.col("top.key").alias("top_key"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_n")))


def trend_related_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, rank, related, both, score): for each word of the stored news
    trend table the 10 words most tied to it in the news."""
    searched = trend_cells(spark, base_dir).where(F.col("table_name") == "newsTrendWords").select(decode_utf8("row_key").alias("word"))
    news = distinct_records(select_topics(stream_records(spark, base_dir), ["news"]), ["value"])
    return tied_words(news.select(ascii_words_of_bytes("value").alias("words")), searched)


def starts(ranked: DataFrame, quiet: int = QUIET_BATCHES) -> DataFrame:
    """Rows of ``ranked`` whose word was in no ranking of its topic in the
    ``quiet`` batches before."""
    before = F.lag("batch_id").over(Window.partitionBy("topic", "word").orderBy("batch_id"))
    return ranked.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("batch_id") - F.col("_before") > quiet)).drop("_before")


def trend_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(topic, batch_id, word, rank, n): words that start to trend, or do so
    again after 10 minutes without.

    The live trend jobs write the rankings as records arrive, each batch once
    even if they are restarted; alerts follow from what they wrote."""
    return starts(trend_job_live_batches(spark, base_dir)).select("topic", "batch_id", "word", "rank", "n")
