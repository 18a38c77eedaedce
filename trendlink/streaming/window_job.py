"""A live ranking of words per event-time window.

Words are counted in windows of the records' own time by a streaming
aggregation with a watermark: records later than the watermark are dropped,
and the counts of windows that it has passed leave the state store. Every
trigger writes, for each window it changed, the best of the changed words.
Counts only grow, so a word of the final ranking is among the best when it is
last counted; the highest count written for a word is its final one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendlink.operators.ranking import top_k_per_group
from trendlink.operators.tokens import explode_words
from trendlink.sinks.keyed_table import KeyedTable
from trendlink.sources.stream import RecordSource

WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, WINDOW_SCHEMA, key=["window_start", "word"])


def start_window_trend_job(spark: SparkSession, source: RecordSource, topics: Iterable[str], table_path: str,
                           checkpoint: str, window: str = "1 minute", delay: str = "10 minutes", k: int = 10,
                           trigger: Mapping[str, object] | None = None,
                           prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream) -> StreamingQuery:
    """Start ranking the words of ``topics`` per ``window`` of event time;
    records more than ``delay`` behind the latest ones read are dropped.

    The state holds one count for each word and open window. A table belongs
    to one checkpoint. Returns the running query."""
    table = _table(spark, table_path)
    stream = prepare(source.read(spark, topics)).withWatermark("timestamp", delay)
    counts = explode_words(stream, ["timestamp"]).groupBy(F.window("timestamp", window).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))

    def write(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(F.col("w.start").alias("window_start"), "word", "n")
        table.write_version(top_k_per_group(rows, ["window_start"], k, score="n", tie="word"), batch_id)

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_window_trend(spark: SparkSession, table_path: str, k: int = 10) -> DataFrame:
    """(window_start, rank, word, n): the ranking of every window as of now."""
    final = _table(spark, table_path).all_rows().groupBy("window_start", "word").agg(F.max("n").alias("n"))
    return top_k_per_group(final, ["window_start"], k, score="n", tie="word").select(
        "window_start", F.col("rank").cast("int").alias("rank"), "word", "n")
