"""The live word-trend jobs.

Records stream in (Kafka, or files landed by an exporter) and every
micro-batch is handed to ``foreachBatch``. There, the records are cut into
2-second batches by record time, each batch's words are counted from zero,
and its top k words are upserted into a keyed trend table as one new table
version. A word's row is replaced, never added to, and never deleted.

Counting and ranking happen inside ``foreachBatch`` because a streaming
``groupBy`` would accumulate across triggers and streaming DataFrames cannot
rank. The checkpoint records which input each micro-batch covered; the table
version of a micro-batch is named after its batch id, so a micro-batch that
is re-run after a failure rewrites the same version and a restart neither
repeats nor skips input. Consumed positions are recorded per partition only
after the batch's table version is written.

Batches are cut by a time column of the records: the record's own time by
default, or any other that ``prepare`` adds, such as the time of arrival. With
``batch_time=None`` every micro-batch is one batch, as far as it arrived.

A batch may arrive in several micro-batches. Each stores its partial word
counts, and batches it touches are ranked again from the parts of the last
``merged_triggers`` micro-batches. Counts only grow, so a batch's final ranking
is the best of all its rankings. A replayed copy of a record counts once, also
in a later micro-batch: the job remembers ranges of offsets, not records. What
a micro-batch reads of the job's own state does not grow with the job's age.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendlink.functions.text import ASCII_WORD
from trendlink.operators.offset_ranges import not_in_ranges, offset_ranges
from trendlink.operators.trends import batch_top_k, batch_word_counts, topic_words
from trendlink.sinks.keyed_table import KeyedTable
from trendlink.sources.stream import RecordSource

TREND_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("commit_ms", T.LongType()),
])

POSITIONS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ms", T.LongType()),
])

COUNTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])

RANGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("low", T.LongType()),
    T.StructField("high", T.LongType()),
])


@dataclass(frozen=True)
class TrendJobConfig:
    """Settings of one trend job."""

    name: str
    topics: tuple[str, ...]
    table_name: str
    group_id: str
    k: int = 10
    batch_seconds: int = 2
    # Words must be longer than this. The shipped jobs configure 3 and 300 but
    # apply 0, which keeps every word; a different value is a different job.
    stop_word_length: int = 0
    pattern: str = ASCII_WORD
    # Time column that cuts batches; None: one batch for each micro-batch.
    batch_time: str | None = "timestamp"
    # How many micro-batches back a batch's parts are still added up (10 minutes).
    merged_triggers: int = 300


PRESETS: dict[str, TrendJobConfig] = {
    "news_trend": TrendJobConfig("news_trend", ("news",), "newsTrendWords", "groupNewsTrend"),
    "twitter_trend": TrendJobConfig("twitter_trend", ("tweets",), "twitterTrendWords",
                                    "groupTwitterTrend"),
}


def preset(name: str) -> TrendJobConfig:
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown trend job {name!r}; known: {sorted(PRESETS)}") from None


def trend_table(spark: SparkSession, path: str) -> KeyedTable:
    """The rankings that trend jobs wrote at ``path``."""
    return KeyedTable(spark, path, TREND_SCHEMA, key=["word"])


def positions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Committed read positions per (group, topic, partition); the one written
    last wins, also when a fresh checkpoint numbers its versions anew."""
    return KeyedTable(spark, path, POSITIONS_SCHEMA, key=["group_id", "topic", "partition"],
                      order=["commit_ms", "version"])


def count_micro_batch(records: DataFrame, cfg: TrendJobConfig, micro_batch: int = 0) -> DataFrame:
    """(batch_id, word, n): word counts of every batch present in ``records``."""
    if cfg.batch_time is None:
        toks = topic_words(records, cfg.topics, None, pattern=cfg.pattern, stop_word_length=cfg.stop_word_length)
        return batch_word_counts(toks.withColumn("batch_id", F.lit(micro_batch).cast("long")))
    if cfg.batch_time != "timestamp":
        records = records.withColumn("timestamp", F.col(cfg.batch_time))
    toks = topic_words(records, cfg.topics, cfg.batch_seconds, pattern=cfg.pattern,
                       stop_word_length=cfg.stop_word_length)
    return batch_word_counts(toks)


def _run_id(checkpoint: str) -> str:
    # One run per checkpoint: versions of different checkpoints never collide.
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def start_trend_job(spark: SparkSession, name: str, source: RecordSource, table_path: str,
                    checkpoint: str, positions_path: str | None = None,
                    resume_from: DataFrame | None = None,
                    starting_offsets: Mapping[str, Mapping[int, int]] | None = None,
                    trigger: Mapping[str, object] | None = None,
                    config: TrendJobConfig | None = None,
                    prepare: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start trend job ``name`` (``news_trend`` or ``twitter_trend``).

    ``resume_from`` (topic, partition, start) restarts a file source at
    committed positions; a Kafka source takes ``starting_offsets`` instead.
    ``prepare`` may add columns to the stream or drop records.
    ``trigger`` defaults to the jobs' 2-second processing-time trigger.
    Returns the running query; an unknown name raises ``ValueError``.
    """
    cfg = config or preset(name)
    stream = source.read(spark, cfg.topics, starting_offsets=starting_offsets)
    if resume_from is not None:
        starts = resume_from.select("topic", "partition", F.col("start").alias("_start"))
        stream = (stream.join(starts, ["topic", "partition"], "left")
                  .where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
                  .drop("_start"))
    if prepare is not None:
        stream = prepare(stream)
    table = trend_table(spark, table_path)
    counts = KeyedTable(spark, f"{table_path}-counts", COUNTS_SCHEMA, key=[])
    ranges = KeyedTable(spark, f"{table_path}-ranges", RANGES_SCHEMA, key=[])
    positions = positions_table(spark, positions_path) if positions_path else None
    run = _run_id(checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = ranges.versions(run, [batch_id - 1]) if batch_id else None
        if known is not None:
            batch = not_in_ranges(batch, known)
        batch = batch.persist()
        try:
            counts.write_version(count_micro_batch(batch, cfg, batch_id), batch_id, run=run)
            whole = own = counts.versions(run, [batch_id])
            if batch_id and cfg.batch_time is not None:
                before = counts.versions(run, range(max(0, batch_id - cfg.merged_triggers), batch_id))
                whole = own.unionByName(before.join(own.select("batch_id").distinct(), "batch_id", "left_semi"))
            ranked = batch_top_k(whole.groupBy("batch_id", "word").agg(F.sum("n").alias("n")), cfg.k)
            now = F.lit(int(time.time() * 1000))
            table.write_version(ranked.withColumn("commit_ms", now), batch_id, run=run)
            ranges.write_version(offset_ranges(batch, known), batch_id, run=run)
            if positions is not None:
                # Recorded only after the trend rows of this batch are written.
                ends = batch.groupBy("topic", "partition").agg(
                    (F.max("offset") + 1).alias("committed_offset"))
                positions.write_version(ends.withColumns({"group_id": F.lit(cfg.group_id), "commit_ms": now}),
                                        batch_id, run=run)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.queryName(f"{cfg.name}_{run}")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    writer = writer.trigger(**(trigger or {"processingTime": f"{cfg.batch_seconds} seconds"}))
    return writer.start()


def read_rankings(spark: SparkSession, table_path: str, k: int = 10) -> DataFrame:
    """The top ``k`` of every batch that a run of a job ranked: ``run``,
    ``batch_id``, ``rank``, ``word``, ``n``."""
    rows = trend_table(spark, table_path).all_rows()
    return batch_top_k(rows.groupBy("run", "batch_id", "word").agg(F.max("n").alias("n")), k, group=["run", "batch_id"]).select(
        "run", "batch_id", F.col("rank").cast("int").alias("rank"), "word", "n")


def read_trend_table(spark: SparkSession, table_path: str,
                     prior: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Current (word, n, batch_id), with ``prior`` (word, n) rows underneath:
    they stay unless a ranked batch replaced them. A word's row is that of the
    last batch in which it ranked; of several runs, the one that wrote last
    has the word, also if its checkpoint is fresh and its batches are older."""
    ended = trend_table(spark, table_path).all_rows().groupBy("run").agg(F.max("commit_ms").alias("run_ended"))
    last = F.struct("run_ended", "batch_id", "n")
    rows = (read_rankings(spark, table_path, k).join(ended, "run").groupBy("word").agg(F.max(last).alias("last"))
            .select("word", "last.n", "last.batch_id"))
    if prior is None:
        return rows
    known = F.struct(F.col("batch_id").isNotNull().alias("ranked"), "n", "batch_id")
    rows = rows.unionByName(prior.select("word", F.col("n").cast("long").alias("n"), F.lit(None).cast("long").alias("batch_id")))
    return rows.groupBy("word").agg(F.max(known).alias("best")).select("word", "best.n", "best.batch_id")
