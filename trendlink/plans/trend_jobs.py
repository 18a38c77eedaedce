"""The trend jobs run end to end over stored records, and reports on the
trend tables they maintain.

``news_trend`` and ``twitter_trend`` run the live job of
:mod:`trendlink.streaming.trend_job` over the stored records as a file
stream (``availableNow``), with its checkpoint and table below the session's
checkpoint folder, and return the table it leaves over the stored prior
contents. ``stored_trend_table`` computes the same table as one batch plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlink.functions.cells import cell_to_long, cell_width, long_to_cell, text_to_cell
from trendlink.functions.text import decode_utf8
from trendlink.operators.records import RECORD_KEY, select_topics
from trendlink.operators.trends import (batch_top_k, batch_word_counts, prior_trend_table,
                                        topic_words, upsert_trend_table)
from trendlink.session import scratch_path
from trendlink.sources.stream import RecordSource
from trendlink.sources.tables import consumer_offsets, record_arrivals, stream_records, table_path, trend_cells
from trendlink.streaming.trend_job import (PRESETS, TrendJobConfig, preset, read_rankings,
                                           read_trend_table, start_trend_job)


def resume_positions(records: DataFrame, offsets: DataFrame, group_id: str,
                     topic: str) -> DataFrame:
    """(topic, partition, start) for every stored partition of ``topic``:
    the group's committed offset, or the first stored offset when there is
    no commit or the commit lies before it (expired)."""
    first = (records.where(F.col("topic") == topic).groupBy("topic", "partition")
             .agg(F.min("offset").alias("first_offset")))
    commits = (offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
               .select("topic", "partition", "committed_offset"))
    c = F.col("committed_offset")
    return (first.join(commits, ["topic", "partition"], "left")
            .select("topic", "partition",
                    F.when(c.isNotNull() & (c >= F.col("first_offset")), c)
                    .otherwise(F.col("first_offset")).alias("start")))


def _resumed_records(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    cfg = preset(job)
    topic = cfg.topics[0]
    records = stream_records(spark, base_dir)
    starts = resume_positions(records, consumer_offsets(spark, base_dir), cfg.group_id, topic)
    return (select_topics(records, cfg.topics).join(starts, ["topic", "partition"])
            .where(F.col("offset") >= F.col("start")).drop("start"))


def _ranked(records: DataFrame, job: str) -> DataFrame:
    cfg = preset(job)
    toks = topic_words(records, cfg.topics, cfg.batch_seconds, pattern=cfg.pattern,
                       stop_word_length=cfg.stop_word_length)
    return batch_top_k(batch_word_counts(toks), cfg.k)


def _stream_again(spark: SparkSession, base_dir: str, job: str, resume: bool = False,
                  config: TrendJobConfig | None = None,
                  prepare: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Run trend job ``job`` over the stored records until they are used up;
    returns the path of the table it wrote. Read positions are recorded beside
    it after every batch written."""
    cfg = config or preset(job)
    scratch = scratch_path(spark, job)
    resume_from = None
    if resume:
        resume_from = resume_positions(stream_records(spark, base_dir),
                                       consumer_offsets(spark, base_dir), cfg.group_id,
                                       cfg.topics[0])
    query = start_trend_job(
        spark, job, RecordSource("parquet", table_path(base_dir, "stream_records")),
        table_path=f"{scratch}/table", checkpoint=f"{scratch}/checkpoint",
        positions_path=f"{scratch}/positions", resume_from=resume_from,
        trigger={"availableNow": True}, config=cfg, prepare=prepare)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"{job} failed") from None
    return f"{scratch}/table"


def run_trend_job(spark: SparkSession, base_dir: str, job: str,
                  resume: bool = False) -> DataFrame:
    """Run trend job ``job`` over the stored records until they are used up
    and return its table over the stored prior contents."""
    path = _stream_again(spark, base_dir, job, resume)
    return read_trend_table(spark, path, prior_trend_table(trend_cells(spark, base_dir), preset(job).table_name))


def news_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newsTrendWords table after the news trend job."""
    return run_trend_job(spark, base_dir, "news_trend")


def twitter_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twitterTrendWords table after the tweets trend job."""
    return run_trend_job(spark, base_dir, "twitter_trend")


def twitter_restart_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twitterTrendWords table after the tweets job restarts at its
    group's committed offsets (earliest where missing or expired)."""
    return run_trend_job(spark, base_dir, "twitter_trend", resume=True)


def stored_trend_table(spark: SparkSession, base_dir: str, job: str,
                       resume: bool = False) -> DataFrame:
    """The table a trend job leaves, computed as one batch plan."""
    cfg = preset(job)
    records = (_resumed_records(spark, base_dir, job) if resume
               else stream_records(spark, base_dir))
    prior = prior_trend_table(trend_cells(spark, base_dir), cfg.table_name)
    return upsert_trend_table(_ranked(records, job), prior).select("word", "n", "batch_id")


def trend_restart_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch top 10 that the news job writes after restarting at its
    group's committed offsets."""
    return read_rankings(spark, _stream_again(spark, base_dir, "news_trend", resume=True)).select("batch_id", "rank", "word", "n")


def trend_job_live_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and 2-second batch of arrival time, the top 10 words that a
    live run of each trend job writes: what arrived together is ranked
    together, whatever the records' own times. Records that never arrived do
    not count."""
    arrivals = record_arrivals(spark, base_dir)
    found = None
    for job in PRESETS.values():
        path = _stream_again(spark, base_dir, job.name, config=replace(job, batch_time="arrival_time"),
                             prepare=lambda stream: stream.join(arrivals, RECORD_KEY))
        ranked = read_rankings(spark, path).select(F.lit(job.topics[0]).alias("topic"), "batch_id", "rank", "word", "n")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def trend_cells_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored trend cells as words and counts, flagging values not 4 bytes wide."""
    cells = trend_cells(spark, base_dir)
    width = cell_width("value")
    return cells.select("table_name", decode_utf8("row_key").alias("word"),
                        cell_to_long("value").alias("n"), width.cast("int").alias("width"),
                        (width != 4).alias("odd"))


def counts_to_cells_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """The news trend table after the job, as cells of newsTrendWords:
    UTF-8 row key, family wordCount, qualifier count, 4-byte count."""
    table = stored_trend_table(spark, base_dir, "news_trend")
    return table.select(text_to_cell("word").alias("row_key"), F.lit("wordCount").alias("family"),
                        F.lit("count").alias("qualifier"), long_to_cell("n").alias("value"))


def trend_table_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the news job changed in newsTrendWords: per word of the new table,
    old_n, new_n and 'added', 'replaced' or 'kept'."""
    old = prior_trend_table(trend_cells(spark, base_dir), "newsTrendWords")
    new = upsert_trend_table(_ranked(stream_records(spark, base_dir), "news_trend"), old)
    old_by_word = old.groupBy("word").agg(F.max("n").alias("old_n"))
    status = (F.when(F.col("batch_id").isNull(), "kept")
              .when(F.col("old_n").isNull(), "added").otherwise("replaced"))
    return (new.join(old_by_word, "word", "left")
            .select("word", "old_n", F.col("n").alias("new_n"), status.alias("status")))


# Reference SQL (DuckDB). A stored count is a big-endian two's-complement
# integer of all its bytes (4, sometimes 8).
def _be_int_sql(v: str) -> str:
    u = f"('0x' || hex({v}))"
    return (f"(CASE WHEN octet_length({v}) = 8 THEN ({u}::UBIGINT::HUGEINT - CASE WHEN {u}::UBIGINT "
            f">= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END) "
            f"ELSE ({u}::BIGINT - CASE WHEN {u}::BIGINT >= (1::HUGEINT << (8 * octet_length({v}) - 1)) "
            f"THEN (1::HUGEINT << (8 * octet_length({v}))) ELSE 0 END) END)::BIGINT")


def _trend_table_sql(topic: str, table_name: str, resume_group: str | None = None) -> str:
    from trendlink.plans.words import _DISTINCT_RECORDS_SQL, _RANKED_SQL

    source = "stream_records"
    if resume_group:
        source = f"""(SELECT s.* FROM stream_records s JOIN (
             SELECT f.topic, f."partition",
                    CASE WHEN c.committed_offset >= f.first THEN c.committed_offset ELSE f.first END AS start
             FROM (SELECT topic, "partition", min("offset") AS first FROM stream_records
                   WHERE topic = '{topic}' GROUP BY ALL) f
             LEFT JOIN consumer_offsets c ON c.group_id = '{resume_group}' AND c.topic = f.topic
                  AND c."partition" = f."partition") p
           ON s.topic = p.topic AND s."partition" = p."partition" AND s."offset" >= p.start)"""
    head = _DISTINCT_RECORDS_SQL.replace("FROM stream_records", f"FROM {source}")
    return (f"WITH {head},\n" + _RANKED_SQL.format(where=f"topic = '{topic}'") + f""",
last AS (SELECT word, arg_max(n, batch_id) AS n, max(batch_id) AS batch_id FROM ranked GROUP BY word),
prior AS (SELECT decode(row_key) AS word, max({_be_int_sql('value')}) AS n FROM trend_cells
          WHERE table_name = '{table_name}' GROUP BY ALL)
SELECT coalesce(l.word, p.word) AS word, coalesce(l.n, p.n) AS n, l.batch_id
FROM last l FULL JOIN prior p ON l.word = p.word""")


def _live_batches_sql() -> str:
    from trendlink.plans.words import _DISTINCT_RECORDS_SQL

    return f"""WITH {_DISTINCT_RECORDS_SQL},
c AS (SELECT w.topic, floor(epoch_us(a.arrival_time) / 2000000)::BIGINT AS batch_id, word, count(*) AS n
      FROM word_rows w JOIN record_arrivals a USING (topic, "partition", "offset")
      WHERE w.topic IN ('news', 'tweets') GROUP BY ALL)
SELECT * FROM (SELECT topic, batch_id, row_number() OVER (PARTITION BY topic, batch_id ORDER BY n DESC, word)::INT
                      AS rank, word, n FROM c) WHERE rank <= 10"""


TREND_RESTART_RESUME_SQL = _trend_table_sql("news", "", "groupNewsTrend").split(",\nlast AS")[0] + """
SELECT batch_id, rank::INT AS rank, word, n FROM ranked"""
TREND_JOB_LIVE_BATCHES_SQL = _live_batches_sql()
NEWS_TREND_SQL = _trend_table_sql("news", "newsTrendWords")
TWITTER_TREND_SQL = _trend_table_sql("tweets", "twitterTrendWords")
TWITTER_RESTART_RESUME_SQL = _trend_table_sql("tweets", "twitterTrendWords", "groupTwitterTrend")

TREND_CELLS_READ_SQL = f"""SELECT table_name, decode(row_key) AS word, {_be_int_sql('value')} AS n,
       octet_length(value)::INT AS width, octet_length(value) <> 4 AS odd FROM trend_cells"""

COUNTS_TO_CELLS_TRENDS_SQL = f"""WITH t AS ({NEWS_TREND_SQL})
SELECT encode(word) AS row_key, 'wordCount' AS family, 'count' AS qualifier,
       from_hex(lpad(hex(n::INTEGER), 8, '0')) AS value FROM t"""
