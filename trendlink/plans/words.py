"""Word reports over the stored message stream.

Every function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame. Records are de-duplicated by
(topic, partition, offset) first; words are maximal runs of ASCII letters,
digits and underscore with case kept, unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlink.functions.text import UNICODE_WORD
from trendlink.operators.ranking import sort_by_count as _sort_by_count
from trendlink.operators.ranking import top_k as _top_k
from trendlink.operators.records import distinct_records, payload_text as _payload_text
from trendlink.operators.records import select_topics
from trendlink.operators.tokens import count_words, explode_words, min_length
from trendlink.operators.trends import (batch_top_k as _batch_top_k, batch_word_counts as _bwc,
                                        topic_words, upsert_trend_table)
from trendlink.sources.tables import stream_records

NEWS = ("news",)
TWEETS = ("tweets",)
NEWS_AND_TWEETS = ("news", "tweets")
TREND_K = 10
BATCH_SECONDS = 2
BIGRAM_TASK_BYTES = 8 << 20    # text whose word pairs one task counts


def payload_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of every distinct news or tweets record (null body -> null)."""
    recs = distinct_records(select_topics(stream_records(spark, base_dir), NEWS_AND_TWEETS),
                            ["value"])
    return _payload_text(recs)


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word occurrence of news and tweets records, with the
    word's 0-based position in its record."""
    recs = distinct_records(select_topics(stream_records(spark, base_dir), NEWS_AND_TWEETS),
                            ["value"])
    return explode_words(recs, ["topic", "partition", "offset"], with_pos=True).select(
        "topic", "partition", "offset", F.col("pos").cast("int").alias("pos"), "word")


def token_length_filter(spark: SparkSession, base_dir: str, stop_word_length: int = 3) -> DataFrame:
    """News words longer than ``stop_word_length``; ``pos`` counts all words
    of the record, before filtering."""
    recs = distinct_records(select_topics(stream_records(spark, base_dir), NEWS), ["value"])
    toks = explode_words(recs, ["topic", "partition", "offset"], with_pos=True)
    return min_length(toks, stop_word_length).select(
        "topic", "partition", "offset", F.col("pos").cast("int").alias("pos"), "word")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, n) over all news and tweets records."""
    return count_words(topic_words(stream_records(spark, base_dir), NEWS_AND_TWEETS, None))


def word_count_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """(topic, word, n) over every topic; topic names compare exactly."""
    toks = topic_words(stream_records(spark, base_dir), None, None, extra=["topic"])
    return count_words(toks, by=["topic"]).select("topic", "word", "n")


def sort_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All news words by count descending, then word, with their position."""
    counts = count_words(topic_words(stream_records(spark, base_dir), NEWS, None))
    return _sort_by_count(counts).select("word", "n", "pos")


def top_k(spark: SparkSession, base_dir: str, k: int = TREND_K) -> DataFrame:
    """The k most frequent tweets words over the whole stream."""
    counts = count_words(topic_words(stream_records(spark, base_dir), TWEETS, None))
    return _top_k(counts, k).select(F.col("rank").cast("int").alias("rank"), "word", "n")


def backlog_replay_trend(spark: SparkSession, base_dir: str, k: int = TREND_K) -> DataFrame:
    """Top k of all news taken as one batch - what a fresh start at the
    earliest offsets writes into an empty trend table."""
    counts = count_words(topic_words(stream_records(spark, base_dir), NEWS, None))
    return _top_k(counts, k).select(F.col("rank").cast("int").alias("rank"), "word", "n")


def batch_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(batch_id, word, n) per 2-second news batch."""
    return _bwc(topic_words(stream_records(spark, base_dir), NEWS, BATCH_SECONDS)).select(
        "batch_id", "word", "n")


def _ranked(spark: SparkSession, base_dir: str, topics, k: int = TREND_K,
            pattern: str | None = None, stop_word_length: int = 0) -> DataFrame:
    kwargs = {"pattern": pattern} if pattern else {}
    toks = topic_words(stream_records(spark, base_dir), topics, BATCH_SECONDS,
                       stop_word_length=stop_word_length, **kwargs)
    return _batch_top_k(_bwc(toks), k).select(
        "batch_id", F.col("rank").cast("int").alias("rank"), "word", "n")


def batch_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 words of every 2-second news batch."""
    return _ranked(spark, base_dir, NEWS)


def merged_topic_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch top 10 over news and tweets read as one stream."""
    return _ranked(spark, base_dir, NEWS_AND_TWEETS)


def unicode_word_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch news top 10 with words of every script kept whole."""
    return _ranked(spark, base_dir, NEWS, pattern=UNICODE_WORD)


def long_token_trend(spark: SparkSession, base_dir: str, stop_word_length: int = 300) -> DataFrame:
    """Per-batch tweets top 10 of words longer than ``stop_word_length``."""
    return _ranked(spark, base_dir, TWEETS, stop_word_length=stop_word_length)


def trend_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """What an empty tweets trend table holds after every batch's upsert."""
    ranked = _ranked(spark, base_dir, TWEETS)
    return upsert_trend_table(ranked).select("word", "n", "batch_id")


def trend_rank_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each word that ever made a news batch top 10: how often, first and
    last batch, best rank and highest ranked count."""
    ranked = _ranked(spark, base_dir, NEWS)
    return ranked.groupBy("word").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("rank").cast("int").alias("best_rank"),
        F.max("n").alias("max_n"))


def cross_topic_shared_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words in the top 10 of both news and tweets in the same batch.

    Both rankings come from one pass (counted per topic and batch); the pairing
    is a grouped aggregation over at most 20 rows per batch, not a join.
    """
    toks = topic_words(stream_records(spark, base_dir), NEWS_AND_TWEETS, BATCH_SECONDS,
                       extra=["topic"])
    ranked = _batch_top_k(count_words(toks, by=["topic", "batch_id"]), TREND_K,
                          group=("topic", "batch_id"))
    is_news = F.col("topic") == "news"
    is_tweets = F.col("topic") == "tweets"
    both = ranked.groupBy("batch_id", "word").agg(
        F.max(F.when(is_news, F.col("rank"))).cast("int").alias("news_rank"),
        F.max(F.when(is_news, F.col("n"))).alias("news_n"),
        F.max(F.when(is_tweets, F.col("rank"))).cast("int").alias("tweets_rank"),
        F.max(F.when(is_tweets, F.col("n"))).alias("tweets_n"))
    return both.where(F.col("news_rank").isNotNull() & F.col("tweets_rank").isNotNull())


def new_words_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tweets word with the first batch it occurs in and its count there."""
    counts = _bwc(topic_words(stream_records(spark, base_dir), TWEETS, BATCH_SECONDS))
    return counts.groupBy("word").agg(
        F.min("batch_id").alias("first_batch"), F.min_by("n", "batch_id").alias("n"))


def bigram_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 adjacent word pairs per 2-second news batch; pairs never span
    records."""
    from trendlink.functions.text import ascii_words_of_bytes
    from trendlink.operators.records import with_batch_id

    recs = with_batch_id(distinct_records(select_topics(stream_records(spark, base_dir), NEWS),
                                          ["timestamp", "value"]), BATCH_SECONDS)
    w = ascii_words_of_bytes("value")
    pairs = F.filter(
        F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))),
                   lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b))),
        lambda p: p.isNotNull())
    # Most pairs of a batch are unlike, so tasks that read messages would hold nearly all of theirs to sum
    # them up. They are dealt out first, to so many tasks that each has few however large the table is.
    size = recs.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // BIGRAM_TASK_BYTES))
    grams = recs.select("batch_id", F.explode(pairs).alias("bigram")).repartition(tasks, "batch_id", "bigram")
    counts = grams.groupBy("batch_id", "bigram").agg(F.count(F.lit(1)).alias("n"))
    return _batch_top_k(counts, TREND_K, tie="bigram").select(
        "batch_id", F.col("rank").cast("int").alias("rank"), "bigram", "n")


# Reference SQL (DuckDB) for the reports above, over views named after the
# stored tables. DuckDB renders every non-printable or non-ASCII byte of a blob
# cast to text as an escape '\xHH'; blanking those escapes leaves exactly the
# ASCII characters that words are made of.
_DISTINCT_RECORDS_SQL = """
records AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stream_records),
ascii_text AS (
  SELECT topic, "partition", "offset", "timestamp",
         floor(epoch_us("timestamp") / 2000000)::BIGINT AS batch_id,
         regexp_replace(CAST(value AS VARCHAR), '\\\\x[0-9A-F]{2}', ' ', 'g') AS body
  FROM records),
word_rows AS (
  SELECT topic, "partition", "offset", "timestamp", batch_id,
         unnest(regexp_extract_all(body, '[A-Za-z0-9_]+')) AS word
  FROM ascii_text)"""

WORD_COUNT_SQL = f"""WITH {_DISTINCT_RECORDS_SQL}
SELECT word, count(*) AS n FROM word_rows WHERE topic IN ('news', 'tweets') GROUP BY word"""

WORD_COUNT_BY_TOPIC_SQL = f"""WITH {_DISTINCT_RECORDS_SQL}
SELECT topic, word, count(*) AS n FROM word_rows GROUP BY topic, word"""

TOKENIZE_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
arr AS (SELECT topic, "partition", "offset", regexp_extract_all(body, '[A-Za-z0-9_]+') AS ws
        FROM ascii_text WHERE topic IN ('news', 'tweets'))
SELECT topic, "partition", "offset", (generate_subscripts(ws, 1) - 1)::INT AS pos, unnest(ws) AS word
FROM arr"""

TOKEN_LENGTH_FILTER_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
arr AS (SELECT topic, "partition", "offset", regexp_extract_all(body, '[A-Za-z0-9_]+') AS ws
        FROM ascii_text WHERE topic = 'news'),
toks AS (SELECT topic, "partition", "offset", (generate_subscripts(ws, 1) - 1)::INT AS pos,
                unnest(ws) AS word FROM arr)
SELECT * FROM toks WHERE length(word) > 3"""

SORT_BY_COUNT_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
c AS (SELECT word, count(*) AS n FROM word_rows WHERE topic = 'news' GROUP BY word)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS pos FROM c"""

TOP_K_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
c AS (SELECT word, count(*) AS n FROM word_rows WHERE topic = 'tweets' GROUP BY word)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM c)
WHERE rank <= 10"""

BACKLOG_REPLAY_TREND_SQL = TOP_K_SQL.replace("topic = 'tweets'", "topic = 'news'")

BATCH_WORD_COUNTS_SQL = f"""WITH {_DISTINCT_RECORDS_SQL}
SELECT batch_id, word, count(*) AS n FROM word_rows WHERE topic = 'news' GROUP BY batch_id, word"""

_RANKED_SQL = """ranked AS (
  SELECT * FROM (
    SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, word)::INT AS rank,
           word, n
    FROM (SELECT batch_id, word, count(*) AS n FROM word_rows WHERE {where} GROUP BY batch_id, word))
  WHERE rank <= 10)"""

BATCH_TOP_K_SQL = (f"WITH {_DISTINCT_RECORDS_SQL},\n" + _RANKED_SQL.format(where="topic = 'news'")
                   + "\nSELECT * FROM ranked")

MERGED_TOPIC_TREND_SQL = (f"WITH {_DISTINCT_RECORDS_SQL},\n"
                          + _RANKED_SQL.format(where="topic IN ('news', 'tweets')")
                          + "\nSELECT * FROM ranked")

LONG_TOKEN_TREND_SQL = (f"WITH {_DISTINCT_RECORDS_SQL},\n"
                        + _RANKED_SQL.format(where="topic = 'tweets' AND length(word) > 300")
                        + "\nSELECT * FROM ranked")

TREND_TABLE_SQL = (f"WITH {_DISTINCT_RECORDS_SQL},\n" + _RANKED_SQL.format(where="topic = 'tweets'")
                   + "\nSELECT word, arg_max(n, batch_id) AS n, max(batch_id) AS batch_id "
                     "FROM ranked GROUP BY word")

TREND_RANK_HISTORY_SQL = (f"WITH {_DISTINCT_RECORDS_SQL},\n" + _RANKED_SQL.format(where="topic = 'news'")
                          + """
SELECT word, count(*) AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       min(rank)::INT AS best_rank, max(n) AS max_n
FROM ranked GROUP BY word""")

CROSS_TOPIC_SHARED_TRENDS_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
r AS (SELECT * FROM (
        SELECT topic, batch_id, word, n,
               row_number() OVER (PARTITION BY topic, batch_id ORDER BY n DESC, word)::INT AS rank
        FROM (SELECT topic, batch_id, word, count(*) AS n FROM word_rows
              WHERE topic IN ('news', 'tweets') GROUP BY ALL))
      WHERE rank <= 10)
SELECT a.batch_id, a.word, a.rank AS news_rank, a.n AS news_n, b.rank AS tweets_rank, b.n AS tweets_n
FROM r a JOIN r b ON a.batch_id = b.batch_id AND a.word = b.word
WHERE a.topic = 'news' AND b.topic = 'tweets'"""

NEW_WORDS_PER_BATCH_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
c AS (SELECT batch_id, word, count(*) AS n FROM word_rows WHERE topic = 'tweets' GROUP BY ALL)
SELECT word, min(batch_id) AS first_batch, arg_min(n, batch_id) AS n FROM c GROUP BY word"""

BIGRAM_TREND_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
arr AS (SELECT batch_id, regexp_extract_all(body, '[A-Za-z0-9_]+') AS ws FROM ascii_text
        WHERE topic = 'news'),
pairs AS (SELECT batch_id, ws[i] || ' ' || ws[i + 1] AS bigram
          FROM (SELECT batch_id, ws, unnest(range(1, len(ws))) AS i FROM arr)),
c AS (SELECT batch_id, bigram, count(*) AS n FROM pairs GROUP BY ALL)
SELECT * FROM (SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, bigram)::INT
                      AS rank, bigram, n FROM c) WHERE rank <= 10"""
