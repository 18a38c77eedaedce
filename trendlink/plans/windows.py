"""Trends over time windows of the stored stream: minutes, hours, sliding
windows, running totals, rising words and distinctive words.

Windows are epoch-aligned intervals of record time. Every function takes
``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from trendlink.functions.text import decode_utf8, hashtags
from trendlink.functions.timebuckets import bucket_id, bucket_id_to_start
from trendlink.operators.ranking import top_k_per_group
from trendlink.operators.records import RECORD_KEY, distinct_records, select_topics
from trendlink.operators.tokens import count_words
from trendlink.operators.trends import topic_words
from trendlink.session import scratch_path
from trendlink.sources.schemas import STREAM_RECORDS
from trendlink.sources.stream import RecordSource
from trendlink.sources.tables import record_arrivals, stream_records
from trendlink.streaming.window_job import read_window_trend, start_window_trend_job

K = 10


def _ranked(counts: DataFrame, group, tie: str = "word") -> DataFrame:
    return top_k_per_group(counts, group, K, score="n", tie=tie).withColumn(
        "rank", F.col("rank").cast("int"))


def hashtag_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 hashtags per one-minute window of tweets."""
    recs = distinct_records(select_topics(stream_records(spark, base_dir), ["tweets"]),
                            ["timestamp", "value"])
    tags = recs.select(bucket_id("timestamp", 60).alias("w"),
                       F.explode(hashtags(decode_utf8("value"))).alias("tag"))
    counts = tags.groupBy("w", "tag").agg(F.count(F.lit(1)).alias("n"))
    return _ranked(counts, ["w"], tie="tag").select(
        bucket_id_to_start("w", 60).alias("window_start"), "rank", "tag", "n")


def sliding_window_trend(spark: SparkSession, base_dir: str, size: int = 60,
                         slide: int = 10) -> DataFrame:
    """Top 10 news words of every ``size``-second window sliding by ``slide``.

    Words are first counted per ``slide`` bucket; each bucket count is then
    added to the size/slide windows that hold it. The fan-out is applied to
    counts, not to every word occurrence."""
    per = size // slide
    toks = topic_words(stream_records(spark, base_dir), ["news"], slide)
    buckets = count_words(toks, by=["batch_id"])
    fanned = buckets.select(
        F.explode(F.sequence(F.col("batch_id") - (per - 1), F.col("batch_id"))).alias("s"),
        "word", "n")
    windows = fanned.groupBy("s", "word").agg(F.sum("n").alias("n"))
    return _ranked(windows, ["s"]).select(
        bucket_id_to_start("s", slide).alias("window_start"), "rank", "word", "n")


def hourly_trend_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 words per topic and clock hour (UTC)."""
    toks = topic_words(stream_records(spark, base_dir), None, 3600, extra=["topic"])
    counts = count_words(toks, by=["topic", "batch_id"])
    return _ranked(counts, ["topic", "batch_id"]).select(
        "topic", bucket_id_to_start("batch_id", 3600).alias("hour"), "rank", "word", "n")


def running_top_k(spark: SparkSession, base_dir: str, seconds: int = 2) -> DataFrame:
    """After each news batch, the top 10 words by count since the first batch.

    A word's running count changes only in batches where it occurs, so each
    occurrence row (word, batch, running count) holds until the word's next
    occurrence. Only rows that can rank are expanded over the batches they
    hold for: the 10th-highest count among the words occurring in a batch is
    a lower bound for the running 10th count of that and every later batch,
    and a row whose count is below the bound of a batch cannot rank there.
    The bounds and the list of batches are one row per batch."""
    recs = distinct_records(select_topics(stream_records(spark, base_dir), ["news"]),
                            ["timestamp"]).select(bucket_id("timestamp", seconds).alias("b"))
    batches = recs.groupBy("b").agg(F.count(F.lit(1)).alias("_r")).select("b")
    toks = topic_words(stream_records(spark, base_dir), ["news"], seconds)
    counts = count_words(toks, by=["batch_id"]).withColumnRenamed("batch_id", "b")
    by_word = Window.partitionBy("word").orderBy("b")
    occ = counts.select(
        "word", "b",
        F.sum("n").over(by_word.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.lead("b").over(by_word).alias("next_b"))
    tenth = (top_k_per_group(occ.select("b", "word", F.col("cum").alias("n")), ["b"], K)
             .groupBy("b").agg(F.min("n").alias("t"), F.count(F.lit(1)).alias("c"))
             .select("b", F.when(F.col("c") >= K, F.col("t")).otherwise(F.lit(0)).alias("t")))
    bounds = (batches.join(tenth, "b", "left")
              .select("b", F.max(F.coalesce("t", F.lit(0))).over(
                  Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)).alias("bound")))
    start_bounds = bounds.select(F.col("b").alias("b0"), F.col("bound").alias("bound0"))
    candidates = (occ.join(start_bounds, occ["b"] == start_bounds["b0"])
                  .where(F.col("cum") >= F.col("bound0")).drop("b0", "bound0"))
    last = batches.agg(F.max("b").alias("m")).first()["m"]
    until = F.coalesce(F.col("next_b") - 1, F.lit(last))
    expanded = candidates.select("word", "cum",
                                 F.explode(F.sequence(F.col("b"), until)).alias("at"))
    live = (expanded.join(bounds.withColumnRenamed("b", "at"), "at")
            .where(F.col("cum") >= F.col("bound")))
    return _ranked(live.select(F.col("at").alias("batch_id"), "word", F.col("cum").alias("n")),
                   ["batch_id"]).select("batch_id", "rank", "word", "n")


def rising_words(spark: SparkSession, base_dir: str, minutes: int = 10, min_n: int = 20,
                 factor: int = 3) -> DataFrame:
    """News words whose count in a 10-minute window is at least ``min_n`` and
    at least ``factor`` times (previous window's count + 1)."""
    secs = minutes * 60
    counts = count_words(topic_words(stream_records(spark, base_dir), ["news"], secs),
                         by=["batch_id"])
    w = Window.partitionBy("word").orderBy("batch_id")
    prev_b, prev_n = F.lag("batch_id").over(w), F.lag("n").over(w)
    with_prev = counts.select("batch_id", "word", "n", F.when(
        prev_b == F.col("batch_id") - 1, prev_n).otherwise(F.lit(0)).alias("prev_n"))
    return (with_prev.where((F.col("n") >= min_n) & (F.col("n") >= factor * (F.col("prev_n") + 1)))
            .select(bucket_id_to_start("batch_id", secs).alias("window_start"), "word", "n",
                    F.col("prev_n").cast("long").alias("prev_n")))


def tfidf_batch_keywords(spark: SparkSession, base_dir: str, minutes: int = 10) -> DataFrame:
    """Per 10-minute news window, the 10 words scoring highest on
    tf * ln(M / df) (score > 0), where tf is the word's share of the window,
    df the number of windows holding it and M the number of windows.

    Window totals and M come from a table of one row per window; df is a
    count over a word's windows (a group no larger than M)."""
    secs = minutes * 60
    counts = count_words(topic_words(stream_records(spark, base_dir), ["news"], secs),
                         by=["batch_id"])
    totals = counts.groupBy("batch_id").agg(F.sum("n").alias("total"))
    totals = totals.withColumn("m", F.count(F.lit(1)).over(Window.partitionBy()))
    with_df = counts.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("word")))
    scored = with_df.join(totals, "batch_id").select(
        "batch_id", "word",
        ((F.col("n") / F.col("total")) * F.log(F.col("m") / F.col("df"))).alias("score"))
    ranked = top_k_per_group(scored.where(F.col("score") > 0), ["batch_id"], K, score="score")
    return ranked.select(bucket_id_to_start("batch_id", secs).alias("window_start"),
                         F.col("rank").cast("int").alias("rank"), "word", "score")


# Reference SQL (DuckDB); see trendlink.plans.words for the record views.
def _sql(body: str) -> str:
    from trendlink.plans.words import _DISTINCT_RECORDS_SQL

    return f"WITH {_DISTINCT_RECORDS_SQL},\n{body}"


HASHTAG_TREND_SQL = _sql("""tags AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start,
         unnest(regexp_extract_all(body, '#([A-Za-z0-9_]+)', 1)) AS tag
  FROM ascii_text WHERE topic = 'tweets'),
c AS (SELECT window_start, tag, count(*) AS n FROM tags GROUP BY ALL)
SELECT * FROM (SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag)::INT
                      AS rank, tag, n FROM c) WHERE rank <= 10""")

SLIDING_WINDOW_TREND_SQL = _sql("""w AS (
  SELECT word, unnest(range(floor(epoch_us("timestamp") / 10000000)::BIGINT - 5,
                            floor(epoch_us("timestamp") / 10000000)::BIGINT + 1)) AS s
  FROM word_rows WHERE topic = 'news'),
c AS (SELECT s, word, count(*) AS n FROM w GROUP BY ALL)
SELECT make_timestamp(s * 10000000) AS window_start, rank, word, n FROM (
  SELECT s, row_number() OVER (PARTITION BY s ORDER BY n DESC, word)::INT AS rank, word, n FROM c)
WHERE rank <= 10""")

HOURLY_TREND_BY_TOPIC_SQL = _sql("""c AS (
  SELECT topic, date_trunc('hour', "timestamp") AS hour, word, count(*) AS n FROM word_rows GROUP BY ALL)
SELECT * FROM (SELECT topic, hour, row_number() OVER (PARTITION BY topic, hour ORDER BY n DESC, word)::INT
                      AS rank, word, n FROM c) WHERE rank <= 10""")

RUNNING_TOP_K_SQL = _sql("""batches AS (SELECT DISTINCT batch_id FROM ascii_text WHERE topic = 'news'),
c AS (SELECT batch_id, word, count(*) AS n FROM word_rows WHERE topic = 'news' GROUP BY ALL),
cum AS (SELECT word, batch_id, sum(n) OVER (PARTITION BY word ORDER BY batch_id) AS n,
               lead(batch_id) OVER (PARTITION BY word ORDER BY batch_id) AS next_b FROM c),
live AS (SELECT b.batch_id, cum.word, cum.n FROM batches b JOIN cum
       ON cum.batch_id <= b.batch_id AND (cum.next_b IS NULL OR b.batch_id < cum.next_b))
SELECT * FROM (SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, word)::INT
                      AS rank, word, n FROM live) WHERE rank <= 10""")

RISING_WORDS_SQL = _sql("""c AS (
  SELECT floor(epoch_us("timestamp") / 600000000)::BIGINT AS w, word, count(*) AS n
  FROM word_rows WHERE topic = 'news' GROUP BY ALL)
SELECT make_timestamp(a.w * 600000000) AS window_start, a.word, a.n, coalesce(p.n, 0) AS prev_n
FROM c a LEFT JOIN c p ON p.word = a.word AND p.w = a.w - 1
WHERE a.n >= 20 AND a.n >= 3 * (coalesce(p.n, 0) + 1)""")

TFIDF_BATCH_KEYWORDS_SQL = _sql("""c AS (
  SELECT floor(epoch_us("timestamp") / 600000000)::BIGINT AS w, word, count(*) AS n
  FROM word_rows WHERE topic = 'news' GROUP BY ALL),
t AS (SELECT w, sum(n) AS total FROM c GROUP BY w),
m AS (SELECT count(*) AS m FROM t),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
s AS (SELECT c.w, c.word, (c.n / t.total) * ln(m.m / d.df) AS score
      FROM c JOIN t USING (w) JOIN d USING (word), m)
SELECT make_timestamp(w * 600000000) AS window_start, rank, word, score FROM (
  SELECT w, row_number() OVER (PARTITION BY w ORDER BY score DESC, word)::INT AS rank, word, score
  FROM s WHERE score > 0) WHERE rank <= 10""")


def event_time_window_trend(spark: SparkSession, base_dir: str, delay_seconds: int = 600, pieces: int = 6) -> DataFrame:
    """Top 10 tweets words per one-minute event-time window, as a live stream
    ranks them: records more than ``delay_seconds`` behind the stream are dropped.

    The stored tweets are streamed again in the order in which they arrived, in
    ``pieces`` of equal arrival time, each read by one trigger after the other.
    A record stamped more than the delay after its arrival comes from a wrong
    clock and counts at its arrival, so that it cannot push the watermark ahead.
    Returns (window_start, rank, word, n)."""
    scratch = scratch_path(spark, "event-time-window-trend")
    arrivals = record_arrivals(spark, base_dir).where(F.col("topic") == "tweets")
    first, last = arrivals.agg(F.min(F.unix_micros("arrival_time")), F.max(F.unix_micros("arrival_time"))).first()
    piece = F.floor((F.unix_micros("arrival_time") - F.lit(first)) * pieces / F.lit((last or 0) - (first or 0) + 1))
    tweets = distinct_records(select_topics(stream_records(spark, base_dir), ["tweets"]), [f.name for f in STREAM_RECORDS])
    ahead = F.unix_micros("timestamp") - F.unix_micros("arrival_time") > F.lit(delay_seconds * 1_000_000)
    time = F.when(ahead, F.col("arrival_time")).otherwise(F.col("timestamp"))
    (tweets.join(arrivals, RECORD_KEY).withColumns({"timestamp": time, "piece": piece.cast("int")})
     # Every task writes its share of each piece, so that triggers read many files at once.
     .select("piece", *[f.name for f in STREAM_RECORDS]).write.partitionBy("piece").parquet(f"{scratch}/pieces"))
    stored = spark.read.schema(StructType([*STREAM_RECORDS.fields, StructField("piece", IntegerType())])).parquet(f"{scratch}/pieces")
    for number in range(pieces):
        stored.where(F.col("piece") == number).drop("piece").write.mode("append").parquet(f"{scratch}/landed")
        start_window_trend_job(spark, RecordSource("parquet", f"{scratch}/landed"), ["tweets"], f"{scratch}/table",
                               f"{scratch}/checkpoint", delay=f"{delay_seconds} seconds",
                               trigger={"availableNow": True}).awaitTermination()
    return read_window_trend(spark, f"{scratch}/table")


def burst_forecast(spark: SparkSession, base_dir: str, minutes: int = 10,
                   top: int = 50, burst: float = 1.5) -> DataFrame:
    """Forecast the count of the ``top`` most frequent news words in the
    latest 10-minute window L from the windows before it.

    Counts move in bursts: a window now and then holds about twice the usual
    level and the next falls back. The forecast is the last window's count
    (a random walk), except when that window was itself a burst - more than
    ``burst`` times the median of the last five windows - in which case the
    median, the word's usual level, is forecast instead. Only windows before
    L are used.
    Returns (word, predicted, actual)."""
    secs = minutes * 60
    counts = count_words(topic_words(stream_records(spark, base_dir), ["news"], secs),
                         by=["batch_id"])
    news_w = (distinct_records(select_topics(stream_records(spark, base_dir), ["news"]),
                               ["timestamp"])
              .select(bucket_id("timestamp", secs).alias("w")))
    bounds = news_w.agg(F.min("w").alias("lo"), F.max("w").alias("hi")).first()
    lo, last = bounds["lo"], bounds["hi"]
    if last is None:
        return spark.createDataFrame([], "word string, predicted double, actual long")
    history = counts.where(F.col("batch_id") < last)
    leaders = (history.groupBy("word").agg(F.sum("n").alias("total"))
               .orderBy(F.desc("total"), "word").limit(top).select("word"))
    # One row per leading word and window lo..L (at most top x windows rows).
    grid = leaders.select("word", F.explode(F.sequence(F.lit(lo), F.lit(last))).alias("batch_id"))
    series = (grid.join(counts, ["word", "batch_id"], "left")
              .select("word", "batch_id", F.coalesce("n", F.lit(0)).cast("double").alias("n")))
    w = Window.partitionBy("word").orderBy("batch_id")
    lags = [F.lag("n", i).over(w) for i in range(1, 6)]
    series = series.select("word", "batch_id", "n", *[lag.alias(f"l{i}") for i, lag in enumerate(lags, 1)])

    def median_of(cols):
        vals = F.array_sort(F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull()))
        return F.element_at(vals, F.ceil(F.size(vals) / 2).cast("int"))

    level = median_of(["l1", "l2", "l3", "l4", "l5"])
    series = series.withColumn("forecast", F.when(F.col("l1") > burst * level, level)
                               .otherwise(F.col("l1")))
    best = "forecast"
    return (series.where(F.col("batch_id") == last)
            .select("word", F.greatest(F.coalesce(F.col(best), F.lit(0.0)), F.lit(0.0)).alias("predicted"),
                    F.col("n").cast("long").alias("actual")))
