"""Audits of the stored message stream: replays, gaps, late records,
consumer lag, unreadable bodies, repeated content and dominant producers.

Every function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlink.functions.text import ascii_words_of_bytes, body_fault
from trendlink.functions.timebuckets import bucket_id
from trendlink.operators.ranking import exact_percentiles
from trendlink.operators.records import RECORD_KEY, distinct_records
from trendlink.operators.sessions import sessions
from trendlink.sources.tables import consumer_offsets, record_arrivals, stream_records

# Offsets per chunk when scanning a partition in order (see out_of_order_records).
OFFSET_CHUNK = 1 << 20


def arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """(topic, minute, records, median_us, p99_us, max_us): how long after
    their own time records arrived, by minute of arrival. Delays are negative
    where a producer's clock runs ahead."""
    records = distinct_records(stream_records(spark, base_dir), ["timestamp"]).join(record_arrivals(spark, base_dir), RECORD_KEY)
    delays = records.select("topic", F.date_trunc("minute", "arrival_time").alias("minute"),
                            (F.unix_micros("arrival_time") - F.unix_micros("timestamp")).alias("delay"))
    return exact_percentiles(delays, ["topic", "minute"], "delay", {"median_us": 50, "p99_us": 99, "max_us": 100})


def record_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record once, as stored, with how many copies were stored."""
    recs = stream_records(spark, base_dir)
    others = [c for c in recs.columns if c not in RECORD_KEY]
    out = recs.groupBy(*RECORD_KEY).agg(*[F.first(c).alias(c) for c in others],
                                        F.count(F.lit(1)).alias("copies"))
    return out.select("key", "value", "topic", "partition", "offset", "timestamp",
                      "timestampType", "copies")


def partition_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: distinct records, stored rows, offset range and
    gaps, time range, null bodies and null keys.

    First one row per record (copies counted, only null flags kept - no
    bodies move), then per partition. Both steps are fixed-width hash
    aggregates."""
    recs = stream_records(spark, base_dir)
    per_record = recs.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("ts"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"))
    audit = per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum("copies").alias("rows"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.sum("null_value").cast("long").alias("null_values"),
        F.sum("null_key").cast("long").alias("null_keys"))
    return audit.select("topic", "partition", "records", "rows", "first_offset", "last_offset",
                        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
                        .alias("gaps"),
                        "min_ts", "max_ts", "null_values", "null_keys")


def with_prior_max_time(recs: DataFrame) -> DataFrame:
    """Add ``prior_max``: the latest timestamp among records with a smaller
    offset in the same topic partition (null for the first record).

    Computed in two levels so no task holds a whole partition: offsets are
    cut into chunks, a small table of chunk maxima gives the maximum of all
    earlier chunks, and a window inside each chunk supplies the rest."""
    part = ["topic", "partition"]
    recs = recs.withColumn("_chunk", F.floor(F.col("offset") / OFFSET_CHUNK))
    chunk_max = recs.groupBy(*part, "_chunk").agg(F.max("timestamp").alias("_chunk_max"))
    before = chunk_max.select(*part, "_chunk", F.max("_chunk_max").over(
        Window.partitionBy(*part).orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("_prefix_max"))
    inner = F.max("timestamp").over(
        Window.partitionBy(*part, "_chunk").orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1))
    return (recs.withColumn("_inner_max", inner).join(before, [*part, "_chunk"])
            .withColumn("prior_max", F.greatest("_inner_max", "_prefix_max"))
            .drop("_chunk", "_inner_max", "_prefix_max"))


def out_of_order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records stamped earlier than some record before them in their
    partition, with how late they are in whole milliseconds."""
    recs = with_prior_max_time(distinct_records(stream_records(spark, base_dir), ["timestamp"]))
    late = recs.where(F.col("prior_max") > F.col("timestamp"))
    lateness = F.floor((F.unix_micros("prior_max") - F.unix_micros(F.col("timestamp"))) / 1000)
    return late.select("topic", "partition", "offset", "timestamp",
                       lateness.cast("long").alias("lateness_ms"))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per committed position: the stored offset range of its partition, the
    position a restart would read from and how many records remain."""
    bounds = stream_records(spark, base_dir).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))
    offs = consumer_offsets(spark, base_dir)
    c, first, end = F.col("committed_offset"), F.col("first_offset"), F.col("end_offset")
    start = (F.when((c >= first) & (c <= end), c).when(c < first, first).otherwise(end))
    return (offs.join(bounds, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "first_offset",
                    "end_offset", start.alias("start"), (end - start).alias("lag"),
                    (c < first).alias("expired")))


def message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record whose body cannot be read as clean text, with the reason
    ('null', 'invalid_utf8', 'blank') and its size in bytes. Bodies are judged
    where they are read; only the records at fault are shuffled."""
    judged = stream_records(spark, base_dir).select(
        *RECORD_KEY, body_fault("value").alias("reason"),
        F.octet_length("value").cast("long").alias("n_bytes"))
    return distinct_records(judged.where(F.col("reason").isNotNull()))


def duplicate_content_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records repeating an earlier record's exact body in the same topic,
    each with the original (smallest timestamp, partition, offset).

    Bodies are grouped by a SHA-256 digest plus length instead of the bytes
    themselves, so no body travels. The original of each
    group is found by a partially aggregated minimum (a hot group of retries
    is reduced inside each task), then joined back; adaptive execution
    splits a skewed group on the member side."""
    recs = stream_records(spark, base_dir).where(
        F.col("value").isNotNull() & (F.octet_length("value") > 0))
    tagged = distinct_records(recs.select("topic", "partition", "offset", "key", "timestamp",
                                          F.sha2("value", 256).alias("digest"),
                                          F.octet_length("value").alias("len")))
    body = ["topic", "digest", "len"]
    firsts = tagged.groupBy(*body).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("o"),
        F.count(F.lit(1)).alias("members"))
    originals = (firsts.where(F.col("members") > 1)
                 .select(*body, F.col("o.partition").alias("orig_partition"),
                         F.col("o.offset").alias("orig_offset")))
    orig_keys = tagged.select(*body, F.col("partition").alias("orig_partition"),
                              F.col("offset").alias("orig_offset"), F.col("key").alias("orig_key"))
    with_orig = originals.join(orig_keys, [*body, "orig_partition", "orig_offset"])
    dups = tagged.join(with_orig, body).where(
        (F.col("partition") != F.col("orig_partition")) | (F.col("offset") != F.col("orig_offset")))
    return dups.select("topic", "partition", "offset", "orig_partition", "orig_offset",
                       F.col("key").eqNullSafe(F.col("orig_key")).alias("same_key"))


def key_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer key (null keys together): records, words, topics, first
    and last time, and share of all records.

    The hot key is summed map-side like any other; the total record count is
    one scalar computed before the report."""
    per = distinct_records(stream_records(spark, base_dir).select(
        *RECORD_KEY, "key", "timestamp", F.size(ascii_words_of_bytes("value")).alias("w")))
    total = per.count()
    agg = per.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.sum("w").cast("long").alias("words"),
        F.countDistinct("topic").alias("topics"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    return agg.withColumn("share", F.col("records") / F.lit(float(max(total, 1))))


def producer_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(key, session_start, session_end, records, topics): each producer's
    messages in sessions without a pause of more than 10 minutes. Records
    without a key are left out."""
    recs = distinct_records(stream_records(spark, base_dir).where(F.col("key").isNotNull()), ["key", "timestamp"])
    return sessions(recs, "key").withColumnRenamed("kinds", "topics")


def batch_volume(spark: SparkSession, base_dir: str, seconds: int = 2) -> DataFrame:
    """Per topic and 2-second batch: records, body bytes, words, distinct words."""
    recs = distinct_records(stream_records(spark, base_dir), ["timestamp", "value"]).withColumn(
        "batch_id", bucket_id("timestamp", seconds))
    grp = ["topic", "batch_id"]
    sizes = recs.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"))
    words = recs.select(*grp, F.explode(ascii_words_of_bytes("value")).alias("word"))
    per_word = words.groupBy(*grp, "word").agg(F.count(F.lit(1)).alias("c"))
    wstats = per_word.groupBy(*grp).agg(F.sum("c").alias("words"),
                                        F.count(F.lit(1)).alias("distinct_words"))
    return (sizes.join(wstats, grp, "left")
            .select(*grp, "records", "bytes", F.coalesce("words", F.lit(0)).alias("words"),
                    F.coalesce("distinct_words", F.lit(0)).alias("distinct_words")))


# Reference SQL (DuckDB) over a view ``stream_records``.
_RECORDS = """records AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stream_records)"""

RECORD_DEDUP_SQL = """SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       any_value("timestamp") AS "timestamp", any_value("timestampType") AS "timestampType",
       count(*) AS copies
FROM stream_records GROUP BY topic, "partition", "offset\""""

PARTITION_AUDIT_SQL = f"""WITH {_RECORDS},
rows AS (SELECT topic, "partition", count(*) AS n FROM stream_records GROUP BY ALL)
SELECT r.topic, r."partition", count(*) AS records, any_value(rows.n) AS rows,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM records r JOIN rows USING (topic, "partition") GROUP BY r.topic, r."partition\""""

OUT_OF_ORDER_RECORDS_SQL = f"""WITH {_RECORDS},
p AS (SELECT topic, "partition", "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM records)
SELECT topic, "partition", "offset", "timestamp",
       floor((epoch_us(prev_max) - epoch_us("timestamp")) / 1000)::BIGINT AS lateness_ms
FROM p WHERE prev_max > "timestamp\""""

CONSUMER_LAG_SQL = """WITH b AS (SELECT topic, "partition", min("offset") AS first_offset,
                  max("offset") + 1 AS end_offset FROM stream_records GROUP BY ALL),
j AS (SELECT o.group_id, o.topic, o."partition", o.committed_offset, b.first_offset, b.end_offset,
             CASE WHEN o.committed_offset BETWEEN b.first_offset AND b.end_offset THEN o.committed_offset
                  WHEN o.committed_offset < b.first_offset THEN b.first_offset ELSE b.end_offset END AS start
      FROM consumer_offsets o LEFT JOIN b USING (topic, "partition"))
SELECT *, end_offset - start AS lag, committed_offset < first_offset AS expired FROM j"""

MESSAGE_QUARANTINE_SQL = f"""WITH {_RECORDS},
r AS (SELECT topic, "partition", "offset",
             CASE WHEN value IS NULL THEN 'null'
                  WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                  WHEN regexp_matches(decode(value), '^[ \\t\\n\\r\\f\\v]*$') THEN 'blank' END AS reason,
             octet_length(value) AS n_bytes
      FROM records)
SELECT * FROM r WHERE reason IS NOT NULL"""

DUPLICATE_CONTENT_MESSAGES_SQL = f"""WITH {_RECORDS},
r AS (SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS i,
             first_value("partition") OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS op,
             first_value("offset") OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS oo,
             first_value(key) OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS ok
      FROM records WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT topic, "partition", "offset", op AS orig_partition, oo AS orig_offset,
       key IS NOT DISTINCT FROM ok AS same_key
FROM r WHERE i > 1"""

KEY_ACTIVITY_SQL = f"""WITH {_RECORDS},
w AS (SELECT key, topic, "timestamp",
             len(regexp_extract_all(regexp_replace(CAST(value AS VARCHAR), '\\\\x[0-9A-F]{{2}}', ' ', 'g'),
                                    '[A-Za-z0-9_]+')) AS w FROM records)
SELECT key, count(*) AS records, coalesce(sum(w), 0)::BIGINT AS words, count(DISTINCT topic) AS topics,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) / (SELECT count(*) FROM records) AS share
FROM w GROUP BY key"""

BATCH_VOLUME_SQL = f"""WITH {_RECORDS},
r AS (SELECT topic, floor(epoch_us("timestamp") / 2000000)::BIGINT AS batch_id, value,
             regexp_extract_all(regexp_replace(CAST(value AS VARCHAR), '\\\\x[0-9A-F]{{2}}', ' ', 'g'),
                                '[A-Za-z0-9_]+') AS ws FROM records),
s AS (SELECT topic, batch_id, count(*) AS records, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
             coalesce(sum(len(ws)), 0)::BIGINT AS words FROM r GROUP BY ALL),
d AS (SELECT topic, batch_id, count(DISTINCT word) AS distinct_words
      FROM (SELECT topic, batch_id, unnest(ws) AS word FROM r) GROUP BY ALL)
SELECT s.topic, s.batch_id, records, bytes, words, coalesce(distinct_words, 0) AS distinct_words
FROM s LEFT JOIN d USING (topic, batch_id)"""
