"""Windowed trends and stream audits against DuckDB reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_same
from trendlink.plans import stream_audit, windows

CASES = [
    (windows, "hashtag_trend", windows.HASHTAG_TREND_SQL),
    (windows, "sliding_window_trend", windows.SLIDING_WINDOW_TREND_SQL),
    (windows, "hourly_trend_by_topic", windows.HOURLY_TREND_BY_TOPIC_SQL),
    (windows, "running_top_k", windows.RUNNING_TOP_K_SQL),
    (windows, "rising_words", windows.RISING_WORDS_SQL),
    (windows, "tfidf_batch_keywords", windows.TFIDF_BATCH_KEYWORDS_SQL),
    (stream_audit, "record_dedup", stream_audit.RECORD_DEDUP_SQL),
    (stream_audit, "partition_audit", stream_audit.PARTITION_AUDIT_SQL),
    (stream_audit, "out_of_order_records", stream_audit.OUT_OF_ORDER_RECORDS_SQL),
    (stream_audit, "consumer_lag", stream_audit.CONSUMER_LAG_SQL),
    (stream_audit, "message_quarantine", stream_audit.MESSAGE_QUARANTINE_SQL),
    (stream_audit, "duplicate_content_messages", stream_audit.DUPLICATE_CONTENT_MESSAGES_SQL),
    (stream_audit, "key_activity", stream_audit.KEY_ACTIVITY_SQL),
    (stream_audit, "batch_volume", stream_audit.BATCH_VOLUME_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, mod, name, sql):
    assert_same(getattr(mod, name)(spark, sf001), duck001, sql, digits=9)


def test_burst_forecast_beats_last_window(spark, sf001, duck001):
    rows = windows.burst_forecast(spark, sf001).collect()
    assert len(rows) == 50 and all(r.predicted >= 0 for r in rows)
    last = duck001.execute("""
        SELECT max(floor(epoch_us("timestamp") / 600000000)::BIGINT) FROM stream_records
        WHERE topic = 'news'""").fetchone()[0]
    prev = dict(duck001.execute(f"""
        SELECT word, count(*) FROM (
          SELECT unnest(regexp_extract_all(regexp_replace(CAST(value AS VARCHAR), '\\\\x[0-9A-F]{{2}}', ' ', 'g'),
                                           '[A-Za-z0-9_]+')) AS word
          FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stream_records)
          WHERE topic = 'news' AND floor(epoch_us("timestamp") / 600000000)::BIGINT = {last - 1})
        GROUP BY word""").fetchall())
    ours = sum(abs(r.predicted - r.actual) for r in rows)
    naive = sum(abs(prev.get(r.word, 0) - r.actual) for r in rows)
    assert ours <= naive


def test_event_time_trend_without_lateness_limit_keeps_every_record(spark, sf001, duck001):
    from trendlink.plans.words import _DISTINCT_RECORDS_SQL

    sql = f"""WITH {_DISTINCT_RECORDS_SQL},
    c AS (SELECT to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start, word, count(*) AS n
          FROM word_rows WHERE topic = 'tweets' GROUP BY ALL)
    SELECT * FROM (SELECT window_start, row_number() OVER (PARTITION BY window_start
                                                           ORDER BY n DESC, word)::INT AS rank, word, n
                   FROM c) WHERE rank <= 10"""
    assert_same(windows.event_time_window_trend(spark, sf001, delay_seconds=10 ** 9), duck001, sql)


def test_event_time_trend_drops_late_records(spark, sf001):
    strict = windows.event_time_window_trend(spark, sf001, delay_seconds=0)
    loose = windows.event_time_window_trend(spark, sf001, delay_seconds=10 ** 9)
    assert strict.groupBy().sum("n").first()[0] < loose.groupBy().sum("n").first()[0]
