"""Hand case for per-batch top-k and the trend-table upsert (k = 2)."""

import datetime as dt

from trendlink.operators.trends import (batch_top_k, batch_word_counts, topic_words,
                                        upsert_trend_table)
from trendlink.sources.schemas import STREAM_RECORDS


def test_upsert_replaces_and_keeps_stale_rows(spark):
    t0 = dt.datetime(2024, 5, 6, 8, 0, 0, tzinfo=dt.timezone.utc)

    def rec(off, secs, body):
        return (None, body, "news", 0, off, t0 + dt.timedelta(seconds=secs), 1)

    rows = [rec(0, 0.1, b"a a a b"), rec(1, 0.5, b"b c"), rec(1, 0.5, b"b c"),  # a replayed copy
            rec(2, 2.1, b"c c a"), rec(3, 2.5, b"d"), rec(4, 4.2, b"!!!"),
            rec(5, 4.3, None)]
    records = spark.createDataFrame(rows, STREAM_RECORDS)
    ranked = batch_top_k(batch_word_counts(topic_words(records, ["news"], 2)), k=2)
    got = sorted((r.word, r.n, r.rank) for r in ranked.collect())
    assert got == [("a", 1, 2), ("a", 3, 1), ("b", 2, 2), ("c", 2, 1)]
    prior = spark.createDataFrame([("b", 9), ("z", 4)], "word string, n long")
    table = {r.word: r.n for r in upsert_trend_table(ranked, prior).collect()}
    assert table == {"a": 1, "b": 2, "c": 2, "z": 4}
