"""Approximate reports stay within their stated bounds of the exact values."""

from collections import Counter, defaultdict
import os
import re

import pyarrow.parquet as pq
import pytest

from trendlink.plans import approx


@pytest.fixture(scope="module")
def records(sf001):
    seen = {}
    for r in pq.read_table(os.path.join(sf001, "stream_records.parquet")).to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


@pytest.fixture(scope="module")
def words_by_topic(records):
    out = defaultdict(Counter)
    for r in records:
        if r["value"] is not None:
            text = bytes(r["value"]).decode("utf-8", "replace")
            out[r["topic"]].update(re.findall(r"[A-Za-z0-9_]+", text))
    return out


def test_distinct_words_within_3_percent(spark, sf001, words_by_topic):
    got = {r.topic: r.est for r in approx.approx_distinct_words(spark, sf001).collect()}
    assert set(got) == {t for t, c in words_by_topic.items() if c}
    for t, c in words_by_topic.items():
        assert abs(got[t] - len(c)) <= 0.03 * len(c)


def test_heavy_hitters_bounds(spark, sf001, words_by_topic):
    got = {(r.topic, r.word): r.est for r in approx.approx_heavy_hitters(spark, sf001).collect()}
    for t, c in words_by_topic.items():
        n = sum(c.values())
        for w, k in c.items():
            if k > 0.005 * n:
                assert (t, w) in got
            if k < 0.0025 * n:
                assert (t, w) not in got
    for (t, w), est in got.items():
        n = sum(words_by_topic[t].values())
        assert abs(est - words_by_topic[t][w]) <= 0.0005 * n


def test_length_quantiles_rank_bound(spark, sf001, records):
    lengths = defaultdict(list)
    for r in records:
        if r["value"] is not None:
            lengths[r["topic"]].append(len(r["value"]))
    for row in approx.approx_length_quantiles(spark, sf001).collect():
        xs = sorted(lengths[row.topic])
        n = len(xs)
        lo = max(1, int(row.q * n - 0.01 * n))
        hi = min(n, int(row.q * n + 0.01 * n + 0.999999))
        assert row.bytes in xs[lo - 1:hi]
