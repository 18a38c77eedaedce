"""Related pages, resolved links, link history, sessions and message search
against brute force, on stored tables and small made-up rows."""

import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trendlink.functions.urls import resolve_url
from trendlink.operators.cocitation import co_linked_pairs, most_related
from trendlink.operators.history import validity_intervals
from trendlink.operators.sessions import sessions
from trendlink.plans import links, search, stream_audit

BASE = "http://a/b/c/d;p?q"
# The examples of RFC 3986, section 5.4, without fragments.
EXAMPLES = {
    "g:h": None, "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g/",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g", "g?y#s": "http://a/b/c/g?y",
    ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/",
    "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g",
    "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x", "http:g": None, "HTTP://U@Ex.ORG:80/A/./B#x": "http://U@ex.org:80/A/B", "http://:80/x": None, "mailto:a@b": None,
    "//x?": "http://x/?", "a//../b\nc": "http://a/b/c/a/b\nc",
}


def test_references_of_the_standard(spark):
    rows = spark.createDataFrame([(r,) for r in EXAMPLES], "ref string").select("ref", resolve_url(F.lit(BASE), "ref").alias("url")).collect()
    assert {r.ref: r.url for r in rows} == EXAMPLES
    plain = spark.range(1).select(resolve_url(F.lit("https://a?x"), F.lit("b")), resolve_url(F.lit("/p"), F.lit("b")), resolve_url(F.lit("http://a?x"), F.lit("#"))).first()
    assert tuple(plain) == ("https://a/b", None, "http://a/?x")


@pytest.fixture(scope="module")
def pages(sf001):
    rows = pq.read_table(os.path.join(sf001, "link_rows.parquet")).to_pylist()
    out = {}
    for r in rows:
        newest = {}
        for c in r["cells"]:
            if c["family"] == "links" and None not in c.values():
                newest[c["qualifier"]] = max(newest.get(c["qualifier"], (-1, b"")), (c["version"], c["value"]))
        out[r["row_key"]] = {q: v for q, (_, v) in newest.items()}
    return out


def test_resolved_links_of_the_store(spark, sf001, pages):
    got = {(bytes(r.row_key), r.qualifier): (r.target, r.crawled) for r in links.resolved_links(spark, sf001).collect()}
    known = {k.decode("utf-8", "replace") for k in pages}
    assert all(crawled == (target in known) for target, crawled in got.values())
    plain = re.compile(rb"(https?://[a-z0-9.-]+)?/[A-Za-z0-9_/-]+")
    checked = 0
    for key, cells in pages.items():
        for qualifier, value in cells.items():
            if plain.fullmatch(value):
                assert got[key, qualifier][0] == urljoin(key.decode(), value.decode())
                checked += 1
    assert checked > 100


def related(into, k=10):
    """Brute force over all pairs of pages."""
    out = {}
    for p in into:
        scored = [(-len(into[p] & into[q]) / len(into[p] | into[q]), q, len(into[p] & into[q])) for q in into if q != p and len(into[p] & into[q]) >= 2]
        out |= {(p, rank): (q, common, pytest.approx(-s)) for rank, (s, q, common) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_related_pages_of_the_store(spark, sf001, pages):
    into = defaultdict(set)
    for key, cells in pages.items():
        for value in cells.values():
            if value in pages and value != key:
                into[value].add(key)
    got = links.related_pages(spark, sf001).collect()
    assert got and {(bytes(r.page), r.rank): (bytes(r.related), r.common, r.similarity) for r in got} == related(into)


def test_a_page_with_many_links_is_paired_in_blocks(spark):
    rows = [("hub", f"p{i:02}") for i in range(40)] + [("other", f"p{i:02}") for i in range(0, 40, 3)] + [("third", "p00"), ("third", "p03")]
    into = defaultdict(set)
    for source, target in rows:
        into[target].add(source)
    found = most_related(co_linked_pairs(spark.createDataFrame(rows, "source string, target string"), block=4), k=3).collect()
    assert {(r.page, r.rank): (r.related, r.common, r.similarity) for r in found} == related(into, 3)


def test_link_history_has_neither_gaps_nor_overlaps(spark, sf001):
    got = defaultdict(list)
    for r in links.link_history(spark, sf001).collect():
        got[bytes(r.row_key), r.qualifier].append((r.valid_from, r.valid_to, bytes(r.value), r.writes))
    writes = defaultdict(dict)
    for r in pq.read_table(os.path.join(sf001, "link_rows.parquet")).to_pylist():
        for c in r["cells"]:
            if c["family"] == "links" and None not in c.values():
                writes[r["row_key"], c["qualifier"]][c["version"]] = c["value"]
    for r in pq.read_table(os.path.join(sf001, "link_cells.parquet")).to_pylist():
        if r["family"] == "links" and None not in r.values():
            writes[r["row_key"], r["qualifier"]][r["version"]] = r["value"]
    assert got.keys() == writes.keys()
    for cell, spans in got.items():
        want = []
        for version, value in sorted(writes[cell].items()):
            if want and want[-1][2] == value:
                want[-1][3] += 1
            else:
                want.append([version, None, value, 1])
        for span, after in zip(want, want[1:]):
            span[1] = after[0]
        assert sorted(spans, key=lambda s: s[0]) == [tuple(s) for s in want]


def test_a_value_that_returns_opens_a_new_interval(spark):
    rows = [("a", v, x, s) for v, x, s in [(3, "x", 0), (1, "x", 0), (2, "y", 0), (3, "z", 1), (4, "z", 1), (4, "z", 1), (9, "x", 0)]]
    found = validity_intervals(spark.createDataFrame(rows, "cell string, version long, value string, source int"), ["cell"]).collect()
    assert sorted(map(tuple, found)) == [("a", "x", 1, 2, 1), ("a", "x", 9, None, 1), ("a", "y", 2, 3, 1), ("a", "z", 3, 9, 2)]


def test_a_pause_of_ten_minutes_does_not_end_a_session(spark):
    at = lambda **t: datetime(2024, 5, 6, 8, 3) + timedelta(**t)
    rows = [("k", at(), "a"), ("k", at(minutes=20), "b"), ("k", at(minutes=10), "a"), ("k", at(minutes=30, microseconds=1), "a"), ("", at(), "a")]
    found = sessions(spark.createDataFrame(rows, "key string, timestamp timestamp, topic string"), "key").collect()
    assert sorted((r.key, r.records, r.kinds, (r.session_end - r.session_start).seconds) for r in found) == [("", 1, 1, 0), ("k", 1, 1, 0), ("k", 3, 2, 1200)]


def test_producer_sessions_of_the_stream(spark, sf001):
    records = {(r["topic"], r["partition"], r["offset"]): r for r in pq.read_table(os.path.join(sf001, "stream_records.parquet")).to_pylist()}
    by_key = defaultdict(list)
    for r in records.values():
        if r["key"] is not None:
            by_key[r["key"]].append((r["timestamp"], r["topic"]))
    want = Counter()
    for key, events in by_key.items():
        events.sort()
        start = 0
        for i in range(1, len(events) + 1):
            if i == len(events) or events[i][0] - events[i - 1][0] > timedelta(minutes=10):
                want[key, i - start, len({t for _, t in events[start:i]}), events[i - 1][0] - events[start][0]] += 1
                start = i
    got = Counter((bytes(r.key), r.records, r.topics, r.session_end - r.session_start) for r in stream_audit.producer_sessions(spark, sf001).collect())
    assert got == want


def test_example_messages_by_brute_force(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "trend_cells.parquet")).to_pylist()
    searched = {r["row_key"].decode("utf-8", "replace") for r in table if r["table_name"] == "newsTrendWords"}
    messages = {}
    for r in pq.read_table(os.path.join(sf001, "stream_records.parquet")).to_pylist():
        if r["topic"] == "news" and r["value"] is not None:
            words = re.findall("[A-Za-z0-9_]+", r["value"].decode("utf-8", "replace"))
            if words:
                messages[r["partition"], r["offset"]] = Counter(words)
    average = sum(sum(c.values()) for c in messages.values()) / len(messages)
    want = {}
    for word in searched:
        holding = {k: c for k, c in messages.items() if word in c}
        rarity = math.log(1 + (len(messages) - len(holding) + 0.5) / (len(holding) + 0.5))
        scored = sorted((round(-rarity * 2.2 * c[word] / (c[word] + 1.2 * (0.25 + 0.75 * sum(c.values()) / average)), 9), *k) for k, c in holding.items())
        want |= {(word, rank): (p, o, pytest.approx(-s)) for rank, (s, p, o) in enumerate(scored[:10], 1)}
    got = {(r.word, r.rank): (r.partition, r.offset, r.score) for r in search.trend_example_messages(spark, sf001).collect()}
    assert got == want
