"""Page catalog, crawl queue, word index, arrival delays and what lies behind
trends, against brute force over the stored tables."""

import math
import os
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trendlink.functions.urls import site_of
from trendlink.operators.ranking import exact_percentiles, place_in_group
from trendlink.plans import links, search, stream_audit, trend_insight

WORD = re.compile(rb"[A-Za-z0-9_]+")


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def text(value):
    return None if value is None else value.decode("utf-8", "replace")


@pytest.fixture(scope="module")
def scanned(sf001):
    """Newest cells of the scan by page, family and qualifier."""
    out = {}
    for r in table(sf001, "link_rows"):
        cells = out.setdefault(r["row_key"], {})
        for c in r["cells"]:
            if None not in c.values():
                at = c["family"], c["qualifier"]
                cells[at] = max(cells.get(at, (-1, 0, b"")), (c["version"], 0, c["value"]))
    return out


@pytest.fixture(scope="module")
def store(sf001, scanned):
    out = {key: dict(cells) for key, cells in scanned.items()}
    for c in table(sf001, "link_cells"):
        cells = out.setdefault(c["row_key"], {})
        if None not in c.values():
            at = c["family"], c["qualifier"]
            cells[at] = max(cells.get(at, (-1, 0, b"")), (c["version"], 1, c["value"]))
    return out


@pytest.fixture(scope="module")
def records(sf001):
    return {(r["topic"], r["partition"], r["offset"]): r for r in table(sf001, "stream_records")}


def test_catalog_of_all_pages(spark, sf001, store):
    into = Counter(c[2] for cells in store.values() for (family, _), c in cells.items() if family == "links")
    want = {}
    for key, cells in store.items():
        meta = lambda name: text(cells.get(("meta", name), (0, 0, None))[2])
        want[key] = (meta("title"), meta("lang"), max((c[0] for c in cells.values()), default=None), sum(f == "links" for f, _ in cells), into[key])
    got = {bytes(r.row_key): tuple(r)[1:] for r in links.page_catalog(spark, sf001).collect()}
    assert got == want


def test_hosts_take_turns_in_the_crawl_queue(spark, sf001, store):
    queue = sorted(links.crawl_frontier(spark, sf001).collect(), key=lambda r: r.position)
    assert queue and [r.position for r in queue] == list(range(1, len(queue) + 1))
    assert [(r.turn, -r.pages, r.url.encode()) for r in queue] == sorted((r.turn, -r.pages, r.url.encode()) for r in queue)
    by_host = defaultdict(list)
    for r in queue:
        by_host[r.host].append((-r.pages, r.url.encode(), r.turn))
    assert all([t for _, _, t in sorted(rows)] == list(range(1, len(rows) + 1)) for rows in by_host.values())
    known = {text(k) for k in store}
    plain = defaultdict(set)
    for key, cells in store.items():
        for (family, _), (_, _, value) in cells.items():
            if family == "links" and re.fullmatch(rb"https?://[a-z0-9.-]+/[A-Za-z0-9_/-]*", value):
                plain[text(value)].add(key)
    found = {r.url: r for r in queue}
    assert not known & found.keys()
    for url, pages in plain.items():
        if url not in known:
            assert found[url].pages >= len(pages) and found[url].host == urlsplit(url).hostname


def test_site_has_neither_user_nor_port(spark):
    urls = {"http://u:p@a.org:80/x@y": "a.org", "https://[::1]:8/": "[::1]", "http://b/?c:1": "b", "http://a@b@c.d/": "c.d"}
    got = spark.createDataFrame([(u,) for u in urls], "u string").select("u", site_of("u")).collect()
    assert dict(map(tuple, got)) == urls


def test_word_index_of_the_pages(spark, sf001, scanned, tmp_path):
    title, link = Counter(), Counter()
    for key, cells in scanned.items():
        title.update((w.lower().decode(), key) for w in WORD.findall(cells.get(("meta", "title"), (0, 0, b""))[2]))
        for (family, qualifier), (_, _, target) in cells.items():
            if family == "links" and target in scanned:
                link.update((w.lower().decode(), target) for w in WORD.findall(cells.get(("anchors", qualifier), (0, 0, b""))[2]))
    pages = Counter(word for word, _ in title.keys() | link.keys())
    want = {at: (title[at], link[at], pages[at[0]]) for at in title.keys() | link.keys()}
    got = {(r.word, bytes(r.page)): (r.title_n, r.link_n, r["pages"]) for r in search.search_index(spark, sf001).collect()}
    assert got == want
    path = str(tmp_path / "index")
    search.write_word_index(spark.createDataFrame([(w, k, 1) for w, k in want], "word string, page binary, n int"), path)
    word = pages.most_common(1)[0][0]
    found = search.look_up(spark.read.parquet(path), word.upper())
    assert found.count() == pages[word] and len(found.inputFiles()) >= 1
    assert "PartitionFilters: [isnotnull(shard" in found._jdf.queryExecution().toString()


def test_delays_of_arrival(spark, sf001, records):
    delays = defaultdict(list)
    for r in table(sf001, "record_arrivals"):
        record = records.get((r["topic"], r["partition"], r["offset"]))
        if record:
            late = r["arrival_time"] - record["timestamp"]
            delays[r["topic"], r["arrival_time"].strftime("%H:%M")].append((late.days * 86400 + late.seconds) * 10 ** 6 + late.microseconds)
    want = {at: (len(d), sorted(d)[(len(d) + 1) // 2 - 1], sorted(d)[-(-99 * len(d) // 100) - 1], max(d)) for at, d in delays.items()}
    minute = F.date_format("minute", "HH:mm")
    got = stream_audit.arrival_delay(spark, sf001).select("topic", minute, "records", "median_us", "p99_us", "max_us").collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def test_places_and_percentiles_with_ties(spark):
    rows = spark.createDataFrame([("a", 5), ("a", 5), ("a", 1), ("b", 7)], "g string, x long")
    assert sorted(map(tuple, place_in_group(rows, ["g"], [F.desc("x")], "place").collect())) == [("a", 1, 3), ("a", 5, 1), ("a", 5, 2), ("b", 7, 1)]
    assert sorted(map(tuple, exact_percentiles(rows, ["g"], "x", {"half": 50, "third": 33}).collect())) == [("a", 3, 5, 1), ("b", 1, 7, 7)]
    assert exact_percentiles(rows.limit(0), ["g"], "x", {"half": 50}).count() == 0


def test_drivers_of_trends(spark, sf001, records):
    batches, use = defaultdict(Counter), defaultdict(Counter)
    for (topic, _, _), r in records.items():
        if topic == "tweets" and r["value"] is not None:
            for word in WORD.findall(r["value"]):
                seconds = r["timestamp"].timestamp() if r["timestamp"].tzinfo else (r["timestamp"] - r["timestamp"].__class__(1970, 1, 1)).total_seconds()
                batches[math.floor(seconds / 2)][word] += 1
                use[word][r["key"]] += 1
    trending = {w for c in batches.values() for _, w in sorted((-n, w) for w, n in c.items())[:10]}
    want = {}
    for word in trending:
        keyed = sorted((-n, k) for k, n in use[word].items() if k is not None)
        want[word.decode()] = (sum(use[word].values()), len(keyed), *((keyed[0][1], -keyed[0][0]) if keyed else (None, 0)))
    got = {r.word: (r.n, r.producers, r.top_key and bytes(r.top_key), r.top_n) for r in trend_insight.trend_drivers(spark, sf001).collect()}
    assert got == want


def test_words_tied_to_trends(spark, sf001, records):
    searched = {text(r["row_key"]) for r in table(sf001, "trend_cells") if r["table_name"] == "newsTrendWords"}
    messages = [{w.decode() for w in WORD.findall(r["value"])} for (topic, _, _), r in records.items() if topic == "news" and r["value"]]
    messages = [m for m in messages if m]
    n, holding = len(messages), Counter(w for m in messages for w in m)
    got = defaultdict(list)
    for r in sorted(trend_insight.trend_related_words(spark, sf001).collect(), key=lambda r: r.rank):
        got[r.word].append((r.related, r.both, r.score))
    assert got and got.keys() <= searched
    for word in sorted(searched & holding.keys())[::7]:
        scored = []
        for v, both in Counter(v for m in messages if word in m for v in m if v != word).items():
            w, o = holding[word], holding[v]
            if both * n > w * o:
                parts = [(both, w, o), (w - both, w, n - o), (o - both, n - w, o), (n - w - o + both, n - w, n - o)]
                scored.append((2 * sum(k * math.log(k * n / (r * c)) for k, r, c in parts if k), v, both))
        best = sorted(scored, key=lambda s: (-round(s[0], 9), s[1]))[:10]
        assert [s for _, _, s in got[word]] == pytest.approx([s for s, _, _ in best])
        assert {(v, b) for v, b, s in got[word] if s > best[-1][0] + 1e-6} == {(v, b) for s, v, b in best if s > best[-1][0] + 1e-6}


def test_an_alert_needs_ten_quiet_minutes(spark):
    rows = [("news", b, "w", 1, 5) for b in (10, 11, 311, 612)] + [("tweets", 12, "w", 2, 3)]
    found = trend_insight.starts(spark.createDataFrame(rows, "topic string, batch_id long, word string, rank int, n long")).collect()
    assert sorted((r.topic, r.batch_id) for r in found) == [("news", 10), ("news", 612), ("tweets", 12)]
