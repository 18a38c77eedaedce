"""Link reports against a brute-force Python reading of the same Parquet."""

from collections import Counter, defaultdict
import os
import re

import pyarrow.parquet as pq
import pytest

from trendlink.plans import links


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


@pytest.fixture(scope="module")
def scan(sf001):
    return pq.read_table(os.path.join(sf001, "link_rows.parquet")).to_pylist()


def newest(cells, families=None):
    best = {}
    for c in cells:
        if families is not None and c["family"] not in families:
            continue
        k = (c["family"], c["qualifier"])
        if k not in best or c["version"] > best[k]["version"]:
            best[k] = c
    return best


@pytest.fixture(scope="module")
def edge_list(scan):
    out = []
    for r in scan:
        for (fam, q), c in newest(r["cells"], {"links"}).items():
            t = dec(c["value"])
            if t != "":
                out.append((dec(r["row_key"]), q, t))
    return out


def rows(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
                   for r in df.collect())


def test_reverse_edges(spark, sf001, edge_list):
    assert rows(links.reverse_edges(spark, sf001)) == Counter(edge_list)


def test_backlink_count_and_laws(spark, sf001, edge_list):
    want = Counter(t for _, _, t in edge_list)
    assert rows(links.backlink_count(spark, sf001)) == Counter(want.items())
    hist = Counter(want.values())
    assert rows(links.indegree_histogram(spark, sf001)) == Counter(hist.items())


def test_latest_cells_and_unnest(spark, sf001, scan):
    want_all = Counter((bytes(r["row_key"]), c["family"], c["qualifier"], c["version"],
                        bytes(c["value"])) for r in scan for c in r["cells"])
    assert rows(links.unnest_cells(spark, sf001)) == want_all
    want = Counter((bytes(r["row_key"]), f, q, c["version"], bytes(c["value"]))
                   for r in scan for (f, q), c in newest(r["cells"]).items())
    assert rows(links.latest_cells(spark, sf001)) == want


def test_backlinks_upsert(spark, sf001, edge_list):
    fresh = Counter(t for _, _, t in edge_list)
    ref = pq.read_table(os.path.join(sf001, "ref_cells.parquet")).to_pylist()
    table = {dec(r["row_key"]): int.from_bytes(r["value"], "big", signed=True) for r in ref}
    table.update(fresh)
    assert rows(links.backlinks(spark, sf001)) == Counter(table.items())


def test_backlink_changes(spark, sf001, edge_list):
    fresh = Counter(t for _, _, t in edge_list)
    ref = pq.read_table(os.path.join(sf001, "ref_cells.parquet")).to_pylist()
    old = {dec(r["row_key"]): int.from_bytes(r["value"], "big", signed=True) for r in ref}
    want = Counter()
    for t in set(fresh) | set(old):
        o, n = old.get(t), fresh.get(t)
        s = "added" if o is None else "stale" if n is None else "same" if o == n else "changed"
        want[(t, o, n, s)] += 1
    assert rows(links.backlink_changes(spark, sf001)) == want


def test_with_updates_and_merge(spark, sf001, scan):
    writes = pq.read_table(os.path.join(sf001, "link_cells.parquet")).to_pylist()
    best = {}
    for r in scan:
        for (f, q), c in newest(r["cells"]).items():
            best[(bytes(r["row_key"]), f, q)] = (c["version"], 0, bytes(c["value"]))
    for w in writes:
        k = (bytes(w["row_key"]), w["family"], w["qualifier"])
        cand = (w["version"], 1, bytes(w["value"]))
        if k not in best or cand > best[k]:
            best[k] = cand
    merged = Counter((k[0], k[1], k[2], v[0], v[2]) for k, v in best.items())
    assert rows(links.link_store_merge(spark, sf001)) == merged
    counts = Counter(dec(v[2]) for k, v in best.items() if k[1] == "links" and dec(v[2]) != "")
    assert rows(links.backlinks_with_updates(spark, sf001)) == Counter(counts.items())


def test_distinct_sources_out_degree_dangling_orphans(spark, sf001, scan, edge_list):
    by_target = defaultdict(list)
    for s, _, t in edge_list:
        by_target[t].append(s)
    want = Counter((t, len(ss), len(set(ss))) for t, ss in by_target.items())
    assert rows(links.distinct_source_backlinks(spark, sf001)) == want
    pages = [dec(r["row_key"]) for r in scan]
    out = defaultdict(list)
    for s, _, t in edge_list:
        out[s].append(t)
    assert rows(links.out_degree(spark, sf001)) == Counter(
        (p, len(out[p]), len(set(out[p]))) for p in pages)
    crawled = set(pages)
    assert rows(links.dangling_targets(spark, sf001)) == Counter(
        (t, len(ss), len(set(ss))) for t, ss in by_target.items() if t not in crawled)
    assert rows(links.orphan_pages(spark, sf001)) == Counter(
        (p, len(out[p])) for p in pages if p not in by_target)


def host(u):
    if "://" not in u:
        return None
    return re.match(r"[^/?#]*", u.split("://", 1)[1]).group(0).lower()


def test_hosts(spark, sf001, edge_list):
    agg = defaultdict(lambda: [0, 0, set()])
    pairs = defaultdict(lambda: [0, set()])
    for s, _, t in edge_list:
        th, sh = host(t), host(s)
        if th is not None:
            a = agg[th]
            a[0] += 1
            a[1] += sh != th
            a[2].add(s)
            if sh is not None:
                p = pairs[(sh, th)]
                p[0] += 1
                p[1].add(s)
    assert rows(links.host_backlinks(spark, sf001)) == Counter(
        (h, a[0], a[1], len(a[2])) for h, a in agg.items())
    assert rows(links.host_link_graph(spark, sf001)) == Counter(
        (k[0], k[1], p[0], len(p[1])) for k, p in pairs.items())


def test_top_and_reciprocal(spark, sf001, edge_list):
    fresh = Counter(t for _, _, t in edge_list)
    top = sorted(fresh.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.rank, r.target, r.n) for r in links.top_backlinked_targets(spark, sf001).collect()]
    assert sorted(got) == [(i + 1, t, n) for i, (t, n) in enumerate(top)]
    pair = Counter((s, t) for s, _, t in edge_list if s != t)
    want = Counter()
    for (s, t), n in pair.items():
        if s < t and (t, s) in pair:
            want[(s, t, n, pair[(t, s)])] += 1
    assert rows(links.reciprocal_links(spark, sf001)) == want


def test_quarantine(spark, sf001, scan):
    want = Counter()
    for r in scan:
        for (f, q), c in newest(r["cells"], {"links"}).items():
            v = bytes(c["value"])
            try:
                t = v.decode("utf-8")
                ok = True
            except UnicodeDecodeError:
                ok = False
            reason = None
            if len(v) == 0:
                reason = "empty"
            elif not ok:
                reason = "invalid_utf8"
            elif t[0].isspace() or t[-1].isspace():
                reason = "padded"
            elif not re.match(r"[A-Za-z][A-Za-z0-9+.\-]*:", t):
                reason = "no_scheme"
            if reason:
                want[(dec(r["row_key"]), q, c["version"], v, reason)] += 1
    assert rows(links.link_cell_quarantine(spark, sf001)) == want


def test_counts_to_cells_round_trip(spark, sf001, edge_list):
    fresh = Counter(t for _, _, t in edge_list)
    got = {bytes(r.row_key).decode("utf-8"): int.from_bytes(r.value, "big", signed=True)
           for r in links.counts_to_cells_refs(spark, sf001).collect()}
    assert got == dict(fresh)


def test_anchor_terms(spark, sf001, scan):
    want = defaultdict(lambda: [0, set()])
    for r in scan:
        best = newest(r["cells"], {"links", "anchors"})
        src = dec(r["row_key"])
        for (f, q), c in best.items():
            if f != "links":
                continue
            t = dec(c["value"])
            a = best.get(("anchors", q))
            if t == "" or a is None:
                continue
            for w in re.findall(r"[A-Za-z0-9_]+", dec(a["value"])):
                e = want[(t, w)]
                e[0] += 1
                e[1].add(src)
    assert rows(links.anchor_text_terms(spark, sf001)) == Counter(
        (k[0], k[1], v[0], len(v[1])) for k, v in want.items())
