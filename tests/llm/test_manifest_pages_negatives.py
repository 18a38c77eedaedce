"""Manifest proofs, page extraction and hard negatives against brute force on
small made-up rows, odd ones included."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlink.llm.hard_negatives import hard_negatives
from trendlink.llm.manifest import folded, merkle_manifest, record_digest
from trendlink.llm.page_blocks import blocks
from trendlink.llm.page_text import fit_page_model, main_text


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root and, for each node, its left and right siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, (i, place) in zip(paths, enumerate(at)):
            run, k = nodes[place // 3 * 3:place // 3 * 3 + 3], place % 3
            path.append(("".join(run[:k]), "".join(run[k + 1:])))
            at[i] = place // 3
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


LEAVES = "id long, part string, value string, root string, path string"


def test_manifest_equals_brute_force(spark):
    sizes = {None: 1, "": 2, "b": 3, "a": 4, "é": 10, "hot": 800}
    rows = [(i * 7 % 1009, part, "x" * (i % 5), "clash", "clash") for part, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, None, None), (3, "a", "", None, None), (3, "a", "", None, None)]
    table = spark.createDataFrame(rows, LEAVES).repartition(5).withColumn("leaf", record_digest([F.col("id"), F.col("part"), F.col("value")]))
    got = merkle_manifest(table, "part", "id", "leaf").withColumn("again", folded(F.col("row.leaf"), F.col("path"))).collect()
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, part, value, *_ in rows:
        groups.setdefault(part, []).append((i is not None, i or 0, sha(written(i) + written(part) + written(value))))
    order = sorted(groups, key=lambda p: (p is not None, (p or "").encode()))
    trees = {part: tree([leaf for *_, leaf in sorted(groups[part])]) for part in order}
    root, above = tree([trees[part][0] for part in order])
    want = sorted((leaf, trees[part][0], root, path + above[order.index(part)])
                  for part in order for (*_, leaf), path in zip(sorted(groups[part]), trees[part][1]))
    assert sorted((r.row.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == want
    assert all(r.again == root for r in got)


def test_manifest_of_nothing(spark):
    assert merkle_manifest(spark.createDataFrame([], LEAVES), "part", "id", "value").count() == 0


VECTORS = "vec_id long, label int, vector array<long>, score string, leaf string"


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    values = draw.integers(-40, 40, (700, 6))
    values[100:400] = values[100]                       # a large group of copies
    rows = [(int(i), int(draw.integers(0, 3)), [int(x) for x in v], "clash", None) for i, v in enumerate(values)]
    odd = [(None, 1, [1] * 6, None, None), (900, None, [1] * 6, None, None), (901, 1, None, None, None), (902, 1, [1, None, 1, 1, 1, 1], None, None)]
    got = hard_negatives(spark.createDataFrame(rows + odd + rows[:9], VECTORS).repartition(4), F.col("vec_id") % 50 == 0, positives=3, negatives=4)
    want = []
    for anchor in range(0, 700, 50):
        scored = sorted((-int(values[anchor] @ v), i) for i, v in enumerate(values) if i != anchor)
        for s, positive in [x for x in scored if rows[x[1]][1] == rows[anchor][1]][:3]:
            near = [x for x in scored if rows[x[1]][1] != rows[anchor][1] and -30 * s <= -100 * x[0] <= -90 * s][:4]
            want += [(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(near, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0


# A made-up page in the ways that authors write: unclosed tags, stray ones, comments.
PAGE = """<!doctype html><title>no</title><style>p {}</style><body class="x"><script>var a = "<p>no</p>"</script>
<p>One &amp; <b>two<br>three <!-- <p>no --> 3 < 4<p title="a > b">Second</section><ul><li>x<li>y <a href=/>z</a></ul>
<div>tail<table><tr><td>1<td>2</table>end &#233;&nbsp;<textarea><p>raw</textarea>"""


def test_blocks_of_a_page():
    found = list(blocks(PAGE))
    assert [b.text for b in found] == ["One & two three 3 < 4", "Second", "x", "y z", "tail", "1", "2", "end é", "<p>raw"]
    assert [t for t, _ in found[3].within] == ["body", "ul", "li"] and found[3].linked == 1
    assert [list(blocks(t)) for t in ("", "<", "<p", "<!--", "<p></p>")][::2] == [[], [], []]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up pages with a menu, an article and reader comments, in varying order and number."""
    draw = random.Random(1)
    say = lambda low, high: " ".join(draw.choice(["salt", "rain", "leaf", "moon"]) for _ in range(draw.randint(low, high))) + "."
    pages = []
    for _ in range(120):
        body = "".join(f"<p>{say(3, 40)}</p>" for _ in range(draw.randint(1, 6)))
        note = f'<div class="comments" data-main-text="no"><p>{say(3, 40)}</p></div>' if draw.random() < 0.5 else ""
        pages.append((f'<nav><ul><li><a href="/">{say(1, 3)}</a></ul></nav><{"article" if draw.random() < 0.5 else "main"} data-main-text>'
                      f'<h1>{say(2, 6)}</h1>{body}{note}</article><footer>{say(2, 20)}</footer>',))
    return spark.createDataFrame(pages, "html string")


def test_main_text_of_unseen_pages(spark, labelled):
    model = fit_page_model(labelled)
    long = "word " * 60000
    pages = {0: None, 1: "", 2: "plain", 3: "<nav><a href=/>a</a></nav><article><h1>T &lt; 1</h1><p>Rain  and\nsalt fell.<p>More came."
             '<div class="comments"><p>I saw it too, it was a lot of rain.</p></div></article><footer>Moon and leaf.</footer>',
             4: f"<main><p>{long}</p></main>"}
    table = spark.createDataFrame([(i, h, "clash") for i, h in pages.items()], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text(table, model).collect()}
    assert got[0] == got[1] == ""
    assert got[3] == "T < 1\nRain and salt fell.\nMore came."
    assert got[4] == long.strip()
    assert main_text(table.limit(0), model).count() == 0


def test_model_without_pages_finds_no_text(spark, labelled):
    model = fit_page_model(labelled.limit(0))
    assert {r.text for r in main_text(labelled, model).collect()} == {""}
