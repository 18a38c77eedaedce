"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlink.llm.components import connected_components
from trendlink.llm.fingerprints import fingerprint, fingerprint_edits, likeness, passages
from trendlink.llm.jaccard_join import _totals, shingle_sets, similarity_classes
from trendlink.llm.language_id import fit_language_model, identify_language
from trendlink.llm.license_scan import license_notices
from trendlink.llm.mixing import capped_shares, mix_sources, route
from trendlink.llm.packing import pack_documents
from trendlink.llm.quality import PassageAttention, fit_quality_model, passage_features, score_quality
from trendlink.llm.substring_dedup import remove_repeats
from trendlink.llm.token_counts import count_tokens, read_tokenizer
from trendlink.llm.vector_search import exact_top_k

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, component_id string"


def made_up_texts():
    """Invented words: copies, near copies, shared passages, blanks, a very
    long text, marks and other scripts."""
    draw = random.Random(5)
    words = ["".join(draw.choice("aeinorst") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    passage, base = prose(70), prose(120)
    texts = [None, "", " \n\t ", "One", "one", "Two words", "a b c", "a\xa0b c", "x<|endoftext|>y it's l'eau 12a3 \x00", "سلام دنیا É×÷ß", "same " * 900]
    texts += [" ".join(base)] * 4 + [" ".join(prose(20) + passage + prose(30)) for _ in range(8)]
    for i in range(25):
        near = list(base)
        near[(i * 5) % 120] = f"new{i}"
        texts.append(" ".join(near))
    texts += [" ".join(prose(draw.randint(1, 200))) for _ in range(40)] + [" ".join(prose(30000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[12], rows[12]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_library(docs, empty, texts, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
    assert count_tokens(empty, tokenizer).count() == 0


def test_packing_holds_every_token_once(docs, empty, texts, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    rows = pack_documents(docs.dropDuplicates(["doc_id"]), tokenizer, window=512).collect()
    found = {i: [] for i in texts}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n <= 512 and n & (n - 1) == 0 for n in ends.values())
    assert pack_documents(empty, tokenizer).count() == 0


def test_packing_joins_related_documents_of_distant_partitions(spark, tokenizer):
    # Made-up texts: each of 60 subjects has words of its own and one document in each of four partitions.
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("bcdfgklmaeiou") for _ in range(8))
    common, subjects = [word() for _ in range(300)], [[word() for _ in range(8)] for _ in range(60)]
    rows = [(part * 60 + i, " ".join(draw.sample(own * 3 + draw.choices(common, k=60), 84)))
            for part in range(4) for i, own in enumerate(subjects)]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    order = [r.doc_id for r in sorted(pack_documents(table, tokenizer, window=1024).collect(), key=lambda r: (r.sequence_id, r.offset))]
    assert sum(a != b and a % 60 == b % 60 for a, b in zip(order, order[1:])) > 90    # most of 180


def test_classes_equal_those_of_all_pairs(docs, empty, texts):
    sets = {}
    for i, text in texts.items():
        words = split((text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = similarity_classes(docs, 4, 85).collect()
    assert len(found) == len(texts) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    assert similarity_classes(empty).count() == 0


def test_equal_texts_have_equal_digests_anywhere_in_a_batch():
    (_, _, hashes, bounds), = shingle_sets(pa.array(["one two three four five six", "other words"] * 50), 4)
    assert len(set(_totals(hashes, bounds).tolist())) == 2


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_repeated_passages_equal_brute_force(docs, empty, texts):
    first, wanted = {}, {}
    for i, text in texts.items():
        words = split(text)
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        wanted[i] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    found = {r[0]: tuple(r[2:]) for r in remove_repeats(docs.select("doc_id", "text")).collect()}
    assert {i: (a or "", b, c) for i, (a, b, c) in found.items()} == wanted
    assert remove_repeats(empty.select("doc_id", "text")).count() == 0


def test_top_k_equals_all_scores(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, (300, 6)) * np.array([1, 1, 1, 400, 1, 1])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 6), (None, [1] * 6), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(tuple(r) for r in exact_top_k(table, table.where("vec_id % 20 = 0"), 7).collect())
    wanted = []
    for i in range(0, 300, 20):
        best = sorted((-int(vectors[i] @ v), j) for j, v in enumerate(vectors) if j != i)[:7]
        wanted += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    assert found == wanted
    assert exact_top_k(table.limit(0), table.limit(0), 7).count() == 0


def test_mix_meets_targets(spark, empty):
    assert capped_shares({"a": 10, "b": 100}, {"a": 5, "b": 1}, 120, 2) == {"a": 20.0, "b": 100.0}
    # Words of both sources are routed to the one that lacks its own.
    assert route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 2) == {("a",): 10, ("a", "b"): 10}
    rows = [(i, 1 + i % 50, ["a"] if i % 3 else ["a", None]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    total = table.agg(F.sum("size")).first()[0]
    mixed = mix_sources(table, {"a": total * 0.7, None: total * 0.2}, "size", "sources", "doc_id").collect()
    assert abs(sum(r["size"] * r.copies for r in mixed) - 0.9 * total) < 0.005 * total
    assert mix_sources(table.limit(0), {}, "size", "sources", "doc_id").count() == 0


def test_fingerprints_of_edits(docs, empty, texts):
    order = sorted(((i, t or "") for i, t in {**texts}.items()), reverse=True)
    wanted = {}
    for k, (i, text) in enumerate(order):
        third = len(text) // 3
        changed = text[:len(text) - third] + order[(k + 1) % len(order)][1][:third]
        wanted[i] = (len(text), hashlib.sha256(changed.encode()).hexdigest())
    found = fingerprint_edits(docs.dropDuplicates(["doc_id"])).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == wanted
    assert fingerprint_edits(empty).count() == 0
    same, other = passages(["a b c d e f g", ""]), passages(["a b c d e f g", "x"])
    assert fingerprint(same)[0] == fingerprint(other)[0] and likeness(same, other).tolist() == [1.0, 0.0]


def test_license_notices_and_where_they_stand(spark, empty):
    rows = [(1, "Text before. Released under the MIT License.\nand after"), (2, None), (3, ""), (4, "a license to write"),
            (5, "x " * 3000 + "this work is licensed under the GNU General Public License -- version 3"), (1, "Text before. Released under the MIT License.\nand after")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.license, r.start_word, r.end_word) for r in found.collect()) == [(1, "MIT", 2, 7), (5, "GPL-3.0", 3000, 3012)]
    assert license_notices(empty).count() == 0


def test_neighbouring_license_notices_stay_apart(spark):
    two, three = (f"This work is licensed under the GNU General Public License, version {n}.\n" for n in (2, 3))
    rows = [(k, "x " * k + two + three + three) for k in range(4)]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word, r.license) for r in found) == [
        (k, k + 12 * i, k + 12 * i + 12, name) for k in range(4) for i, name in enumerate(["GPL-2.0", "GPL-3.0", "GPL-3.0"])]


def test_models_on_held_out_documents(spark, sf001, empty):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id", "left")
    train, test = rows.where("doc_id % 5 != 0"), rows.where("doc_id % 5 = 0")
    judged = identify_language(test, fit_language_model(train)).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert judged > 0.97
    scored = score_quality(test.where("quality is not null"), fit_quality_model(train, train)).select("quality", "score").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {tuple(r[1:]) for r in identify_language(odd, fit_language_model(train)).collect()} == {("und", 0.0)}
    assert {r.lang_pred for r in identify_language(odd, fit_language_model(empty)).collect()} == {"und"}
    assert all(0 <= r.score <= 1 for r in score_quality(odd, fit_quality_model(empty, empty.withColumn("quality", F.lit(1)))).collect())


def test_passages_keep_their_size_in_long_texts():
    words = " ".join(f"w{i % 64}" for i in range(64 * 9000))
    features, rows = next(passage_features(pa.array([words])))
    assert rows.tolist() == [0, 9000] and np.allclose(features[:, -5], 1)
    model = PassageAttention()
    model.p["score"] += 1
    assert np.allclose(model.score(features, rows), model.forward(features, rows)["y"], atol=1e-4)
