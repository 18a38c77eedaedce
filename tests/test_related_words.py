"""Words tied to others. All messages are made up."""

from collections import Counter
from itertools import permutations

import pyarrow as pa

from trendlink.operators import association


def test_related_words_read_messages_once_more_after_counting_them(spark, tmp_path):
    spark.createDataFrame([(["a", "b"],), (["a", "b", "a"],), (["c"],)], "words array<string>").write.parquet(f"{tmp_path}/m")
    tied = association.tied_words(spark.read.parquet(f"{tmp_path}/m"), spark.createDataFrame([("a",)], "word string"))
    assert tied._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert [(r.word, r["rank"], r.related, r.both) for r in tied.collect()] == [("a", 1, "b", 2)]


def test_pairs_are_the_same_however_messages_are_sliced(monkeypatch):
    messages = [["a", "b", "c"], ["b"], ["c", "a"], ["d", "c"], ["a", "b"]]
    want = Counter((w, v) for m in messages for w, v in permutations(m, 2) if w in "ac")
    for slice_words, rows in ((1, 1), (4, 2), (1 << 20, 1 << 20)):
        monkeypatch.setattr(association, "SLICE_WORDS", slice_words)
        monkeypatch.setattr(association, "MOST_ROWS", rows)
        batches = [pa.RecordBatch.from_arrays([pa.array(part, pa.list_(pa.string()))], ["words"]) for part in (messages[:2], messages[2:])]
        got = Counter()
        for found in association._pairs(iter(batches), pa.array(["a", "c", "x"])):
            got.update({(r["word"], r["related"]): r["both"] for r in found.to_pylist()})
        assert got == want
