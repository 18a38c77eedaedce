"""Removal of passages that an earlier document holds already.

Documents are parsed relative to all others, in the manner of relative
Lempel-Ziv: into factors, the longest runs of text that occur elsewhere. The
reference is indexed by blocks of ten words, chosen by content, so that every
window of 50 words holds one, at the same place wherever the window occurs.
All neighbouring windows that share their block form a segment. Inside a long
factor whole segments match; only segments at a factor's two ends are compared
window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlink.llm import textvec
from trendlink.llm.storage import stored

BLOCK = 10


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[textvec.RunHash, np.ndarray]:
    starts, ends, rows = textvec.word_bounds(data, bounds)
    return textvec.RunHash(textvec.word_hashes(data, starts, ends) | np.uint64(1)), rows


def _segments(window: int):
    """Task function: ``doc_id`` and text to segments with their digest, block,
    first window and number of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, bounds in textvec.slices(batch.column(1)):
                words, rows = _words(data, bounds)
                n = rows[-1]
                if n < window:
                    continue
                first = np.arange(n - BLOCK + 1)
                blocks = words.of(first, first + BLOCK)
                # The least block by hash, the leftmost of equals.
                least = textvec.sliding_minimum(blocks & ~np.uint64(2**32 - 1) | first.astype(np.uint64), window - BLOCK + 1)
                place = (least & np.uint64(2**32 - 1)).astype(np.int64)
                at = np.arange(len(place))
                row = np.searchsorted(rows, at, side="right") - 1
                inside = at + window <= rows[row + 1]
                at, place, row = at[inside], place[inside], row[inside]
                if not len(at):
                    continue
                new = np.ones(len(at), bool)
                new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
                begin = np.flatnonzero(new)
                number = np.diff(np.append(begin, len(at)))
                begin = at[begin]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[new] + low)), pa.array(words.of(begin, begin + number + window - 1).view(np.int64)),
                     pa.array(blocks[place[new]].view(np.int64)), pa.array((begin - rows[row[new]]).astype(np.int32)), pa.array(number.astype(np.int32))],
                    names=["doc_id", "segment", "block", "first", "n"])
    return run


def _windows(window: int):
    """Task function: ``doc_id``, text and segments to each window's hash and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            edges, parts = lists.offsets.to_numpy(), lists.values
            first, n = (parts.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("first", "n"))
            for low, high, data, bounds in textvec.slices(batch.column(1)):
                words, rows = _words(data, bounds)
                own = slice(edges[low], edges[high])
                row = np.repeat(np.arange(high - low), np.diff(edges[low:high + 1]))
                size = n[own]
                inner = np.cumsum(size) - size
                place = np.repeat(first[own] - inner, size) + np.arange(size.sum())
                row = np.repeat(row, size)
                at = place + rows[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + low)), pa.array(words.of(at, at + window).view(np.int64)), pa.array(place.astype(np.int32))],
                    names=["doc_id", "window", "first"])
    return run


def repeated_spans(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document with any: ``doc_id`` and ``spans``, an array of (first word,
    end word), each made of windows that also start in a document with
    a smaller id. Spans may overlap. Rows with a null id take no part."""
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    segments = stored(rows.mapInArrow(_segments(window), f"doc_id {kind}, segment long, block long, first int, n int"), "segments")
    # The first document of each distinct segment; later ones repeat it whole.
    known = stored(segments.groupBy("segment", "block").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")), "distinct-segments")
    # Segments that share their block but differ hold the ends of factors.
    shared = (known.groupBy("block").agg(F.min("owner").alias("low"), F.max("owner").alias("high"))
              .where(F.col("low") < F.col("high")).select("block", F.lit(True).alias("end")))
    known = known.join(shared, "block", "left").where(F.col("end") | (F.col("owner") < F.col("last")))
    found = stored(segments.select("doc_id", "segment", "first", "n").join(known.select("segment", "owner", "end"), "segment")
                   .where(F.col("end") | (F.col("owner") < F.col("doc_id")))
                   .select("doc_id", "first", "n", (F.col("owner") < F.col("doc_id")).alias("whole")), "matched-segments")
    whole = found.where("whole").select("doc_id", "first", "n")
    ends = found.where("not whole").groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("parts"))
    windows = stored(rows.join(ends, "doc_id").select("doc_id", "text", "parts").mapInArrow(_windows(window), f"doc_id {kind}, window long, first int"), "windows")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where(F.col("owner") < F.col("last"))
    single = (windows.join(earliest.select("window", "owner"), "window").where(F.col("owner") < F.col("doc_id"))
              .select("doc_id", "first", F.lit(1).alias("n")))
    return (whole.unionByName(single).groupBy("doc_id")
            .agg(F.collect_list(F.struct(F.col("first").alias("start"), (F.col("first") + F.col("n") + (window - 1)).alias("end"))).alias("spans")))


@F.arrow_udf(T.StructType([T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words outside the spans, joined by one space, and numbers of words."""
    spans = spans.fill_null([])
    edges, parts = spans.offsets.to_numpy(), spans.values
    start, end = (parts.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "end"))
    kept, words, removed = [pa.array([], pa.string())], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, high, data, bounds in textvec.slices(texts):
        begins, stops, rows = textvec.word_bounds(data, bounds)
        own = slice(edges[low], edges[high])
        base = np.repeat(rows[:-1], np.diff(edges[low:high + 1]))
        cover = np.zeros(len(begins) + 1, np.int64)
        np.add.at(cover, start[own] + base, 1)
        np.add.at(cover, end[own] + base, -1)
        keep = np.cumsum(cover)[:-1] == 0
        row = np.repeat(np.arange(high - low), np.diff(rows))[keep]
        begins, stops = begins[keep], stops[keep]
        more = np.zeros(len(row), bool)
        more[:-1] = row[1:] == row[:-1]                     # another kept word follows
        mark = np.zeros(len(data) + 2, np.int8)
        mark[begins] += 1
        np.subtract.at(mark, stops + more, 1)
        chosen = np.cumsum(mark[:-2], dtype=np.int8) > 0
        data = data.copy()
        data[stops[more]] = 32
        sizes = np.concatenate([[0], np.cumsum(chosen)])[bounds]
        kept.append(pa.Array.from_buffers(pa.string(), high - low, [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(data[chosen])]))
        words.append(np.diff(rows))
        removed.append(np.diff(rows) - np.bincount(row, minlength=high - low))
    return pa.StructArray.from_arrays([pa.concat_arrays(kept), *(pa.array(np.concatenate(x)) for x in (words, removed))], ["kept", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``kept``, ``n_words`` and ``n_removed`` to every row.

    Each word covered by a window of ``window`` words that also starts in
    a document with a smaller id is removed; windows are judged on the input.
    ``kept`` has the other words joined by single spaces. A null text has no
    words. Rows that repeat an id are expected to repeat its text, and do not
    count against each other; rows with a null id are kept whole.
    """
    spans = repeated_spans(docs, window, id_column, text_column).select(F.col("doc_id").alias("_owner"), "spans")
    joined = docs.join(spans, docs[id_column] == spans["_owner"], "left").withColumn("_left", without_spans(text_column, "spans"))
    return joined.select(*[docs[c] for c in docs.columns], "_left.kept", "_left.n_words", "_left.n_removed")
