"""Words that occur together more often than chance would have it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.operators.ranking import top_k_per_group
from trendlink.session import checkpoint_root


SLICE_WORDS = 1 << 21          # words of messages that a task counts at once
MOST_ROWS = 1 << 18            # rows that it hands on at once


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """The messages' words, so many messages at a time that they have about ``SLICE_WORDS``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0))
        size += len(batch.column(0).flatten())
        if size >= SLICE_WORDS:
            yield pa.concat_arrays(held)
            held, size = [], 0
    if held:
        yield pa.concat_arrays(held)


def _pairs(batches: Iterator[pa.RecordBatch], wanted: pa.Array) -> Iterator[pa.RecordBatch]:
    """``word`` (one of ``wanted``), ``related``, ``both``: messages of a slice that hold both."""
    for messages in _together(batches):
        words = messages.flatten().dictionary_encode()
        names, code = words.dictionary, words.indices.to_numpy()
        length = pc.list_value_length(messages).to_numpy(zero_copy_only=False).astype(np.int64)
        start = np.cumsum(length) - length
        hit = np.flatnonzero(pc.is_in(names, value_set=wanted).to_numpy(zero_copy_only=False)[code])
        hit = hit[np.argsort(code[hit], kind="stable")]
        holder = np.repeat(np.arange(len(length)), length)[hit]
        found, rows = [], 0
        for those in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(code[hit])) + 1) if len(hit) else []:
            word, holders = code[hit[those[0]]], holder[those]
            sizes = length[holders]
            # Places of all words of the messages that hold this one.
            place = np.repeat(start[holders] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            both = np.bincount(code[place], minlength=len(names))
            both[word] = 0
            related = np.flatnonzero(both)
            found.append((np.full(len(related), word), related, both[related]))
            rows += len(related)
            if rows >= MOST_ROWS:
                yield _named(found, names)
                found, rows = [], 0
        if rows:
            yield _named(found, names)


def _named(found: list[tuple[np.ndarray, ...]], names: pa.Array) -> pa.RecordBatch:
    word, related, both = (np.concatenate(column) for column in zip(*found))
    return pa.RecordBatch.from_arrays([names.take(pa.array(word)), names.take(pa.array(related)), pa.array(both, pa.int64())],
                                      ["word", "related", "both"])


def tied_words(messages: DataFrame, searched: DataFrame, k: int = 10) -> DataFrame:
    """Per ``word`` of ``searched`` the ``k`` other words most tied to it, by
    the log-likelihood ratio of their joint occurrence in messages: ``word``,
    ``rank``, ``related``, ``both`` (messages with both words), ``score``.
    Ties go to the smaller word.

    ``messages`` has one row for each message with the array ``words``. Pairs
    are counted where messages are read, many messages at a time; neither the
    messages nor their pairs are shuffled. The searched words go to every task.
    """
    each = messages.select(F.array_distinct("words").alias("words")).where(F.size("words") > 0)
    checkpoint_root(messages.sparkSession)
    # Messages by word; null stands for all messages.
    holding = (each.select(F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("related"))
               .groupBy("related").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    total = holding.where(F.col("related").isNull()).agg(F.sum("n")).first()[0] or 0
    wanted = pa.array([r["word"] for r in searched.select("word").distinct().collect()], pa.string())
    pairs = (each.mapInArrow(lambda batches: _pairs(batches, wanted), "word string, related string, both long")
             .groupBy("word", "related").agg(F.sum("both").alias("both"))
             .join(holding.select(F.col("related").alias("word"), F.col("n").alias("_w")), "word")
             .join(holding.withColumnRenamed("n", "_v"), "related"))
    w, v, both, n = F.col("_w"), F.col("_v"), F.col("both"), F.lit(total)

    def part(k, row, column):
        return F.when(k > 0, k * F.log(k * n / (row * column))).otherwise(0.0)

    score = 2 * (part(both, w, v) + part(w - both, w, n - v) + part(v - both, n - w, v) + part(n - w - v + both, n - w, n - v))
    tied = pairs.where(both * n > w * v).select("word", "related", "both", score.alias("score"))
    return top_k_per_group(tied, ["word"], k, score="score", tie="related").select(
        "word", F.col("rank").cast("int").alias("rank"), "related", "both", "score")
