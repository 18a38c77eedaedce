"""What stands near each word, counted by the hash of the neighbour."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_WORDS = 1 << 18          # words counted at once
MOST_WORDS = 1 << 16           # different words whose sums a task holds before it hands them on


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``SLICE_WORDS`` words each."""
    ends = np.cumsum(pc.list_value_length(batch.column("words")).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_WORDS, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _near(part: pa.RecordBatch, size: int, reach: int) -> tuple[list[str], np.ndarray]:
    """The different words of some messages, and for each how many neighbours
    fall into each of the ``2 * size`` cells."""
    words = part.column("words").flatten().dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64) * (2 * size)
    cell = part.column("cells").flatten().to_numpy()
    message = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("words")).to_numpy(zero_copy_only=False))
    found = np.zeros(len(words.dictionary) * 2 * size, np.int64)
    for step in range(1, min(reach, len(word) - 1) + 1):
        same = np.flatnonzero(message[step:] == message[:-step])
        found += np.bincount(word[same] + cell[same + step], minlength=len(found))
        found += np.bincount(word[same + step] + cell[same], minlength=len(found))
    return words.dictionary.to_pylist(), found.reshape(-1, 2 * size)


def _rows(words: dict[str, int], table: np.ndarray) -> pa.RecordBatch:
    """One row for each word and place with neighbours; a word without any has one row of zeros."""
    minus, plus = table[:len(words), 0::2], table[:len(words), 1::2]
    n = minus + plus
    filled = n > 0
    filled[:, 0] |= ~filled.any(axis=1)
    word, place = np.nonzero(filled)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(words), pa.string()).take(pa.array(word)), pa.array(place, pa.int32()),
         pa.array((plus - minus)[word, place], pa.int64()), pa.array(n[word, place], pa.int64())], ["word", "place", "s", "n"])


def neighbour_sums(messages: DataFrame, size: int, reach: int) -> DataFrame:
    """``word``, ``place``, ``s``, ``n``: each word up to ``reach`` places away
    from an occurrence of ``word`` adds +1 or -1 to ``s`` at one of ``size``
    places, both chosen by its hash; ``n`` counts them. A word that never has a
    neighbour has one row of zeros.

    ``messages`` has the array ``words``. Tasks sum up before anything is
    shuffled, so a message costs no row for each pair of neighbours.
    """
    def cell(word):
        hashed = F.xxhash64(word)
        plus = (F.pmod(F.shiftright(hashed, 32), F.lit(2)) == 0).cast("int")
        return F.pmod(hashed, F.lit(size)).cast("int") * 2 + plus

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table = np.zeros((0, 2 * size), np.int64)
        for part in (part for batch in batches for part in _slices(batch)):
            words, found = _near(part, size, reach)
            at = [known.setdefault(word, len(known)) for word in words]
            if len(known) > len(table):
                table = np.concatenate([table, np.zeros((len(known), 2 * size), np.int64)])
            table[at] += found
            if len(known) >= MOST_WORDS:
                yield _rows(known, table)
                known, table = {}, table[:0]
        if known:
            yield _rows(known, table)

    marked = messages.where(F.size("words") > 0).select("words", F.transform("words", cell).alias("cells"))
    return (marked.mapInArrow(count, "word string, place int, s long, n long")
            .groupBy("word", "place").agg(F.sum("s").cast("double").alias("s"), F.sum("n").alias("n")))
