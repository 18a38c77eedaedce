"""Brings documents that share weighty terms together, wherever they are stored.

Terms are counted over the whole table, in a fixed number of cells so that the
table stays small however large the vocabulary is. A document's weightiest terms
that others hold too, the most widespread of them first, are its sort key:
related documents agree on the first ones, and the many documents of a
widespread term are split by the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.llm import bpe, textvec

CELLS = 1 << 21
KEY_TERMS = 12
K1, B = 1.2, 0.75


def cells_of(terms: np.ndarray) -> np.ndarray:
    return (terms & np.uint64(CELLS - 1)).astype(np.int64)


@dataclass
class TermStatistics:
    """How many documents hold each cell's terms, how many documents there are
    and how many terms they have on average."""

    spread: np.ndarray
    documents: int
    length: float

    def rarity(self, cells: np.ndarray) -> np.ndarray:
        """BM25 rarity. A term found in half of all documents or more says
        nothing about likeness."""
        spread = self.spread[cells]
        return np.maximum(np.log((self.documents - spread + 0.5) / (spread + 0.5)), 0)

    def saturation(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """BM25 factor for a term's count in a document of ``length`` terms."""
        return times * (K1 + 1) / (times + K1 * (1 - B + B * length / self.length))


def _held(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and count of each distinct term of each text, and the number
    of terms of each text."""
    if not len(data):
        return *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(len(bounds) - 1, np.int64)
    _, starts, _, _, terms = bpe.pre_tokens(data, bounds)
    words = np.diff(np.searchsorted(starts, bounds))
    both = np.sort(np.repeat(np.arange(len(words)) * CELLS, words) + cells_of(terms))
    at = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, np.int64)
    return both[at] // CELLS, both[at] % CELLS, np.diff(np.append(at, len(both))), words


def _keys(data: np.ndarray, bounds: np.ndarray, statistics: TermStatistics) -> list[bytes]:
    """Sort key of each text; empty if it shares no telling term."""
    row, cells, times, words = _held(data, bounds)
    weight, spread = statistics.rarity(cells) * statistics.saturation(times, words[row]), statistics.spread[cells]
    known = np.flatnonzero((spread > 1) & (weight > 0))
    known = known[np.lexsort((cells[known], -weight[known], row[known]))]
    known = known[np.arange(len(known)) - np.searchsorted(row[known], row[known]) < KEY_TERMS]
    known = known[np.lexsort((cells[known], -spread[known], row[known]))]
    found, edges = cells[known].astype(">u4"), np.searchsorted(row[known], np.arange(len(bounds)))
    return [found[a:b].tobytes() for a, b in zip(edges, edges[1:])]


def term_statistics(docs: DataFrame, text_column: str) -> TermStatistics:
    """Count the documents that hold each term, over the whole table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS + 2, np.int64)        # the last two: documents, and terms in all
        for batch in batches:
            for _, _, data, bounds in textvec.slices(batch.column(0)):
                _, cells, _, words = _held(data, bounds)
                np.add.at(counts, cells, 1)
                counts[CELLS:] += len(words), words.sum()
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], names=["cell", "n"])

    found = docs.select(text_column).mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS + 2, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    documents, words = counts[CELLS:].tolist()
    return TermStatistics(counts[:CELLS].astype(np.float32), documents, max(1.0, words / max(1, documents)))


def by_shared_terms(docs: DataFrame, statistics: Broadcast, id_column: str, text_column: str) -> DataFrame:
    """The same rows, dealt and sorted so that documents with common weighty
    terms are neighbours. Texts of one key, such as copies, are spread by their
    id if they are too many for one partition."""
    @F.arrow_udf("binary")
    def key(texts: pa.Array) -> pa.Array:
        return pa.array([k for _, _, data, bounds in textvec.slices(texts) for k in _keys(data, bounds, statistics.value)], pa.binary())

    order = ["_key", "_salt", id_column]
    return (docs.withColumns({"_key": key(text_column), "_salt": F.xxhash64(id_column)})
            .repartitionByRange(*order).sortWithinPartitions(*order).select(id_column, text_column))
