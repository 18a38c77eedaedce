"""Packing of documents into fixed token windows with lexically related
neighbours side by side.

Documents are first sorted by the weighty terms that they share with others
(see ``trendlink.llm.routing``), so related ones lie in one shard wherever they
were stored. A task reads its shard in blocks of bounded size and builds an
inverted index over each block, with BM25 weights from the term statistics of
the whole table. A window starts with a seed document; the unused documents
that score highest for it follow until the window is full. The document that
crosses the end is cut, and its rest seeds the next window, so windows hold no
padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trendlink.llm import bpe, textvec
from trendlink.llm.routing import TermStatistics, by_shared_terms, cells_of, term_statistics

BLOCK_TOKENS = 1 << 20


class BlockIndex:
    """BM25 inverted index of one block: postings of each term in a row."""

    def __init__(self, terms: np.ndarray, rows: np.ndarray, statistics: TermStatistics):
        n = len(rows) - 1
        document = np.repeat(np.arange(n), np.diff(rows))
        order = np.lexsort((document, terms))
        terms, document = terms[order], document[order]
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (document[1:] != document[:-1])
        at = np.flatnonzero(new)
        times = np.diff(np.append(at, len(terms)))
        terms, self.document = terms[at], document[at]
        first = np.ones(len(terms), bool)
        first[1:] = terms[1:] != terms[:-1]
        term = np.cumsum(first) - 1
        self.bounds = np.append(np.flatnonzero(first), len(terms))
        spread = np.diff(self.bounds)
        rarity = statistics.rarity(cells_of(terms[first]))
        self.weight = rarity[term] * statistics.saturation(times, np.diff(rows)[self.document])
        useful = np.flatnonzero((rarity[term] > 0) & (spread[term] > 1))
        by_document = useful[np.argsort(self.document[useful], kind="stable")]
        self.terms = term[by_document]
        # Postings of widespread terms are added up as whole rows: at most eight times as many numbers, but many times faster.
        self.common = np.full(len(spread), -1)
        wide = np.flatnonzero((spread > max(1, n / 8)) & (rarity > 0))
        self.common[wide] = np.arange(len(wide))
        self.table = np.zeros((len(wide), n), np.float32)
        inside = self.common[term] >= 0
        self.table[self.common[term[inside]], self.document[inside]] = self.weight[inside]
        self.rows = np.searchsorted(self.document[by_document], np.arange(n + 1))
        self.n = n

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document of the block for the seed's terms."""
        terms = self.terms[self.rows[seed]:self.rows[seed + 1]]
        common = self.common[terms]
        terms, wide = terms[common < 0], common[common >= 0]
        starts, sizes = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.document[at], self.weight[at], self.n) + self.table[wide].sum(0)


class Packer:
    """Fills windows of ``size`` tokens with the documents of one block."""

    def __init__(self, size: int, first_id: int):
        self.size, self.sequence, self.used = size, first_id, 0
        self.pieces: list[tuple[int, int, int, int, int]] = []  # row, start, length, sequence, offset

    def put(self, row: int, start: int, end: int) -> None:
        """Append tokens ``start:end`` of a row, cut at each window's end."""
        while start < end:
            take = min(end - start, self.size - self.used)
            self.pieces.append((row, start, take, self.sequence, self.used))
            start, self.used = start + take, self.used + take
            if self.used == self.size:
                self.sequence, self.used = self.sequence + 1, 0

    def close(self) -> None:
        """Deal the tokens of the last, short window to sequences whose lengths
        are powers of two."""
        total, pieces = self.used, [p for p in self.pieces if p[3] == self.sequence]
        if not total:
            return
        self.pieces = self.pieces[:-len(pieces)]
        self.size, self.used = 1 << (total.bit_length() - 1), 0
        for row, start, length, _, _ in pieces:
            end = start + length
            while start < end:
                take = min(end - start, self.size - self.used)
                self.put(row, start, start + take)
                start, total = start + take, total - take
                if not self.used and total:
                    self.size = 1 << (total.bit_length() - 1)

    def fill(self, index: BlockIndex, lengths: np.ndarray, names: list) -> None:
        """Place every document of the block once. Copies of a document, which
        have its name, go to other windows as long as anything else is left."""
        unused, seed = np.ones(index.n, bool), 0
        inside: set = set()
        ranked: Iterator[int] = iter(())
        window = -1
        while True:
            if window != self.sequence:    # a new window: neighbours of what it starts with
                last = self.pieces[-1][0] if self.used and self.pieces else -1
                if last < 0:
                    while seed < index.n and not unused[seed]:
                        seed += 1
                    if seed == index.n:
                        return
                    last = seed
                    unused[seed] = False
                    window = self.sequence
                    self.put(seed, 0, int(lengths[seed]))
                    if window != self.sequence:
                        continue
                window, inside = self.sequence, {names[last]}
                left = np.flatnonzero(unused)
                ranked = iter(left[np.argsort(-index.scores(last)[left], kind="stable")])
            row = next((r for r in ranked if names[r] not in inside), None)
            if row is None:
                if not unused.any():
                    return
                row = unused.argmax()
            unused[row] = False
            inside.add(names[row])
            self.put(int(row), 0, int(lengths[row]))


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = 4096, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every token of every document, in one piece or several, placed in
    sequences of at most ``window`` tokens.

    A document's tokens are those of its text (null: none) and then ``end_id``.
    Returns a row per piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``token_ids`` as little-endian unsigned 32-bit integers. Only
    the last window of a shard may be short of tokens; it is cut into sequences
    whose lengths are powers of two, so batches of like lengths need no
    padding. Repeated rows are packed again; an empty table gives no rows.
    """
    docs = docs.select(id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(term_statistics(docs, text_column))
    tables = docs.sparkSession.sparkContext.broadcast(bpe.prepare(tokenizer_json))
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType)]
                          + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
                          + [T.StructField("token_ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.encoder_of(tables.value)
        next_id = TaskContext.get().partitionId() << 32
        block, size = [], 0

        def emit(pieces, keys, ids, bounds):
            rows, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
            at = bounds[rows] + start
            # Pieces lie back to back in one buffer of ids.
            ends = np.concatenate([[0], np.cumsum(length)])
            order = np.repeat(at - ends[:-1], length) + np.arange(ends[-1])
            data = pa.py_buffer(ids[order].astype("<u4"))
            binary = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends * 4), data]).cast(pa.binary())
            return pa.RecordBatch.from_arrays(
                [keys.take(pa.array(rows)), *(pa.array(x) for x in (start, length, np.diff(bounds)[rows], sequence, offset)), binary],
                names=schema.names)

        def packed(block, first_id):
            keys = pa.concat_arrays([b[0] for b in block])
            ids, lengths, terms, words = (np.concatenate([b[i] for b in block]) for i in range(1, 5))
            packer = Packer(window, first_id)
            packer.fill(BlockIndex(terms, np.concatenate([[0], np.cumsum(words)]), shared.value), lengths, keys.to_pylist())
            packer.close()
            return packer.sequence + 1, emit(packer.pieces, keys, ids, np.concatenate([[0], np.cumsum(lengths)]))

        for batch in batches:
            for low, high, data, edges in textvec.slices(batch.column(1)):
                ids, offsets, terms, rows = encoder.encode(data, edges)
                block.append((batch.column(0).slice(low, high - low), np.insert(ids, offsets[1:], end_id),
                              np.diff(offsets) + 1, terms, np.diff(rows)))
                size += len(block[-1][1])
                if size >= BLOCK_TOKENS:
                    next_id, out = packed(block, next_id)
                    block, size = [], 0
                    yield out
        if block:
            yield packed(block, next_id)[1]

    return by_shared_terms(docs, shared, id_column, text_column).mapInArrow(pack, schema)
