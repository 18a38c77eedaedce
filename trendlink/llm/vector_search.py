"""Exact top-k search by inner product over integer vectors, by a
vector-approximation file.

Every component is quantised to one byte, by a grid over the whole table. Only
these cells are scanned: for each query they bound the score of every vector
from below and above. Vectors that ``k`` others surely beat are dropped; exact
vectors are read for the rest alone, highest bound first, until no unread one
can reach the k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlink.llm.split_tree import packed, unpacked
from trendlink.llm.storage import stored

BLOCK_BYTES = 1 << 20          # cells, or exact queries, of one block
SCORES = 1 << 21               # scores held at a time
PAIRS = "query_id long, vec_id long, low long, high long"


@dataclass
class Grid:
    """Lowest value of each component and the number of values in a cell."""
    low: np.ndarray
    step: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors.astype(np.uint64) - self.low.astype(np.uint64)) // self.step.astype(np.uint64)).astype(np.uint8)

    def bounds(self, queries: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest score that each query can have with each row of cells, and
        by how much the true score may exceed it."""
        weights = queries * self.step
        base = queries @ self.low + np.minimum(queries, 0) @ (self.step - 1)
        largest = np.abs(weights.astype(np.float64)).sum(1).max(initial=0) * 255
        # Whole numbers below these limits are exact in floating point.
        kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
        return (weights.astype(kind) @ cells.T.astype(kind)).astype(np.int64) + base[:, None], np.abs(queries) @ (self.step - 1)


def possible_matches(grid: Grid, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, cells: np.ndarray, k: int) -> list[np.ndarray]:
    """Rows of one block that may be among a query's best ``k``: query ids, ids,
    least and greatest possible scores. A query's own id takes no part."""
    out = [[np.zeros(0, np.int64)] for _ in range(4)]
    at_once = max(1, SCORES // max(1, len(ids)))
    for start in range(0, len(queries), at_once):
        lowest, spread = grid.bounds(queries[start:start + at_once], cells)
        for query, low, more in zip(query_ids[start:start + at_once], lowest, spread):
            others = np.flatnonzero(ids != query)
            if len(others) > k:
                kth = np.partition(low[others], len(others) - k)[len(others) - k]
                others = others[low[others] >= kth - more]
                if more == 0:                       # these scores are exact: ties are settled here
                    others = others[np.lexsort((ids[others], -low[others]))[:k]]
            for column, values in zip(out, (np.full(len(others), query), ids[others], low[others], low[others] + more)):
                column.append(values)
    return [np.concatenate(x) for x in out]


def _usable(rows: DataFrame) -> DataFrame:
    return (rows.select(F.col("vec_id").cast("long"), "vector")
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _fit_grid(vectors: DataFrame, width: int) -> Grid:
    """The range of every component over all vectors, in 256 cells."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = unpacked(batch.column(0))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(rows.min(0)), pa.array(rows.max(0))], names=["i", "low", "high"])

    found = vectors.select("vector").mapInArrow(ranges, "i long, low long, high long").groupBy("i").agg(F.min("low"), F.max("high")).collect()
    low, high = np.zeros(width, np.int64), np.zeros(width, np.int64)
    for i, least, most in found:
        low[i], high[i] = least, most
    return Grid(low, ((high.astype(np.uint64) - low.astype(np.uint64)) // np.uint64(256)).astype(np.int64) + 1)


def _packed_rows(rows: DataFrame, width: int) -> DataFrame:
    """Vectors of equal length as one binary value each."""
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)
            yield pa.RecordBatch.from_arrays([batch.column(0), packed(vectors)], names=["vec_id", "vector"])

    return rows.select("vec_id", padded.alias("vector")).mapInArrow(pack, "vec_id long, vector binary")


def scan_cells(vectors: DataFrame, queries: DataFrame, grid: Grid, k: int) -> DataFrame:
    """Scan the cells of all vectors for every query: pairs that can be among
    the best ``k``, with bounds of their score and ``place``, their order by
    upper bound. Both tables have packed vectors. Every block of queries meets
    every block of cells; of the vectors only cells are shuffled."""
    width = len(grid.low)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.ascontiguousarray(grid.cells(unpacked(batch.column(1)))) if batch.num_rows else np.zeros((0, width), np.uint8)
            offsets = np.arange(len(cells) + 1, dtype=np.int32) * np.int32(width)
            column = pa.Array.from_buffers(pa.binary(), len(cells), [None, pa.py_buffer(offsets), pa.py_buffer(cells)])
            yield pa.RecordBatch.from_arrays([batch.column(0), column], names=["vec_id", "cells"])

    def dealt(rows: DataFrame, number: int, own: str, others: int, other: str) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    n_queries, n_vectors = (-(-max(1, rows.count() * width * size) // BLOCK_BYTES) for rows, size in ((queries, 8), (vectors, 1)))
    asked = dealt(queries, n_queries, "q", n_vectors, "v")
    cells = dealt(vectors.mapInArrow(encode, "vec_id long, cells binary"), n_vectors, "v", n_queries, "q")

    def match(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 4
        if asked.num_rows and rows.num_rows:
            block = np.frombuffer(b"".join(rows["cells"].to_pylist()), np.uint8).reshape(rows.num_rows, width)
            found = possible_matches(grid, asked["vec_id"].to_numpy(), unpacked(asked["vector"]), rows["vec_id"].to_numpy(), block, k)
        return pa.table([pa.array(x) for x in found], names=["query_id", "vec_id", "low", "high"])

    pairs = asked.groupBy("q", "v").cogroup(cells.groupBy("q", "v")).applyInArrow(match, PAIRS)
    surest = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("low"), "vec_id"))
    # The k-th best lower bound; with fewer pairs, all may be among the best.
    kth = F.max(F.when(F.col("sure") == k, F.col("low"))).over(Window.partitionBy("query_id"))
    kept = pairs.withColumn("sure", surest).withColumn("kth", kth).where(F.col("kth").isNull() | (F.col("high") >= F.col("kth")))
    order = Window.partitionBy("query_id").orderBy(F.desc("high"), "vec_id")
    return kept.select("query_id", "vec_id", "low", "high", F.row_number().over(order).alias("place"))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, without
    itself: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of long; a shorter one
    counts as padded with zeros, and scores must fit 64 bits. Rows with a null
    id, vector or component take no part. Of rows with one id the least vector
    counts. Equal scores go to the smaller id.
    """
    known, asked = _usable(vectors), _usable(queries)
    # Of equal vectors, only the first k other than the query can be among its best.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    known = stored(known.withColumn("_copy", F.row_number().over(alike)).where(F.col("_copy") <= k + 1).drop("_copy"), "vectors")
    asked = stored(asked, "queries")
    # Without any component, a component of zero stands for all.
    width = max(1, *(t.agg(F.max(F.size("vector"))).first()[0] or 0 for t in (known, asked)))
    cells_of, asked_of = _packed_rows(known, width), _packed_rows(asked, width)
    pairs = stored(scan_cells(cells_of, asked_of, _fit_grid(cells_of, width), k), "possible-matches")

    def read(pairs: DataFrame) -> DataFrame:
        product = F.zip_with("_asked", "vector", lambda x, y: F.coalesce(x * y, F.lit(0).cast("long")))
        return (pairs.join(known, "vec_id").join(asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("_asked")), "query_id")
                .select("query_id", "vec_id", F.aggregate(product, F.lit(0).cast("long"), lambda total, x: total + x).alias("score")))

    first = stored(read(pairs.where(F.col("place") <= k)), "first-matches")
    reached = first.groupBy("query_id").agg(F.min("score").alias("_reached"))
    unread = pairs.where(F.col("place") > k).join(reached, "query_id").where(F.col("high") >= F.col("_reached")).drop("_reached")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(read(unread)).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
