"""A multiway hyperplane tree over integer vectors, searched by score windows.

Every node has a few split points, and a vector belongs to the subtree of the
nearest one. For each split point the tree stores how near and how far the
vectors of every sibling subtree lie from it. A search for inner products
between two bounds is a search in an annulus: vectors are lifted by one
component to equal length, so that a higher inner product is a shorter
distance. A subtree whose stored range misses the annulus' range, seen from any
split point, holds no match and is not visited; visited leaves are scored
exactly.

Split points come from a sample of ``SAMPLE`` vectors. Every vector is placed
in a leaf, and leaves of any size are held in slices of about ``SLICE`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlink.llm.storage import stored

FAN, MOST_LEVELS = 8, 3
SAMPLE, SLICE, QUERIES = 4096, 16384, 8192
EXACT = 1 << 52                # sums below this are exact in double precision
WINDOWS = "array<struct<positive_id:long,positive_score:long,low:long,high:long>>"


def packed(vectors: np.ndarray) -> pa.Array:
    """One binary value for each row of 64-bit integers."""
    rows, width = vectors.shape
    offsets = np.arange(rows + 1, dtype=np.int32) * np.int32(width * 8)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(vectors, np.int64))])


def unpacked(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.int64).reshape(len(values), -1)


@dataclass
class SplitTree:
    """Split points by level, as (nodes, FAN, components), the common length of
    lifted vectors, and ranges by level, as (nodes, point, subtree, 2)."""
    length: float
    points: list[np.ndarray]
    ranges: list[np.ndarray]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float64)
        return np.hstack([vectors, np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(1, keepdims=True), 0))])

    def distances(self, level: int, node: int, lifted: np.ndarray) -> np.ndarray:
        """Distance to every split point of a node; absent ones are far away."""
        points = self.points[level][node]
        square = (lifted ** 2).sum(1, keepdims=True) + self.length ** 2 - 2 * lifted @ np.nan_to_num(points).T
        return np.where(np.isnan(points[:, 0]), np.inf, np.sqrt(np.maximum(square, 0)))

    def placed(self, vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Send vectors down the tree: level, node, rows there, their distances
        to its split points, and the subtree that each belongs to."""
        waiting = [(0, 0, np.arange(len(vectors)))]
        lifted = self.lifted(vectors)
        while waiting:
            level, node, rows = waiting.pop()
            distances = self.distances(level, node, lifted[rows])
            chosen = distances.argmin(1)
            yield level, node, rows, distances, chosen
            if level + 1 < len(self.points):
                waiting += [(level + 1, node * FAN + j, rows[chosen == j]) for j in np.unique(chosen)]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(vectors), np.int32)
        for level, node, rows, _, chosen in self.placed(vectors):
            if level + 1 == len(self.points):
                leaf[rows] = node * FAN + chosen
        return leaf

    def reached(self, vector: np.ndarray, low: float, high: float) -> list[int]:
        """Leaves that may hold a vector whose inner product with this one lies
        in ``low`` to ``high``."""
        query = np.append(vector.astype(np.float64), 0.0)[None]
        square = float(query[0] @ query[0]) + self.length ** 2
        slack = 1e-6 * (self.length + square ** 0.5)
        outer, inner = (max(square - 2 * score, 0.0) ** 0.5 for score in (low, high))
        nodes = [0]
        for level, ranges in enumerate(self.ranges):
            below = []
            for node in nodes:
                seen = self.distances(level, node, query)[0][:, None]
                near, far = ranges[node][:, :, 0], ranges[node][:, :, 1]
                nearest = np.maximum(seen - outer, inner - seen) - slack
                met = (far >= nearest) & (near <= seen + outer + slack)
                below += [node * FAN + int(j) for j in np.flatnonzero((met | np.isinf(seen)).all(0) & (far > -np.inf).any(0))]
            nodes = below
        return nodes


def split_points(sample: np.ndarray, length: float, levels: int) -> SplitTree:
    """Choose split points that lie far apart, level by level."""
    tree = SplitTree(length, [np.full((FAN ** level, FAN, sample.shape[1] + 1), np.nan) for level in range(levels)], [])
    lifted = tree.lifted(sample)
    waiting = [(0, 0, np.arange(len(sample)))]
    while waiting:
        level, node, rows = waiting.pop()
        points = lifted[rows]
        chosen, distance = [0], ((points - points[0]) ** 2).sum(1)
        while len(chosen) < FAN and distance.max() > 0:
            chosen.append(int(distance.argmax()))
            distance = np.minimum(distance, ((points - points[chosen[-1]]) ** 2).sum(1))
        tree.points[level][node, :len(chosen)] = points[chosen]
        if level + 1 < levels:
            own = tree.distances(level, node, points).argmin(1)
            waiting += [(level + 1, node * FAN + j, rows[own == j]) for j in range(len(chosen))]
    return tree


class VectorIndex:
    """Vectors in the leaves of a split tree.

    ``vectors`` has ``vec_id`` (long), ``label`` and ``vector``, an array of
    long. Rows with a null id, label, vector or component take no part. Of
    rows with one id, the first by label and vector counts. A shorter vector
    counts as padded with zeros. Without a component in any row, ``rows`` is
    None and there is nothing to search.
    """

    def __init__(self, vectors: DataFrame):
        usable = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"), "vector")
                  .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                         & ~F.exists("vector", lambda x: x.isNull()))
                  .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("vec_id", "_row.*"))
        usable = stored(usable, "vectors")
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        count, width, longest = usable.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        self.exact = (longest or 0.0) < EXACT
        levels = 1
        while levels < MOST_LEVELS and FAN ** levels * SLICE < count:
            levels += 1
        order = F.xxhash64("vec_id")
        padded = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector"))))
        self.rows = None
        if not width:
            return
        sample = np.array([r[0] for r in padded.select("vector").orderBy(order).limit(SAMPLE).collect()], np.int64)
        self.tree = tree = split_points(sample, longest ** 0.5, levels)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed(vectors), pa.array(tree.leaves(vectors))],
                                                 names=["vec_id", "label", "vector", "leaf"])

        def extents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            near = [np.full((FAN ** level, FAN, FAN), np.inf) for level in range(levels)]
            far = [np.full((FAN ** level, FAN, FAN), -np.inf) for level in range(levels)]
            for batch in batches:
                for level, node, _, distances, chosen in tree.placed(unpacked(batch.column(0))):
                    for j in np.unique(chosen):
                        own = distances[chosen == j]
                        near[level][node, :, j] = np.minimum(near[level][node, :, j], own.min(0))
                        far[level][node, :, j] = np.maximum(far[level][node, :, j], own.max(0))
            near, far = (np.concatenate([x.ravel() for x in part]) for part in (near, far))
            cell = np.flatnonzero(far > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(near[cell]), pa.array(far[cell])], names=["cell", "near", "far"])

        self.rows = stored(padded.mapInArrow(place, "vec_id long, label string, vector binary, leaf int"), "vector-leaves")
        ends = np.cumsum([FAN ** (level + 2) for level in range(levels)])
        ranges = np.tile([np.inf, -np.inf], (ends[-1], 1))
        for cell, near, far in (self.rows.select("vector").mapInArrow(extents, "cell long, near double, far double")
                                .groupBy("cell").agg(F.min("near"), F.max("far")).collect()):
            ranges[cell] = near, far
        tree.ranges = [part.reshape(-1, FAN, FAN, 2) for part in np.split(ranges, ends[:-1])]
        slices = self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
        # At most FAN ** MOST_LEVELS leaves.
        self.slices = F.broadcast(slices)

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best vectors in every window of every query:
        ``anchor_id``, ``positive_id``, ``positive_score``, ``rank`` from 1,
        ``vec_id``, ``score``.

        ``queries`` are rows of the index with ``windows``, of type
        ``WINDOWS``. Matches have the query's label, or any other one. Higher
        scores come first, then smaller ids; a query does not match itself.
        The query's own leaf is searched first: its ``k``-th match narrows the
        window in which the other leaves are searched.
        """
        first = stored(self._scored(queries, k, same_label), "first-matches")
        bound = first.groupBy("vec_id_", "positive_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") >= k)
        bound = bound.groupBy("vec_id_").agg(F.map_from_entries(F.collect_list(F.struct("positive_id", "score"))).alias("bounds"))
        narrow = F.transform("windows", lambda w: w.withField("low", F.greatest(w.low, F.coalesce(F.element_at("bounds", w.positive_id), w.low))))
        tree = self.tree

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = [tree.reached(vector, min(w["low"] for w in windows), max(w["high"] for w in windows)) if windows else []
                          for vector, windows in zip(unpacked(batch.column("vector")), batch.column("windows").to_pylist())]
                at = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
                rows = batch.drop_columns(["leaf"]).take(pa.array(at))
                yield rows.append_column("leaf", pa.array([leaf for x in leaves for leaf in x], pa.int32()))

        narrowed = (queries.join(bound.withColumnRenamed("vec_id_", "vec_id"), "vec_id", "left")
                    .select("vec_id", "label", "vector", narrow.cast(WINDOWS).alias("windows"), "leaf"))
        routed = narrowed.mapInArrow(route, f"vec_id long, label string, vector binary, windows {WINDOWS}, leaf int")
        return self._scored(stored(routed, "routed-queries"), k, same_label).withColumnRenamed("vec_id_", "anchor_id")

    def _scored(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Score the leaf that each query names and keep the best of each window."""
        groups = -(-max(1, queries.select("vec_id").distinct().count()) // QUERIES)
        spread = lambda n: F.pmod(F.xxhash64("vec_id"), n)
        rows = (self.rows.join(self.slices, "leaf").withColumn("slice", spread(F.col("slices")))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).drop("slices"))
        # Queries are rows of the index: new names tell the two sides apart.
        asked = (queries.select(*[F.col(c).alias(c) for c in queries.columns]).join(self.slices, "leaf")
                 .withColumn("part", spread(F.lit(groups)).cast("int"))
                 .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).drop("slices"))
        exact = self.exact

        def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
            out = [[np.zeros(0, np.int64)] for _ in range(5)]
            if queries.num_rows and rows.num_rows:
                ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                kind = np.float64 if exact else np.int64
                vectors, asked = unpacked(rows["vector"]).astype(kind), unpacked(queries["vector"]).astype(kind)
                columns = [queries[c].to_pylist() for c in ("vec_id", "label", "windows")]
                for at in range(0, len(asked), 64):
                    for scores, query, label, windows in zip(asked[at:at + 64] @ vectors.T, *(c[at:at + 64] for c in columns)):
                        worth = np.flatnonzero(scores >= min((w["low"] for w in windows), default=np.inf))
                        worth = worth[((labels[worth] == label) == same_label) & (ids[worth] != query)]
                        scored, known = scores[worth].astype(np.int64), ids[worth]
                        for w in windows:
                            inside = np.flatnonzero((scored >= w["low"]) & (scored <= w["high"]))
                            inside = inside[np.lexsort((known[inside], -scored[inside]))[:k]]
                            for column, value in zip(out, (np.full(len(inside), query), np.full(len(inside), w["positive_id"]),
                                                           np.full(len(inside), w["positive_score"]), known[inside], scored[inside])):
                                column.append(value)
            return pa.table([pa.array(np.concatenate(x)) for x in out], names=["vec_id_", "positive_id", "positive_score", "vec_id", "score"])

        keys = ["leaf", "slice", "part"]
        found = (asked.groupBy(*keys).cogroup(rows.groupBy(*keys))
                 .applyInArrow(best, "vec_id_ long, positive_id long, positive_score long, vec_id long, score long"))
        order = Window.partitionBy("vec_id_", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
