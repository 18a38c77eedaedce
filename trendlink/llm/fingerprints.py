"""Document fingerprints that tell how far two versions of a text differ.

A text is cut into short passages at places that its words decide, so an edit
changes only the passages it touches. Hashed passages go into an invertible
Bloom lookup table. Subtracting the tables of two versions cancels what they
share; peeling recovers the digests of the passages that differ. Where peeling
gets stuck, larger tables are tried until it ends.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from trendlink.llm import textvec

CELLS = 12                     # of a stored fingerprint; 16 bytes each
PASSAGE_WORDS = 4              # at most
SLICE_CHARS = 400_000
_FIRST = np.int64(-2**63)


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of each text's passages and the range of digests of each text.
    All bytes belong to a passage. A repeated passage has another digest each
    time, so a text is a set of digests; an empty text has none."""
    digests, sizes = [np.zeros(0, np.uint64)], []
    for _, _, data, bounds in textvec.slices(pa.array(texts, pa.large_string())):
        starts, ends, rows = textvec.word_bounds(data, bounds)
        if not len(data):
            sizes.append(np.zeros(len(bounds) - 1, np.int64))
            continue
        opening = np.zeros(len(starts), bool)
        opening[1:] = (textvec.word_hashes(data, starts, ends) % np.uint64(PASSAGE_WORDS) == 0)[:-1]
        opening[rows[:-1][np.diff(rows) > 0]] = True
        place = np.arange(len(starts))
        opening |= (place - np.maximum.accumulate(np.where(opening, place, 0))) % PASSAGE_WORDS == 0
        opening[rows[:-1][np.diff(rows) > 0]] = False    # the first passage starts with the text
        cuts = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], starts[opening]]))
        row = np.searchsorted(bounds, cuts, side="right") - 1
        found = textvec.RunHash(textvec._CODES[data]).of(cuts, np.append(cuts[1:], len(data)))
        order = np.lexsort((found, row))
        same = np.zeros(len(order), bool)
        same[1:] = (found[order][1:] == found[order][:-1]) & (row[order][1:] == row[order][:-1])
        place = np.arange(len(order))
        times = place - np.maximum.accumulate(np.where(same, 0, place))
        found[order] = np.where(times > 0, textvec.mix(found[order] + times.astype(np.uint64)), found[order])
        digests.append(found)
        sizes.append(np.bincount(row, minlength=len(bounds) - 1))
    return np.concatenate(digests), np.concatenate([[0], *map(np.cumsum, [np.concatenate(sizes or [np.zeros(0, np.int64)])])]).astype(np.int64)


class Tables:
    """One lookup table of ``cells`` cells for each of ``n`` texts. A digest
    lies in one cell of every third; cells hold number, sum and check sum."""

    def __init__(self, n: int, cells: int):
        self.cells = cells
        self.number, self.sum, self.check = np.zeros(n * cells, np.int64), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)

    def add(self, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray | int = 1) -> None:
        signs = np.broadcast_to(np.asarray(signs, np.int64), rows.shape)
        check, third = textvec.mix(digests ^ np.uint64(0x5BD1E995)), self.cells // 3
        factor = signs.view(np.uint64) if signs.flags.c_contiguous else np.ascontiguousarray(signs).view(np.uint64)
        for part in range(3):
            at = rows * self.cells + part * third + ((digests >> np.uint64(21 * part)) % np.uint64(third)).astype(np.int64)
            np.add.at(self.number, at, signs)
            np.add.at(self.sum, at, digests * factor)
            np.add.at(self.check, at, check * factor)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """How many digests each table gives back, and whether nothing is left.
        Empties the tables."""
        found = np.zeros(len(self.number) // self.cells, np.int64)
        while True:
            at = np.flatnonzero(np.abs(self.number) == 1)
            signs = self.number[at]
            digests = self.sum[at] * signs.view(np.uint64)
            pure = textvec.mix(digests ^ np.uint64(0x5BD1E995)) * signs.view(np.uint64) == self.check[at]
            at, signs, digests = at[pure], signs[pure], digests[pure]
            if not len(at):
                break
            rows = at // self.cells
            order = np.lexsort((digests, rows))
            rows, signs, digests = rows[order], signs[order], digests[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])
            rows, signs, digests = rows[new], signs[new], digests[new]
            found += np.bincount(rows, minlength=len(found))
            self.add(rows, digests, -signs)
        left = (self.number != 0) | (self.sum != 0)
        return found, ~left.reshape(-1, self.cells).any(1)


def likeness(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Shared passages of each pair of texts as a share of all their passages;
    1 for two empty texts."""
    sizes = [np.diff(bounds) for _, bounds in (first, second)]
    apart, cells = np.zeros(len(sizes[0]), np.int64), CELLS
    left = np.arange(len(apart))
    while len(left):
        tables = Tables(len(left), cells)
        for (digests, bounds), size, sign in zip((first, second), sizes, (1, -1)):
            inner = np.concatenate([[0], np.cumsum(size[left])])
            at = np.repeat(bounds[left] - inner[:-1], size[left]) + np.arange(inner[-1])
            tables.add(np.repeat(np.arange(len(left)), size[left]), digests[at], sign)
        found, done = tables.peel()
        apart[left[done]] = found[done]
        left, cells = left[~done], cells * 4
    total = sizes[0] + sizes[1]
    return np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0)


def fingerprint(found: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each text's table of ``CELLS`` cells as text; equal texts, equal strings."""
    digests, bounds = found
    tables = Tables(len(bounds) - 1, CELLS)
    tables.add(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), digests)
    cells = np.stack([tables.sum, tables.check << np.uint64(32) | tables.number.astype(np.uint64) & np.uint64(2**32 - 1)], axis=1)
    raw = cells.astype("<u8").tobytes()
    return [base64.b64encode(raw[i:i + CELLS * 16]).decode() for i in range(0, len(raw), CELLS * 16)]


def _ring(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal documents to ranges of ids, in falling order, each followed by a
    copy of the next range's first document; after the last comes the first."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(int(_FIRST))).alias("id"))
    steps = [i / (4 * parts) for i in range(1, 4 * parts)]
    cuts = np.unique(np.array(ids.agg(F.percentile_approx("id", steps, 40 * parts)).first()[0] or [0], np.int64))

    @F.arrow_udf("long")
    def range_of(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, values.to_numpy(zero_copy_only=False)))

    # One id for each range, at most four times the shuffle partitions.
    heads = sorted((r[0], r[1]) for r in ids.groupBy(range_of("id").alias("r")).agg(F.max("id")).collect())
    before = {top: heads[(i + 1) % len(heads)][0] for i, (_, top) in enumerate(heads)}
    tops, homes = np.array(sorted(before), np.int64), np.array([before[t] for t in sorted(before)], np.int64)

    @F.arrow_udf("array<long>")
    def places(values: pa.Array) -> pa.Array:
        values = values.to_numpy(zero_copy_only=False)
        own = np.searchsorted(cuts, values) * 2
        at = np.minimum(np.searchsorted(tops, values), len(tops) - 1)
        return pa.array([[a, homes[i] * 2 + 1] if tops[i] == v else [a] for a, i, v in zip(own, at, values)], pa.list_(pa.int64()))

    order = F.coalesce(F.col(key).cast("long"), F.lit(int(_FIRST)))
    return (docs.select(F.col(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), order.alias("_order"))
            .withColumn("_place", F.explode(places("_order"))).withColumn("_range", F.floor(F.col("_place") / 2))
            .repartition(parts, "_range").sortWithinPartitions("_range", "_place", F.desc("_order"), "text")
            .select("doc_id", "text", (F.col("_place") % 2 == 1).alias("copy")))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the start of the next one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and a version of it whose last third is replaced
    by the start of the next document, by falling integer id (after the last:
    the first).

    Returns a row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the text to
    its edited version and to the next text. Null texts count as empty, rows
    of one id follow each other by text, a null id comes last. An empty table
    gives no rows.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("n_chars", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")],
                           *[T.StructField(c, T.DoubleType()) for c in ("near_edited", "near_next")]])
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)

    def compare(keys: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
        versions = [edited(a, b) for a, b in zip(texts, following)]
        own, new, other = passages(texts), passages(versions), passages(following)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa_type), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([hashlib.sha256(v.encode()).hexdigest() for v in versions]), pa.array(fingerprint(own)), pa.array(fingerprint(new)),
             pa.array(likeness(own, new)), pa.array(likeness(own, other))], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, following, size, last = [], [], [], 0, None
        for batch in batches:
            for key, text, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if last is not None and not last[2]:
                    keys.append(last[0])
                    texts.append(last[1])
                    following.append(text)
                    size += len(last[1])
                    if size >= SLICE_CHARS:
                        yield compare(keys, texts, following)
                        keys, texts, following, size = [], [], [], 0
                last = key, text, copy
        if keys:
            yield compare(keys, texts, following)

    pa_type = to_arrow_type(schema["doc_id"].dataType)
    return _ring(docs, id_column, text_column).mapInArrow(run, schema)
