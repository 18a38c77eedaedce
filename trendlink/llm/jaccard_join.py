"""Exact similarity join of documents on word n-grams, as a grouped prefix join.

A document is a set of hashed word n-grams, ordered from rare to frequent. Two
sets that are similar enough share one of their first few n-grams, the prefix.
Documents with equal prefixes and sizes form one group that is joined as one.

Links are wanted only as far as they join classes of documents, so the join
has two passes. The first links members to one central document for each
n-gram, which settles large groups of near copies in linear time. The second
compares what still lies in different classes but shares an n-gram; together
they find every class that comparing all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.llm import textvec
from trendlink.llm.components import connected_components
from trendlink.llm.storage import stored

CELLS = 1 << 21                # n-grams are counted by cell; the order of equally frequent ones is by hash
PARITY_BITS = 2048


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sorted hashes of each text's distinct n-grams of ``words`` words, A-Z in
    lower case, and the range of hashes of each text. A shorter text has one,
    all its words; one without words has none."""
    for low, high, data, bounds in textvec.slices(texts):
        data = textvec.LOWER[data]
        starts, ends, rows = textvec.word_bounds(data, bounds)
        number = np.diff(rows)
        codes = textvec.RunHash(textvec.word_hashes(data, starts, ends) | np.uint64(1))
        grams = np.where(number > 0, np.maximum(number - words + 1, 1), 0)
        inner = np.cumsum(grams) - grams
        row = np.repeat(np.arange(high - low), grams)
        first = np.arange(len(row)) + np.repeat(rows[:-1] - inner, grams)
        hashes = codes.of(first, np.minimum(first + words, rows[1:][row])).view(np.int64)
        order = np.lexsort((hashes, row))
        hashes = hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        yield low, high, hashes[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=high - low))]).astype(np.int64)


def _totals(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A digest of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(textvec.mix(hashes.view(np.uint64)))])
    return textvec.mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _parities(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set, 2,048 bits that tell whether an odd number of its hashes
    fall on them. Two sets differ in at least as many hashes as bits."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    odd = np.bincount(row * PARITY_BITS + (hashes & (PARITY_BITS - 1)), minlength=(len(bounds) - 1) * PARITY_BITS) & 1
    longs = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(bounds), dtype=np.int32) * (PARITY_BITS // 64)), pa.array(longs))


def _frequent(words: int):
    """Task function: n-grams found in several of a batch's distinct sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, found = set(), [np.zeros(0, np.int64)]
            for _, _, hashes, bounds in shingle_sets(batch.column(0), words):
                own = [i for i, d in enumerate(_totals(hashes, bounds).tolist()) if d not in seen and not seen.add(d)]
                mine = np.zeros(len(bounds) - 1, bool)
                mine[own] = True
                found.append(hashes[np.repeat(mine, np.diff(bounds))])
            grams = np.sort(np.concatenate(found))
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
            times = np.diff(np.append(first, len(grams)))
            kept = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(grams[first[kept]]), pa.array(times[kept])], names=["gram", "n"])
    return run


def frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """For each cell of n-grams, how often its n-grams repeat, as eight times
    the binary logarithm. The driver holds one byte a cell, however many
    documents there are."""
    counts = (texts.mapInArrow(_frequent(words), "gram long, n long").groupBy(F.col("gram").bitwiseAND(CELLS - 1).cast("int").alias("cell"))
              .agg(F.least(F.lit(255), 8 * F.log2(F.sum("n"))).cast("short").alias("level")).toArrow())
    levels = np.zeros(CELLS, np.uint8)
    levels[counts["cell"].to_numpy()] = counts["level"].to_numpy()
    return levels


def _prefixes(words: int, percent: int, frequent):
    """Task function: size, digest and prefix of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = frequent.value
        for batch in batches:
            for low, high, hashes, bounds in shingle_sets(batch.column(1), words):
                row = np.repeat(np.arange(high - low), np.diff(bounds))
                ordered = hashes[np.lexsort((hashes, levels[hashes & (CELLS - 1)], row))]
                n = np.diff(bounds)
                length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                chosen = np.arange(len(hashes)) - np.repeat(bounds[:-1], n) < np.repeat(length, n)
                edges = np.concatenate([[0], np.cumsum(length)])
                prefix = ordered[chosen]
                sums = textvec.RunHash(prefix.view(np.uint64) | np.uint64(1)).of(edges[:-1], edges[1:])
                group = textvec.mix(sums + n.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(n), pa.array(_totals(hashes, bounds)), pa.array(group),
                     pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(prefix)), _parities(hashes, bounds)],
                    names=["doc_id", "n", "digest", "group", "prefix", "parity"])
    return run


def _similar(pairs: DataFrame, rows: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose whole sets are similar enough. Pairs whose
    parity bits alone differ too much are dropped before their texts are read."""
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes)) for _, _, hashes, bounds in shingle_sets(texts, words)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    bits = sets.select("doc_id", "n", "parity")
    apart = F.aggregate(F.zip_with("parity_a", "parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    pairs = stored(pairs.distinct().join(bits.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("parity").alias("parity_a")), "a")
                   .join(bits.withColumnRenamed("doc_id", "b"), "b")
                   .where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n"))).select("a", "b").distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    whole = stored(rows.join(wanted, "doc_id").select("doc_id", shingles("text").alias("set")), "sets")
    both = (pairs.join(whole.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(whole.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b")
            .select("a", "b", F.size("set_a").alias("m"), F.size("set_b").alias("n"), F.size(F.array_intersect("set_a", "set_b")).alias("shared")))
    return both.where(100 * F.col("shared") >= percent * (F.col("m") + F.col("n") - F.col("shared"))).select("a", "b")


def similarity_classes(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``percent`` per
    cent or more between their sets of ``words``-word n-grams.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the least id that
    links reach, for every row; repeated rows are returned again. A text
    without words has no n-grams and no links. Rows with a null id are their
    own class, null. Ids must be unique but for repeated rows.
    """
    spark, kind = docs.sparkSession, docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    # The levels only order n-grams: any order gives the same classes.
    frequent = spark.sparkContext.broadcast(frequency_levels(rows.select("text"), words))
    sets = stored(rows.mapInArrow(_prefixes(words, percent, frequent), f"doc_id {kind}, n long, digest long, group long, prefix array<long>, parity array<long>"), "prefixes")

    filled = sets.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    distinct = stored(filled.groupBy("n", "digest", "group").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    heads = distinct.groupBy("group").agg(F.min("doc_id").alias("head"))
    distinct = stored(distinct.join(heads, "group").select("n", "digest", "doc_id", "head"), "groups")
    leading = stored(filled.select("doc_id", "n", "prefix").join(distinct.where(F.col("doc_id") == F.col("head")).select("doc_id"), "doc_id")
                     .select(F.col("doc_id").alias("head"), F.col("n").cast("int").alias("n"), "prefix"), "group-prefixes")
    grams = leading.select("head", "n", F.posexplode("prefix").alias("place", "gram"))

    def near(n: str, place: str, other_n: str, other_place: str):
        """Sizes and what follows a shared n-gram still allow enough overlap."""
        sizes = F.col(n) + F.col(other_n)
        rest = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
        return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & ((100 + percent) * rest >= percent * sizes)

    # First pass. Where an n-gram stands earliest, a document has fewest rare ones: it is the most central.
    # Most n-grams occur once: they are counted alone, and hubs are sought among the others.
    common = grams.groupBy("gram").agg(F.count("*").alias("members")).where(F.col("members") > 1).select("gram")
    shared = stored(grams.join(common, "gram"), "shared-grams")
    centres = (shared.groupBy("gram").agg(F.min(F.struct("place", "head", "n")).alias("hub"))
               .select("gram", F.col("hub.head").alias("hub"), F.col("hub.n").alias("hub_n"), F.col("hub.place").alias("hub_place")))
    to_hub = shared.join(centres, "gram").where((F.col("head") != F.col("hub")) & near("n", "place", "hub_n", "hub_place")).select(F.col("head").alias("a"), F.col("hub").alias("b"))
    in_group = distinct.where(F.col("doc_id") != F.col("head")).select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    links = stored(_similar(to_hub.unionByName(in_group), rows, sets, words, percent), "links")
    classes = connected_components(links)

    # Second pass: n-grams whose documents lie in more than one class.
    labelled = stored(distinct.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                      .select("doc_id", "head", F.coalesce("component", "doc_id").alias("label")), "labels")
    spans = labelled.groupBy("head").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    mixed = (shared.select("gram", "head").join(spans, "head").groupBy("gram").agg(F.min("low").alias("low"), F.max("high").alias("high"))
             .where(F.col("low") < F.col("high")).select("gram"))
    lone = spans.where(F.col("low") < F.col("high")).select("head")
    open_ = (shared.select("gram", "head", "n", "place").join(mixed, "gram")
             .unionByName(grams.join(lone, "head").select("gram", "head", "n", "place")).distinct())
    members = stored(open_.join(labelled, "head"), "members")
    main = (members.groupBy("gram", "label").agg(F.count("*").alias("size")).groupBy("gram")
            .agg(F.max_by("label", "size").alias("main")))
    # Documents outside the gram's largest class meet all others; inside it there is nothing to find.
    few = members.join(main, "gram").where(F.col("label") != F.col("main")).select(
        "gram", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"), F.col("label").alias("label_a"), "main")
    all_ = members.select("gram", F.col("doc_id").alias("b"), "n", "place", "label")
    rest = (few.join(all_, "gram").where((F.col("label_a") != F.col("label")) & ((F.col("label") == F.col("main")) | (F.col("a") < F.col("b")))
                                         & near("n_a", "place_a", "n", "place")).select("a", "b"))
    more = _similar(rest, rows, sets, words, percent)
    classes = connected_components(links.unionByName(more))

    final = (distinct.select("n", "digest", "doc_id").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("n", "digest", F.coalesce("component", "doc_id").alias("component_id")))
    return (sets.select("doc_id", "n", "digest").join(final, ["n", "digest"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
