"""Mixing documents of overlapping sources to target sizes.

Documents with the same set of sources form one pattern. A min-cost flow sends
the patterns' words to the sources' targets; each further repetition of a
pattern costs more than the one before, so repeats are spread thinly. Within a
pattern, documents are picked in a seeded order.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 256


def capped_shares(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Split ``total`` by weight so that no key gets over ``most`` times its
    size; what is cut off is shared again by weight among the others."""
    share, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(total)
    while open_ and left > 0:
        weight = sum(weights[k] for k in open_)
        full = [k for k in open_ if left * weights[k] / weight >= most * sizes[k]]
        if not full:
            return share | {k: left * weights[k] / weight for k in open_}
        for k in full:
            share[k] = float(most * sizes[k])
        open_ -= set(full)
        left = total - sum(share.values())
    return share


def route(patterns: dict[tuple, int], targets: dict, repeats: int) -> dict[tuple, int]:
    """Words to take from each pattern so that the sources' targets are met at
    least cost: successive shortest paths over patterns and sources. The n-th
    copy of a word costs n - 1."""
    arcs: list[list[int]] = []     # end, capacity, cost; the reverse arc is next to it
    out: list[list[int]] = [[] for _ in range(2 + len(patterns) + len(targets))]

    def arc(a: int, b: int, capacity: int, cost: int) -> int:
        out[a].append(len(arcs))
        arcs.append([b, capacity, cost])
        out[b].append(len(arcs))
        arcs.append([a, 0, -cost])
        return len(arcs) - 2

    sources = {s: 2 + len(patterns) + i for i, s in enumerate(targets)}
    tiers = {}
    for i, (members, size) in enumerate(patterns.items()):
        tiers[members] = [arc(0, 2 + i, size, n) for n in range(repeats)]
        for s in members:
            arc(2 + i, sources[s], size * repeats, 0)
    for s, node in sources.items():
        arc(node, 1, round(targets[s]), 0)
    height = [0] * len(out)        # keeps reduced costs at or above 0
    while True:
        far, back = [math.inf] * len(out), [-1] * len(out)
        far[0], queue = 0, [(0, 0)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for i in out[a]:
                b, capacity, cost = arcs[i]
                if capacity > 0 and (to := d + cost + height[a] - height[b]) < far[b]:
                    far[b], back[b] = to, i
                    heapq.heappush(queue, (to, b))
        if far[1] == math.inf:
            break
        height = [h + (f if f < math.inf else 0) for h, f in zip(height, far)]
        path, node = [], 1
        while node:
            path.append(back[node])
            node = arcs[back[node] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow
    return {members: sum(arcs[i ^ 1][1] for i in own) for members, own in tiers.items()}


def cut_points(counts: pd.DataFrame) -> pd.DataFrame:
    """For one pattern: how many buckets of each size class to take once more.
    From long documents to short ones, each class takes its share of what is
    still open, so short documents even out what long ones missed."""
    still, whole, rows = float(counts["rest"].iloc[0]), float(counts["words"].sum()), []
    for size_class, own in sorted(counts.groupby("size_class"), reverse=True):
        own = own.sort_values("bucket")
        sums = own["words"].cumsum().to_numpy(float)
        want = still * sums[-1] / whole if whole else 0.0
        after = int(abs(sums - want).argmin())
        taken = 0.0 if want < abs(sums[after] - want) else sums[after]
        rows.append((own["pattern"].iloc[0], size_class, int(own["bucket"].iloc[after]) + 1 if taken else 0))
        still, whole = still - taken, whole - sums[-1]
    return pd.DataFrame(rows, columns=["pattern", "size_class", "cut"])


def mix_sources(docs: DataFrame, targets: dict, size: str, sources: str, key: str, seed: int = 0,
                repeats: int = 2) -> DataFrame:
    """Add ``copies``, from 0 to ``repeats``: how often the mix takes each row.

    ``size`` names an integer column, ``sources`` an array of source names
    (null elements are a source too), ``targets`` the words wanted from each
    source. Rows equal in ``key``, sources and size share their fate. Each
    source's words come as near to its target as its documents allow. One
    number per set of sources passes through the Spark driver. An empty table
    stays empty.
    """
    members = F.array_sort(F.array_distinct(sources))
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(BUCKETS)).cast("int")
    keyed = docs.withColumns({"_pattern": F.to_json(F.struct(members.alias("s")), {"ignoreNullFields": "false"}),
                              "_class": F.when(F.col(size) > 0, F.floor(F.log2(F.col(size).cast("double")))).otherwise(-1).cast("int"),
                              "_draw": draw})
    grouped = (keyed.groupBy("_pattern", "_class", "_draw").agg(F.sum(size).alias("words"), F.first(members).alias("members")))
    patterns = {r[0]: (tuple(r[1]), r[2]) for r in grouped.groupBy("_pattern").agg(F.first("members"), F.sum("words")).collect()}
    if not patterns:
        return docs.withColumn("copies", F.lit(0))
    flow = route({m: int(n or 0) for m, n in patterns.values()}, targets, repeats)
    plan = [(p, min(repeats, flow[m] // n) if n else 0, float(flow[m] % n) if n else 0.0) for p, (m, n) in patterns.items()]
    plan = docs.sparkSession.createDataFrame(plan, "pattern string, whole long, rest double")
    cuts = (grouped.select(F.col("_pattern").alias("pattern"), F.col("_class").alias("size_class"), F.col("_draw").alias("bucket"), "words")
            .join(F.broadcast(plan), "pattern").groupBy("pattern")
            .applyInPandas(cut_points, "pattern string, size_class int, cut int")
            .join(F.broadcast(plan), "pattern").select(F.col("pattern").alias("_pattern"), F.col("size_class").alias("_class"), "whole", "cut"))
    # At most 64 size classes for each pattern, whose number has passed through the driver above.
    return (keyed.join(F.broadcast(cuts), ["_pattern", "_class"], "left")
            .withColumn("copies", (F.col("whole") + (F.col("_draw") < F.col("cut")).cast("int")).cast("int"))
            .select(*[docs[c] for c in docs.columns], "copies"))


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: dict, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict:
    """Targets of sources that weigh ``weights`` in turn, by name, null last:
    ``share`` times all words, none over ``most`` times its source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    return capped_shares(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, share * sum(sizes.values()), most)
