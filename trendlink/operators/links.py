"""The link graph: edges from link cells, inbound counts and their upsert.

An edge runs from the page holding a ``links`` cell (its row key) to the
target written in the cell value. Targets are opaque strings: no trimming,
case folding or URL resolution. Repeated links and self-links count; empty
targets are dropped since they cannot serve as row keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.functions.cells import cell_to_long
from trendlink.functions.text import decode_utf8
from trendlink.operators.cells import current_cells, merge_cell_writes

LINKS_FAMILY = "links"


def cells_to_edges(cells: DataFrame) -> DataFrame:
    """(source, qualifier, target) from long-form current link cells."""
    return (cells.select(decode_utf8("row_key").alias("source"), "qualifier",
                         decode_utf8("value").alias("target"))
            .where(F.col("target") != ""))


def link_edges(link_rows: DataFrame, family: str = LINKS_FAMILY) -> DataFrame:
    """Edges of the current link store: one per newest ``links`` cell."""
    return cells_to_edges(current_cells(link_rows, family))


def link_edges_with_writes(link_rows: DataFrame, link_cells: DataFrame,
                           family: str = LINKS_FAMILY) -> DataFrame:
    """Edges after applying later long-form writes to the scan."""
    return cells_to_edges(merge_cell_writes(link_rows, link_cells, family))


def backlink_count(edges: DataFrame) -> DataFrame:
    """(target, n): in-degree of every target, counted in cells. A partial
    aggregate absorbs hub targets inside each task before the shuffle."""
    return edges.groupBy("target").agg(F.count(F.lit(1)).alias("n"))


def prior_counts(ref_cells: DataFrame) -> DataFrame:
    """The stored count table as (target, n)."""
    return ref_cells.select(decode_utf8("row_key").alias("target"),
                            cell_to_long("value").alias("n"))


def _tagged_union(edges: DataFrame, prior: DataFrame) -> DataFrame:
    new = edges.select("target", F.lit(1).alias("_new"), F.lit(None).cast("long").alias("_old"))
    old = prior.select("target", F.lit(0).alias("_new"), F.col("n").cast("long").alias("_old"))
    return new.unionByName(old)


def upsert_counts(edges: DataFrame, prior: DataFrame) -> DataFrame:
    """Recounted targets replace their stored rows; other rows stay.

    Counting and merging happen in one hash aggregation over the union of
    edges and prior rows (no join, one shuffle on target).
    """
    agg = _tagged_union(edges, prior).groupBy("target").agg(
        F.sum("_new").alias("_n_new"), F.max("_old").alias("_n_old"))
    return agg.select("target", F.when(F.col("_n_new") > 0, F.col("_n_new"))
                      .otherwise(F.col("_n_old")).cast("long").alias("n"))


def count_changes(edges: DataFrame, prior: DataFrame) -> DataFrame:
    """Fresh counts against stored ones, per target: old_n, new_n and
    status 'added', 'stale', 'changed' or 'same'. One aggregation, no join."""
    agg = _tagged_union(edges, prior).groupBy("target").agg(
        F.sum("_new").alias("_n_new"), F.max("_old").alias("old_n"),
        F.max(1 - F.col("_new")).alias("_has_old"))
    new_n = F.when(F.col("_n_new") > 0, F.col("_n_new").cast("long"))
    has_old = F.col("_has_old") == 1
    status = (F.when(new_n.isNotNull() & ~has_old, "added")
              .when(new_n.isNull(), "stale")
              .when(F.col("old_n").eqNullSafe(new_n), "same")
              .otherwise("changed"))
    return agg.select("target", F.col("old_n").cast("long").alias("old_n"),
                      new_n.alias("new_n"), status.alias("status"))
