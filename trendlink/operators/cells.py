"""Operators on the wide-column link store.

A full scan returns one row per page with all its cells in an array; the
page's row key is unique. Anything that only looks inside one row - picking
a family, keeping the newest version of each cell - is therefore done on the
array with higher-order functions, in the scan's own tasks, with no shuffle.
Only merging in long-form writes (which may touch any row) needs a grouped
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]


def unnest_cells(link_rows: DataFrame) -> DataFrame:
    """Wide rows to long form: one row per cell, values unchanged."""
    return link_rows.select("row_key", F.inline("cells")).select(*CELL_COLUMNS)


def newest_cells_in_row(cells, family: str | None = None):
    """The newest version of each (family, qualifier) inside one row's array.

    Keeps only ``family`` when given. Sorting the structs orders them by
    family, qualifier, then version ascending; an element is the newest of
    its cell when the next element belongs to another cell. The sorted array
    is paired with itself shifted by one (``zip_with``), so each row costs one
    sort, not one per element.
    """
    arr = cells if not isinstance(cells, str) else F.col(cells)
    if family is not None:
        arr = F.filter(arr, lambda c: c["family"] == F.lit(family))
    srt = F.sort_array(arr)
    following = F.slice(srt, 2, F.greatest(F.size(srt), F.lit(1)))
    tagged = F.zip_with(srt, following, lambda c, nxt: F.struct(
        c.alias("cell"),
        (nxt.isNull() | ~(nxt["family"].eqNullSafe(c["family"])
                          & nxt["qualifier"].eqNullSafe(c["qualifier"]))).alias("newest")))
    return F.transform(F.filter(tagged, lambda t: t["newest"]), lambda t: t["cell"])


def current_cells(link_rows: DataFrame, family: str | None = None) -> DataFrame:
    """Newest version of every cell of the scan (optionally of one family),
    in long form. Row-local: no shuffle."""
    return (link_rows
            .select("row_key", F.inline(newest_cells_in_row("cells", family)))
            .select(*CELL_COLUMNS))


def merge_cell_writes(link_rows: DataFrame, link_cells: DataFrame,
                      family: str | None = None) -> DataFrame:
    """Apply long-form writes to the scanned store: per (row_key, family,
    qualifier) the highest version wins, and on equal versions the write
    wins over the scan. Repeated writes count once. Nothing is deleted.

    One shuffle on the cell key. Each row of the scan is first reduced to its
    newest cells, so old versions never travel.
    """
    scanned = current_cells(link_rows, family).withColumn("_src", F.lit(0))
    writes = link_cells.select(*CELL_COLUMNS)
    if family is not None:
        writes = writes.where(F.col("family") == family)
    writes = writes.withColumn("_src", F.lit(1))
    both = scanned.unionByName(writes)
    best = both.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("version", "_src", "value")).alias("_best"))
    return best.select("row_key", "family", "qualifier",
                       F.col("_best.version").alias("version"),
                       F.col("_best.value").alias("value"))
