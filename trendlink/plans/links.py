"""Reports over the link store and its link graph.

Edges come from the newest ``links`` cell of each (page, qualifier) of the
full scan, chosen inside each scanned row without a shuffle. Every function
takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlink.functions.cells import long_to_cell, text_to_cell
from trendlink.functions.text import ascii_words_of_bytes, decode_utf8, is_valid_utf8
from trendlink.functions.urls import has_scheme, is_padded, resolve_url, site_of, url_host
from trendlink.operators.cells import current_cells, merge_cell_writes
from trendlink.operators.cells import unnest_cells as _unnest
from trendlink.operators.cocitation import co_linked_pairs, most_related
from trendlink.operators.history import validity_intervals
from trendlink.operators.links import (backlink_count as _backlink_count, count_changes,
                                       link_edges, link_edges_with_writes, prior_counts)
from trendlink.operators.ranking import numbered, place_in_group, top_k
from trendlink.session import scratch_path
from trendlink.sources.tables import link_cells, link_rows, ref_cells
from trendlink.streaming.backlinks_job import run_backlinks_job


def edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_edges(link_rows(spark, base_dir))


def unnest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide scan in long form: one row per cell, all versions."""
    return _unnest(link_rows(spark, base_dir))


def latest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of every (row_key, family, qualifier) of the scan."""
    return current_cells(link_rows(spark, base_dir))


def reverse_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """(source, qualifier, target): the edge list of the current link cells."""
    return edges(spark, base_dir).select("source", "qualifier", "target")


def backlink_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """(target, n): in-degree of every target, counted in link cells."""
    return _backlink_count(edges(spark, base_dir))


def backlinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reference-count table after recounting: fresh counts replace
    stored ones, targets not recounted keep their stored count."""
    return run_backlinks_job(spark, link_rows(spark, base_dir), scratch_path(spark, "backlinks"), version=0,
                             prior=prior_counts(ref_cells(spark, base_dir)))


def backlinks_with_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-degrees after applying the later long-form writes to the scan."""
    e = link_edges_with_writes(link_rows(spark, base_dir), link_cells(spark, base_dir))
    return _backlink_count(e)


def link_store_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The link store's current cells after applying the long-form writes,
    written as a new table version and read back."""
    merged = merge_cell_writes(link_rows(spark, base_dir), link_cells(spark, base_dir))
    path = f"{scratch_path(spark, 'link-store')}/table_version=0"
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def link_cell_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current link cells whose target is unusable as a row key or is not an
    absolute URL, with the first reason that applies."""
    cells = current_cells(link_rows(spark, base_dir), "links")
    text = decode_utf8("value")
    reason = (F.when(F.octet_length("value") == 0, "empty")
              .when(~is_valid_utf8("value"), "invalid_utf8")
              .when(is_padded(text), "padded")
              .when(~has_scheme(text), "no_scheme"))
    return (cells.select(decode_utf8("row_key").alias("source"), "qualifier", "version", "value",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def counts_to_cells_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fresh in-degrees as cells of the reference-count table; a count that
    does not fit 32 signed bits fails the job."""
    counts = _backlink_count(edges(spark, base_dir))
    return counts.select(text_to_cell("target").alias("row_key"), F.lit("refCount").alias("family"),
                         F.lit("count").alias("qualifier"), long_to_cell("n").alias("value"))


def backlink_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fresh in-degrees against the stored table: added, stale, changed, same."""
    return count_changes(edges(spark, base_dir), prior_counts(ref_cells(spark, base_dir)))


def distinct_source_backlinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """(target, n_links, n_pages): link cells and distinct linking pages.

    Distinct pages are counted in two aggregation steps (per target and
    source, then per target), so a hub target's sources are spread over
    many tasks before the final, partially aggregated count."""
    pairs = edges(spark, base_dir).groupBy("target", "source").agg(F.count(F.lit(1)).alias("c"))
    return pairs.groupBy("target").agg(F.sum("c").alias("n_links"),
                                       F.count(F.lit(1)).alias("n_pages"))


def approx_distinct_linkers(spark: SparkSession, base_dir: str) -> DataFrame:
    """(target, est): distinct linking pages per target. Computed exactly by
    the two-step aggregation above, which is within any error bound."""
    d = distinct_source_backlinks(spark, base_dir)
    return d.select("target", F.col("n_pages").cast("double").alias("est"))


def out_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """(source, n_links, n_targets) for every scanned page, zero when it has
    no links. Row-local: the scan's rows are unique pages, so the counts are
    taken inside each row's cell array with no shuffle."""
    from trendlink.operators.cells import newest_cells_in_row

    rows = link_rows(spark, base_dir)
    targets = F.filter(F.transform(newest_cells_in_row("cells", "links"),
                                   lambda c: decode_utf8(c["value"])),
                       lambda t: t != "")
    return rows.select(decode_utf8("row_key").alias("source"),
                       F.size(targets).cast("long").alias("n_links"),
                       F.size(F.array_distinct(targets)).cast("long").alias("n_targets"))


def _host_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return edges(spark, base_dir).select(
        "source", "target", url_host("source").alias("source_host"),
        url_host("target").alias("target_host"))


def host_backlinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target host: links, links from other hosts, distinct source pages."""
    e = _host_edges(spark, base_dir).where(F.col("target_host").isNotNull())
    external = (~F.col("source_host").eqNullSafe(F.col("target_host"))).cast("long")
    per_source = e.groupBy("target_host", "source").agg(
        F.count(F.lit(1)).alias("c"), F.sum(external).alias("x"))
    return per_source.groupBy(F.col("target_host").alias("host")).agg(
        F.sum("c").alias("n_links"), F.sum("x").alias("n_external"),
        F.count(F.lit(1)).alias("n_pages"))


def host_link_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted host-to-host graph: edges and distinct source pages per pair."""
    e = _host_edges(spark, base_dir).where(
        F.col("source_host").isNotNull() & F.col("target_host").isNotNull())
    per_source = e.groupBy("source_host", "target_host", "source").agg(F.count(F.lit(1)).alias("c"))
    return per_source.groupBy("source_host", "target_host").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_pages"))


def anchor_text_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of the anchor texts of the links to each target.

    A link's anchor text sits in the same row as the link (family
    ``anchors``, same qualifier), so links and anchors are paired inside each
    row: no join, no shuffle until the final count."""
    from trendlink.operators.cells import newest_cells_in_row

    rows = link_rows(spark, base_dir)
    newest = newest_cells_in_row(F.filter("cells", lambda c: c["family"].isin("links", "anchors")))
    anchors = F.map_from_entries(F.transform(
        F.filter(newest, lambda c: (c["family"] == "anchors") & c["qualifier"].isNotNull()),
        lambda c: F.struct(c["qualifier"], c["value"])))
    links = F.filter(newest, lambda c: c["family"] == "links")
    pairs = rows.select(decode_utf8("row_key").alias("source"),
                        F.inline(F.transform(links, lambda c: F.struct(
                            decode_utf8(c["value"]).alias("target"),
                            F.element_at(anchors, c["qualifier"]).alias("anchor")))))
    words = (pairs.where((F.col("target") != "") & F.col("anchor").isNotNull())
             .select("target", "source", F.explode(ascii_words_of_bytes("anchor")).alias("word")))
    per_source = words.groupBy("target", "word", "source").agg(F.count(F.lit(1)).alias("c"))
    return per_source.groupBy("target", "word").agg(F.sum("c").alias("n"),
                                                    F.count(F.lit(1)).alias("n_pages"))


def _crawled_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_rows(spark, base_dir).select(decode_utf8("row_key").alias("page"))


def dangling_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets no scanned page's row key equals, with links and distinct
    linking pages. An anti join on the target: Spark broadcasts the page
    side only when its measured size allows, else it sort-merges."""
    counts = distinct_source_backlinks(spark, base_dir).select(
        "target", F.col("n_links").alias("n"), "n_pages")
    pages = _crawled_pages(spark, base_dir).select(F.col("page").alias("target"))
    return counts.join(pages, "target", "left_anti")


def orphan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scanned pages that no edge points at, with their out-link count."""
    deg = out_degree(spark, base_dir).select(F.col("source").alias("page"),
                                             F.col("n_links").alias("n_out"))
    targets = edges(spark, base_dir).select(F.col("target").alias("page")).distinct()
    return deg.join(targets, "page", "left_anti")


def indegree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """(n, targets): how many targets have each in-degree."""
    return (_backlink_count(edges(spark, base_dir)).groupBy("n")
            .agg(F.count(F.lit(1)).alias("targets")))


def top_backlinked_targets(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most linked targets, ties by target ascending."""
    counts = _backlink_count(edges(spark, base_dir))
    return top_k(counts, k, score="n", tie="target").select(
        F.col("rank").cast("int").alias("rank"), "target", "n")


def reciprocal_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of distinct pages linking each other, with edge counts each way.

    Each edge is keyed by its unordered pair (smaller string first) and the
    two directions are counted in one aggregation - no self-join."""
    e = edges(spark, base_dir).where(F.col("source") != F.col("target"))
    a = F.least("source", "target")
    b = F.greatest("source", "target")
    forward = (F.col("source") < F.col("target")).cast("long")
    pairs = e.groupBy(a.alias("page_a"), b.alias("page_b")).agg(
        F.sum(forward).alias("n_ab"), F.sum(1 - forward).alias("n_ba"))
    return pairs.where((F.col("n_ab") > 0) & (F.col("n_ba") > 0))


def _current_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest link cells (row_key, qualifier, value) without a null in them."""
    whole = lambda c: (c["family"] == "links") & c["qualifier"].isNotNull() & c["version"].isNotNull() & c["value"].isNotNull()
    rows = link_rows(spark, base_dir).withColumn("cells", F.filter("cells", whole))
    return current_cells(rows, "links").select("row_key", "qualifier", "value")


def related_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """(page, rank, related, common, similarity): for every crawled page up to
    10 pages that the same pages link to, by Jaccard similarity of the linking
    pages; at least two must link to both."""
    links = _current_links(spark, base_dir).select(F.col("row_key").alias("source"), F.col("value").alias("target"))
    pages = link_rows(spark, base_dir).select(F.col("row_key").alias("target"))
    return most_related(co_linked_pairs(links.where(F.col("source") != F.col("target")).distinct().join(pages, "target", "left_semi")))


def _resolved(links: DataFrame) -> DataFrame:
    """Add ``target``, the absolute web address of each link's value; links
    without one are left out."""
    written = F.regexp_replace(decode_utf8("value"), r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z", "")
    return (links.withColumn("_written", written).where(F.col("_written") != "").withColumn("_page", decode_utf8("row_key"))
            .withColumn("target", resolve_url("_page", "_written")).where(F.col("target").isNotNull()).drop("_written", "_page"))


def resolved_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """(row_key, qualifier, target, crawled): the absolute URL that each link
    leads to, and whether that page is in the store. Links that lead to no web
    page, such as ``mailto:``, are left out."""
    links = _resolved(_current_links(spark, base_dir)).select("row_key", "qualifier", "target")
    pages = link_rows(spark, base_dir).select(decode_utf8("row_key").alias("target")).distinct().withColumn("_known", F.lit(True))
    return links.join(pages, "target", "left").select("row_key", "qualifier", "target", F.coalesce("_known", F.lit(False)).alias("crawled"))


def link_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """(row_key, qualifier, value, valid_from, valid_to, writes): what every
    link cell held and when, from the scan's versions and the later writes."""
    cells = _unnest(link_rows(spark, base_dir)).withColumn("source", F.lit(0)).unionByName(
        link_cells(spark, base_dir).withColumn("source", F.lit(1)))
    writes = cells.where((F.col("family") == "links") & F.col("row_key").isNotNull() & F.col("qualifier").isNotNull()
                         & F.col("version").isNotNull() & F.col("value").isNotNull())
    return validity_intervals(writes.drop("family"), ["row_key", "qualifier"])


def _store_now(spark: SparkSession, base_dir: str, family: str | None = None) -> DataFrame:
    """Current cells of the link store after the later writes; cells with a
    null in them are ignored. Anchor texts stay behind."""
    whole = lambda c: c["family"].isNotNull() & c["qualifier"].isNotNull() & c["version"].isNotNull() & c["value"].isNotNull()
    slim = lambda c: c.withField("value", F.when(c["family"] != "anchors", c["value"]))
    rows = link_rows(spark, base_dir).withColumn("cells", F.transform(F.filter("cells", whole), slim))
    return merge_cell_writes(rows, link_cells(spark, base_dir).dropna(), family)


def _known_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_rows(spark, base_dir).select("row_key").union(link_cells(spark, base_dir).select("row_key")).distinct()


def page_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """(row_key, title, lang, last_crawl, out_links, in_links) of every page in
    the store, after the later writes. Links are counted in cells."""
    cells = _store_now(spark, base_dir)
    is_link = F.col("family") == "links"
    meta = lambda name: F.max(F.when((F.col("family") == "meta") & (F.col("qualifier") == name), decode_utf8("value"))).alias(name)
    own = cells.groupBy("row_key").agg(meta("title"), meta("lang"), F.max("version").alias("last_crawl"), F.count(F.when(is_link, 1)).alias("out_links"))
    linked = cells.where(is_link).groupBy(F.col("value").alias("row_key")).agg(F.count(F.lit(1)).alias("in_links"))
    return (_known_pages(spark, base_dir).join(own, "row_key", "left").join(linked, "row_key", "left")
            .fillna(0, ["out_links", "in_links"]))


def crawl_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    """(url, host, pages, turn, position): linked pages that were never crawled,
    in the order to crawl them. Hosts take turns, each with its most linked page
    first; ``pages`` is the number of pages that link to it."""
    links = _resolved(_store_now(spark, base_dir, "links")).select(F.col("target").alias("url"), "row_key").distinct()
    known = _known_pages(spark, base_dir).select(decode_utf8("row_key").alias("url"))
    wanted = (links.groupBy("url").agg(F.count(F.lit(1)).alias("pages")).join(known, "url", "left_anti")
              .select("url", site_of("url").alias("host"), "pages"))
    most_linked = [F.desc("pages"), F.asc("url")]
    queue = numbered(place_in_group(wanted, ["host"], most_linked, "turn"), [F.asc("turn"), *most_linked], "position")
    return queue.select("url", "host", "pages", "turn", "position")
