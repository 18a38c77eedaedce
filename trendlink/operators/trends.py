"""Per-batch word trends and the keyed trend table they maintain.

A batch is an epoch-aligned slice of ``batch_seconds`` of record time. Counts
start from zero in every batch. The trend table is what repeated upserts of
each batch's top k leave behind: every word that ever ranked, with its count
from the last batch in which it ranked; a word that drops out keeps its row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.functions.cells import cell_to_long
from trendlink.functions.text import ASCII_WORD, decode_utf8
from trendlink.operators.ranking import top_k_per_group
from trendlink.operators.records import distinct_records, select_topics, with_batch_id
from trendlink.operators.tokens import count_words, explode_words, min_length


def topic_words(records: DataFrame, topics: Iterable[str] | None, batch_seconds: int | None = 2,
                pattern: str = ASCII_WORD, stop_word_length: int = 0,
                extra: Iterable[str] = ()) -> DataFrame:
    """Word occurrences of the distinct records of ``topics``: one row per
    occurrence with ``batch_id`` (when ``batch_seconds`` is set) and ``word``.

    Topic filter and column pruning happen before the de-duplication shuffle,
    so only the body and the record key of wanted topics are moved.
    """
    if topics is not None:
        records = select_topics(records, topics)
    extra = list(extra)
    recs = distinct_records(records, ["timestamp", "value", *extra])
    keep = list(extra)
    if batch_seconds:
        recs = with_batch_id(recs, batch_seconds)
        keep = ["batch_id", *keep]
    tokens = explode_words(recs, keep, pattern=pattern)
    return min_length(tokens, stop_word_length)


def batch_word_counts(tokens: DataFrame) -> DataFrame:
    """(batch_id, word, n): occurrences per batch, never cumulative."""
    return count_words(tokens, by=["batch_id"])


def batch_top_k(counts: DataFrame, k: int = 10, group: Iterable[str] = ("batch_id",),
                tie: str = "word") -> DataFrame:
    """The k most frequent words of every batch, ties by word ascending.

    A batch without words has no counts and so no rows."""
    return top_k_per_group(counts, list(group), k, score="n", tie=tie)


def prior_trend_table(trend_cells: DataFrame, table_name: str) -> DataFrame:
    """The stored trend table as (word, n): row key as UTF-8, value as a
    big-endian signed integer of whatever width it was written with."""
    return (trend_cells.where(F.col("table_name") == table_name)
            .select(decode_utf8("row_key").alias("word"), cell_to_long("value").alias("n")))


def upsert_trend_table(ranked: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Apply per-batch top-k rows, in batch order, over a prior table.

    ``ranked`` holds (batch_id, word, n); ``prior`` holds (word, n). Each
    ranked row replaces its word's row - it never adds to it - and no row is
    deleted, so the result per word is the row of its latest ranked batch, or
    the prior row (batch_id null) if it never ranked.

    Expressed as one hash aggregation over the union instead of a join:
    prior rows carry batch_id null and lose to any ranked row. All buffers are
    fixed-width, so it stays a partial + final ``HashAggregate``.
    """
    rows = ranked.select("word", F.col("n").cast("long").alias("n"),
                         F.col("batch_id").cast("long").alias("batch_id"))
    if prior is not None:
        rows = rows.unionByName(prior.select(
            "word", F.col("n").cast("long").alias("n"),
            F.lit(None).cast("long").alias("batch_id")))
    order = F.coalesce(F.col("batch_id"), F.lit(-(2 ** 62)))
    # Ties within one batch cannot happen for ranked rows (one row per word and
    # batch); for prior rows whose keys decode to the same word, prefer the
    # larger count so the result is deterministic.
    return rows.groupBy("word").agg(
        F.max_by("n", order).alias("_n_by_batch"),
        F.max("batch_id").alias("batch_id"),
        F.max(F.when(F.col("batch_id").isNull(), F.col("n"))).alias("_prior_n"),
    ).select(
        "word",
        F.when(F.col("batch_id").isNull(), F.col("_prior_n"))
        .otherwise(F.col("_n_by_batch")).alias("n"),
        "batch_id",
    )
