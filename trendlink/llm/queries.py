"""Corpus reports over the stored tables of a folder, one function each. Every
one reads its whole tables and returns a row per document, piece or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlink.llm.fingerprints import fingerprint_edits
from trendlink.llm.jaccard_join import similarity_classes
from trendlink.llm.language_id import fit_language_model, identify_language
from trendlink.llm.license_scan import license_notices
from trendlink.llm.mixing import mix_sources, weighted_targets, word_count
from trendlink.llm.packing import pack_documents
from trendlink.llm.quality import fit_quality_model, score_quality
from trendlink.llm.storage import stored
from trendlink.llm.substring_dedup import remove_repeats
from trendlink.llm.token_counts import count_tokens, read_tokenizer
from trendlink.llm.vector_search import exact_top_k


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, flagged above 2,048 tokens."""
    return count_tokens(_table(spark, base_dir, "documents"), _tokenizer())


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each token of every document lies in training sequences of 4,096
    tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, base_dir, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _held_out() -> Column:
    """A fifth of all documents, by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document by its text alone, learned from the labelled
    documents that are not held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~_held_out() & F.col("lang").isNotNull()))
    return identify_language(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by its text alone, learned from the labelled
    documents that are not held out; 1 from a score of 0.3 on."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    labels = _table(spark, base_dir, "labels").select("doc_id", "quality").where(~_held_out())
    model = fit_quality_model(docs, labels)
    return (score_quality(docs, model)
            .select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5,
    2 and 1 in turn and make up 150% of all words."""
    sized = stored(_table(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sizes = {r[0]: int(r[1]) for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    targets = weighted_targets(sizes)
    mixed = mix_sources(sized.withColumn("sources", F.array("source")), targets, "size", "sources", "doc_id")
    # One row a source; the same rows have passed through the driver above.
    known = F.broadcast(spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "name string, source_size long, target double"))
    return (mixed.join(known, mixed["source"].eqNullSafe(known["name"]), "left")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings of highest inner product, in 64ths, for every 20th
    embedding."""
    value = lambda x: x.cast("double")
    vectors = (_table(spark, base_dir, "embeddings")
               .where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(value(x)) | (F.abs(value(x)) == float("inf"))))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(value(x) * 64)).alias("vector")))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how near
    they are to each other and to the next document."""
    return fingerprint_edits(_table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document repeat passages of 50 words or more
    from earlier documents, and a checksum of the rest."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents whose 4-word n-grams coincide by 85% or more."""
    return similarity_classes(_table(spark, base_dir, "documents"), words=4, percent=85)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in all documents, and where they stand."""
    return license_notices(_table(spark, base_dir, "documents"))
