"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, base_dir) over all that the one
before it kept; what it returns is written and read again as the next stage's
documents. Run it with ``run(spark, base_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlink.llm.jaccard_join import similarity_classes
from trendlink.llm.language_id import UNKNOWN, fit_language_model, identify_language
from trendlink.llm.mixing import mix_sources, weighted_targets, word_count
from trendlink.llm.packing import pack_documents
from trendlink.llm.storage import small_batches, stored
from trendlink.llm.substring_dedup import remove_repeats
from trendlink.llm.token_counts import read_tokenizer

LEAST_LANGUAGE_SCORE = 0.2


OWN = ["doc_id", "text", "lang", "source", "n_chars"]


def _set_apart(docs: DataFrame) -> DataFrame:
    """Put columns that the stages do not know into one, so that none of them
    clashes with what an operator adds."""
    others = [c for c in docs.columns if c not in OWN]
    return docs.select(*OWN, F.struct(*others).alias("_others")) if others else docs


def _as_before(kept: DataFrame, docs: DataFrame) -> DataFrame:
    return kept.select(*[c if c in OWN else F.col("_others")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and fill in
    ``lang`` where it is missing. Texts without letters go."""
    small_batches(spark)
    judged = identify_language(_set_apart(docs), fit_language_model(docs.where(F.col("lang").isNotNull())))
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return _as_before(kept.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def one_of_each_class(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies, and one of
    repeated rows."""
    small_batches(spark)
    copies = similarity_classes(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing
    is left go, untouched ones keep their text as it is."""
    small_batches(spark)
    cut = remove_repeats(_set_apart(docs)).where((F.col("n_removed") < F.col("n_words")) | (F.col("n_removed") == 0))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return _as_before(cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their weights."""
    small_batches(spark)
    sized = _set_apart(docs).withColumns({"_size": word_count(F.col("text")), "_sources": F.array("source")})
    sizes = {r[0]: int(r[1]) for r in sized.groupBy("source").agg(F.sum("_size")).collect()}
    mixed = mix_sources(sized, weighted_targets(sizes), "_size", "_sources", "doc_id")
    return _as_before(mixed.where(F.col("copies") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4,096."""
    small_batches(spark)
    return pack_documents(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_class),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
