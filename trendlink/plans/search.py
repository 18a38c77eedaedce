"""Search over the stored messages and the crawled pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlink.functions.text import ascii_words_of_bytes, decode_utf8
from trendlink.operators.cells import newest_cells_in_row
from trendlink.operators.ranking import top_k_per_group
from trendlink.operators.records import distinct_records, select_topics
from trendlink.session import scratch_path
from trendlink.sources.tables import link_rows, stream_records, trend_cells

K1, B = 1.2, 0.75
SHARDS = 64                    # folders of the word index


def best_matches(messages: DataFrame, searched: DataFrame, key: list[str], k: int = 10) -> DataFrame:
    """Per ``word`` of ``searched`` the ``k`` messages with the highest BM25
    score, ties by ``key``: ``word``, ``rank``, the key and ``score``.

    ``messages`` has the columns of ``key`` and the array ``words``. Postings
    are made for searched words only and summed up inside each message, so a
    frequent word costs one posting for each message that holds it; of those
    only the best ``k`` of each task are shuffled by word.
    """
    known = messages.where(F.size("words") > 0).select(*key, "words", F.size("words").alias("len"))
    number, average = known.agg(F.count(F.lit(1)), F.avg("len")).first()
    postings = (known.select(*key, "len", F.explode("words").alias("word")).join(searched.select("word").distinct(), "word")
                .groupBy("word", *key, "len").agg(F.count(F.lit(1)).alias("tf")))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (F.lit(number) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = (K1 + 1) * F.col("tf") / (F.col("tf") + K1 * ((1 - B) + B * F.col("len") / F.lit(average)))
    scored = postings.join(holding, "word").select("word", *key, (rarity * weight).alias("score"))
    return top_k_per_group(scored.withColumn("_key", F.struct(*key)), ["word"], k, score="score", tie="_key").select(
        "word", F.col("rank").cast("int").alias("rank"), *key, "score")


def trend_example_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, rank, partition, offset, score): for each word of the stored news
    trend table the 10 news messages most about it."""
    searched = trend_cells(spark, base_dir).where(F.col("table_name") == "newsTrendWords").select(decode_utf8("row_key").alias("word"))
    news = distinct_records(select_topics(stream_records(spark, base_dir), ["news"]), ["value"])
    return best_matches(news.select("partition", "offset", ascii_words_of_bytes("value").alias("words")), searched, ["partition", "offset"])


def page_words(rows: DataFrame) -> DataFrame:
    """(word, page, title_n, link_n, pages): how often each lower-cased word
    stands in a page's title and in the texts of links to it, and how many
    pages have the word.

    A link and its text lie in one scanned row and are paired there. Words of
    links to one target are summed up before they meet the page, so a popular
    target brings one row a word."""
    whole = lambda c: c["family"].isNotNull() & c["qualifier"].isNotNull() & c["version"].isNotNull() & c["value"].isNotNull()
    newest = rows.select("row_key", newest_cells_in_row(F.filter("cells", whole)).alias("cells"))
    of = lambda family: F.filter("cells", lambda c: c["family"] == family)
    texts = F.map_from_entries(F.transform(of("anchors"), lambda c: F.struct(c["qualifier"], c["value"])))
    linked = newest.select(texts.alias("texts"), F.explode(of("links")).alias("link")).select(
        F.col("link.value").alias("page"), F.element_at("texts", F.col("link.qualifier")).alias("text"))
    title = F.transform(F.filter(of("meta"), lambda c: c["qualifier"] == "title"), lambda c: c["value"])
    titles = newest.select(F.col("row_key").alias("page"), F.explode(title).alias("text"))

    def counted(texts: DataFrame, name: str) -> DataFrame:
        words = texts.select("page", F.explode(ascii_words_of_bytes("text")).alias("word"))
        return words.groupBy("page", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias(name))

    link_words = counted(linked, "link_n").join(rows.select(F.col("row_key").alias("page")), "page", "left_semi")
    both = counted(titles, "title_n").unionByName(link_words, allowMissingColumns=True)
    found = both.groupBy("word", "page").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("title_n", "link_n")])
    return found.join(found.groupBy("word").agg(F.count(F.lit(1)).alias("pages")), "word").select("word", "page", "title_n", "link_n", "pages")


def _shard(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def write_word_index(words: DataFrame, path: str) -> None:
    """Write an index in folders by word. Rows are sorted by word, so that the
    ranges kept in each file tell which parts of it hold a word; a frequent
    word is written by several tasks."""
    (words.withColumn("shard", _shard(F.col("word"))).repartitionByRange("shard", "word", "page")
     .sortWithinPartitions("shard", "word", "page").write.partitionBy("shard").parquet(path))


def look_up(index: DataFrame, word: str) -> DataFrame:
    """Rows of a written index for one word, in any case; reads one folder."""
    word = F.lower(F.lit(word))
    return index.where((F.col("shard") == _shard(word)) & (F.col("word") == word))


def search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word index of the crawled pages, written and read back."""
    path = scratch_path(spark, "word-index")
    words = page_words(link_rows(spark, base_dir))
    write_word_index(words, path)
    return spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in words.schema)}, shard int").parquet(path).select(*words.columns)
