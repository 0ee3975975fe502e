"""Article jobs over the raw message table: decoding, validation, cleaning, dedup and upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions import hashing, text
from newsprism.operators import articles as arts
from newsprism.operators import copies, similarity, store
from newsprism.plans import inputs
from newsprism.session import run_folder
from newsprism.sources import lake
from newsprism.sources.messages import ARTICLE_COLUMNS, decode_articles, encode_messages, write_messages
from newsprism.sources.tables import read_table

# End of the crawl week, the default processing instant (epoch ms).
AS_OF_MS = 1773014400000  # 2026-03-09 00:00 UTC
# Default instant for the clustering job's recent-article scan.
RECENT_AS_OF_MS = 1772928000000  # 2026-03-08 00:00 UTC
# Split between the stored article table and the update batch in the upsert job.
UPSERT_SPLIT_MS = 1772668800000  # 2026-03-05 00:00 UTC
# Expiry cutoff instant of the expiry job.
EXPIRE_CUTOFF_MS = 1772582400000  # 2026-03-04 00:00 UTC


def _ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def decode_article_messages(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Parsed, flattened messages; unparseable ones are also written to a quarantine table.

    The raw value rides along the decode, so the quarantine write is a filter
    of the same scan rather than a second read joined back.
    """
    decoded = decode_articles(read_table(spark, tables, "news_messages"),
                              keep=("partition", "offset", "timestamp", "value"))
    quarantine = quarantine or run_folder(spark, "quarantine") + "/quarantine"
    (decoded.filter(~F.col("parse_ok")).select("partition", "offset", "timestamp", "value")
     .write.mode("append").parquet(quarantine))
    return decoded.drop("value")


def validate_articles(spark: SparkSession, tables: str, rejects: str | None = None) -> DataFrame:
    """Valid flag and rejection reason per message; rejects are written to a reject table."""
    tagged = arts.validate_articles(inputs.decoded_messages(spark, tables))
    rejects = rejects or run_folder(spark, "rejects") + "/rejects"
    tagged.filter(~F.col("valid")).select("partition", "offset", "id", "reason").write.mode("append").parquet(rejects)
    return tagged.select("partition", "offset", "id", "valid", "reason")


def dedup_by_content(spark: SparkSession, tables: str) -> DataFrame:
    return arts.dedup_by_content(inputs.first_articles(spark, tables, valid_only=False, columns=["content", "crawlTime"])).select(
        "content_hash", "id", "crawlTime", "group_size")


def simhash_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.first_articles(spark, tables, columns=["content"]).select("id", hashing.simhash("content").alias("simhash"))


def near_duplicate_pairs(spark: SparkSession, tables: str, max_distance: int = 3, work: str | None = None) -> DataFrame:
    """Near-duplicate content pairs; fingerprints are computed once and stored before the pair search.

    Storing them runs the hashing once, instead of once per branch of the
    pair search that reads them.
    """
    fps = (inputs.first_articles(spark, tables, columns=["content"])
           .select("id", hashing.simhash_with_tokens("content").alias("_h"))
           .filter(F.col("_h.tokens") > 0).select("id", F.col("_h.simhash").alias("simhash")))
    work = work or run_folder(spark, "near_duplicates")
    fps = lake.overwrite_table(fps, f"{work}/fingerprints")
    return similarity.near_duplicate_pairs(fps, max_distance)


def similar_title_pairs(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    return similarity.similar_title_pairs(inputs.first_articles(spark, tables, columns=["title"]), threshold)


def deduplicate_corpus(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every article with the article kept of its group of near-identical texts; the kept articles become a new table."""
    first = inputs.first_articles(spark, tables, columns=["content", "crawlTime"])
    groups = copies.group_copies(first.select("id", "crawlTime", copies.word_set(text.clean_text("content")).alias("words")))
    out = out or run_folder(spark, "deduplicated")
    groups = lake.overwrite_table(groups, f"{out}/groups")
    kept = inputs.first_articles(spark, tables).join(groups.where("id = kept_id").select("id"), "id", "left_semi")
    lake.overwrite_table(kept.select(*ARTICLE_COLUMNS), f"{out}/articles")
    return groups


def cleaned_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every parseable message with title, description and content cleaned."""
    decoded = inputs.decoded_messages(spark, tables).filter("parse_ok")
    return decoded.select("partition", "offset", "timestamp",
                          *[text.clean_text(c).alias(c) if c in ("title", "description", "content") else c
                            for c in ARTICLE_COLUMNS])


def clean_article_text(spark: SparkSession, tables: str) -> DataFrame:
    return cleaned_messages(spark, tables).select("partition", "offset", "title", "description", "content")


def _first_cleaned(spark: SparkSession, tables: str) -> DataFrame:
    first = inputs.first_articles(spark, tables, valid_only=False, columns=["content"])
    return first.withColumn("content", text.clean_text("content"))


def split_sentences(spark: SparkSession, tables: str) -> DataFrame:
    first = _first_cleaned(spark, tables)
    return first.select("id", F.posexplode(text.split_sentences("content")).alias("pos", "sentence")).select(
        "id", (F.col("pos") + 1).cast("int").alias("pos"), "sentence")


def has_vietnamese_chars(spark: SparkSession, tables: str) -> DataFrame:
    decoded = inputs.decoded_messages(spark, tables).filter("parse_ok")
    return decoded.select("partition", "offset", text.has_vietnamese_chars("title").alias("flag"))


def embedding_input_text(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.index_articles(spark, tables, columns=["title", "description", "content"]).select(
        "id", text.embedding_input().alias("text"))


def filter_by_length(df: DataFrame, col: str = "content", lo: int = 100, hi: int = 50000) -> DataFrame:
    """Keep rows whose ``col`` is 100 to 50,000 code points long, inclusive; nulls are dropped."""
    return df.filter(F.length(col).between(lo, hi))


def add_word_count(df: DataFrame, as_of_ms: int, col: str = "content") -> DataFrame:
    """Word count of ``col`` and the processing instant."""
    return (df.withColumn("word_count", text.word_count(col).cast("int"))
            .withColumn("process_time", F.lit(_ts(as_of_ms)).cast("timestamp")))


def article_word_counts(spark: SparkSession, tables: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    kept = filter_by_length(_first_cleaned(spark, tables))
    return add_word_count(kept, as_of_ms).select(
        "id", F.length("content").cast("int").alias("content_length"), "word_count", "process_time")


def encode_clean_messages(spark: SparkSession, tables: str, out: str | None = None, format: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """Decoded articles as ``key=id``, ``value=JSON`` messages on the cleaned-articles topic."""
    rows = inputs.decoded_messages(spark, tables).filter(F.col("parse_ok") & F.col("id").isNotNull())
    messages = encode_messages(rows, "id", ARTICLE_COLUMNS, keep=("partition", "offset"))
    out = out or run_folder(spark, "news_cleaned") + "/news_cleaned"
    write_messages(messages, out, "news_cleaned", format=format, options=options)
    if format == "kafka":
        return messages
    return spark.read.parquet(out).select("partition", "offset", "key", "value")


def load_recent_articles(spark: SparkSession, tables: str, as_of_ms: int = RECENT_AS_OF_MS, hours: int = 24) -> DataFrame:
    return lake.load_recent(inputs.first_articles(spark, tables, columns=["title", "source", "category", "publishTime", "crawlTime"]),
                            as_of_ms, hours).select(
        "id", "title", "source", "category", "publishTime", "crawlTime")


# -- the stored article index ------------------------------------------------------------------

INDEX_COLUMNS = ARTICLE_COLUMNS


def articles_by_id(spark: SparkSession, tables: str) -> DataFrame:
    history = read_table(spark, tables, "reading_history")
    return store.articles_by_id(inputs.index_articles(spark, tables, columns=["title", "source", "publishTime", "crawlTime"]),
                                history).select(
        "id", "title", "source", "publishTime", "crawlTime")


def search_facets(spark: SparkSession, tables: str) -> DataFrame:
    return store.search_facets(inputs.index_articles(spark, tables, columns=["source", "category"]))


def count_articles(spark: SparkSession, tables: str) -> DataFrame:
    return store.count_articles(inputs.index_articles(spark, tables, columns=["crawlTime"]))


def expire_articles(spark: SparkSession, tables: str, cutoff_ms: int = EXPIRE_CUTOFF_MS, out: str | None = None) -> DataFrame:
    """Rewrite the article table without rows crawled before ``cutoff_ms``."""
    kept = store.expire_articles(inputs.index_articles(spark, tables).select(*INDEX_COLUMNS), cutoff_ms)
    out = out or run_folder(spark, "articles") + "/articles"
    return lake.overwrite_table(kept, out).select("id", "crawlTime")


def upsert_articles(spark: SparkSession, tables: str, split_ms: int = UPSERT_SPLIT_MS, out: str | None = None) -> DataFrame:
    """Merge the update batch into the stored table as a new snapshot folder."""
    valid = arts.valid_articles(inputs.decoded_messages(spark, tables))
    keep = [c for c in ARTICLE_COLUMNS if c != "id"] + arts.DELIVERY_ORDER
    current = arts.pick_version(valid.filter(F.col("crawlTime") < split_ms), "id", arts.CRAWL_ORDER, latest=True, columns=keep)
    updates = valid.filter(F.col("crawlTime") >= split_ms).select("id", *keep)
    merged = store.upsert_articles(current, updates)
    out = out or run_folder(spark, "articles") + "/articles"
    return lake.overwrite_table(merged, out).select("id", "title", "content", "source", "crawlTime")


def reader_profile_text(spark: SparkSession, tables: str) -> DataFrame:
    from newsprism.operators.recommend import reader_profiles
    history = read_table(spark, tables, "reading_history")
    return reader_profiles(history, inputs.index_articles(spark, tables, columns=["title"])).select("user_id", "reads", "profile_text")


# -- embeddings in the lake ------------------------------------------------------------------------

def latest_embeddings(embeddings: DataFrame, key: str = "article_id") -> DataFrame:
    """Per article, the row whose embedding has the greatest time (ties by model); null vectors skipped."""
    rows = (embeddings.filter(F.col("embedding").isNotNull())
            .withColumn("_t", F.try_to_timestamp("embedding_time")))
    return arts.pick_version(rows, key, ["_t", "embedding_time", "embedding_model"], latest=True,
                             columns=[c for c in embeddings.columns if c != key])


EMBEDDED_COLUMNS = ["id", "url", "title", "description", "content", "source", "category", "publishTime", "crawlTime",
                    "embedding", "embedding_model", "embedding_time"]


def embedded_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Latest article versions joined with their latest stored embedding."""
    emb = latest_embeddings(read_table(spark, tables, "article_embeddings")).withColumnRenamed("article_id", "id")
    return inputs.index_articles(spark, tables).join(emb, "id").select(*EMBEDDED_COLUMNS)


def embedding_lake_sync(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Append embedded articles that the embedded-article table does not hold yet; a second run adds nothing.

    The table keeps what was embedded before; the latest row of each article is returned.
    """
    out = out or run_folder(spark, "embedded") + "/embedded"
    stored = lake.existing_table(spark, out)
    rows = embedded_articles(spark, tables)
    if stored is not None:
        rows = rows.join(stored.select("id", "embedding_time").distinct(), ["id", "embedding_time"], "left_anti").select(*EMBEDDED_COLUMNS)
    lake.append_table(rows, out)
    return latest_embeddings(lake.read_lake(spark, out), "id").select(*EMBEDDED_COLUMNS)


# -- monitoring ------------------------------------------------------------------------------------

def ingest_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per site and UTC day: messages that arrived, and what was lost on the way to a clustered article.

    Messages are counted on the day of their timestamp; unparseable ones have
    no site. An article counts once, where its first parsed message does, and
    for each later stage whether that stage has it.
    """
    tagged = arts.validate_articles(inputs.decoded_messages(spark, tables)).withColumn("day", F.to_date("timestamp"))
    messages = tagged.select("source", "day", F.lit(1).alias("messages"), (F.col("reason") == "unparseable").alias("unparseable"),
                             (F.col("reason") != "unparseable").alias("incomplete"))
    first = arts.pick_version(tagged.where("parse_ok AND id IS NOT NULL"), "id", arts.DELIVERY_ORDER, columns=["source", "day", "content"])
    embedded = read_table(spark, tables, "article_embeddings").where("embedding IS NOT NULL").select(F.col("article_id").alias("id"), F.lit(True).alias("embedded"))
    clustered = inputs.topics(spark, tables).select(F.col("article_id").alias("id"), F.lit(True).alias("clustered"))
    known = first.join(embedded.distinct(), "id", "left").join(clustered.distinct(), "id", "left").select(
        "source", "day", F.lit(1).alias("articles"), F.length(text.clean_text("content")).between(100, 50000).alias("clean"), "embedded", "clustered")
    counts = ["messages", "unparseable", "incomplete", "articles", "clean", "embedded", "clustered"]
    both = messages.unionByName(known, allowMissingColumns=True)
    return both.groupBy("source", "day").agg(*[F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0))).alias(c) for c in counts])
