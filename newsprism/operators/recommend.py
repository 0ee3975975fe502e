"""Recommendations from what readers opened: profile texts, and articles with the same readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.operators.similarity import pairs_within_groups

# The pairs of a reader with more articles than this are made by several tasks.
READS_AT_ONCE = 100


def reader_profiles(history: DataFrame, articles: DataFrame) -> DataFrame:
    """Per reader, the titles of known read articles in reading order, joined by spaces.

    Repeated history rows count once, rows without a position are dropped and
    unknown (removed) articles are skipped. ``read_ids`` keeps the ids read.
    """
    reads = (history.filter(F.col("position").isNotNull())
             .select("user_id", "article_id", "position").distinct()
             .join(articles.select(F.col("id").alias("article_id"), "title"), "article_id"))
    ordered = reads.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "article_id", "title"))).alias("_r"))
    return ordered.select(
        "user_id",
        F.size("_r").cast("int").alias("reads"),
        F.array_join(F.transform("_r", lambda r: r["title"]), " ").alias("profile_text"),
        F.transform("_r", lambda r: r["article_id"]).alias("read_ids"))


def also_read(reads: DataFrame, limit: int = 10, reads_at_once: int = READS_AT_ONCE) -> DataFrame:
    """``article_id, rank, id, shared, affinity``: per article the ``limit`` others that share most of its readers.

    ``reads`` has one row for each ``user_id`` and ``article_id``. Affinity is
    the number of shared readers over the geometric mean of both articles'
    readers, rounded to 9 decimals; ties go to more shared readers, then to
    the smaller id. The pairs of one reader are dealt to many tasks and
    summed before the shuffle, and each task passes on only the best of an
    article, so neither a very busy reader nor an article that everybody
    opened ends in one task.
    """
    readers = reads.groupBy("article_id").agg(F.count("*").alias("readers"))
    pairs = pairs_within_groups(reads, "user_id", "article_id", reads_at_once).groupBy("article_id_a", "article_id_b").agg(F.count("*").alias("shared"))
    a, b = (readers.select(F.col("article_id").alias(f"article_id_{side}"), F.col("readers").alias(f"readers_{side}")) for side in "ab")
    affinity = F.round(F.col("shared") / F.sqrt(F.col("readers_a") * F.col("readers_b")), 9)
    scored = pairs.join(a, "article_id_a").join(b, "article_id_b").withColumn("affinity", affinity)
    ways = F.array(F.struct(F.col("article_id_a").alias("article_id"), F.col("article_id_b").alias("id")),
                   F.struct(F.col("article_id_b").alias("article_id"), F.col("article_id_a").alias("id")))
    both = scored.select(F.explode(ways).alias("way"), "shared", "affinity").select("way.*", "shared", "affinity")
    best = Window.partitionBy("article_id").orderBy(F.desc("affinity"), F.desc("shared"), "id")
    ranked = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= limit)
    return ranked.select("article_id", "rank", "id", "shared", "affinity")
