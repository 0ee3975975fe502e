"""Per-topic statistics, keyword labels, quality scores and topic pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.tokens import WHITESPACE_RUN

# Vietnamese stop words left out of topic keyword labels (function words and
# news-site boilerplate such as "read more" or "today").
KEYWORD_STOPWORDS = (
    "của cho trong với được này một những các người theo khi như đến không hay nhưng nhiều sau trước "
    "cũng vào lên xuống tại nên thì tôi bạn chúng anh chị tin bài viết đọc xem chi tiết thêm mới nhất "
    "hôm nay ngày tháng năm"
).split()


def cluster_stats(clustered: DataFrame) -> DataFrame:
    """Size, sorted titles and sources (repeats kept), publish range, distinct sources, first title."""
    return clustered.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.array_sort(F.collect_list("title")).alias("titles"),
        F.array_sort(F.collect_list("source")).alias("sources"),
        F.min("publishTime").alias("earliest_publish"),
        F.max("publishTime").alias("latest_publish"),
        F.count_distinct("source").cast("int").alias("source_diversity"),
        F.min_by("title", F.struct("crawlTime", "id")).alias("cluster_label"),
    )


def cluster_keywords(clustered: DataFrame, n: int = 3, stopwords: list[str] | tuple[str, ...] = KEYWORD_STOPWORDS,
                     min_length: int = 3, separator: str = " | ") -> DataFrame:
    """Top ``n`` lowercased title words per topic by count (ties by word), joined by ``separator``.

    Word counts are a keyed aggregation with map-side combine; only the small
    per-topic top-``n`` reaches the final ``collect_list``.
    """
    words = (clustered.select("cluster_id", F.explode(F.split(F.lower("title"), WHITESPACE_RUN)).alias("word"))
             .filter((F.length("word") >= min_length) & ~F.col("word").isin(list(stopwords))))
    counts = words.groupBy("cluster_id", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cluster_id").orderBy(F.col("n").desc(), F.col("word"))
    top = counts.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= n)
    return (top.groupBy("cluster_id")
            .agg(F.array_sort(F.collect_list(F.struct("r", "word"))).alias("_w"))
            .select("cluster_id", F.array_join(F.transform("_w", lambda x: x["word"]), separator).alias("keywords")))


def label_clusters(stats: DataFrame, keywords: DataFrame) -> DataFrame:
    """``generated_label`` = the topic's keywords, else its first title."""
    return (stats.join(keywords, "cluster_id", "left")
            .withColumn("generated_label", F.coalesce("keywords", "cluster_label")).drop("keywords"))


def cluster_quality(clustered: DataFrame) -> DataFrame:
    """``size * source_count / (publish span in hours + 1)``; null without publish times."""
    agg = clustered.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_distinct("source").alias("source_count"),
        (F.max("publishTime") - F.min("publishTime")).alias("_span"))
    quality = F.col("size") * F.col("source_count") / (F.col("_span") / 3600000.0 + 1)
    return agg.select("cluster_id", "size", "source_count", quality.cast("double").alias("quality"))


def articles_by_cluster(articles: DataFrame, topics: DataFrame, limit: int = 10) -> DataFrame:
    """Each topic's newest articles by ``publishTime`` (nulls last, ties by id), ranked from 1."""
    joined = articles.join(topics.select(F.col("article_id").alias("id"), "cluster_id"), "id")
    w = Window.partitionBy("cluster_id").orderBy(F.col("publishTime").desc_nulls_last(), F.col("id"))
    return (joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
            .select("cluster_id", "rank", "id", "title", "source", "publishTime"))
