"""Trend jobs: sliding-window topic statistics, scores, ranks, spikes and served views.

All of them start from the topic articles: the earliest valid version of each
article joined to its topic. The flagship job is :func:`trending_batch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators import serving, spikes, topics, trends
from newsprism.operators.articles import DELIVERY_ORDER, pick_version
from newsprism.plans import inputs
from newsprism.session import run_folder
from newsprism.sources import lake
from newsprism.sources.messages import ARTICLE_COLUMNS, encode_messages

# Instant for recency factors: the end of the crawl week (epoch ms).
AS_OF_MS = 1773014400000  # 2026-03-09 00:00 UTC

TREND_COLUMNS = ["window_start", "window_end", "cluster_id", "article_count", "source_count", "titles", "sources",
                 "category", "earliest_publish", "latest_publish", "image_url", "velocity", "trending_score",
                 "title", "rank"]


def windowed(spark: SparkSession, tables: str, with_lists: bool = True, articles: DataFrame | None = None) -> DataFrame:
    """Unfiltered per-window topic statistics of the topic articles."""
    articles = trends.with_event_time(articles if articles is not None else inputs.topic_articles(spark, tables))
    return trends.window_topic_stats(articles, with_lists=with_lists)


def trend_rows(spark: SparkSession, tables: str, articles: DataFrame | None = None) -> DataFrame:
    """Filtered, scored and ranked trend rows: the top 50 topics of every window."""
    stats = windowed(spark, tables, articles=articles)
    return trends.rank_per_window(trends.trending_scores(stats)).select(*TREND_COLUMNS)


def trending_batch(spark: SparkSession, tables: str, mode: str = "batch", out: str | None = None) -> DataFrame:
    """The trend job: compute the ranked trend rows and overwrite the trending snapshot table.

    ``mode`` picks batch (the default) or the streaming job over the message stream.
    """
    if mode == "stream":
        from newsprism.streaming.trending import trending_stream
        return trending_stream(spark, tables, out=out)
    out = out or run_folder(spark, "trending") + "/trending"
    return lake.overwrite_table(trend_rows(spark, tables), out)


def window_topic_stats(spark: SparkSession, tables: str) -> DataFrame:
    stats = windowed(spark, tables, with_lists=False)
    return stats.select("window_start", "window_end", "cluster_id", "article_count", "source_count",
                        trends.trend_score().alias("score"))


def breaking_topics(spark: SparkSession, tables: str) -> DataFrame:
    return trends.breaking_topics(windowed(spark, tables, with_lists=False))


def penalize_low_quality(spark: SparkSession, tables: str) -> DataFrame:
    stats = windowed(spark, tables, with_lists=False).withColumn("score", trends.trend_score())
    return trends.penalize_low_quality(stats).select("window_start", "cluster_id", "score", "adjusted_score")


def multi_factor_scores(spark: SparkSession, tables: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    return trends.multi_factor_scores(trend_rows(spark, tables), as_of_ms).select(
        "window_start", "cluster_id", "multi_score")


def time_decay(spark: SparkSession, tables: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    return trends.time_decay(trend_rows(spark, tables), as_of_ms).select(
        "window_start", "cluster_id", "hours_old", "decayed_score")


def top_trending(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    return trends.top_trending(trend_rows(spark, tables), n).select(
        "global_rank", "window_start", "cluster_id", "trending_score", "title")


def category_trending(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return trends.category_trending(trend_rows(spark, tables), n).select(
        "category", "category_rank", "window_start", "cluster_id", "trending_score")


def zscore_spikes(spark: SparkSession, tables: str) -> DataFrame:
    return spikes.zscore_spikes(trend_rows(spark, tables)).select("window_start", "cluster_id", "zscore", "is_spike")


def moving_average_spikes(spark: SparkSession, tables: str) -> DataFrame:
    return spikes.moving_average_spikes(trend_rows(spark, tables)).select(
        "window_start", "cluster_id", "short_ma", "long_ma", "ma_ratio", "is_spike")


def first_occurrence(spark: SparkSession, tables: str) -> DataFrame:
    return spikes.first_occurrence(trend_rows(spark, tables)).select("window_start", "cluster_id", "is_new_topic")


def rapid_growth(spark: SparkSession, tables: str) -> DataFrame:
    return spikes.rapid_growth(trend_rows(spark, tables)).select(
        "window_start", "cluster_id", "growth_rate", "is_rapid_growth")


def boost_spikes(spark: SparkSession, tables: str) -> DataFrame:
    return trends.boost_spikes(spikes.zscore_spikes(trend_rows(spark, tables))).select(
        "window_start", "cluster_id", "boosted_score")


def rescore_trends(spark: SparkSession, tables: str, as_of_ms: int = AS_OF_MS, n: int = 20) -> DataFrame:
    """Multi-factor score, time decay, z-score spike boost, then the global top ``n``."""
    rows = spikes.zscore_spikes(trend_rows(spark, tables))
    rows = trends.multi_factor_scores(rows, as_of_ms)
    rows = trends.time_decay(rows, as_of_ms, score="multi_score", out="_decayed")
    rows = trends.boost_spikes(rows, score="_decayed", out="final_score")
    order = [F.col("final_score").desc_nulls_last(), F.col("window_start"), F.col("cluster_id")]
    return trends.top_rows(rows, n, order, "final_rank").select("final_rank", "window_start", "cluster_id", "final_score")


def publish_trend_updates(spark: SparkSession, tables: str, out: str | None = None, format: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """Trend rows as queue messages keyed by topic id, written to the trending-updates topic."""
    rows = trend_rows(spark, tables).withColumn(
        "window", F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")))
    value_cols = ["window"] + [c for c in TREND_COLUMNS if c not in ("window_start", "window_end")]
    messages = encode_messages(rows, "cluster_id", value_cols, keep=("window_start", "cluster_id"))
    from newsprism.sources.messages import write_messages
    out = out or run_folder(spark, "trending_updates") + "/trending_updates"
    write_messages(messages, out, "trending_updates", format=format, options=options)
    if format == "kafka":
        return messages
    return spark.read.parquet(out).select("window_start", "cluster_id", "key", "value")


# -- topic labels and served views ---------------------------------------------------------------

def topic_labels(spark: SparkSession, tables: str, articles: DataFrame | None = None) -> DataFrame:
    clustered = articles if articles is not None else inputs.topic_articles(spark, tables)
    return topics.label_clusters(topics.cluster_stats(clustered), topics.cluster_keywords(clustered))


def served_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Latest trending window per topic with label and spike flag, from topic articles stored once."""
    articles = inputs.stored_topic_articles(spark, tables)
    rows = trend_rows(spark, tables, articles)
    return serving.served_trends(rows, topic_labels(spark, tables, articles), spikes.zscore_spikes(rows))


SERVED_COLUMNS = ["cluster_id", "window_start", "article_count", "source_count", "category", "velocity",
                  "trending_score", "title", "generated_label", "is_spike"]


def served_trends(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The served trend table: each topic's latest trending window with label and spike flag."""
    out = out or run_folder(spark, "served_trends") + "/served_trends"
    return lake.overwrite_table(served_rows(spark, tables).select(*SERVED_COLUMNS), out)


def list_trending(spark: SparkSession, tables: str, limit: int | None = 20, category: str | None = None) -> DataFrame:
    return serving.list_trending(served_rows(spark, tables), limit, category).select(
        "rank", "cluster_id", "trending_score", "title", "generated_label")


def list_breaking(spark: SparkSession, tables: str, limit: int | None = 10) -> DataFrame:
    return serving.list_breaking(served_rows(spark, tables), limit).select(
        "rank", "cluster_id", "trending_score", "velocity", "is_spike", "is_breaking")


def topic_details(spark: SparkSession, tables: str, limit: int = 10) -> DataFrame:
    newest = topics.articles_by_cluster(inputs.index_articles(spark, tables, columns=["title", "source", "publishTime"]),
                                        inputs.topics(spark, tables), limit)
    return serving.topic_details(served_rows(spark, tables), newest)


def trending_by_category(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return serving.trending_by_category(served_rows(spark, tables), n).select(
        "category_key", "category_rank", "cluster_id", "trending_score")


def update_trending_scores(spark: SparkSession, tables: str) -> DataFrame:
    result = serving.update_trending_scores(inputs.index_articles(spark, tables, columns=["crawlTime"]), inputs.topics(spark, tables),
                                            served_rows(spark, tables))
    return result.select("id", "crawlTime", "trending_score")


def refresh_front_page(spark: SparkSession, tables: str, leading: int = 20, limit: int = 10, out: str | None = None) -> DataFrame:
    """The whole refresh, from raw messages to the leading topics with their newest articles.

    Messages are cleaned, articles without a topic get the nearest one, and
    topics are scored, labelled and listed. Each step stores its table: the
    clean articles, the clustered articles, the trend rows and the front page.
    """
    from newsprism.plans.topics import assign_new_articles
    from newsprism.streaming.articles import clean_transform
    out = out or run_folder(spark, "front_page")
    clean = pick_version(clean_transform(inputs.decoded_messages(spark, tables)), "id", DELIVERY_ORDER, columns=[c for c in ARTICLE_COLUMNS if c != "id"])
    clean = lake.overwrite_table(clean, f"{out}/clean_articles")
    assigned = inputs.topics(spark, tables).select(F.col("article_id").alias("id"), "cluster_id").unionByName(
        assign_new_articles(spark, tables, out=f"{out}/assigned").where("cluster_id IS NOT NULL").select("id", "cluster_id"))
    usable = clean.dropna(subset=["id", "url", "title", "source", "crawlTime"])
    clustered = lake.overwrite_table(usable.join(assigned, "id"), f"{out}/clustered_articles")

    rows = lake.overwrite_table(trend_rows(spark, tables, clustered), f"{out}/trending")
    served = serving.served_trends(rows, topic_labels(spark, tables, clustered), spikes.zscore_spikes(rows))
    newest = topics.articles_by_cluster(clustered.drop("cluster_id"), clustered.select(F.col("id").alias("article_id"), "cluster_id"), limit)
    order = [F.col("trending_score").desc(), F.col("cluster_id")]
    front = trends.top_rows(serving.topic_details(served, newest), leading, order, "front_rank")
    front = front.select(F.col("front_rank").cast("int"), "cluster_id", "trending_score", "title", "generated_label", "articles")
    return lake.overwrite_table(front, f"{out}/front_page")
