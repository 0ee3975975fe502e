"""Trend views the API serves, answered for whole tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.operators.trends import top_rows

MAX_TRENDING_LIMIT = 100


def latest_window_per_topic(trends: DataFrame) -> DataFrame:
    """Each topic's row with the latest ``window_start`` (a keyed ``max_by``, no window sort)."""
    cols = [c for c in trends.columns if c != "cluster_id"]
    return (trends.groupBy("cluster_id").agg(F.max_by(F.struct(*cols), F.col("window_start")).alias("_t"))
            .select("cluster_id", *[F.col(f"_t.{c}").alias(c) for c in cols]))


def served_trends(trends: DataFrame, labels: DataFrame, spikes: DataFrame) -> DataFrame:
    """Latest trending window per topic with its generated label and spike flag."""
    flagged = trends.join(spikes.select("window_start", "cluster_id", "is_spike"), ["window_start", "cluster_id"], "left")
    latest = latest_window_per_topic(flagged)
    return latest.join(labels.select("cluster_id", "generated_label"), "cluster_id", "left")


def clamp_limit(limit: int | None, default: int, maximum: int) -> int:
    return min(default if limit is None else int(limit), maximum)


def list_trending(served: DataFrame, limit: int | None = 20, category: str | None = None) -> DataFrame:
    """Top topics by score, optionally of one category; limit defaults to 20, at most 100."""
    n = clamp_limit(limit, 20, MAX_TRENDING_LIMIT)
    if category:
        served = served.filter(F.col("category") == category)
    return top_rows(served, n, [F.col("trending_score").desc(), F.col("cluster_id")], "rank")


def list_breaking(served: DataFrame, limit: int | None = 10, min_velocity: float = 5.0) -> DataFrame:
    """Topics that spike or move at ``min_velocity`` or more, by score."""
    n = clamp_limit(limit, 10, MAX_TRENDING_LIMIT)
    hot = served.filter(F.coalesce(F.col("is_spike"), F.lit(False)) | (F.col("velocity") >= min_velocity))
    return (top_rows(hot, n, [F.col("trending_score").desc(), F.col("cluster_id")], "rank")
            .withColumn("is_breaking", F.lit(True)))


def topic_details(served: DataFrame, newest: DataFrame) -> DataFrame:
    """One row per served topic with its newest articles as an ordered array of structs."""
    article = F.struct("id", "title", "source", "publishTime")
    lists = (newest.groupBy("cluster_id")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), article.alias("a")))).alias("_l"))
             .select("cluster_id", F.transform("_l", lambda x: x["a"]).alias("articles")))
    empty = F.array().cast("array<struct<id:string,title:string,source:string,publishTime:bigint>>")
    return (served.select("cluster_id", "trending_score", "title", "generated_label")
            .join(lists, "cluster_id", "left")
            .withColumn("articles", F.coalesce("articles", empty)))


def trending_by_category(served: DataFrame, n: int = 5, pool: int = 100) -> DataFrame:
    """Global top ``pool`` topics first, then the top ``n`` per category (null becomes 'other')."""
    order = [F.col("trending_score").desc(), F.col("cluster_id")]
    top = top_rows(served, pool, order, "_g").withColumn("category_key", F.coalesce("category", F.lit("other")))
    return top_rows(top, n, order, "category_rank", partition=["category_key"])


def update_trending_scores(articles: DataFrame, topics: DataFrame, served: DataFrame) -> DataFrame:
    """Set ``trending_score`` on articles of topics that trend now; others keep theirs (or null)."""
    scores = (topics.select(F.col("article_id").alias("id"), "cluster_id")
              .join(served.select("cluster_id", F.col("trending_score").alias("_new")), "cluster_id")
              .select("id", "_new"))
    if "trending_score" not in articles.columns:
        articles = articles.withColumn("trending_score", F.lit(None).cast("double"))
    return (articles.join(scores, "id", "left")
            .withColumn("trending_score", F.coalesce("_new", "trending_score")).drop("_new"))
