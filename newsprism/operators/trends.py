"""Trend scoring over sliding windows of topic articles.

Input rows are articles carrying ``cluster_id`` and an event time. They are
summed up per topic and minute, and the sums are combined into sliding
windows. Per-window ranking filters directly on ``row_number``, so Spark plans
a ``WindowGroupLimit`` before the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, source: str = "crawlTime") -> DataFrame:
    """Event time: ``crawlTime`` (epoch ms) cut to whole seconds, or a timestamp column as is."""
    if dict(df.dtypes).get(source) in ("bigint", "int"):
        return df.withColumn("event_time", F.timestamp_seconds(F.floor(F.col(source) / 1000)))
    return df.withColumn("event_time", F.col(source).cast("timestamp"))


def window_topic_stats(df: DataFrame, size: str = "10 minutes", slide: str = "1 minute",
                       with_lists: bool = True) -> DataFrame:
    """Per sliding window and topic: article and distinct-source counts, lists and firsts.

    ``size`` must be a multiple of ``slide``. Articles are first summed up per
    topic and ``slide``, and only these sums are copied to all windows that
    cover them. ``category``, ``image_url`` and ``title`` come from the article
    with the lowest ``(crawlTime, id)``. Set ``with_lists=False`` to skip the
    title and source arrays when only counts are needed.
    """
    titles = [F.collect_list("title").alias("titles")] if with_lists else []
    steps = df.groupBy(F.window("event_time", slide).alias("step"), "cluster_id").agg(
        F.count(F.lit(1)).alias("article_count"), F.collect_set("source").alias("sources"),
        F.min("publishTime").alias("earliest_publish"), F.max("publishTime").alias("latest_publish"),
        F.min(F.struct("crawlTime", "id", "category", "imageUrl", "title")).alias("_first"), *titles)
    merged = [F.array_sort(F.flatten(F.collect_list("titles"))).alias("titles")] if with_lists else []
    grouped = steps.withColumn("begins", F.col("step.start")).groupBy(F.window("begins", size, slide).alias("window"), "cluster_id").agg(
        F.sum("article_count").alias("article_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
        F.min("earliest_publish").alias("earliest_publish"), F.max("latest_publish").alias("latest_publish"),
        F.min("_first").alias("_first"), *merged).withColumn("source_count", F.size("sources").cast("bigint"))
    cols = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "cluster_id", "article_count", "source_count"]
    if with_lists:
        cols += ["titles", "sources"]
    cols += [F.col("_first.category").alias("category"), "earliest_publish", "latest_publish",
             F.col("_first.imageUrl").alias("image_url"), F.col("_first.title").alias("title")]
    return grouped.select(*cols)


def velocity(window_minutes: float = 10.0) -> Column:
    return F.col("article_count") / F.lit(float(window_minutes))


def trend_score(weights: tuple[float, float, float] = (0.4, 0.3, 0.3), window_minutes: float = 10.0) -> Column:
    """``w0*n + w1*100*velocity + w2*10*s``."""
    w0, w1, w2 = weights
    return (F.lit(w0) * F.col("article_count")
            + F.lit(w1) * F.lit(100) * velocity(window_minutes)
            + F.lit(w2) * F.lit(10) * F.col("source_count"))


def trending_scores(stats: DataFrame, min_articles: int = 3, min_sources: int = 2,
                    weights: tuple[float, float, float] = (0.4, 0.3, 0.3),
                    window_minutes: float = 10.0) -> DataFrame:
    """Keep topic windows with enough articles and sources; add velocity and score."""
    return (stats.filter((F.col("article_count") >= min_articles) & (F.col("source_count") >= min_sources))
            .withColumn("velocity", velocity(window_minutes))
            .withColumn("trending_score", trend_score(weights, window_minutes)))


def rank_per_window(scored: DataFrame, top_n: int = 50) -> DataFrame:
    """Rank topics by score inside each window (ties by cluster id) and keep the top ``top_n``."""
    w = Window.partitionBy("window_start").orderBy(F.col("trending_score").desc(), F.col("cluster_id"))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)


def breaking_topics(stats: DataFrame, threshold: float = 2.0, step: str = "1 minute") -> DataFrame:
    """Compare each topic window with the same topic's window one step earlier.

    ``velocity_change = (n - coalesce(prev, 0)) / (coalesce(prev, 1) + 1)``; rows
    above ``threshold`` are returned with ``is_breaking``. The previous window
    is found by an equi-join on ``(cluster_id, window_start - step)``.
    """
    cur = stats.select("window_start", "cluster_id", "article_count")
    prev = stats.select(F.col("cluster_id").alias("_pc"),
                        (F.col("window_start") + F.expr(f"INTERVAL {step}")).alias("_ps"),
                        F.col("article_count").alias("prev_count"))
    joined = cur.join(prev, (cur.cluster_id == prev._pc) & (cur.window_start == prev._ps), "left")
    change = ((F.col("article_count") - F.coalesce("prev_count", F.lit(0)))
              / (F.coalesce("prev_count", F.lit(1)) + 1))
    return (joined.select("window_start", "cluster_id", "article_count", "prev_count",
                          change.cast("double").alias("velocity_change"))
            .filter(F.col("velocity_change") > threshold)
            .withColumn("is_breaking", F.lit(True)))


def penalize_low_quality(df: DataFrame, score: str = "score") -> DataFrame:
    """x0.5 for single-source windows, else x0.7 under three articles; never both."""
    adjusted = (F.when(F.col("source_count") < 2, F.col(score) * 0.5)
                .when(F.col("article_count") < 3, F.col(score) * 0.7)
                .otherwise(F.col(score)))
    return df.withColumn("adjusted_score", adjusted)


def hours_since(as_of_ms: int, col: str = "latest_publish") -> Column:
    """Hours from ``col`` (epoch ms) to ``as_of``; negative when ``col`` is later."""
    return (F.lit(as_of_ms // 1000) - F.col(col) / 1000) / 3600


def multi_factor_scores(df: DataFrame, as_of_ms: int, weights: tuple[float, ...] = (0.25, 0.25, 0.25, 0.25)) -> DataFrame:
    """Weighted sum of relative size, velocity, source count and recency.

    ``max(n)`` over the input is a scalar subquery: Spark computes the one
    value with a partial/final aggregate and inlines it into the projection,
    so no join or single-partition window is needed; empty input gives empty
    output.
    """
    w_size, w_vel, w_src, w_rec = weights
    max_n = df.agg(F.max("article_count")).scalar()
    divisor = F.when(max_n <= 0, F.lit(1)).otherwise(max_n)
    size = F.lit(100) * F.col("article_count") / divisor
    vel = F.lit(10) * F.col("velocity")
    src = F.lit(15) * F.col("source_count")
    rec = F.when(F.col("latest_publish").isNull(), F.lit(50.0)).otherwise(
        F.lit(100) * F.pow(F.lit(0.95), hours_since(as_of_ms)))
    score = F.lit(w_size) * size + F.lit(w_vel) * vel + F.lit(w_src) * src + F.lit(w_rec) * rec
    if weights == (0.25, 0.25, 0.25, 0.25):
        score = F.lit(0.25) * (size + vel + src + rec)
    return df.withColumn("multi_score", score)


def time_decay(df: DataFrame, as_of_ms: int, score: str = "trending_score", factor: float = 0.9,
               out: str = "decayed_score") -> DataFrame:
    """``hours_old`` since the latest publish time and ``score * factor^hours_old``; nulls propagate."""
    return (df.withColumn("hours_old", hours_since(as_of_ms))
            .withColumn(out, F.col(score) * F.pow(F.lit(factor), F.col("hours_old"))))


def boost_spikes(df: DataFrame, score: str = "trending_score", factor: float = 2.0,
                 out: str = "boosted_score") -> DataFrame:
    """Multiply the score where ``is_spike`` is true; false or null leaves it unchanged."""
    return df.withColumn(out, F.when(F.col("is_spike"), F.col(score) * factor).otherwise(F.col(score)))


def top_rows(df: DataFrame, n: int, order: list[Column], rank_col: str, partition: list[str] | None = None) -> DataFrame:
    """Top ``n`` rows by ``order`` (globally or per ``partition``) with a 1-based rank.

    Filtering on ``row_number`` lets Spark plan a per-partition
    ``WindowGroupLimit``, so each task keeps only its ``n`` best rows before
    the single-partition sort of the global case.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_trending(df: DataFrame, n: int = 20) -> DataFrame:
    """Global top ``n`` trend rows by score, ties by window then topic."""
    return top_rows(df, n, [F.col("trending_score").desc(), F.col("window_start"), F.col("cluster_id")], "global_rank")


def category_trending(df: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` trend rows per category (null is a category of its own)."""
    return top_rows(df, n, [F.col("trending_score").desc(), F.col("window_start"), F.col("cluster_id")],
                    "category_rank", partition=["category"])
