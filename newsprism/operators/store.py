"""Maintenance of a stored article table: upserts, expiry, counts, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.operators.articles import CRAWL_ORDER, pick_version


def upsert_articles(current: DataFrame, updates: DataFrame, key: str = "id", order_by: list[str] | None = None) -> DataFrame:
    """Whole-row merge by ``key``: per key the latest row over current and updates.

    "Latest" is the greatest ``order_by`` (crawl time, then delivery
    coordinates); keys only in ``current`` stay as they are. Expressed as one
    keyed ``max_by`` over the union, so it is a single shuffle with map-side
    combine and needs no anti-join.
    """
    order_by = order_by or CRAWL_ORDER
    cols = [c for c in current.columns if c != key]
    return pick_version(current.unionByName(updates.select(key, *cols)), key, order_by, latest=True, columns=cols)


def expire_articles(articles: DataFrame, cutoff_ms: int, time_col: str = "crawlTime") -> DataFrame:
    """Drop rows crawled before ``cutoff_ms`` (an instant); rows without a crawl time stay."""
    return articles.filter(F.col(time_col).isNull() | (F.col(time_col) >= cutoff_ms))


def count_articles(articles: DataFrame) -> DataFrame:
    return articles.agg(F.count(F.lit(1)).alias("articles"))


def articles_by_id(articles: DataFrame, ids: DataFrame, id_col: str = "article_id") -> DataFrame:
    """Articles whose id appears in ``ids``; unknown ids give no row (a semi-join)."""
    return articles.join(ids.select(F.col(id_col).alias("id")), "id", "left_semi")


def search_facets(articles: DataFrame) -> DataFrame:
    """Filterable values with their article counts: every source and every non-null category."""
    stacked = articles.select(F.explode(F.array(
        F.struct(F.lit("source").alias("facet"), F.col("source").alias("value")),
        F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")))).alias("f")).select("f.*")
    return (stacked.filter(F.col("value").isNotNull() | (F.col("facet") == "source"))
            .groupBy("facet", "value").agg(F.count(F.lit(1)).alias("articles")))
