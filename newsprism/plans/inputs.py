"""Shared derivations of the stored tables that many jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators.articles import first_versions, latest_versions
from newsprism.sources.messages import decode_articles
from newsprism.sources.tables import read_table


def decoded_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored message, its JSON article parsed and flattened."""
    return decode_articles(read_table(spark, tables, "news_messages"))


# Fields the trend and topic jobs read from an article.
TOPIC_FIELDS = ["title", "source", "category", "imageUrl", "publishTime", "crawlTime"]


def first_articles(spark: SparkSession, tables: str, valid_only: bool = True,
                   columns: list[str] | None = None) -> DataFrame:
    """Per article id, the earliest delivered version (valid articles only by default)."""
    return first_versions(decoded_messages(spark, tables), valid_only=valid_only, columns=columns)


def index_articles(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    """The search-ready index: per valid id, the latest version."""
    return latest_versions(decoded_messages(spark, tables), columns=columns)


def topics(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "article_topics")


def topic_articles(spark: SparkSession, tables: str, columns: list[str] | None = TOPIC_FIELDS) -> DataFrame:
    """Earliest valid version of each article joined to its topic assignment."""
    assigned = topics(spark, tables).select(F.col("article_id").alias("id"), "cluster_id")
    return first_articles(spark, tables, columns=columns).join(assigned, "id")


def stored_topic_articles(spark: SparkSession, tables: str, columns: list[str] | None = TOPIC_FIELDS) -> DataFrame:
    """Topic articles computed once and stored in a fresh run folder, for jobs that read them several times.

    Spark does not reuse the shuffles of the repeated branches here, so
    storing the narrow table keeps the JSON parse and the per-id aggregation
    to one pass.
    """
    from newsprism.session import run_folder
    from newsprism.sources.lake import overwrite_table
    return overwrite_table(topic_articles(spark, tables, columns), run_folder(spark, "topic_articles") + "/topic_articles")
