"""Crawler jobs over the table of fetched pages and the per-site rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators import articles as arts
from newsprism.operators import extract
from newsprism.plans import inputs
from newsprism.session import run_folder
from newsprism.sources import lake
from newsprism.sources.messages import ARTICLE_COLUMNS, encode_messages, write_messages
from newsprism.sources.tables import read_table


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "crawled_pages")


def _rules(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "site_rules")


def resolve_urls(spark: SparkSession, tables: str) -> DataFrame:
    return extract.resolve_urls(_pages(spark, tables), _rules(spark, tables))


def extract_article_links(spark: SparkSession, tables: str, limit: int = 50) -> DataFrame:
    return extract.extract_links(_pages(spark, tables), _rules(spark, tables), limit)


def parse_publish_times(spark: SparkSession, tables: str) -> DataFrame:
    return extract.parse_publish_times(_pages(spark, tables), _rules(spark, tables))


def extract_articles(spark: SparkSession, tables: str) -> DataFrame:
    return extract.extract_articles(_pages(spark, tables), _rules(spark, tables))


def assign_article_ids(spark: SparkSession, tables: str) -> DataFrame:
    pages = _pages(spark, tables).filter(F.col("fetch_kind") == "article").select("page_id", "url")
    return extract.assign_article_ids(pages)


def dedup_by_url(spark: SparkSession, tables: str) -> DataFrame:
    return arts.dedup_by_url(extract.good_pages(_pages(spark, tables), "article"))


def crawl_site_articles(spark: SparkSession, tables: str, out: str | None = None, format: str = "parquet",
                        options: dict[str, str] | None = None) -> DataFrame:
    """The crawler: every article that a listing page links to, extracted from the first fetch of its URL per site.

    The articles are published as raw article messages keyed by id. Pages that
    were fetched although no listing links to them are left out.
    """
    pages, rules = _pages(spark, tables), _rules(spark, tables)
    first = arts.dedup_by_url(extract.good_pages(pages, "article")).select("page_id")
    linked = extract.extract_links(pages, rules).select("url").distinct()
    wanted = pages.join(first, "page_id", "left_semi").join(linked, "url", "left_semi")
    messages = encode_messages(extract.extract_articles(wanted, rules), "id", ARTICLE_COLUMNS, keep=("page_id", "id", "url"))
    out = out or run_folder(spark, "news_raw") + "/news_raw"
    write_messages(messages, out, "news_raw", format=format, options=options)
    if format == "kafka":
        return messages
    return spark.read.parquet(out).select("page_id", "id", "url", "key", "value")


def restore_article_index(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The stored articles, completed by those whose pages were fetched but whose messages never arrived intact.

    A stored article is never replaced by its archived version. Of several
    fetches of a missing article the first counts. The result is a new
    snapshot of the article table; ``restored`` marks what came from pages.
    """
    stored = inputs.index_articles(spark, tables).select(*ARTICLE_COLUMNS)
    archived = arts.pick_version(extract.extract_articles(_pages(spark, tables), _rules(spark, tables)), "id", ["crawlTime", "page_id"])
    missing = archived.join(stored.select("id"), "id", "left_anti").select(*ARTICLE_COLUMNS)
    whole = stored.withColumn("restored", F.lit(False)).unionByName(missing.withColumn("restored", F.lit(True)))
    return lake.overwrite_table(whole, out or run_folder(spark, "restored_articles") + "/articles")
