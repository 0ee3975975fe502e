"""Choosing one version of each article, validation and exact-content dedup.

Version choice is a keyed aggregation (``min_by`` / ``max_by`` over a struct
of the ordering columns), not a window: it aggregates partially on the map
side, so an article re-sent or re-crawled thousands of times (a live page) is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.sources.messages import ARTICLE_COLUMNS, REQUIRED_FIELDS, is_valid_article

# Message order: earliest delivery first.
DELIVERY_ORDER = ["timestamp", "partition", "offset"]
# Version order: the latest crawl wins, then the latest delivery.
CRAWL_ORDER = ["crawlTime", "timestamp", "partition", "offset"]


def pick_version(df: DataFrame, key: str, order: list[str], latest: bool = False,
                 columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the lowest (or, with ``latest``, highest) ``order``.

    Ties are impossible when ``order`` ends with the message coordinates.
    """
    columns = columns or [c for c in df.columns if c != key]
    payload = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(payload, rank) if latest else F.min_by(payload, rank)
    return df.groupBy(key).agg(pick.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in columns])


def valid_articles(decoded: DataFrame) -> DataFrame:
    """Parsed articles carrying every required field."""
    return decoded.filter(is_valid_article())


def _payload(columns: list[str] | None) -> list[str]:
    chosen = [c for c in (columns or ARTICLE_COLUMNS) if c != "id" and c not in DELIVERY_ORDER]
    return chosen + DELIVERY_ORDER


def first_versions(decoded: DataFrame, valid_only: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Per article id, the earliest delivered version (raw fields).

    ``columns`` limits the fields carried through the shuffle: they travel
    inside one aggregate struct, where the optimizer cannot prune them.
    """
    df = valid_articles(decoded) if valid_only else decoded.filter(F.col("parse_ok") & F.col("id").isNotNull())
    return pick_version(df, "id", DELIVERY_ORDER, columns=_payload(columns))


def latest_versions(decoded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per valid article id, the latest version: greatest (crawlTime, timestamp, partition, offset).

    This is the search-ready article index, last write wins.
    """
    keep = _payload(columns)
    if "crawlTime" not in keep:
        keep = ["crawlTime"] + keep
    return pick_version(valid_articles(decoded), "id", CRAWL_ORDER, latest=True, columns=keep)


def validate_articles(decoded: DataFrame) -> DataFrame:
    """Tag every decoded message with ``valid`` and a rejection ``reason``.

    ``unparseable`` for values that are not JSON objects, else
    ``missing:<field>`` for the first absent required field, else null.
    """
    reason = F.when(~F.col("parse_ok"), F.lit("unparseable"))
    for name in REQUIRED_FIELDS:
        reason = reason.when(F.col(name).isNull(), F.lit(f"missing:{name}"))
    return decoded.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def dedup_by_content(articles: DataFrame) -> DataFrame:
    """Keep the earliest-crawled article per exact content text.

    Groups by the MD5 of the UTF-8 content (null contents form one group); the
    kept row has the smallest ``crawlTime`` (null first), ties by smaller id.
    """
    hashed = articles.withColumn("content_hash", F.md5(F.encode("content", "UTF-8")))
    rank = F.struct(F.col("crawlTime").isNotNull(), F.col("crawlTime"), F.col("id"))
    return (hashed.groupBy("content_hash")
            .agg(F.min_by(F.struct("id", "crawlTime"), rank).alias("_k"), F.count(F.lit(1)).alias("group_size"))
            .select("content_hash", "_k.id", "_k.crawlTime", "group_size"))


def dedup_by_url(pages: DataFrame) -> DataFrame:
    """Keep the first fetch of each (source, url): earliest ``fetched_at``, ties by smaller page id."""
    return (pages.groupBy("source", "url")
            .agg(F.min_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("_k"))
            .select("source", "url", "_k.page_id", "_k.fetched_at"))
