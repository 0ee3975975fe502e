"""Streaming jobs: restarts add nothing, and streams agree with their batch counterparts."""

import datetime as dt
import json
import tempfile
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsprism.plans import articles
from newsprism.streaming import first_messages


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Made-up messages: (id, minute, offset, title), in the order in which their files arrive.
FILES = [
    [("a", 50, 7, "late copy"), ("b", 40, 8, "only"), ("a", 30, 9, "middle"), (None, 20, 10, "no id")],
    [("a", 10, 20, "first"), ("c", 60, 21, "second offset"), ("c", 60, 20, "first offset")],
    [("b", 45, 30, "too new"), ("d", 5, 31, "very late but new"), ("a", 30, 3, "again")],
]


def _messages(spark, rows):
    """Message envelopes with JSON articles."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    values = [(json.dumps({"id": i, "title": t, "url": "u", "source": "s", "crawlTime": minute, "content": f"{t} " + "word " * 30}).encode(),
               0, offset, base + dt.timedelta(minutes=minute)) for i, minute, offset, t in rows]
    return spark.createDataFrame(values, "value binary, partition int, offset long, timestamp timestamp").coalesce(1)


def test_a_message_that_waits_for_nothing_is_emitted_with_its_batch():
    state = SimpleNamespace(getOption=None, hasTimedOut=False, kept=[])
    state.update = state.kept.append
    rows = pd.DataFrame({"at": [2, 1], "partition": [0, 0], "offset": [5, 6], "payload": ["{}", "{}"], "arrived": [pd.Timestamp(0), pd.Timestamp(0)]})
    found = pd.concat(first_messages._hold(True)(("=a",), iter([rows[:1], rows[1:]]), state))
    assert found[["key", "at", "offset"]].values.tolist() == [["=a", 1, 6]]
    assert state.kept == [(None, None, None, None, None, True)]


def _trend_tables(spark):
    """Five articles of one topic within four minutes, then one of another topic 25 minutes later."""
    tables, at = _folder(), [1, 2, 2, 3, 4, 30]
    rows = [(f"t{k}", minute, k, f"Title {k}") for k, minute in enumerate(at)]
    value = F.concat(F.lit('{"id":"t'), F.col("offset"), F.lit('","url":"u","title":"Title '), F.col("offset"),
                     F.lit('","content":"c","crawlTime":'), F.col("offset"), F.lit(',"source":"s'), F.col("offset") % 2, F.lit('"}'))
    _messages(spark, rows).withColumn("value", value.cast("binary")).write.parquet(f"{tables}/news_messages.parquet")
    topics = [(f"t{k}", 9 if minute == 30 else 1) for k, minute in enumerate(at)]
    spark.createDataFrame(topics, "article_id string, cluster_id int").write.parquet(f"{tables}/article_topics.parquet")
    return tables


def test_embedding_sync_adds_nothing_twice(spark, sf001):
    out = f"{_folder()}/embedded"
    once = articles.embedding_lake_sync(spark, sf001, out=out).count()
    assert articles.embedding_lake_sync(spark, sf001, out=out).count() == once > 0


def test_embedding_sync_returns_the_latest_embedding_of_each_article(spark, sf001):
    tables, out = _folder(), f"{_folder()}/embedded"
    for name in ("news_messages", "article_embeddings"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    first = articles.embedding_lake_sync(spark, tables, out=out)
    chosen, before = first.first()["id"], first.count()
    again = [(chosen, [0.5] * 32, "newer", "2027-01-01T00:00:00")]
    spark.createDataFrame(again, "article_id string, embedding array<double>, embedding_model string, embedding_time string").write.mode(
        "append").parquet(f"{tables}/article_embeddings.parquet")
    found = articles.embedding_lake_sync(spark, tables, out=out)
    assert found.count() == found.select("id").distinct().count() == before
    assert found.where(F.col("id") == chosen).first()["embedding_model"] == "newer"
