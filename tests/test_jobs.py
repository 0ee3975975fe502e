"""Whole jobs against plain Python or DuckDB over the stored tables."""

import collections
import hashlib
import json

import duckdb

from newsprism.plans import articles, crawl, inputs, topics, trending
from newsprism.sources.messages import ARTICLE_COLUMNS


def test_only_linked_articles_are_published(spark, sf001):
    found = crawl.crawl_site_articles(spark, sf001).collect()
    linked = {r.url for r in crawl.extract_article_links(spark, sf001).collect()}
    extracted = {r.page_id: r for r in crawl.extract_articles(spark, sf001).collect()}
    first = {r.page_id for r in crawl.dedup_by_url(spark, sf001).collect()}
    assert {r.page_id for r in found} == {p for p, r in extracted.items() if r.url in linked and p in first} != set()
    for r in found:
        assert r.id == hashlib.md5(r.url.encode()).hexdigest() == bytes(r.key).decode()
        assert json.loads(bytes(r.value))["title"] == extracted[r.page_id].title


def test_missing_articles_are_restored_from_their_first_page(spark, sf001, tmp_path):
    tables = f"{tmp_path}/tables"
    for name in ("news_messages", "crawled_pages", "site_rules"):
        kept = "offset % 3 <> 0" if name == "news_messages" else "true"  # an outage lost a third of the messages
        spark.read.parquet(f"{sf001}/{name}.parquet").where(kept).write.parquet(f"{tables}/{name}.parquet")
    got = {r.id: r for r in crawl.restore_article_index(spark, tables, out=f"{tmp_path}/restored").collect()}
    stored = {r.id: r for r in inputs.index_articles(spark, tables).select(*ARTICLE_COLUMNS).collect()}
    archive = {}
    for r in sorted(crawl.extract_articles(spark, tables).collect(), key=lambda r: (r.crawlTime, r.page_id)):
        archive.setdefault(r.id, r)
    assert set(got) == set(stored) | set(archive) and set(archive) - set(stored)
    for i, row in got.items():
        source = stored.get(i, archive.get(i))
        assert row.restored == (i not in stored) and all(row[c] == source[c] for c in ARTICLE_COLUMNS)


def test_ingest_losses_equal_separate_counts(spark, sf001):
    got = {(r.source, r.day): r.asDict() for r in articles.ingest_loss_report(spark, sf001).collect()}
    want = collections.defaultdict(collections.Counter)
    first, place = {}, {}
    decoded = {(r.partition, r.offset): r for r in articles.decode_article_messages(spark, sf001).collect()}
    for r in articles.validate_articles(spark, sf001).collect():
        m = decoded[r.partition, r.offset]
        key = (m.source, m.timestamp.date())
        want[key]["messages"] += 1
        want[key]["unparseable"] += r.reason == "unparseable"
        want[key]["incomplete"] += r.reason not in (None, "unparseable")
        order = (m.timestamp, m.partition, m.offset)
        if m.id is not None and (m.id not in first or order < first[m.id]):
            first[m.id], place[m.id] = order, key
    clean = {r.id for r in articles.article_word_counts(spark, sf001).collect()}
    embedded = {r.article_id for r in spark.read.parquet(f"{sf001}/article_embeddings.parquet").where("embedding IS NOT NULL").collect()}
    clustered = {r.article_id for r in inputs.topics(spark, sf001).collect()}
    for i, key in place.items():
        want[key].update(articles=1, clean=i in clean, embedded=i in embedded, clustered=i in clustered)
    assert set(got) == set(want)
    for key, counts in want.items():
        assert {name: counts[name] for name in got[key] if name not in ("source", "day")} == {k: v for k, v in got[key].items() if k not in ("source", "day")}


def test_front_page_lists_the_leading_topics(spark, sf001, tmp_path):
    rows = trending.refresh_front_page(spark, sf001, out=str(tmp_path)).orderBy("front_rank").collect()
    con = duckdb.connect()
    for name in ("clustered_articles", "trending"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tmp_path}/{name}/*.parquet'")
    leading = con.execute("""SELECT cluster_id, trending_score FROM trending
                             QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY window_start DESC) = 1
                             ORDER BY trending_score DESC, cluster_id LIMIT 20""").fetchall()
    assert [(r.cluster_id, r.trending_score) for r in rows] == leading != []
    for r in rows:
        newest = con.execute("SELECT id FROM clustered_articles WHERE cluster_id = ? ORDER BY publishTime DESC NULLS LAST, id LIMIT 10", [r.cluster_id]).fetchall()
        assert [a.id for a in r.articles] == [i for i, in newest]
    new = {r.id for r in topics.assign_new_articles(spark, sf001).where("cluster_id IS NOT NULL").collect()}
    held = {i for i, in con.execute("SELECT id FROM clustered_articles").fetchall()}
    clean = {r.id for r in articles.article_word_counts(spark, sf001).collect()}
    assert new & clean and new & clean <= held
