"""Jobs against their SQL statements, run by DuckDB over the same stored tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from newsprism.plans import articles, sql_statements as sql, topics, trending

TABLES = ["news_messages", "article_topics", "reading_history"]

CASES = [
    ("trending_batch", trending.trend_rows, sql.TRENDING_BATCH_SQL, ["window_start", "cluster_id"]),
    ("window_topic_stats", trending.window_topic_stats, sql.WINDOW_TOPIC_STATS_SQL, ["window_start", "cluster_id"]),
    ("dedup_by_content", articles.dedup_by_content, sql.DEDUP_BY_CONTENT_SQL, ["content_hash"]),
    ("validate_articles", articles.validate_articles, sql.VALIDATE_ARTICLES_SQL, ["partition", "offset"]),
    ("count_articles", articles.count_articles, sql.COUNT_ARTICLES_SQL, []),
    ("cluster_quality", topics.cluster_quality, sql.CLUSTER_QUALITY_SQL, ["cluster_id"]),
    ("topic_cluster_stats", topics.topic_cluster_stats, sql.TOPIC_CLUSTER_STATS_SQL, ["cluster_id"]),
    ("zscore_spikes", trending.zscore_spikes, sql.ZSCORE_SPIKES_SQL, []),
    ("moving_average_spikes", trending.moving_average_spikes, sql.MOVING_AVERAGE_SPIKES_SQL, []),
    ("first_occurrence", trending.first_occurrence, sql.FIRST_OCCURRENCE_SQL, []),
    ("rapid_growth", trending.rapid_growth, sql.RAPID_GROWTH_SQL, []),
    ("boost_spikes", trending.boost_spikes, sql.BOOST_SPIKES_SQL, []),
    ("top_trending", trending.top_trending, sql.TOP_TRENDING_SQL, []),
    ("category_trending", trending.category_trending, sql.CATEGORY_TRENDING_SQL, []),
    ("time_decay", trending.time_decay, sql.TIME_DECAY_SQL, []),
    ("multi_factor_scores", trending.multi_factor_scores, sql.MULTI_FACTOR_SCORES_SQL, []),
    ("penalize_low_quality", trending.penalize_low_quality, sql.PENALIZE_LOW_QUALITY_SQL, []),
    ("breaking_topics", trending.breaking_topics, sql.BREAKING_TOPICS_SQL, []),
    ("cluster_keywords", topics.cluster_keywords, sql.CLUSTER_KEYWORDS_SQL, []),
    ("label_clusters", topics.label_clusters, sql.LABEL_CLUSTERS_SQL, []),
    ("articles_by_cluster", topics.articles_by_cluster, sql.ARTICLES_BY_CLUSTER_SQL, []),
    ("search_facets", articles.search_facets, sql.SEARCH_FACETS_SQL, []),
    ("articles_by_id", articles.articles_by_id, sql.ARTICLES_BY_ID_SQL, []),
    ("expire_articles", articles.expire_articles, sql.EXPIRE_ARTICLES_SQL, []),
    ("upsert_articles", articles.upsert_articles, sql.UPSERT_ARTICLES_SQL, []),
    ("load_recent_articles", articles.load_recent_articles, sql.LOAD_RECENT_ARTICLES_SQL, []),
    ("has_vietnamese_chars", articles.has_vietnamese_chars, sql.HAS_VIETNAMESE_CHARS_SQL, []),
    ("embedding_input_text", articles.embedding_input_text, sql.EMBEDDING_INPUT_TEXT_SQL, []),
    ("reader_profile_text", articles.reader_profile_text, sql.READER_PROFILE_TEXT_SQL, []),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql_statements(spark, data_root, name, job, sql, key, scale):
    folder = os.path.join(data_root, scale)
    expected = _duck(folder, sql)
    got = job(spark, folder).toPandas()
    cols = list(expected.columns)
    assert sorted(got.columns) == sorted(cols)
    exp_rows = sorted([tuple(_norm(r[c]) for c in cols) for _, r in expected.iterrows()], key=repr)
    got_rows = sorted([tuple(_norm(r[c]) for c in cols) for _, r in got[cols].iterrows()], key=repr)
    assert len(got_rows) == len(exp_rows)
    for g, e in zip(got_rows, exp_rows):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
