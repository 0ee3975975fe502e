import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsprism.operators import serving, spikes, trends

UTC = dt.timezone.utc


def _series(spark, counts, cluster=1):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(base + dt.timedelta(minutes=i), cluster, n) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "window_start timestamp, cluster_id int, article_count long")


def test_one_article_lands_in_ten_windows(spark):
    t = int(dt.datetime(2026, 3, 2, 0, 10, tzinfo=UTC).timestamp() * 1000)
    df = spark.createDataFrame([("a", 1, "s", None, None, None, "T", t)],
                               "id string, cluster_id int, source string, category string, imageUrl string, "
                               "publishTime long, title string, crawlTime long")
    stats = trends.window_topic_stats(trends.with_event_time(df))
    starts = sorted(r.window_start.minute for r in stats.collect())
    assert starts == list(range(1, 11))


def test_trending_score_and_filter(spark):
    df = spark.createDataFrame([(3, 2), (3, 1)], "article_count long, source_count long")
    rows = trends.trending_scores(df).collect()
    assert len(rows) == 1
    assert rows[0].velocity == pytest.approx(0.3) and rows[0].trending_score == pytest.approx(16.2)


def test_breaking_topics_examples(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(base, 1, 4), (base, 2, 5), (base, 3, 2), (base + dt.timedelta(minutes=1), 3, 8),
            (base, 4, 2), (base + dt.timedelta(minutes=1), 4, 9)]
    df = spark.createDataFrame(rows, "window_start timestamp, cluster_id int, article_count long")
    got = {(r.cluster_id, r.article_count): r.velocity_change for r in trends.breaking_topics(df).collect()}
    assert set(got) == {(2, 5), (4, 9)}
    assert got[(2, 5)] == pytest.approx(2.5) and got[(4, 9)] == pytest.approx(7 / 3)


def test_penalize_low_quality(spark):
    df = spark.createDataFrame([(100.0, 1, 1), (100.0, 2, 2), (100.0, 3, 3)], "score double, source_count long, article_count long")
    assert [r.adjusted_score for r in trends.penalize_low_quality(df).collect()] == [50.0, 70.0, 100.0]


def test_multi_factor_and_decay(spark):
    as_of = 1773014400000
    df = spark.createDataFrame([(10, 1.0, 4, as_of - 3_600_000, 100.0)],
                               "article_count long, velocity double, source_count long, latest_publish long, trending_score double")
    assert trends.multi_factor_scores(df, as_of).first().multi_score == pytest.approx(66.25)
    df2 = df.withColumn("latest_publish", F.lit(as_of - 7_200_000))
    assert trends.time_decay(df2, as_of).first().decayed_score == pytest.approx(81.0)
    assert trends.multi_factor_scores(df.limit(0), as_of).count() == 0


def test_zscore_spike(spark):
    rows = spikes.zscore_spikes(_series(spark, [0] * 12 + [1000])).orderBy("window_start").collect()
    assert rows[0].zscore is None and rows[0].is_spike is None
    assert rows[-1].zscore == pytest.approx(3.328189, abs=1e-6) and rows[-1].is_spike


def test_moving_average_spike(spark):
    rows = spikes.moving_average_spikes(_series(spark, [2] * 9 + [10] * 3)).orderBy("window_start").collect()
    assert rows[-1].ma_ratio == pytest.approx(2.499375, abs=1e-6) and rows[-1].is_spike


def test_rapid_growth_and_first_occurrence(spark):
    df = _series(spark, [4, 6, 12])
    rows = spikes.rapid_growth(df).orderBy("window_start").collect()
    assert [r.growth_rate for r in rows] == [4.0, 0.5, 1.0]
    assert [r.is_rapid_growth for r in rows] == [True, False, True]
    assert [r.is_new_topic for r in spikes.first_occurrence(df).orderBy("window_start").collect()] == [True, False, False]


def test_boost_spikes(spark):
    df = spark.createDataFrame([(10.0, True), (10.0, False), (10.0, None)], "trending_score double, is_spike boolean")
    assert [r.boosted_score for r in trends.boost_spikes(df).collect()] == [20.0, 10.0, 10.0]


def test_list_breaking_velocity_edge(spark):
    df = spark.createDataFrame([(1, 10.0, 5.0, False), (2, 20.0, 4.9, False), (3, 5.0, 1.0, True)],
                               "cluster_id int, trending_score double, velocity double, is_spike boolean")
    rows = serving.list_breaking(df).collect()
    assert [r.cluster_id for r in rows] == [1, 3] and all(r.is_breaking for r in rows)


def test_trending_by_category_null_is_other(spark):
    df = spark.createDataFrame([(1, 3.0, None), (2, 2.0, "a"), (3, 1.0, None)],
                               "cluster_id int, trending_score double, category string")
    rows = serving.trending_by_category(df).collect()
    assert sorted((r.category_key, r.category_rank, r.cluster_id) for r in rows) == [("a", 1, 2), ("other", 1, 1), ("other", 2, 3)]


def test_top_trending_ties(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    df = spark.createDataFrame([(base, 2, 5.0), (base, 1, 5.0), (base - dt.timedelta(minutes=1), 9, 5.0)],
                               "window_start timestamp, cluster_id int, trending_score double")
    rows = trends.top_trending(df, 2).orderBy("global_rank").collect()
    assert [(r.cluster_id, r.global_rank) for r in rows] == [(9, 1), (1, 2)]
