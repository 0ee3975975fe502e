"""SQL statements (DuckDB dialect) of what several jobs return, used to test them.

Each statement reads the stored tables registered as views under their own
names (``news_messages``, ``article_topics``) and returns the job's columns.
"""

# Parsed messages, the earliest valid version of each article, and its topic.
ARTICLE_CTES = """
msg AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS v FROM news_messages
),
parsed AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS j
  FROM msg
),
art AS (
  SELECT "partition", "offset", "timestamp", j IS NOT NULL AS parse_ok,
         j->>'id' AS id, j->>'url' AS url, j->>'title' AS title, j->>'description' AS description,
         j->>'content' AS content, j->>'source' AS source, j->>'category' AS category,
         j->>'imageUrl' AS imageUrl,
         TRY_CAST(j->>'publishTime' AS BIGINT) AS publishTime, TRY_CAST(j->>'crawlTime' AS BIGINT) AS crawlTime
  FROM parsed
),
valid AS (
  SELECT * FROM art
  WHERE parse_ok AND id IS NOT NULL AND url IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL
    AND source IS NOT NULL AND crawlTime IS NOT NULL
),
first_valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn FROM valid)
  WHERE rn = 1
),
topic_articles AS (
  SELECT f.*, t.cluster_id FROM first_valid f JOIN article_topics t ON f.id = t.article_id
),
index_articles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawlTime DESC, "timestamp" DESC, "partition" DESC,
                                 "offset" DESC) AS rn FROM valid)
  WHERE rn = 1
)
"""

WINDOWED_CTE = """
windowed AS (
  SELECT make_timestamp(((crawlTime // 1000) // 60 * 60 - 60 * k) * 1000000) AS window_start, *
  FROM topic_articles, range(0, 10) AS r(k)
),
stats AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, cluster_id,
         count(*) AS article_count, count(DISTINCT source) AS source_count,
         list_sort(list(title)) AS titles, list_sort(list(DISTINCT source)) AS sources,
         first(category ORDER BY crawlTime, id) AS category,
         min(publishTime) AS earliest_publish, max(publishTime) AS latest_publish,
         first(imageUrl ORDER BY crawlTime, id) AS image_url,
         first(title ORDER BY crawlTime, id) AS title
  FROM windowed GROUP BY window_start, cluster_id
)
"""

WINDOW_TOPIC_STATS_SQL = f"""
WITH {ARTICLE_CTES}, {WINDOWED_CTE}
SELECT window_start, window_end, cluster_id, article_count, source_count,
       0.4 * article_count + 0.3 * 100 * (article_count / 10.0) + 0.3 * 10 * source_count AS score
FROM stats
"""

TRENDING_BATCH_SQL = f"""
WITH {ARTICLE_CTES}, {WINDOWED_CTE},
scored AS (
  SELECT *, article_count / 10.0 AS velocity,
         0.4 * article_count + 0.3 * 100 * (article_count / 10.0) + 0.3 * 10 * source_count AS trending_score
  FROM stats WHERE article_count >= 3 AND source_count >= 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY trending_score DESC, cluster_id) AS rank FROM scored
)
SELECT window_start, window_end, cluster_id, article_count, source_count, titles, sources, category,
       earliest_publish, latest_publish, image_url, velocity, trending_score, title, rank
FROM ranked WHERE rank <= 50
"""

DEDUP_BY_CONTENT_SQL = f"""
WITH {ARTICLE_CTES},
first_any AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn
    FROM art WHERE parse_ok AND id IS NOT NULL)
  WHERE rn = 1
),
hashed AS (SELECT *, md5(content) AS content_hash FROM first_any)
SELECT content_hash, first(id ORDER BY crawlTime NULLS FIRST, id) AS id,
       first(crawlTime ORDER BY crawlTime NULLS FIRST, id) AS crawlTime, count(*) AS group_size
FROM hashed GROUP BY content_hash
"""

VALIDATE_ARTICLES_SQL = f"""
WITH {ARTICLE_CTES}
SELECT "partition", "offset", id,
       CASE WHEN NOT parse_ok THEN 'unparseable'
            WHEN id IS NULL THEN 'missing:id' WHEN url IS NULL THEN 'missing:url'
            WHEN title IS NULL THEN 'missing:title' WHEN content IS NULL THEN 'missing:content'
            WHEN source IS NULL THEN 'missing:source' WHEN crawlTime IS NULL THEN 'missing:crawlTime' END AS reason,
       reason IS NULL AS valid
FROM art
"""

COUNT_ARTICLES_SQL = f"""
WITH {ARTICLE_CTES}
SELECT count(DISTINCT id) AS articles FROM valid
"""

CLUSTER_QUALITY_SQL = f"""
WITH {ARTICLE_CTES}
SELECT cluster_id, count(*) AS size, count(DISTINCT source) AS source_count,
       count(*) * count(DISTINCT source) / ((max(publishTime) - min(publishTime)) / 3600000.0 + 1) AS quality
FROM topic_articles GROUP BY cluster_id
"""

TOPIC_CLUSTER_STATS_SQL = f"""
WITH {ARTICLE_CTES}
SELECT cluster_id, count(*) AS cluster_size, list_sort(list(title)) AS titles, list_sort(list(source)) AS sources,
       min(publishTime) AS earliest_publish, max(publishTime) AS latest_publish,
       count(DISTINCT source)::INTEGER AS source_diversity, first(title ORDER BY crawlTime, id) AS cluster_label
FROM topic_articles GROUP BY cluster_id
"""

# The ranked trend rows (top 50 topics per window) as a reusable chain.
TREND_CTES = f"""{ARTICLE_CTES}, {WINDOWED_CTE},
scored AS (
  SELECT *, article_count / 10.0 AS velocity,
         0.4 * article_count + 0.3 * 100 * (article_count / 10.0) + 0.3 * 10 * source_count AS trending_score
  FROM stats WHERE article_count >= 3 AND source_count >= 2
),
trends AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY trending_score DESC, cluster_id) AS rank
    FROM scored)
  WHERE rank <= 50
),
spikes AS (
  SELECT window_start, cluster_id,
         (article_count - avg(article_count) OVER w13) / (stddev_samp(article_count) OVER w13 + 0.001) AS zscore
  FROM trends
  WINDOW w13 AS (PARTITION BY cluster_id ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)"""

# Hours from a topic's latest publish time to the end of the crawl week.
_HOURS_OLD = "(1773014400 - latest_publish / 1000) / 3600"

ZSCORE_SPIKES_SQL = f"""
WITH {TREND_CTES}
SELECT window_start, cluster_id, zscore, zscore > 2.0 AS is_spike FROM spikes
"""

MOVING_AVERAGE_SPIKES_SQL = f"""
WITH {TREND_CTES}
SELECT window_start, cluster_id, short_ma, long_ma, short_ma / (long_ma + 0.001) AS ma_ratio,
       short_ma / (long_ma + 0.001) > 1.5 AS is_spike
FROM (
  SELECT window_start, cluster_id,
         avg(article_count) OVER (PARTITION BY cluster_id ORDER BY window_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS short_ma,
         avg(article_count) OVER (PARTITION BY cluster_id ORDER BY window_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS long_ma
  FROM trends)
"""

FIRST_OCCURRENCE_SQL = f"""
WITH {TREND_CTES}
SELECT window_start, cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY window_start) = 1 AS is_new_topic
FROM trends
"""

RAPID_GROWTH_SQL = f"""
WITH {TREND_CTES}
SELECT window_start, cluster_id, growth_rate, growth_rate > 0.5 AS is_rapid_growth
FROM (
  SELECT window_start, cluster_id,
         (article_count - coalesce(lag(article_count) OVER w, 0)) / coalesce(lag(article_count) OVER w, 1)::DOUBLE AS growth_rate
  FROM trends WINDOW w AS (PARTITION BY cluster_id ORDER BY window_start))
"""

BOOST_SPIKES_SQL = f"""
WITH {TREND_CTES}
SELECT t.window_start, t.cluster_id,
       CASE WHEN s.zscore > 2.0 THEN t.trending_score * 2.0 ELSE t.trending_score END AS boosted_score
FROM trends t JOIN spikes s USING (window_start, cluster_id)
"""

TOP_TRENDING_SQL = f"""
WITH {TREND_CTES}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY trending_score DESC, window_start, cluster_id)::INTEGER AS global_rank,
         window_start, cluster_id, trending_score, title
  FROM trends)
WHERE global_rank <= 20
"""

CATEGORY_TRENDING_SQL = f"""
WITH {TREND_CTES}
SELECT * FROM (
  SELECT category,
         row_number() OVER (PARTITION BY category ORDER BY trending_score DESC, window_start, cluster_id)::INTEGER AS category_rank,
         window_start, cluster_id, trending_score
  FROM trends)
WHERE category_rank <= 5
"""

TIME_DECAY_SQL = f"""
WITH {TREND_CTES}
SELECT window_start, cluster_id, {_HOURS_OLD} AS hours_old, trending_score * pow(0.9, {_HOURS_OLD}) AS decayed_score
FROM trends
"""

MULTI_FACTOR_SCORES_SQL = f"""
WITH {TREND_CTES}
SELECT window_start, cluster_id,
       0.25 * (100 * article_count / (SELECT CASE WHEN max(article_count) <= 0 THEN 1 ELSE max(article_count) END FROM trends)
               + 10 * velocity + 15 * source_count
               + CASE WHEN latest_publish IS NULL THEN 50.0 ELSE 100 * pow(0.95, {_HOURS_OLD}) END) AS multi_score
FROM trends
"""

PENALIZE_LOW_QUALITY_SQL = f"""
WITH {ARTICLE_CTES}, {WINDOWED_CTE},
scored AS (
  SELECT window_start, cluster_id, article_count, source_count,
         0.4 * article_count + 0.3 * 100 * (article_count / 10.0) + 0.3 * 10 * source_count AS score
  FROM stats)
SELECT window_start, cluster_id, score,
       CASE WHEN source_count < 2 THEN score * 0.5 WHEN article_count < 3 THEN score * 0.7 ELSE score END AS adjusted_score
FROM scored
"""

BREAKING_TOPICS_SQL = f"""
WITH {ARTICLE_CTES}, {WINDOWED_CTE},
joined AS (
  SELECT c.window_start, c.cluster_id, c.article_count, p.article_count AS prev_count,
         (c.article_count - coalesce(p.article_count, 0)) / (coalesce(p.article_count, 1) + 1)::DOUBLE AS velocity_change
  FROM stats c LEFT JOIN stats p
    ON p.cluster_id = c.cluster_id AND p.window_start = c.window_start - INTERVAL 1 MINUTE)
SELECT *, TRUE AS is_breaking FROM joined WHERE velocity_change > 2.0
"""

# Stop words left out of topic keyword labels (same list as the job).
_STOPWORDS = ", ".join(f"'{w}'" for w in (
    "của cho trong với được này một những các người theo khi như đến không hay nhưng nhiều sau trước "
    "cũng vào lên xuống tại nên thì tôi bạn chúng anh chị tin bài viết đọc xem chi tiết thêm mới nhất "
    "hôm nay ngày tháng năm").split())

KEYWORDS_CTE = f"""
words AS (
  SELECT cluster_id, unnest(regexp_split_to_array(lower(title), '[ \\t\\n\\v\\f\\r]+')) AS word FROM topic_articles
),
counted AS (
  SELECT cluster_id, word, count(*) AS n FROM words
  WHERE length(word) > 2 AND word NOT IN ({_STOPWORDS}) GROUP BY cluster_id, word
),
keywords AS (
  SELECT cluster_id, string_agg(word, ' | ' ORDER BY r) AS keywords FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, word) AS r FROM counted)
  WHERE r <= 3 GROUP BY cluster_id
)"""

CLUSTER_KEYWORDS_SQL = f"""
WITH {ARTICLE_CTES}, {KEYWORDS_CTE}
SELECT cluster_id, keywords FROM keywords
"""

LABEL_CLUSTERS_SQL = f"""
WITH {ARTICLE_CTES}, {KEYWORDS_CTE},
stats AS (
  SELECT cluster_id, count(*) AS cluster_size, first(title ORDER BY crawlTime, id) AS cluster_label
  FROM topic_articles GROUP BY cluster_id)
SELECT s.cluster_id, s.cluster_size, s.cluster_label, coalesce(k.keywords, s.cluster_label) AS generated_label
FROM stats s LEFT JOIN keywords k USING (cluster_id)
"""

ARTICLES_BY_CLUSTER_SQL = f"""
WITH {ARTICLE_CTES}
SELECT * FROM (
  SELECT t.cluster_id,
         row_number() OVER (PARTITION BY t.cluster_id ORDER BY i.publishTime DESC NULLS LAST, i.id)::INTEGER AS rank,
         i.id, i.title, i.source, i.publishTime
  FROM index_articles i JOIN article_topics t ON i.id = t.article_id)
WHERE rank <= 10
"""

SEARCH_FACETS_SQL = f"""
WITH {ARTICLE_CTES}
SELECT 'source' AS facet, source AS value, count(*) AS articles FROM index_articles GROUP BY source
UNION ALL
SELECT 'category', category, count(*) FROM index_articles WHERE category IS NOT NULL GROUP BY category
"""

ARTICLES_BY_ID_SQL = f"""
WITH {ARTICLE_CTES}
SELECT id, title, source, publishTime, crawlTime FROM index_articles
WHERE id IN (SELECT article_id FROM reading_history)
"""

EXPIRE_ARTICLES_SQL = f"""
WITH {ARTICLE_CTES}
SELECT id, crawlTime FROM index_articles WHERE crawlTime IS NULL OR crawlTime >= 1772582400000
"""

UPSERT_ARTICLES_SQL = f"""
WITH {ARTICLE_CTES}
SELECT id, title, content, source, crawlTime FROM index_articles
"""

LOAD_RECENT_ARTICLES_SQL = f"""
WITH {ARTICLE_CTES}
SELECT id, title, source, category, publishTime, crawlTime FROM first_valid
WHERE crawlTime > 1772928000000 - 24 * 3600000
"""

HAS_VIETNAMESE_CHARS_SQL = f"""
WITH {ARTICLE_CTES}
SELECT "partition", "offset",
       coalesce(regexp_matches(lower(title), '[àáảãạăằắẳẵặâầấẩẫậèéẻẽẹêềếểễệìíỉĩịòóỏõọôồốổỗộơờớởỡợùúủũụưừứửữựỳýỷỹỵđ]'), FALSE) AS flag
FROM art WHERE parse_ok
"""

EMBEDDING_INPUT_TEXT_SQL = f"""
WITH {ARTICLE_CTES}
SELECT id, concat_ws(' ', title, CASE WHEN description <> '' THEN description END, substring(content, 1, 2000)) AS text
FROM index_articles
"""

READER_PROFILE_TEXT_SQL = f"""
WITH {ARTICLE_CTES},
reads AS (
  SELECT DISTINCT h.user_id, h.article_id, h.position, i.title
  FROM reading_history h JOIN index_articles i ON h.article_id = i.id
  WHERE h.position IS NOT NULL)
SELECT user_id, count(*)::INTEGER AS reads, string_agg(title, ' ' ORDER BY position, article_id) AS profile_text
FROM reads GROUP BY user_id
"""
