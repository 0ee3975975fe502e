"""Topic jobs: clustering runs, per-topic statistics, labels, quality and topic pages."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators import clustering, topics, vectors
from newsprism.plans import inputs
from newsprism.plans.articles import RECENT_AS_OF_MS, embedded_articles, filter_by_length
from newsprism.session import run_folder
from newsprism.sources import lake
from newsprism.functions import text

STATS_COLUMNS = ["cluster_id", "cluster_size", "titles", "sources", "earliest_publish", "latest_publish",
                 "source_diversity", "cluster_label"]
FEATURE_COLUMNS = ("embedding", "features")


def topic_cluster_stats(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per-topic stats of the stored topic assignment; stats and clustered articles overwritten."""
    clustered = inputs.topic_articles(spark, tables, columns=None)
    out = out or run_folder(spark, "topics")
    lake.overwrite_table(clustered, f"{out}/clustered_articles", drop=FEATURE_COLUMNS)
    return lake.overwrite_table(topics.cluster_stats(clustered).select(*STATS_COLUMNS), f"{out}/cluster_stats")


def cluster_keywords(spark: SparkSession, tables: str) -> DataFrame:
    return topics.cluster_keywords(inputs.topic_articles(spark, tables))


def label_clusters(spark: SparkSession, tables: str) -> DataFrame:
    clustered = inputs.topic_articles(spark, tables)
    labelled = topics.label_clusters(topics.cluster_stats(clustered), topics.cluster_keywords(clustered))
    return labelled.select("cluster_id", "cluster_size", "cluster_label", "generated_label")


def cluster_quality(spark: SparkSession, tables: str) -> DataFrame:
    return topics.cluster_quality(inputs.topic_articles(spark, tables))


def articles_by_cluster(spark: SparkSession, tables: str, limit: int = 10) -> DataFrame:
    return topics.articles_by_cluster(inputs.index_articles(spark, tables, columns=["title", "source", "publishTime"]),
                                      inputs.topics(spark, tables), limit)


def assign_new_articles(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Embedded articles without a topic, each with the nearest topic of the last clustering run.

    Those that are near enough are appended to the table of clustered articles.
    """
    out = out or run_folder(spark, "assigned_topics")
    embedded = embedded_articles(spark, tables).where(vectors.non_zero("embedding"))
    known = inputs.topics(spark, tables).select(F.col("article_id").alias("id"), "cluster_id")
    placed = lake.overwrite_table(embedded.join(known, "id", "left"), f"{out}/embedded_articles")
    centres = lake.overwrite_table(clustering.topic_centres(placed.where("cluster_id IS NOT NULL")), f"{out}/topic_centres")
    new = clustering.assign_to_centres(placed.where("cluster_id IS NULL").drop("cluster_id"), centres)
    new = lake.overwrite_table(new, f"{out}/new_articles")
    lake.append_table(new.where("cluster_id IS NOT NULL").drop("distance", *FEATURE_COLUMNS), f"{out}/clustered_articles")
    return new.select("id", "cluster_id", "distance")


# -- clustering runs ---------------------------------------------------------------------------------

def recent_embedded(spark: SparkSession, tables: str, as_of_ms: int = RECENT_AS_OF_MS, hours: int = 24) -> DataFrame:
    """Embedded articles crawled within ``hours`` before ``as_of`` with a usable (non-zero) vector."""
    emb = lake.load_recent(embedded_articles(spark, tables), as_of_ms, hours)
    return emb.filter(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x) > 0)


def kmeans_topics(spark: SparkSession, tables: str, as_of_ms: int = RECENT_AS_OF_MS, k: int = -1) -> DataFrame:
    """Recent embedded articles assigned to k-means topics, k chosen from the article count."""
    feats = clustering.embedding_features(recent_embedded(spark, tables, as_of_ms)).repartition("id").sortWithinPartitions("id")
    return clustering.kmeans_topics(feats, k).select("id", "title", "source", "crawlTime", "cluster_id")


def tfidf_topic_features(spark: SparkSession, tables: str) -> DataFrame:
    """1,000-bucket hashed TF-IDF vectors of title plus content of the clean articles."""
    clean = filter_by_length(inputs.first_articles(spark, tables).withColumn("content", text.clean_text("content"))
                             .withColumn("title", text.clean_text("title")))
    feats = clustering.tfidf_features(clean)
    return feats.select("id", "features", vector_to_array("features").alias("tfidf"))


def cluster_recent_topics(spark: SparkSession, tables: str, as_of_ms: int = RECENT_AS_OF_MS, algorithm: str = "bisecting",
                          k: int = -1, out: str | None = None) -> DataFrame:
    """The clustering job.

    Recent embedded articles, else TF-IDF features of recent clean articles;
    under three articles nothing is written. Clustered articles (without
    feature columns) and per-topic stats overwrite their tables; the stats are
    returned.
    """
    feats = clustering.embedding_features(recent_embedded(spark, tables, as_of_ms))
    n = feats.count()
    if n == 0:
        clean = lake.load_recent(inputs.first_articles(spark, tables), as_of_ms)
        clean = filter_by_length(clean.withColumn("content", text.clean_text("content")))
        feats = clustering.tfidf_features(clean)
        n = feats.count()
    out = out or run_folder(spark, "clustering")
    if n < 3:
        return spark.createDataFrame([], "cluster_id int, cluster_size bigint, titles array<string>, sources array<string>, "
                                         "earliest_publish bigint, latest_publish bigint, source_diversity int, cluster_label string")
    feats = feats.repartition("id").sortWithinPartitions("id")
    clustered = clustering.cluster(feats, algorithm, k, n=n)
    stored = lake.overwrite_table(clustered, f"{out}/clustered_articles", drop=FEATURE_COLUMNS)
    return lake.overwrite_table(topics.cluster_stats(stored).select(*STATS_COLUMNS), f"{out}/cluster_stats")
