"""Topic clustering with MLlib: features, automatic k, k-means and bisecting k-means."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def embedding_features(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Dense ML vector column ``features`` from an array embedding."""
    return df.withColumn("features", array_to_vector(F.col(col)))


def tfidf_features(df: DataFrame, num_features: int = 1000) -> DataFrame:
    """Hashed TF-IDF of title + content with English stop words removed (not normalised)."""
    text = df.withColumn("_text", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit(""))))
    words = Tokenizer(inputCol="_text", outputCol="_words").transform(text)
    kept = StopWordsRemover(inputCol="_words", outputCol="_filtered").transform(words)
    tf = HashingTF(inputCol="_filtered", outputCol="_tf", numFeatures=num_features).transform(kept)
    model = IDF(inputCol="_tf", outputCol="features").fit(tf)
    return model.transform(tf).drop("_text", "_words", "_filtered", "_tf")


def choose_k(n: int, k: int = -1) -> int:
    """Automatic k: ``max(3, min(50, n // 5))`` when k < 0, else ``min(k, n - 1)``."""
    return max(3, min(50, n // 5)) if k < 0 else min(k, n - 1)


def _fit_assign(df: DataFrame, estimator, n: int | None) -> DataFrame:
    feats = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = estimator.fit(feats)
        return model.transform(feats).withColumn("cluster_id", F.col("_prediction").cast("int")).drop("_prediction")
    finally:
        feats.unpersist(blocking=False)


def kmeans_topics(features: DataFrame, k: int = -1, seed: int = 42, max_iter: int = 20, n: int | None = None) -> DataFrame:
    """Assign ``cluster_id`` with k-means over ``features``; k chosen from the row count when negative."""
    n = features.count() if n is None else n
    est = KMeans(k=choose_k(n, k), seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="_prediction")
    return _fit_assign(features, est, n)


def bisecting_topics(features: DataFrame, k: int = -1, seed: int = 42, max_iter: int = 20, n: int | None = None) -> DataFrame:
    """Assign ``cluster_id`` with bisecting k-means; same k rule as :func:`kmeans_topics`."""
    n = features.count() if n is None else n
    est = BisectingKMeans(k=choose_k(n, k), seed=seed, maxIter=max_iter, featuresCol="features",
                          predictionCol="_prediction")
    return _fit_assign(features, est, n)


def cluster(features: DataFrame, algorithm: str = "bisecting", k: int = -1, seed: int = 42, n: int | None = None) -> DataFrame:
    """Dispatch by algorithm name; unknown names fall back to bisecting k-means."""
    if algorithm == "kmeans":
        return kmeans_topics(features, k, seed, n=n)
    return bisecting_topics(features, k, seed, n=n)


def topic_centres(embedded: DataFrame, least_articles: int = 3) -> DataFrame:
    """``cluster_id`` and ``centre``, the mean ``embedding`` of each topic with at least ``least_articles`` articles."""
    entries = embedded.select("cluster_id", F.posexplode("embedding").alias("place", "x"))
    means = entries.groupBy("cluster_id", "place").agg(F.avg("x").alias("x"), F.count("*").alias("n")).where(F.col("n") >= least_articles)
    centres = means.groupBy("cluster_id").agg(F.array_sort(F.collect_list(F.struct("place", "x"))).alias("entries"))
    return centres.select("cluster_id", F.transform("entries", lambda e: e["x"]).alias("centre"))


def assign_to_centres(articles: DataFrame, centres: DataFrame, farthest: float = 0.5) -> DataFrame:
    """Add the nearest topic's ``cluster_id`` and cosine ``distance`` to articles with a non-zero ``embedding``.

    Distances are rounded to 9 decimals, ties go to the smaller topic id, and
    beyond ``farthest`` the topic is null. Without centres both are null. The
    driver holds the centres, of which there are as many as a clustering run
    makes topics, whatever the number of articles.
    """
    rows = sorted(centres.where(F.exists("centre", lambda x: x != 0)).collect(), key=lambda r: r["cluster_id"])
    ids = np.array([r["cluster_id"] for r in rows])
    unit = np.array([np.array(r["centre"]) / np.linalg.norm(r["centre"]) for r in rows])

    @F.pandas_udf("cluster_id int, distance double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty or not len(ids):
            return pd.DataFrame({"cluster_id": pd.Series([None] * len(vectors), dtype="Int32"), "distance": pd.Series([None] * len(vectors), dtype=float)})
        own = np.vstack(vectors.to_numpy())
        distance = np.round(1 - own @ unit.T / np.linalg.norm(own, axis=1, keepdims=True), 9)
        best = distance.argmin(axis=1)
        least = distance[np.arange(len(own)), best]
        return pd.DataFrame({"cluster_id": pd.Series(ids[best], dtype="Int32").where(least <= farthest), "distance": least})

    return articles.withColumn("_nearest", nearest("embedding")).select("*", "_nearest.*").drop("_nearest")
