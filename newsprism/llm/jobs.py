"""Jobs over the stored tables: each applies one operator to whole tables and returns its results by document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.llm import (bpe, decontamination, host_rules, language_model, license_rules, line_quality, parity_join, repeated_spans,
                           segment_search, toxicity, whitening)
from newsprism.llm.samples import id_remainder
from newsprism.llm.storage import stored
from newsprism.llm.vectors import finite_vectors
from newsprism.sources.tables import read_table


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fold."""
    documents, fold = read_table(spark, tables_dir, "documents"), id_remainder(5)
    model = toxicity.fit_toxicity(documents, read_table(spark, tables_dir, "labels"), fold != 0)
    found = documents.select("doc_id", (fold == 0).alias("held_out"), toxicity.toxicity(model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        "found.n_toxic", "found.spans")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out fold."""
    documents, fold = read_table(spark, tables_dir, "documents"), id_remainder(4)
    model = line_quality.fit_quality(documents, read_table(spark, tables_dir, "labels"), fold != 2)
    found = documents.select("doc_id", (fold == 2).alias("held_out"), line_quality.quality(model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                        "found.n_lines", "found.n_bad_lines")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's byte-pair tokens, and digest of the text they decode to."""
    coded = bpe.encode_and_decode(bpe.read_tokenizer())("text")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")
    return documents.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                            F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def judge_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether its own and its host's measures let it stay."""
    measured = read_table(spark, tables_dir, "documents").select("doc_id", "source", host_rules.text_counts("text").alias("counts"))
    measured = stored(measured.select("doc_id", "source", "counts.*"), "host_rules")
    return host_rules.judge_documents(measured, "source").select("doc_id", *host_rules.COUNTS, "base_failed", "kept", "failure_rate")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, whole or with some words replaced."""
    return decontamination.find_contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that the documents state."""
    return license_rules.find_licenses(read_table(spark, tables_dir, "documents"))


def remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the stretches of 100 bytes and more that occurred earlier."""
    cut = repeated_spans.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "found.n_removed", "found.n_spans",
                      F.sha2("found.kept", 256).alias("kept_sha256"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles, and how many links each has."""
    documents = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return parity_join.near_duplicates(documents, width=3, percent=90).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), "n_links")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model of those outside the held-out fold."""
    documents = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    scored = language_model.score_texts(documents.withColumn("training", id_remainder(10, "id") != 0)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (id_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fixed_point_embeddings(spark: SparkSession, tables_dir: str, scale: int, shift: int = 0) -> DataFrame:
    """``vec_id`` and ``vector``, the entries as whole numbers: ``scale`` times each, rounded down, plus ``shift``."""
    usable = finite_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + shift).alias("vector"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, a row each, with the quality of the whitening.

    ``deviation`` is the squared distance of a vector from the mean, times the
    squared number of vectors, in whole numbers. ``whitened`` is null for a
    component in which the embeddings do not vary.
    """
    rows, model = whitening.fit_whitening(fixed_point_embeddings(spark, tables_dir, 64, 1_000_000), "vector", components=32)
    sums = F.array(*map(F.lit, model.sums)).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, total: x * model.n - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)
    white = stored(rows.select("vec_id", deviation.alias("deviation"), model.apply()("vector").alias("whitened")), "whitened_embeddings")
    error = whitening.identity_error(white, "whitened", model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    parts = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                        F.nanvl("value", F.lit(None).cast("double")).alias("whitened"), F.get(explained, "place").alias("explained"),
                        F.lit(error).alias("identity_error"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner products for every fiftieth id, among all embeddings."""
    vectors = fixed_point_embeddings(spark, tables_dir, 256).withColumnRenamed("vec_id", "id")
    return segment_search.highest_products(vectors, F.col("id") % 50 == 0, k=5).withColumnRenamed("id", "vec_id")
