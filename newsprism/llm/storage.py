"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsprism.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and read it back.

    What follows no longer depends on the executors that computed it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
