"""Reading the stored input tables.

Each table is one Parquet dataset ``{root}/{name}.parquet``. Reads are lazy, so
the filters and projections of the jobs that use them reach the Parquet scan
(``PushedFilters`` / ``ReadSchema`` in the physical plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a stored table: files added to it later arrive as new micro-batches.

    The table path is given as a one-name glob under ``root`` (with ``root``
    as the base path), which lets the file source accept a dataset that is a
    single file as well as a folder of files.
    """
    reader = spark.readStream.schema(schema).option("basePath", root.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
