"""Lake sinks: snapshot overwrites, checkpointed stream appends and recent-row scans."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def overwrite_table(df: DataFrame, path: str, drop: tuple[str, ...] = (), format: str = "parquet",
                    partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (minus ``drop`` columns) and return the stored table.

    Reading the written table back cuts the lineage: later steps start from
    the files instead of recomputing the plan.
    """
    out = df.drop(*drop)
    writer = out.write.mode("overwrite").format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(format).load(path)


def append_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    df.write.mode("append").format(format).save(path)


def read_lake(spark: SparkSession, path: str, format: str = "parquet", merge_schema: bool = True) -> DataFrame:
    """Read a lake table whose appends may have added columns."""
    return spark.read.format(format).option("mergeSchema", str(merge_schema).lower()).load(path)


def append_stream(df: DataFrame, path: str, checkpoint: str, trigger: str | None = "10 seconds",
                  format: str = "parquet", available_now: bool = False, options: dict[str, str] | None = None) -> StreamingQuery:
    """Checkpointed append of a stream to a lake table, or to a topic with ``format="kafka"``.

    The file sink records committed batches in its own log, so a restart from
    ``checkpoint`` never appends a batch twice.
    """
    writer = df.writeStream.outputMode("append").format(format).options(**(options or {})).option("checkpointLocation", checkpoint)
    if format != "kafka":
        writer = writer.option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def load_recent(articles: DataFrame, as_of_ms: int, hours: int = 24, time_col: str = "crawlTime") -> DataFrame:
    """Rows with ``time_col > as_of - hours`` (strict); later rows are kept too.

    The comparison is against a literal, so it is pushed into the Parquet scan
    when ``articles`` is a stored table.
    """
    return articles.filter(F.col(time_col) > F.lit(as_of_ms - hours * 3_600_000))


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None if nothing was written there yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
