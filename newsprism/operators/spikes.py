"""Spike and growth flags over each topic's sequence of trend rows.

All operators partition by ``cluster_id`` and order by ``window_start``;
missing windows are skipped, not filled (frames are ROWS frames).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _topic_order() -> Window:
    return Window.partitionBy("cluster_id").orderBy("window_start")


def zscore_spikes(df: DataFrame, col: str = "article_count", rows: int = 13, threshold: float = 2.0) -> DataFrame:
    """``z = (x - mean) / (sample sd + 0.001)`` over the ``rows`` rows ending at each row."""
    w = _topic_order().rowsBetween(-(rows - 1), 0)
    z = (F.col(col) - F.avg(col).over(w)) / (F.stddev_samp(col).over(w) + 0.001)
    return df.withColumn("zscore", z).withColumn("is_spike", F.col("zscore") > threshold)


def moving_average_spikes(df: DataFrame, col: str = "article_count", short: int = 3, long: int = 12,
                          threshold: float = 1.5) -> DataFrame:
    """Spike when the ``short``-row mean exceeds ``threshold`` times the ``long``-row mean."""
    base = _topic_order()
    return (df.withColumn("short_ma", F.avg(col).over(base.rowsBetween(-(short - 1), 0)))
            .withColumn("long_ma", F.avg(col).over(base.rowsBetween(-(long - 1), 0)))
            .withColumn("ma_ratio", F.col("short_ma") / (F.col("long_ma") + 0.001))
            .withColumn("is_spike", F.col("ma_ratio") > threshold))


def first_occurrence(df: DataFrame) -> DataFrame:
    """``is_new_topic`` on each topic's earliest window."""
    return df.withColumn("is_new_topic", F.row_number().over(_topic_order()) == 1)


def rapid_growth(df: DataFrame, col: str = "article_count", threshold: float = 0.5) -> DataFrame:
    """``growth_rate = (n - coalesce(prev, 0)) / coalesce(prev, 1)`` against the previous row."""
    prev = F.lag(col).over(_topic_order())
    rate = F.try_divide(F.col(col) - F.coalesce(prev, F.lit(0)), F.coalesce(prev, F.lit(1))).cast("double")
    return df.withColumn("growth_rate", rate).withColumn("is_rapid_growth", F.col("growth_rate") > threshold)
