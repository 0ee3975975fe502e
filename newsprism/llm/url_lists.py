"""Blocking web captures by dated lists.

A list grows and shrinks with time. Its dated entries become validity
intervals, and each capture is held against the entries that were active when
it was fetched. An entry covers its host and all hosts below it.

Null URLs and times match nothing. Repeated entries and entries that are
removed without having been added change nothing. All work is done by DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.storage import stored


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port or trailing dot; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?::\d*)?(?:[/?#]|$)", 1)
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host``, ``list_name``, ``valid_from``, ``valid_to`` (excluded; null while the entry stands).

    ``entries`` has ``host``, ``list_name``, ``action`` (``add`` or ``remove``)
    and ``dated``. Of several actions at one time, a removal counts.
    """
    known = entries.where(F.col("action").isin("add", "remove") & F.col("dated").isNotNull() & F.col("host").isNotNull())
    states = known.groupBy(F.lower("host").alias("host"), "list_name", "dated").agg(F.min((F.col("action") == "add").cast("int")).alias("active"))
    order = Window.partitionBy("host", "list_name").orderBy("dated")
    changes = states.withColumn("was", F.coalesce(F.lag("active").over(order), F.lit(0))).where(F.col("active") != F.col("was"))
    return (changes.withColumn("valid_to", F.lead("dated").over(order)).where(F.col("active") == 1)
            .select("host", "list_name", F.col("dated").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture's id with ``host``, ``allowed`` and the ``lists`` that blocked it when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Hosts are looked up
    once each: a host's intervals, with those of the domains above it, are
    gathered by host before captures meet them.
    """
    seen = captures.select("page_id", "fetched_at", url_host(F.col("url")).alias("host"))
    hosts = seen.select("host").where(F.col("host").isNotNull()).distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    intervals = validity_intervals(entries)
    timelines = (hosts.select("host", F.explode(above).alias("domain"))
                 .join(intervals.withColumnRenamed("host", "domain"), "domain")
                 .groupBy("host").agg(F.collect_set(F.struct("list_name", "valid_from", "valid_to")).alias("timeline")))
    # stored, so that Spark can split the captures of a host that has very many
    timelines = stored(timelines, "host_timelines")
    active = F.filter("timeline", lambda x: (x["valid_from"] <= F.col("fetched_at"))
                      & (x["valid_to"].isNull() | (F.col("fetched_at") < x["valid_to"])))
    lists = F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda x: x["list_name"]))), F.array().cast("array<string>"))
    return (seen.join(timelines, "host", "left").withColumn("lists", lists)
            .select("page_id", "host", "fetched_at", (F.size("lists") == 0).alias("allowed"), "lists"))
