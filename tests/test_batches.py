"""Column functions and block searches must not turn whole batches into Python objects."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsprism.functions import text
from newsprism.streaming import first_messages

TEXTS = pa.array([f"Tin ngày {k} " + "mới nhất về thời tiết " * 100 for k in range(4000)])
SETS = pa.array([np.arange(k, k + 500) * 7919 for k in range(4000)], pa.list_(pa.int64()))


def most_mb(function, *args) -> float:
    """The most memory that Python and numpy held during a call."""
    tracemalloc.start()
    try:
        function(*args)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_text_is_cleaned_once_for_a_filter_and_the_result(spark):
    clean = spark.createDataFrame([("Tin ngày",)], "content string").select(text.clean_text("content").alias("content"))
    kept = clean.filter(F.length("content") > 3).select("content", F.length("content").alias("n"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert kept.collect() == [("Tin ngày", 8)]


def test_first_messages_leave_a_batch_in_small_pieces():
    n = 5000
    batch = pa.RecordBatch.from_pydict({"key": [f"={k % 2500:04}" for k in range(n)], "at": [n - k for k in range(n)], "partition": [0] * n, "offset": list(range(n)),
                                        "payload": ["{}"] * n})
    found = list(first_messages._first_of_each_key(iter([batch])))
    assert max(len(b) for b in found) <= 1000
    assert sorted(x for b in found for x in b["offset"].to_pylist()) == list(range(2500, n))
