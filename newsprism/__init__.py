"""newsprism: news-article analytics as Spark DataFrame and Structured Streaming jobs.

The library turns a raw article message stream, fetched web pages and reader
logs into clean deduplicated articles, topic clusters, trend scores and spike
flags, and answers keyword, vector and hybrid searches and recommendations for
whole tables of requests at once.

Subpackages:

* ``sources``   -- table and message-stream readers, JSON envelope decoding and encoding, lake sinks
* ``functions`` -- Column-level helpers (text cleaning, hashing, URLs, analysers)
* ``operators`` -- DataFrame -> DataFrame operators (dedup, trends, spikes, topics, search, ...)
* ``plans``     -- whole jobs that read the stored tables and compose operators
* ``streaming`` -- the same jobs as checkpointed Structured Streaming queries
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions and classes by value into Spark tasks.

    Pandas UDFs and ``mapInPandas`` functions defined here then run on
    executors that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return  # PySpark not importable: nothing to ship
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
