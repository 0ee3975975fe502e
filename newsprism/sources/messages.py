"""The article message stream: envelope schema, JSON decoding and encoding.

Messages carry the queue envelope ``key, value, topic, partition, offset,
timestamp, timestampType``; ``value`` is one UTF-8 JSON article. The same
functions serve batch tables of stored messages and streaming reads, so batch
and stream jobs share one transform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed article schema of the JSON payload; field names are matched exactly.
ARTICLE_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("imageUrl", T.StringType()),
    T.StructField("publishTime", T.LongType()),
    T.StructField("crawlTime", T.LongType()),
]
ARTICLE_SCHEMA = T.StructType(ARTICLE_FIELDS)
ARTICLE_COLUMNS = [f.name for f in ARTICLE_FIELDS]

# Envelope of a stored or streamed queue message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Fields an article must carry to be used downstream, in the order checked.
REQUIRED_FIELDS = ["id", "url", "title", "content", "source", "crawlTime"]



def read_messages(spark: SparkSession, path: str, format: str = "parquet",
                  options: dict[str, str] | None = None, streaming: bool = False) -> DataFrame:
    """Read article messages in the queue envelope, as a batch or a stream.

    ``format="kafka"`` reads a topic directly (``options`` carry
    ``kafka.bootstrap.servers`` and ``subscribe``; the default starting offset
    is the latest); any file format with the envelope columns works the same
    way, which is how stored message tables are replayed.
    """
    options = dict(options or {})
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**options).load()
    if streaming:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).format(format).options(**options)
        return reader.load(path)
    return spark.read.format(format).options(**options).load(path)


def decode_articles(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Parse ``value`` as a JSON article and flatten it next to envelope columns.

    A value that is null, empty, malformed, followed by other text, or not a
    JSON object gives a row whose article fields are all null and ``parse_ok``
    false. Unknown fields are ignored; missing and mistyped ones are null;
    strings are kept exactly as decoded.
    """
    # a value that ends early or goes on does not parse as the only element of an array or, if it closes that, as a field of an object
    value = F.col("value").cast("string")
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(T.StructType(ARTICLE_FIELDS)))
    whole = F.json_object_keys(F.concat(F.lit('{"value":'), value, F.lit("}"))).isNotNull()
    ok = F.coalesce(F.col("_whole") & (F.size("_a") == 1) & F.get("_a", F.lit(0)).isNotNull(), F.lit(False))
    return (messages.select(*keep, parsed.alias("_a"), whole.alias("_whole"))
            .select(*keep, ok.alias("parse_ok"), F.when(ok, F.get("_a", F.lit(0))).alias("_a"))
            .select(*keep, "parse_ok", *[F.col(f"_a.{c}").alias(c) for c in ARTICLE_COLUMNS]))


def is_valid_article() -> Column:
    """True when every required article field is present."""
    cond = F.col("parse_ok")
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def json_value(columns: list[str]) -> Column:
    """UTF-8 JSON object of ``columns`` in order; null fields are left out."""
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in columns]),
                              {"ignoreNullFields": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}),
                    "UTF-8")


def encode_messages(df: DataFrame, key: str, columns: list[str] | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Queue messages from rows: ``key`` as UTF-8 text bytes, ``value`` as JSON.

    The result has the ``key, value`` columns a Kafka sink or a message folder
    expects, plus any ``keep`` columns to identify the source row.
    """
    columns = columns or [c for c in df.columns if c not in keep]
    return df.select(*keep, F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
                     json_value(columns).alias("value"))


def write_messages(messages: DataFrame, path: str, topic: str, format: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Publish a batch of ``key, value`` messages to a topic or a message folder."""
    if format == "kafka":
        messages.select("key", "value").write.format("kafka").options(
            **dict(options or {}, topic=topic)).save()
    else:
        (messages.withColumn("topic", F.lit(topic)).write.mode("append")
         .format(format).options(**(options or {})).save(path))
