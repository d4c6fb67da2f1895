"""Message logs with a broker's columns, stored as files or in a Kafka cluster.

A log row is ``(key binary, value binary, topic string, partition int,
offset long, timestamp timestamp, timestampType int)``, the columns Spark's
Kafka source produces.  The file form keeps one folder per topic so a
subscriber to some topics reads only their files; it works batch and
streaming.  With ``fmt="kafka"`` the same calls go to a broker through Spark's
Kafka connector (not available on every installation; options are passed
through unchanged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def as_messages(df: DataFrame, topic, key, value, partitions: int = 1) -> DataFrame:
    """Messages with a broker's columns, ready to publish.

    ``key`` and ``value`` are text columns written as UTF-8.  The partition is
    a hash of the key, so one key's messages stay in one partition, as with a
    broker's default partitioner.  A file log has no broker to assign offsets:
    ``offset`` is unique and increasing within each writing task, which keeps
    (topic, partition, offset) a message identity.
    """
    key_bytes = F.encode(key, "UTF-8")
    return df.select(key_bytes.alias("key"), F.encode(value, "UTF-8").alias("value"),
                     (topic if not isinstance(topic, str) else F.lit(topic)).alias("topic"),
                     F.pmod(F.xxhash64(key_bytes), F.lit(partitions)).cast("int").alias("partition"),
                     F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publish(messages: DataFrame, log: str, fmt: str = "files", options: dict | None = None, mode: str = "append") -> None:
    """Add messages to a log: Parquet files with the broker's columns, or Kafka topics, which only ever append."""
    if fmt == "kafka":
        (messages.select("topic", "key", "value").write.format("kafka")
         .options(**(options or {})).save())
        return
    messages.select(*LOG_SCHEMA.names).write.mode(mode).parquet(log)


def read_log(spark: SparkSession, log: str, topics: list[str] | None = None, fmt: str = "files",
             options: dict | None = None) -> DataFrame:
    """Every message of the listed topics (all topics when None), batch."""
    if fmt == "kafka":
        reader = spark.read.format("kafka").options(**(options or {}))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.option("startingOffsets", "earliest").load()
    df = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(log)
    return df.where(F.col("topic").isin(*topics)) if topics else df


def subscribe(spark: SparkSession, log: str, topics: list[str] | None = None, fmt: str = "files",
              options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream from the earliest message: a file source or Kafka's ``subscribe``."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**(options or {}))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.option("startingOffsets", "earliest").load()
    reader = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(log)
    return df.where(F.col("topic").isin(*topics)) if topics else df
