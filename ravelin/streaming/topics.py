"""Typed views of keyed, timestamped topic records: (key, value, timestamp) rows as a Kafka
source returns them, or files of the same shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ravelin.streaming.common import drain


def decode_topic(records: DataFrame, schema: T.StructType, key_col: str = "key", value_col: str = "value",
                 ts_col: str = "timestamp") -> DataFrame:
    """Typed value columns plus `rowkey` (the record key as text) and `rowtime` (the record
    time in epoch ms, which takes the place of a value field of the same name). A value that
    is not a JSON object of the schema gives NULL fields."""
    value = F.from_json(F.col(value_col).cast("string"), schema)
    fields = [f.name for f in schema.fields if f.name not in ("rowkey", "rowtime")]
    return records.select(
        F.col(key_col).cast("string").alias("rowkey"),
        F.unix_millis(F.col(ts_col)).alias("rowtime"),
        value.alias("_v"),
    ).select("rowkey", "rowtime", *[F.col("_v")[f].alias(f) for f in fields])


def store_topic_view(records: DataFrame, schema: T.StructType, path: str, checkpoint: str) -> DataFrame:
    """Decode a stream of topic records, append the typed rows to Parquet files at `path`, and return
    all rows stored there."""
    drain(decode_topic(records, schema).writeStream.format("parquet").option("path", path), checkpoint)
    return records.sparkSession.read.parquet(path)


def encode_topic(df: DataFrame, key: str, ts_ms: str) -> DataFrame:
    """Rows as (key, value, timestamp) records: the key column as text, all columns as a JSON
    value, and the epoch-ms column as the record timestamp."""
    cols = [c for c in df.columns]
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*cols)).alias("value"),
        F.timestamp_millis(F.col(ts_ms)).alias("timestamp"),
    )


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of (key, value, timestamp) records. Needs the Spark Kafka
    connector on the classpath; `starting_offsets` may be 'earliest', 'latest' or a JSON map
    of per-partition offsets (used for replays with a fresh checkpoint)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
