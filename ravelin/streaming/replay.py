"""Replaying produced records from a chosen position per partition, as a stream.

Each run uses a fresh checkpoint, so it starts from the requested position rather than where an
earlier run stopped. The start offset of every partition (its start, or `back` records before its
end) is computed first as a small batch table and applied with a stream-static join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.plans.monitor import parse_monitor_lines, replay_records
from ravelin.session import run_dir
from ravelin.streaming.common import drain, read_batches, table_glob, write_batch


def start_positions(records: DataFrame, back: int | None) -> DataFrame:
    """Per partition, the lowest offset to replay: the first record, or the `back`-th highest."""
    if back is None:
        return records.groupBy("partition").agg(F.min("offset").alias("start"))
    return replay_records(records, back).groupBy("partition").agg(F.min("offset").alias("start"))


def replay_stream(spark: SparkSession, log_dir: str, glob: str, topic: str, back: int | None,
                  out_path: str, checkpoint: str) -> DataFrame:
    """Stream the log files again from the chosen positions into a batch-keyed output and return
    one row per replayed record."""
    path = table_glob(log_dir, glob)
    batch_lines = spark.read.parquet(path).select("line")
    producer = (F.col("clientType") == "PRODUCER") & (F.col("topic") == topic)
    records = parse_monitor_lines(batch_lines).where(producer).groupBy("partition", "offset").agg(
        F.min("timestamp").alias("timestamp"))
    starts = start_positions(records, back)
    stream = spark.readStream.schema("line string").parquet(path)
    live = parse_monitor_lines(stream).where(producer).select("partition", "offset", "timestamp")
    chosen = live.join(F.broadcast(starts), "partition").where(F.col("offset") >= F.col("start")).drop("start")
    drain(chosen.writeStream.foreachBatch(lambda b, i: write_batch(b, i, out_path)), checkpoint)
    out = read_batches(spark, out_path)
    return out.groupBy("partition", "offset").agg(F.min("timestamp").alias("timestamp"))


def log_replay_from_offset(spark: SparkSession, data_dir: str, topic: str = "wikipedia.parsed",
                           back: int | None = 1000) -> DataFrame:
    """Replay the topic's produced records as a stream from a fresh position: the 1000 highest
    offsets of every partition (or all records with `back=None`)."""
    root = run_dir(spark, "log-replay")
    return replay_stream(spark, data_dir, "monitor_log.parquet", topic, back, f"{root}/out", f"{root}/checkpoint")
