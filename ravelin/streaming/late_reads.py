"""Alerts while the monitoring log streams in, for records that a consumer group has not read in time.

Records wait in a stored state until their time is up; then they are settled and leave it. Every batch reads
the state that the batch before left, so a restart neither loses an alert nor raises one twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.functions import epoch_ms_bucket
from ravelin.plans.monitor import parse_monitor_lines
from ravelin.streaming.common import drain, read_batches, state_before, table_glob, write_batch

PATIENCE_MS = 10_000
_RECORD = ["topic", "partition", "offset"]
_KEYS = ["group", "topic", "minute"]


def usable(lines: DataFrame) -> DataFrame:
    """Log lines of producers and consumers that hold every value used here."""
    needed = F.when(F.col("clientType") == "PRODUCER", F.col("timestamp").isNotNull()).when(F.col("clientType") == "CONSUMER", F.col("group").isNotNull())
    return parse_monitor_lines(lines).dropna(subset=[*_RECORD, "log_ms"]).where(needed)


def readers(lines: DataFrame) -> DataFrame:
    """Every topic with the consumer groups that read it."""
    return usable(lines).where("clientType = 'CONSUMER'").select("topic", "group").distinct()


def late_read_writer(groups: DataFrame, root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of `<root>/alerts` (one per group, topic and minute of writing, when its first record is
    overdue) and `<root>/unread` (overdue records of the batch). `groups` has the groups of every topic.

    Lines come in order of log time from batch to batch. A record is looked up among the reads of its own time
    span only: reads older than that are dropped with the records that they belong to."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, state = batch.sparkSession, f"{root}/state"
        lines = usable(batch).persist()
        mark = state_before(spark, f"{state}/mark", batch_id, "newest bigint").first()
        newest = max(filter(None, (lines.agg(F.max("log_ms")).first()[0], mark and mark.newest)), default=0)
        written = lines.where("clientType = 'PRODUCER'").select(*_RECORD, F.col("timestamp").alias("written"))
        waiting = state_before(spark, f"{state}/waiting", batch_id, "topic string, partition int, offset bigint, written bigint")
        records = written.unionByName(waiting).groupBy(*_RECORD).agg(F.min("written").alias("written")).persist()
        read = lines.where("clientType = 'CONSUMER'").select("group", *_RECORD, F.col("log_ms").alias("read"))
        earlier = state_before(spark, f"{state}/reads", batch_id, "group string, topic string, partition int, offset bigint, read bigint")
        reads = read.unionByName(earlier).groupBy("group", *_RECORD).agg(F.min("read").alias("read")).persist()

        settled = F.col("written") + PATIENCE_MS < newest
        in_time = reads.withColumnRenamed("read", "in_time")
        asked = records.where(settled).join(groups, "topic").join(in_time, ["group", *_RECORD], "left")
        overdue = asked.where(F.col("in_time").isNull() | (F.col("in_time") > F.col("written") + PATIENCE_MS))
        unread = overdue.groupBy("group", "topic", epoch_ms_bucket("written", 60_000).alias("minute")).agg(F.count("*").alias("unread")).persist()
        write_batch(unread, batch_id, f"{root}/unread")

        # Minutes stay known until all their records are settled, so that each is reported once.
        known = state_before(spark, f"{state}/alerted", batch_id, "group string, topic string, minute timestamp")
        write_batch(unread.select(*_KEYS).join(known, _KEYS, "left_anti"), batch_id, f"{root}/alerts")
        open_minute = F.unix_millis("minute") + 60_000 + PATIENCE_MS >= newest
        write_batch(unread.select(*_KEYS).union(known.select(*_KEYS)).where(open_minute).distinct(), batch_id, f"{state}/alerted")
        write_batch(records.where(~settled), batch_id, f"{state}/waiting")
        done = records.where(settled).select(*_RECORD)
        write_batch(reads.where(F.col("read") + PATIENCE_MS >= newest).join(done, _RECORD, "left_anti"), batch_id, f"{state}/reads")
        write_batch(spark.range(1).select(F.lit(newest).cast("long").alias("newest")), batch_id, f"{state}/mark")
        for frame in (lines, records, reads, unread):
            frame.unpersist()

    return write


def watch_reads(spark: SparkSession, source_dir: str, root: str, groups: DataFrame, glob: str = "monitor_log.parquet", max_files: int = 1000) -> DataFrame:
    """Alerts and overdue records of all log files in `source_dir`, those that `root` has not taken yet included."""
    stream = spark.readStream.schema("line string").option("maxFilesPerTrigger", max_files).parquet(table_glob(source_dir, glob))
    drain(stream.writeStream.foreachBatch(late_read_writer(groups, root)), f"{root}/checkpoint")
    unread = read_batches(spark, f"{root}/unread").groupBy(*_KEYS).agg(F.sum("unread").alias("unread"))
    return read_batches(spark, f"{root}/alerts").select(*_KEYS).join(unread, _KEYS)
