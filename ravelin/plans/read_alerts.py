"""The monitoring log watched as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ravelin.session import read_table, run_dir
from ravelin.streaming.late_reads import readers, watch_reads


def late_read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group, topic and minute of writing: records that the group had not read ten seconds later."""
    return watch_reads(spark, data_dir, run_dir(spark, "late-reads"), readers(read_table(spark, data_dir, "monitor_log")))
