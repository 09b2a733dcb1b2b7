"""The monitoring log in one batch and in many, with a stop in between."""

import pytest
from pyspark.sql import functions as F

from ravelin.plans.monitor import LATE_READ_ALERTS_SQL
from ravelin.plans.read_alerts import late_read_alerts
from ravelin.session import read_table
from ravelin.streaming.late_reads import readers, watch_reads
from tests.helpers import assert_same_rows


def test_alerts_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(late_read_alerts(spark, folder), LATE_READ_ALERTS_SQL, folder)


@pytest.mark.parametrize("parts", [9])
def test_each_alert_is_raised_once_over_batches_and_restarts(spark, sf_dir, tmp_path, parts):
    log = read_table(spark, sf_dir, "monitor_log").coalesce(1).withColumn("at", F.monotonically_increasing_id())
    size, groups = -(-log.count() // parts), readers(log)
    for i in range(parts):
        log.where(F.floor(F.col("at") / size) == i).select("line").write.mode("append").parquet(str(tmp_path / "log"))
        if i in (3, parts - 1):
            found = watch_reads(spark, str(tmp_path), str(tmp_path / "run"), groups, "log", 1)
    assert_same_rows(found, LATE_READ_ALERTS_SQL, sf_dir)
    alerts = spark.read.parquet(str(tmp_path / "run" / "alerts"))
    assert alerts.select("batch_id").distinct().count() > 3
    assert alerts.count() == alerts.select("group", "topic", "minute").distinct().count() > 0
    waiting = spark.read.parquet(str(tmp_path / "run" / "state" / "waiting"))
    assert waiting.where(F.col("batch_id") == parts - 1).count() < 50
