"""Streams whose edits come out of order, cut into batches in several ways."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from ravelin.plans import edit_streams as jobs
from ravelin.streaming.edits import EditFeed
from tests.helpers import assert_same_rows, duckdb_rows, normalized


@pytest.fixture(scope="module")
def deliveries(spark, sf_dir, tmp_path_factory):
    """The deliveries as one file each, in order."""
    root = tmp_path_factory.mktemp("deliveries")
    edits = spark.read.parquet(f"{sf_dir}/edit_deliveries.parquet")
    times = [r[0] for r in edits.select("delivered_at").distinct().orderBy("delivered_at").collect()]
    (root / "flat").mkdir()
    numbered = edits.withColumn("part", sum(F.when(F.col("delivered_at") > F.lit(t), 1).otherwise(0) for t in times))
    numbered.repartition("part").write.partitionBy("part").parquet(str(root / "cut"))
    for i in range(len(times)):
        found, = glob.glob(str(root / "cut" / f"part={i}" / "*.parquet"))
        path = root / "flat" / f"edits-{i:03d}.parquet"
        os.link(found, path)
        os.utime(path, (time.time() - 1000 + i,) * 2)
    return root / "flat", len(times)


def test_jobs_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(jobs.edit_stream_late_rows(spark, folder), jobs.EDIT_STREAM_LATE_ROWS_SQL, folder)
        assert_same_rows(jobs.edit_hourly_revisions(spark, folder), jobs.EDIT_HOURLY_REVISIONS_SQL, folder)


def test_any_split_into_batches_gives_the_same_counts(spark, sf_dir, deliveries, tmp_path):
    source, count = deliveries
    for max_files in (7, 1) if count < 30 else (7,):
        root = str(tmp_path / f"by-{max_files}")
        found = jobs.count_deliveries(spark, str(source), root, "*.parquet", max_files)
        assert_same_rows(found, jobs.EDIT_STREAM_LATE_ROWS_SQL, sf_dir)
        state = spark.read.parquet(f"{root}/state/open")
        last = state.where(F.col("batch_id") == state.agg(F.max("batch_id")).first()[0])
        assert last.count() < found.count() / 2  # closed windows have left the state
        late = spark.read.parquet(f"{root}/late")
        assert late.count() == found.agg(F.sum("late_rows")).first()[0] > 0 and "commitmessage" in late.columns


def test_restart_between_deliveries_changes_nothing(spark, sf_dir, deliveries, tmp_path):
    source, count = deliveries
    files, part = sorted(source.iterdir()), tmp_path / "part"
    part.mkdir()
    for upto in (count // 3, count // 2, count):
        for path in files[:upto]:
            if not (part / path.name).exists():
                os.link(path, part / path.name)
        counts = jobs.count_deliveries(spark, str(part), str(tmp_path / "late"), "*.parquet", 5)
        hours = jobs.revise_hours(spark, str(part), str(tmp_path / "hours"), "*.parquet", 5)
    assert_same_rows(counts, jobs.EDIT_STREAM_LATE_ROWS_SQL, sf_dir)
    assert_same_rows(hours, jobs.EDIT_HOURLY_REVISIONS_SQL, sf_dir)


def test_changelog_counts_late_edits_whatever_the_batches(spark, sf_dir, deliveries, tmp_path):
    source, _ = deliveries
    _, expected = duckdb_rows(jobs.EDIT_PAIR_WINDOW_COUNTS_SQL.replace("wiki_edits", "edit_deliveries"), sf_dir)
    for max_files in (1000, 4):
        feed = EditFeed(spark, str(source), str(tmp_path / f"feed-{max_files}"), "*.parquet", max_files=max_files)
        feed.run_pairs()
        assert normalized(feed.pair_counts().collect()) == normalized(expected)
        assert normalized(feed.pair_clean().collect()) == normalized(feed.pair_counts().drop("window_end").collect())
