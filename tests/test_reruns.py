"""Loads and streams that are stopped, repeated or idle lose no rows and count none twice."""

import datetime as dt

from pyspark.sql import functions as F

from ravelin.plans import churn, shop
from ravelin.session import read_table, run_dir
from ravelin.streaming import tweets
from ravelin.streaming.common import read_batches, write_batch
from ravelin.streaming.edits import EditFeed
from ravelin.streaming.replay import replay_stream


def test_bronze_keeps_rows_after_idle_nights(spark):
    # Made-up loads: rows up to a number of minutes, then a night without new ones, then more.
    source = spark.range(30).select("id", F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, id)").alias("t"))
    root = run_dir(spark, "bronze-nights")
    load = lambda minutes, last=None: sorted(r.id for r in churn.ingest_since(spark, source.where(F.col("id") < minutes), "t", f"{root}/b", f"{root}/s", last).collect())
    assert load(0) == []
    assert load(10) == list(range(10))
    assert load(10) == load(10) == list(range(10))
    assert load(20) == list(range(20))
    # Loading again from an earlier time replaces what was loaded from there on.
    assert load(30, dt.datetime(2024, 1, 1, 0, 4)) == list(range(30))


def test_full_retry_wins_over_partial_attempt(spark):
    path = run_dir(spark, "attempts")
    write_batch(spark.range(3), 0, path)
    write_batch(spark.range(10), 0, path)
    write_batch(spark.range(2), 1, path)
    assert read_batches(spark, path).count() == 12


def test_replayed_scoring_batch_counts_once(spark):
    root = run_dir(spark, "scored")
    scored = spark.range(4).select(F.lit("made up").alias("tweet"), F.lit(1).alias("prediction"), F.lit(0.5).alias("clean_probability"))
    for _ in range(2):
        tweets.scored_writer(f"{root}/scored", f"{root}/report")(scored, 0)
    tweets.run_sliding_counts(spark, f"{root}/scored", f"{root}/changes", f"{root}/checkpoint")
    assert tweets.sliding_counts_result(spark, f"{root}/changes").agg(F.sum("n")).first()[0] == 8
    assert [r.running_total for r in tweets.scoring_report(spark, f"{root}/report").collect()] == [4]


def test_streams_read_tables_stored_as_folders(spark, small_dir):
    root = run_dir(spark, "folders")
    for name in ("wiki_edits", "monitor_log"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    feed = EditFeed(spark, root, f"{root}/feed", max_files=2)
    feed.run_routing()
    edits = read_table(spark, small_dir, "wiki_edits")
    assert spark.read.parquet(feed.path("bot")).count() == edits.where("isbot").count() > 0
    replay = lambda where, out: replay_stream(spark, where, "monitor_log.parquet", "wikipedia.parsed", 50, f"{root}/{out}", f"{root}/{out}-checkpoint")
    assert sorted(map(tuple, replay(root, "a").collect())) == sorted(map(tuple, replay(small_dir, "b").collect()))


def test_purchase_reports_scan_only_what_they_use(spark, small_dir):
    plan = shop.product_top_line(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "product_name" not in plan and "sku" not in plan
