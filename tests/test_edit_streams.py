import pytest

from ravelin.plans import edit_streams as es
from tests.helpers import assert_same_rows

CASES = [
    (es.edit_bot_routing, es.EDIT_BOT_ROUTING_SQL),
    (es.edit_national_channels, es.EDIT_NATIONAL_CHANNELS_SQL),
    (es.edit_pair_window_counts, es.EDIT_PAIR_WINDOW_COUNTS_SQL),
    (es.edit_pair_changelog, es.EDIT_PAIR_CHANGELOG_SQL),
    (es.edit_channel_running_count, es.EDIT_CHANNEL_RUNNING_COUNT_SQL),
    (es.edit_schema_validation, es.EDIT_SCHEMA_VALIDATION_SQL),
    (es.edit_error_log, es.EDIT_ERROR_LOG_SQL),
    (es.edit_stream_replicate, es.EDIT_STREAM_REPLICATE_SQL),
    (es.edit_serving_index, es.EDIT_SERVING_INDEX_SQL),
    (es.edit_stream_deploy, es.EDIT_STREAM_DEPLOY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


def test_many_batches_and_restart(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    from ravelin.streaming.edits import EditFeed
    from tests.helpers import normalized

    src = tmp_path / "src"
    edits = spark.read.parquet(f"{sf_dir}/wiki_edits.parquet")
    lo, hi = edits.agg(F.min("rowtime"), F.max("rowtime")).first()
    step = (hi - lo) // 5 + 1
    for i in range(5):
        part = edits.where((F.col("rowtime") >= lo + i * step) & (F.col("rowtime") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(str(src / f"part{i}"))
    src = tmp_path / "flat"
    src.mkdir()
    import glob
    import os
    import time
    for i in range(5):
        f = glob.glob(str(tmp_path / "src" / f"part{i}" / "*.parquet"))[0]
        os.link(f, src / f"edits-{i}.parquet")
        os.utime(src / f"edits-{i}.parquet", (time.time() + i, time.time() + i))
    feed = EditFeed(spark, str(src), str(tmp_path / "feed"), glob="*.parquet", max_files=1)
    feed.run_pairs()
    feed.run_routing()
    first_pairs = normalized(feed.pair_counts().collect())
    first_routed = normalized(feed.routed().collect())
    assert_same_rows(feed.pair_counts(), es.EDIT_PAIR_WINDOW_COUNTS_SQL, sf_dir)
    assert normalized(feed.pair_clean().collect()) == normalized(
        feed.pair_counts().drop("window_end").collect())
    log = spark.read.parquet(feed.path("pair_changelog"))
    assert log.select("batch_id").distinct().count() > 1
    assert log.where(F.col("count").isNull()).count() > 0
    feed.run_national()
    feed.run_serving()
    feed.run_channels()
    feed.run_validation()
    feed.run_replica()
    first = {name: normalized(df.collect()) for name, df in [
        ("national", feed.national_rows()), ("serving", feed.serving()), ("channels", feed.channel_counts()),
        ("quarantine", feed.quarantine()), ("valid", feed.valid()), ("replica", feed.replica())]}
    assert len(first["valid"]) + len(first["quarantine"]) == edits.count()
    assert len(first["replica"]) == edits.count()
    assert spark.read.parquet(feed.path("channel_changelog")).select("batch_id").distinct().count() > 1
    for run in [feed.run_pairs, feed.run_routing, feed.run_national, feed.run_serving, feed.run_channels,
                feed.run_validation, feed.run_replica]:
        run()
    assert normalized(feed.pair_counts().collect()) == first_pairs
    assert normalized(feed.routed().collect()) == first_routed
    again = {name: normalized(df.collect()) for name, df in [
        ("national", feed.national_rows()), ("serving", feed.serving()), ("channels", feed.channel_counts()),
        ("quarantine", feed.quarantine()), ("valid", feed.valid()), ("replica", feed.replica())]}
    assert again == first
