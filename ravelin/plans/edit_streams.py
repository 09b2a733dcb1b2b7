"""The edit feed read as a stream from `wiki_edits`: each job deploys its part of the chain in
a fresh folder, drains it, and returns the output read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ravelin.session import run_database, run_dir
from ravelin.streaming import pair_windows
from ravelin.streaming.edits import DELIVERY_SCHEMA, EditFeed, edit_stream, run_foreach


def feed(spark: SparkSession, data_dir: str) -> EditFeed:
    """A fresh deployment folder of the edit-feed chain over the `wiki_edits` files of `data_dir`."""
    return EditFeed(spark, data_dir, run_dir(spark, "edit-feed"), database=run_database(spark, "edit_feed"))


def edit_bot_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stream into bot and non-bot outputs (two queries); return both with a route column."""
    f = feed(spark, data_dir)
    f.run_routing()
    return f.routed()


def edit_national_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human edits outside English channels, read as a stream from the non-bot output."""
    f = feed(spark, data_dir)
    f.run_routing()
    f.run_national()
    return f.national_rows()


def edit_pair_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-(300 s window, editor, page) edit counts above 1 on the English channel."""
    f = feed(spark, data_dir)
    f.run_pairs()
    return f.pair_counts()


def edit_pair_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the cleaned changelog stream: per group its last non-NULL count."""
    f = feed(spark, data_dir)
    f.run_pairs()
    return f.pair_clean()


def edit_channel_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final unwindowed edit count per channel (NULL channel a group of its own)."""
    f = feed(spark, data_dir)
    f.run_channels()
    return f.channel_counts()


def edit_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records: the first missing required field, with rowtime and diffurl."""
    f = feed(spark, data_dir)
    f.run_validation()
    return f.quarantine()


def edit_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error entries of the diff-id extraction: 'missing' or 'bad_diff', with rowtime and diffurl."""
    f = feed(spark, data_dir)
    f.run_error_log()
    return f.diff_errors()


def edit_stream_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream copied unchanged to a renamed output, read back."""
    f = feed(spark, data_dir)
    f.run_replica()
    return f.replica()


def edit_serving_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot stream landed as typed serving rows partitioned by UTC day, read back."""
    f = feed(spark, data_dir)
    f.run_routing()
    f.run_serving()
    return f.serving()


def edit_stream_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the chain in order, drain it, and report each output's final row count."""
    return feed(spark, data_dir).deploy()


def count_deliveries(spark: SparkSession, source_dir: str, root: str, glob: str = "edit_deliveries.parquet", max_files: int = 1000) -> DataFrame:
    """Windowed pair counts of delivered edits, in time and late, with all files in `source_dir` that `root`
    has not taken yet. Files must come in order of delivery."""
    counts, late = f"{root}/counts", f"{root}/late"
    stream = edit_stream(spark, source_dir, glob, max_files, DELIVERY_SCHEMA)
    run_foreach(stream, pair_windows.keep_late_rows(counts, late, f"{root}/state"), f"{root}/checkpoint")
    return pair_windows.counts_with_late_rows(spark, counts, late)


def edit_stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits per window, editor and page that came in time, and those that came after their window had closed."""
    return count_deliveries(spark, data_dir, run_dir(spark, "late-edits"))


def revise_hours(spark: SparkSession, source_dir: str, root: str, glob: str = "edit_deliveries.parquet", max_files: int = 1000) -> DataFrame:
    """Hourly edit counts brought up to date with the deliveries in `source_dir` that `root` has not taken yet."""
    stream = edit_stream(spark, source_dir, glob, max_files, DELIVERY_SCHEMA)
    run_foreach(stream, pair_windows.new_edits_by_hour(f"{root}/hours", f"{root}/seen"), f"{root}/checkpoint")
    return pair_windows.hourly_revisions(spark, f"{root}/hours")


def edit_hourly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits per hour as first delivered and in the end, with the number of deliveries that raised the count."""
    return revise_hours(spark, data_dir, run_dir(spark, "hourly-edits"))


EDIT_STREAM_LATE_ROWS_SQL = """
WITH deliveries AS (
  SELECT delivered_at, max(max(rowtime)) OVER (ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000 AS closed_until
  FROM edit_deliveries GROUP BY delivered_at
), taken AS (
  SELECT rowtime - rowtime % 300000 AS start, username, wikipage, coalesce(rowtime - rowtime % 300000 + 300000 <= closed_until, false) AS late
  FROM edit_deliveries JOIN deliveries USING (delivered_at)
  WHERE channel = '#en.wikipedia' AND username IS NOT NULL AND wikipage IS NOT NULL
)
SELECT make_timestamp(start * 1000) AS window_start, make_timestamp((start + 300000) * 1000) AS window_end, username, wikipage,
       count(*) FILTER (NOT late) AS count, count(*) FILTER (late) AS late_rows, count(*) FILTER (NOT late) > 1 AS reported
FROM taken GROUP BY start, username, wikipage
"""

EDIT_HOURLY_REVISIONS_SQL = """
WITH firsts AS (SELECT diffurl, min(delivered_at) AS delivered_at FROM edit_deliveries WHERE diffurl IS NOT NULL GROUP BY diffurl),
edits AS (SELECT diffurl, delivered_at, min(rowtime) AS rowtime FROM edit_deliveries JOIN firsts USING (diffurl, delivered_at) GROUP BY ALL),
counts AS (SELECT rowtime - rowtime % 3600000 AS hour, delivered_at, count(*) AS edits FROM edits GROUP BY ALL)
SELECT make_timestamp(hour * 1000) AS hour, min(delivered_at) AS first_at, arg_min(edits, delivered_at) AS first_count,
       CAST(sum(edits) AS BIGINT) AS edits, count(*) - 1 AS revisions, max(delivered_at) AS final_at
FROM counts GROUP BY counts.hour
"""


_COLS = ("createdat, wikipage, channel, username, commitmessage, bytechange, diffurl, isnew, isminor, isbot, "
         "isunpatrolled, rowtime")

EDIT_BOT_ROUTING_SQL = f"""
SELECT CASE WHEN isbot THEN 'bot' ELSE 'nobot' END AS route, {_COLS} FROM wiki_edits WHERE isbot IS NOT NULL
"""

EDIT_NATIONAL_CHANNELS_SQL = """
SELECT createdat, channel, username, wikipage, diffurl FROM wiki_edits
WHERE isbot = false AND NOT contains(channel, '#en.')
"""

_PAIRS = """
SELECT make_timestamp((rowtime - rowtime % 300000) * 1000) AS window_start,
       make_timestamp((rowtime - rowtime % 300000 + 300000) * 1000) AS window_end,
       username, wikipage, count(*) AS count
FROM wiki_edits WHERE channel = '#en.wikipedia' AND username IS NOT NULL AND wikipage IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

EDIT_PAIR_WINDOW_COUNTS_SQL = _PAIRS
EDIT_PAIR_CHANGELOG_SQL = f"SELECT window_start, username, wikipage, count FROM ({_PAIRS})"
EDIT_CHANNEL_RUNNING_COUNT_SQL = "SELECT channel, count(*) AS edits FROM wiki_edits GROUP BY channel"

EDIT_SCHEMA_VALIDATION_SQL = """
SELECT CASE WHEN createdat IS NULL THEN 'createdat' WHEN wikipage IS NULL THEN 'wikipage'
            WHEN channel IS NULL THEN 'channel' WHEN username IS NULL THEN 'username' ELSE 'isbot' END AS reason,
       rowtime, diffurl
FROM wiki_edits
WHERE createdat IS NULL OR wikipage IS NULL OR channel IS NULL OR username IS NULL OR isbot IS NULL
"""

EDIT_ERROR_LOG_SQL = """
WITH d AS (SELECT rowtime, diffurl, regexp_extract(diffurl, 'diff=([^&]*)', 1) AS raw FROM wiki_edits)
SELECT CASE WHEN diffurl IS NULL THEN 'missing' ELSE 'bad_diff' END AS reason, rowtime, diffurl FROM d
WHERE diffurl IS NULL OR NOT regexp_full_match(raw, '[0-9]+') OR TRY_CAST(raw AS BIGINT) IS NULL
"""

EDIT_STREAM_REPLICATE_SQL = f"SELECT {_COLS} FROM wiki_edits"

EDIT_SERVING_INDEX_SQL = """
SELECT make_timestamp(createdat * 1000) AS created_at, CAST(make_timestamp(createdat * 1000) AS DATE) AS day,
       wikipage, channel, username, bytechange, isminor, isnew, isunpatrolled
FROM wiki_edits WHERE isbot = true
"""

EDIT_STREAM_DEPLOY_SQL = f"""
SELECT 'bot' AS output_name, count(*) AS row_count FROM wiki_edits WHERE isbot = true
UNION ALL SELECT 'nobot', count(*) FROM wiki_edits WHERE isbot = false
UNION ALL SELECT 'national', count(*) FROM wiki_edits WHERE isbot = false AND NOT contains(channel, '#en.')
UNION ALL SELECT 'pair_counts', count(*) FROM ({_PAIRS})
UNION ALL SELECT 'pair_counts_clean', count(*) FROM ({_PAIRS})
UNION ALL SELECT 'channel_counts', count(DISTINCT coalesce(channel, chr(0))) FROM wiki_edits
UNION ALL SELECT 'serving_bot', count(*) FROM wiki_edits WHERE isbot = true
"""
