"""Editing sessions: runs of an editor's edits without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ravelin.session import read_table

GAP_MS = 3_600_000


def edit_sessions(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per editor and session: its first and last edit, edits, pages and net bytes. A session ends
    when more than `gap_ms` pass before the next edit; redelivered rows count once.

    Edits in one slot of `gap_ms` always share a session, so sessions are found from each slot's first and last
    edit. The window orders slots, not edits: an editor with a third of all edits is no larger than others.
    """
    edits = read_table(spark, data_dir, "wiki_edits").where("username IS NOT NULL AND createdat IS NOT NULL")
    edits = edits.withColumn("slot", F.floor(F.col("createdat") / gap_ms))
    slots = edits.groupBy("username", "slot").agg(F.min("createdat").alias("first"), F.max("createdat").alias("last"))
    w = Window.partitionBy("username").orderBy("slot")
    break_before = F.coalesce(F.col("first") - F.lag("last").over(w) > gap_ms, F.lit(True))
    slots = slots.withColumn("opens", F.when(break_before, F.col("first"))).withColumn("start", F.max("opens").over(w))

    # Whole rows are shuffled once, by editor and slot: groups that stay small however long the table is. Sorted
    # with these two first, they serve both the search for copies and the join; distinct() would shuffle them again.
    same_row = Window.partitionBy(*dict.fromkeys(["username", "slot", *edits.columns])).orderBy("createdat")
    once = edits.repartition("username", "slot").withColumn("copy", F.row_number().over(same_row)).where("copy = 1")
    sessions = once.join(slots.select("username", "slot", "start"), ["username", "slot"]).groupBy("username", "start").agg(
        F.max("createdat").alias("end"), F.count(F.lit(1)).alias("edits"),
        F.count_distinct("channel", "wikipage").alias("pages"),  # pairs with a NULL are not counted
        F.sum(F.coalesce("bytechange", F.lit(0))).alias("net_bytes"))
    return sessions.select(
        "username", F.timestamp_millis("start").alias("session_start"), F.timestamp_millis("end").alias("session_end"),
        "edits", "pages", "net_bytes")


EDIT_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM wiki_edits WHERE username IS NOT NULL AND createdat IS NOT NULL),
g AS (SELECT *, createdat - lag(createdat) OVER (PARTITION BY username ORDER BY createdat) > {GAP_MS} AS opens FROM e),
s AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY username ORDER BY createdat) AS session FROM g)
SELECT username, make_timestamp(min(createdat) * 1000) AS session_start, make_timestamp(max(createdat) * 1000) AS session_end,
       count(*) AS edits, count(DISTINCT CASE WHEN channel IS NOT NULL AND wikipage IS NOT NULL THEN (channel, wikipage) END) AS pages,
       sum(coalesce(bytechange, 0))::BIGINT AS net_bytes
FROM s GROUP BY username, session
"""
