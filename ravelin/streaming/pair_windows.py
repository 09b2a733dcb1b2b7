"""Edits per editor and page in tumbling windows of record time, with no edit lost however late it comes.

The counts of open windows are a stored state of our own: every batch reads the version that the batch
before left, and writes the next one without the windows that have closed. The state therefore grows with
the open windows only. What happens to an edit whose window has closed is up to the job: `revise_counts`
corrects the window's count in the changelog, `keep_late_rows` stores the row unchanged beside the counts.

All outputs are keyed by batch, so a batch that is tried again after a failure gives the same rows once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ravelin.streaming.common import final_state, read_batches, state_before, write_batch

CHANNEL = "#en.wikipedia"
WINDOW_MS, DELAY_MS = 300_000, 3_600_000
KEYS = ["window_start", "username", "wikipage"]
_GROUP = ["window_start", "window_end", "username", "wikipage"]
_STATE = "window_start timestamp, window_end timestamp, username string, wikipage string, total bigint"


def paired_edits(edits: DataFrame) -> DataFrame:
    """Edits of the channel that have an editor and a page, with the window that they fall into."""
    start = F.col("rowtime") - F.pmod("rowtime", F.lit(WINDOW_MS))
    rows = edits.where((F.col("channel") == CHANNEL) & F.col("username").isNotNull() & F.col("wikipage").isNotNull())
    return rows.withColumns({"window_start": F.timestamp_millis(start), "window_end": F.timestamp_millis(start + WINDOW_MS)})


def _added(counted: DataFrame, before: DataFrame) -> DataFrame:
    """Totals per group after new counts, with whether a group has any."""
    both = counted.withColumn("touched", F.lit(True)).unionByName(before.select(*_GROUP, "total").withColumn("touched", F.lit(False)))
    return both.groupBy(*_GROUP).agg(F.sum("total").alias("total"), F.max("touched").alias("touched"))


def revise_counts(changelog_path: str, clean_path: str, state_path: str, min_count: int = 2) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of the changelog: the new total of every group that a batch touches, and its count,
    which is NULL (a tombstone) while the total is below `min_count`. The cleaned output has no tombstones.

    Totals of closed windows come back from the changelog when a late edit needs them, so the last record
    of a group is right for any order of the edits and any split into batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark = state_before(spark, f"{state_path}/mark", batch_id, "newest bigint").first()
        closed_until = mark and F.timestamp_millis(F.lit(mark.newest - DELAY_MS))
        counted = paired_edits(batch).groupBy(*_GROUP).agg(F.count("*").alias("total")).persist()
        before = state_before(spark, f"{state_path}/open", batch_id, _STATE)
        if mark:
            late = counted.where(F.col("window_end") <= closed_until)
            first, last = late.agg(F.min("window_start"), F.max("window_start")).first()
            if first is not None:
                log = read_batches(spark, changelog_path).where((F.col("batch_id") < batch_id) & F.col("window_start").between(first, last))
                before = before.unionByName(final_state(log.join(late.select(*KEYS), KEYS, "left_semi"), KEYS, ["window_end", "total"]))
        totals = _added(counted, before).persist()
        log = totals.where("touched").withColumn("count", F.when(F.col("total") >= min_count, F.col("total"))).drop("touched")
        write_batch(log, batch_id, changelog_path)
        write_batch(log.where("count is not null").drop("total"), batch_id, clean_path)
        newest = max(filter(None, (batch.agg(F.max("rowtime")).first()[0], mark and mark.newest)), default=None)
        open_now = totals.where(F.col("window_end") > F.timestamp_millis(F.lit(newest - DELAY_MS))) if newest else totals
        write_batch(open_now.drop("touched"), batch_id, f"{state_path}/open")
        write_batch(spark.range(1).select(F.lit(newest or 0).cast("long").alias("newest")), batch_id, f"{state_path}/mark")
        counted.unpersist()
        totals.unpersist()

    return write


def _with_limits(marks: DataFrame) -> DataFrame:
    """Add to deliveries (delivered_at, newest) the record time before which their windows have closed: the
    newest one of all earlier deliveries less the delay. The state keeps two rows, so there is one per new delivery."""
    earlier = Window.orderBy(F.col("delivered_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return marks.groupBy("delivered_at").agg(F.max("newest").alias("newest")).withColumn("closed_until", F.max("newest").over(earlier) - DELAY_MS)


def keep_late_rows(counts_path: str, late_path: str, state_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for edits that come in deliveries (delivered_at, never before an earlier one).

    The totals of all groups that a batch touches go to `counts_path`. Rows whose window had closed when their
    delivery came go to `late_path` as they are. A batch may hold several deliveries or part of one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, batch.columns
        kind = dict(batch.dtypes)["delivered_at"]
        marks = state_before(spark, f"{state_path}/marks", batch_id, f"delivered_at {kind}, newest bigint")
        limits = _with_limits(marks.unionByName(batch.groupBy("delivered_at").agg(F.max("rowtime").alias("newest")))).persist()
        last = limits.orderBy(F.col("delivered_at").desc_nulls_last()).limit(1)

        rows = paired_edits(batch).join(limits.select("delivered_at", "closed_until"), "delivered_at")
        late = F.coalesce(F.col("window_end") <= F.timestamp_millis("closed_until"), F.lit(False))
        write_batch(rows.where(late).select(*own), batch_id, late_path)
        counted = rows.where(~late).groupBy(*_GROUP).agg(F.count("*").alias("total"))
        totals = _added(counted, state_before(spark, f"{state_path}/open", batch_id, _STATE)).persist()
        write_batch(totals.where("touched").drop("touched"), batch_id, counts_path)

        closed = totals.join(last.select("closed_until"), F.col("window_end") <= F.timestamp_millis("closed_until"), "left_anti")
        write_batch(closed.drop("touched"), batch_id, f"{state_path}/open")
        before = F.struct(F.lit(None).cast(kind).alias("delivered_at"), (F.col("closed_until") + DELAY_MS).alias("newest"))
        kept = last.select(F.explode(F.array(before, F.struct("delivered_at", "newest"))).alias("m")).select("m.*").where("newest is not null")
        write_batch(kept, batch_id, f"{state_path}/marks")
        limits.unpersist()
        totals.unpersist()

    return write


def counts_with_late_rows(spark: SparkSession, counts_path: str, late_path: str, min_count: int = 2) -> DataFrame:
    """Per window, editor and page: edits counted in time, late ones, and whether the count is reported."""
    in_time = final_state(read_batches(spark, counts_path), KEYS, ["window_end", "total"])
    late = paired_edits(read_batches(spark, late_path)).groupBy(*_GROUP).agg(F.count("*").alias("late_rows"))
    both = in_time.withColumnRenamed("total", "count").withColumn("late_rows", F.lit(0).cast("long")).unionByName(late.withColumn("count", F.lit(0).cast("long")))
    summed = both.groupBy(*_GROUP).agg(F.sum("count").alias("count"), F.sum("late_rows").alias("late_rows"))
    return summed.withColumn("reported", F.col("count") >= min_count)


def new_edits_by_hour(counts_path: str, seen_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for the same deliveries: edits (distinct diffurl) that no delivery brought before,
    counted per hour of record time and delivery."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy("diffurl").agg(F.min(F.struct("delivered_at", "rowtime")).alias("first")).select("diffurl", "first.*")
        if batch_id:
            seen = read_batches(spark, seen_path).where(F.col("batch_id") < batch_id)
            first = first.join(seen.select("diffurl"), "diffurl", "left_anti")
        first = first.where("diffurl is not null").persist()
        write_batch(first.select("diffurl"), batch_id, seen_path)
        hour = F.timestamp_millis(F.col("rowtime") - F.pmod("rowtime", F.lit(3_600_000)))
        write_batch(first.groupBy(hour.alias("hour"), "delivered_at").agg(F.count("*").alias("edits")), batch_id, counts_path)
        first.unpersist()

    return write


def hourly_revisions(spark: SparkSession, counts_path: str) -> DataFrame:
    """Per hour: the first delivery with an edit of it and its count, all edits, and the later deliveries that raised it."""
    per_delivery = read_batches(spark, counts_path).groupBy("hour", "delivered_at").agg(F.sum("edits").alias("edits"))
    return per_delivery.groupBy("hour").agg(
        F.min("delivered_at").alias("first_at"), F.min_by("edits", "delivered_at").alias("first_count"), F.sum("edits").alias("edits"),
        (F.count("*") - 1).alias("revisions"), F.max("delivered_at").alias("final_at"))
