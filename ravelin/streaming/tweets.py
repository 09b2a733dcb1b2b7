"""Scoring a stream of posts with a saved text model, and sliding-window class counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ravelin.models import text
from ravelin.streaming.common import drain, final_state, read_batches, state_before, write_batch

_REPORT = "label date, posts bigint, positive bigint, running_total bigint"


def post_stream(spark: SparkSession, json_dir: str, max_files: int = 1, label: str | None = None) -> DataFrame:
    """JSON-lines files of {"tweet": ...} read as a stream, one file per trigger. With `label` the files lie in
    folders `<label>=<date>`, and that date is a column."""
    schema = "tweet string" if label is None else f"tweet string, {label} date"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).json(json_dir)


def scored_writer(out_path: str, report_path: str, label: str | None = None):
    """foreachBatch writer: stamp the batch once with its scoring time, keep its rows, and report how many there
    were, in the batch and so far.

    The rows are counted while they are written. Rows and reports are stored by batch id, so a batch that is
    tried again replaces itself and the total goes on after a restart."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, counted = batch.sparkSession, Observation()
        named = F.max(label) if label else F.lit(None).cast("date")
        watched = batch.withColumn("scored_at", F.current_timestamp()).observe(counted, F.count(F.lit(1)).alias("posts"), F.count_if(F.col("prediction") == 1).alias("positive"), named.alias("label"))
        write_batch(watched.drop(label) if label else watched, batch_id, out_path)
        found = counted.get
        before = state_before(spark, report_path, batch_id, _REPORT).first()
        total = found["posts"] + (before.running_total if before else 0)
        write_batch(spark.createDataFrame([(found["label"], found["posts"], found["positive"], total)], _REPORT), batch_id, report_path)

    return write


def score_stream(spark: SparkSession, json_dir: str, model_path: str, out_path: str, report_path: str, checkpoint: str,
                 available_now: bool = True, label: str | None = None):
    """Score arriving posts with the saved model; keep every scored row and report the running total."""
    model = text.load(model_path)
    scored = text.score(model, post_stream(spark, json_dir, label=label)).select(
        "tweet", "prediction", F.col("probability_1").alias("clean_probability"), *([label] if label else []))
    return drain(scored.writeStream.foreachBatch(scored_writer(out_path, report_path, label)), checkpoint, available_now)


def scored_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """Every scored row kept so far."""
    return read_batches(spark, out_path).select("tweet", "prediction", "clean_probability", "scored_at")


def scoring_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Per batch: its label, rows, rows of class 1, and the rows scored up to and including it."""
    return read_batches(spark, report_path, _REPORT)


def sliding_counts_stream(scored: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                          watermark: str = "1 minute") -> DataFrame:
    """Counts per window, class and attempt at a scored batch; the watermark only releases state, as rows
    carry the time at which they were scored."""
    timed = scored.withWatermark("scored_at", watermark)
    counts = timed.groupBy(F.window("scored_at", size, slide), "prediction", "scored_batch", "scored_attempt").count()
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "prediction", "scored_batch", "scored_attempt", F.col("count").alias("n"))


def run_sliding_counts(spark: SparkSession, scored_path: str, changelog_path: str, checkpoint: str,
                       available_now: bool = True):
    """Counts per predicted class over sliding windows of the scored stream (update mode into a
    batch-keyed changelog)."""
    scored = spark.readStream.schema(
        "tweet string, prediction int, clean_probability double, scored_at timestamp, batch_id bigint, attempt string"
    ).parquet(scored_path).withColumnsRenamed({"batch_id": "scored_batch", "attempt": "scored_attempt"})
    w = sliding_counts_stream(scored).writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, i, changelog_path))
    return drain(w, checkpoint, available_now)


def sliding_counts_result(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Counts per window and class. A scored batch that was replayed counts once, by its last attempt."""
    keys = ["window_start", "window_end", "prediction", "scored_batch", "scored_attempt"]
    last = final_state(read_batches(spark, changelog_path), keys, ["n"])
    kept = last.groupBy("scored_batch").agg(F.max("scored_attempt").alias("scored_attempt"))
    counted = last.join(kept, ["scored_batch", "scored_attempt"], "left_semi")
    return counted.groupBy("window_start", "window_end", "prediction").agg(F.sum("n").alias("n"))
