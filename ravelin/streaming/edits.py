"""The edit-feed chain on Structured Streaming.

  source ─┬─ route bot ───────────────┬─ serving table (partitioned by UTC day)
          │                           │
          ├─ route nobot ─ national channels (reads the nobot output as a stream)
          ├─ pair counts per 300 s window of record time ─ changelog + cleaned output
          ├─ running count per channel (changelog)
          ├─ validation (valid + quarantine outputs)
          ├─ diff-id extraction (main + error outputs)
          └─ replica

Every query has its own checkpoint; restarting one from it neither loses nor repeats rows.
Two-output queries use foreachBatch and key every write by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ravelin.functions import epoch_ms_to_date
from ravelin.streaming.common import drain, final_state, read_batches, table_glob, write_batch
from ravelin.streaming.pair_windows import KEYS, revise_counts

EDIT_SCHEMA = T.StructType([
    T.StructField("createdat", T.LongType()),
    T.StructField("wikipage", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("commitmessage", T.StringType()),
    T.StructField("bytechange", T.IntegerType()),
    T.StructField("diffurl", T.StringType()),
    T.StructField("isnew", T.BooleanType()),
    T.StructField("isminor", T.BooleanType()),
    T.StructField("isbot", T.BooleanType()),
    T.StructField("isunpatrolled", T.BooleanType()),
    T.StructField("rowtime", T.LongType()),
])
#: Edits as a relay passes them on, several at a time.
DELIVERY_SCHEMA = T.StructType([T.StructField("delivered_at", T.TimestampNTZType()), *EDIT_SCHEMA.fields])
EDIT_COLUMNS = [f.name for f in EDIT_SCHEMA.fields]
NATIONAL_COLUMNS = ["createdat", "channel", "username", "wikipage", "diffurl"]
REQUIRED = ["createdat", "wikipage", "channel", "username", "isbot"]
SERVING_COLUMNS = ["created_at", "day", "wikipage", "channel", "username", "bytechange", "isminor", "isnew",
                   "isunpatrolled"]


def edit_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files: int = 1000, schema=EDIT_SCHEMA) -> DataFrame:
    """Edit records as a stream, at most `max_files` files per trigger. `glob` names files in
    `source_dir` or folders of part files; if nothing matches, that is an error."""
    path = table_glob(source_dir, glob)
    spark.read.schema(schema).parquet(path)  # a stream would wait for files instead
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def file_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file-sink output read as a stream (the sink's log lists only committed files)."""
    return spark.readStream.schema(schema).parquet(path)


# -- routing and filters ------------------------------------------------------------------

def route(df: DataFrame, is_bot: bool) -> DataFrame:
    """Rows whose isbot flag equals `is_bot`; a NULL flag reaches neither route."""
    return df.where(F.col("isbot") == F.lit(is_bot))


def national(df: DataFrame) -> DataFrame:
    return df.where((F.col("isbot") == F.lit(False)) & ~F.col("channel").contains("#en.")).select(*NATIONAL_COLUMNS)


def serving_rows(df: DataFrame) -> DataFrame:
    """Typed serving rows: epoch milliseconds as a timestamp and its UTC day."""
    return df.select(
        F.timestamp_millis("createdat").alias("created_at"),
        epoch_ms_to_date("createdat").alias("day"),
        "wikipage", "channel", "username", "bytechange", "isminor", "isnew", "isunpatrolled",
    )


def append_to(df: DataFrame, path: str, checkpoint: str, partition_by=None, available_now=True, table=None):
    """Continuous append of `df` to Parquet files at `path` (registered as `table` if given)."""
    w = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return drain(w, checkpoint, available_now, table)


# -- windowed and running counts -------------------------------------------------------------

def run_pair_counts(stream: DataFrame, changelog_path: str, clean_path: str, state_path: str, checkpoint: str, available_now=True):
    """Windowed counts per editor and page as a changelog with tombstones, and a cleaned output without."""
    return run_foreach(stream, revise_counts(changelog_path, clean_path, state_path), checkpoint, available_now)


def pair_counts_result(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Final windowed counts above the threshold: the last changelog record per group."""
    log = read_batches(spark, changelog_path)
    last = final_state(log, KEYS, ["window_end", "count"])
    return last.where(F.col("count").isNotNull()).select("window_start", "window_end", "username", "wikipage", "count")


def clean_result(spark: SparkSession, clean_path: str) -> DataFrame:
    """The cleaned stream's final state: per group the last non-NULL count."""
    return final_state(read_batches(spark, clean_path), KEYS, ["count"]).select(*KEYS, "count")


def run_channel_counts(stream: DataFrame, changelog_path: str, checkpoint: str, available_now=True):
    """Unwindowed running count per channel; each batch's updated counts go to a changelog."""
    counts = stream.groupBy("channel").agg(F.count(F.lit(1)).alias("edits"))
    w = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, i, changelog_path))
    return drain(w, checkpoint, available_now)


def channel_counts_result(spark: SparkSession, changelog_path: str) -> DataFrame:
    return final_state(read_batches(spark, changelog_path), ["channel"], ["edits"])


# -- validation and error log ------------------------------------------------------------------

def first_missing(fields=REQUIRED):
    reason = F.lit(None).cast("string")
    for f in reversed(fields):
        reason = F.when(F.col(f).isNull(), F.lit(f)).otherwise(reason)
    return reason


def validation_writer(valid_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", first_missing()).persist()
        write_batch(tagged.where(F.col("reason").isNull()).select(*EDIT_COLUMNS), batch_id, valid_path)
        write_batch(tagged.where(F.col("reason").isNotNull()).select("reason", "rowtime", "diffurl"), batch_id,
                    quarantine_path)
        tagged.unpersist()

    return write


def diff_id(url) -> "F.Column":
    """Digits after 'diff=' up to the next '&' (or the end), as bigint; NULL when not digits."""
    raw = F.regexp_extract(url, r"diff=([^&]*)", 1)
    return F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("bigint"))


def error_log_writer(main_path: str, error_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("diff_id", diff_id(F.col("diffurl"))).withColumn(
            "reason", F.when(F.col("diffurl").isNull(), "missing").when(F.col("diff_id").isNull(), "bad_diff")
        ).persist()
        write_batch(tagged.where(F.col("reason").isNull()).drop("reason"), batch_id, main_path)
        write_batch(tagged.where(F.col("reason").isNotNull()).select("reason", "rowtime", "diffurl"), batch_id, error_path)
        tagged.unpersist()

    return write


def run_foreach(stream: DataFrame, writer, checkpoint: str, available_now=True):
    return drain(stream.writeStream.foreachBatch(writer), checkpoint, available_now)


# -- whole chain ------------------------------------------------------------------------------

class EditFeed:
    """Output folders and checkpoints of one deployment of the chain under `root`."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, glob: str = "wiki_edits.parquet",
                 database: str | None = None, max_files: int = 1000):
        self.spark, self.source_dir, self.root, self.glob, self.max_files = spark, source_dir, root, glob, max_files
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def ckpt(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def source(self) -> DataFrame:
        return edit_stream(self.spark, self.source_dir, self.glob, self.max_files)

    def run_routing(self):
        append_to(route(self.source(), True), self.path("bot"), self.ckpt("bot"))
        append_to(route(self.source(), False), self.path("nobot"), self.ckpt("nobot"))

    def run_national(self):
        append_to(national(file_stream(self.spark, self.path("nobot"), EDIT_SCHEMA)), self.path("national"),
                  self.ckpt("national"))

    def run_pairs(self):
        run_pair_counts(self.source(), self.path("pair_changelog"), self.path("pair_clean"), self.path("pair_state"),
                        self.ckpt("pairs"))

    def run_channels(self):
        run_channel_counts(self.source(), self.path("channel_changelog"), self.ckpt("channels"))

    def run_serving(self):
        rows = serving_rows(file_stream(self.spark, self.path("bot"), EDIT_SCHEMA))
        append_to(rows, self.path("serving_bot"), self.ckpt("serving_bot"), partition_by=["day"],
                  table=self.serving_table())

    def serving_table(self) -> str | None:
        """Catalog name of the serving table, when the feed has a database."""
        return f"{self.database}.serving_bot" if self.database else None

    def run_validation(self):
        run_foreach(self.source(), validation_writer(self.path("valid"), self.path("quarantine")), self.ckpt("validation"))

    def run_error_log(self):
        run_foreach(self.source(), error_log_writer(self.path("diff_main"), self.path("diff_errors")), self.ckpt("diffs"))

    def run_replica(self):
        append_to(self.source(), self.path("replica"), self.ckpt("replica"))

    # results read back as batch frames
    def routed(self) -> DataFrame:
        bot = self.spark.read.schema(EDIT_SCHEMA).parquet(self.path("bot")).select(F.lit("bot").alias("route"), *EDIT_COLUMNS)
        nobot = self.spark.read.schema(EDIT_SCHEMA).parquet(self.path("nobot")).select(
            F.lit("nobot").alias("route"), *EDIT_COLUMNS)
        return bot.unionByName(nobot)

    def national_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path("national")).select(*NATIONAL_COLUMNS)

    def pair_counts(self) -> DataFrame:
        return pair_counts_result(self.spark, self.path("pair_changelog"))

    def pair_clean(self) -> DataFrame:
        return clean_result(self.spark, self.path("pair_clean"))

    def channel_counts(self) -> DataFrame:
        return channel_counts_result(self.spark, self.path("channel_changelog"))

    def serving(self) -> DataFrame:
        table = self.serving_table()
        if table:
            self.spark.catalog.refreshTable(table)
            return self.spark.table(table).select(*SERVING_COLUMNS)
        return self.spark.read.parquet(self.path("serving_bot")).select(*SERVING_COLUMNS)

    def quarantine(self) -> DataFrame:
        return read_batches(self.spark, self.path("quarantine")).select("reason", "rowtime", "diffurl")

    def valid(self) -> DataFrame:
        return read_batches(self.spark, self.path("valid")).select(*EDIT_COLUMNS)

    def diff_errors(self) -> DataFrame:
        return read_batches(self.spark, self.path("diff_errors")).select("reason", "rowtime", "diffurl")

    def diff_main(self) -> DataFrame:
        return read_batches(self.spark, self.path("diff_main")).select(*EDIT_COLUMNS, "diff_id")

    def replica(self) -> DataFrame:
        return self.spark.read.schema(EDIT_SCHEMA).parquet(self.path("replica"))

    def deploy(self) -> DataFrame:
        """Start the chain in dependency order, drain it and report every output's size."""
        self.run_routing()
        self.run_national()
        self.run_pairs()
        self.run_channels()
        self.run_serving()
        return self.sizes()

    def sizes(self) -> DataFrame:
        parts = {
            "bot": self.spark.read.parquet(self.path("bot")),
            "nobot": self.spark.read.parquet(self.path("nobot")),
            "national": self.national_rows(),
            "pair_counts": self.pair_counts(),
            "pair_counts_clean": self.pair_clean(),
            "channel_counts": self.channel_counts(),
            "serving_bot": self.serving(),
        }
        frames = [df.select(F.lit(name).alias("output_name")) for name, df in parts.items()]
        u = frames[0]
        for f in frames[1:]:
            u = u.unionByName(f)
        return u.groupBy("output_name").agg(F.count(F.lit(1)).alias("row_count"))
