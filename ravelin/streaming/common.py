"""Shared streaming plumbing: draining queries, batch-keyed idempotent sinks, final states."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drain(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          table: str | None = None) -> StreamingQuery:
    """Start a query on its checkpoint (into catalog `table` when given), process everything
    available, and wait for it."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.toTable(table) if table else w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def table_glob(folder: str, name: str) -> str:
    """A pattern for the files or folders `name` in `folder`. A stream takes a plain path for a folder
    and a pattern for either."""
    return f"{folder.rstrip('/')}/{{{name}}}"


def new_attempt() -> str:
    """A unique name that sorts by the time it was made."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch into a new attempt folder `batch_id=<n>/attempt=<uuid>`. Nothing is
    overwritten or deleted: a replayed batch adds another attempt with the same rows, and
    readers keep one attempt per batch (`read_batches`). A failed write commits no files."""
    batch.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={new_attempt()}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Rows of a batch-keyed output, one attempt per batch (the latest: a batch is only tried again if an
    attempt before may be incomplete)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id bigint, attempt string")
    rows = reader.parquet(path)
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["batch_id", "attempt"], "left_semi").drop("attempt")


def final_state(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The latest record per key of a batch-keyed changelog (max batch id wins)."""
    picked = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return picked.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def state_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The state that the batch before left at `path` by `write_batch`, empty for the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return read_batches(spark, path, schema).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
