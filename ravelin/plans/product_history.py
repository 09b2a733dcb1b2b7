"""Every version of each product with the time that it held, from full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.functions import hash_diff, ntz_literal
from ravelin.session import has_files, read_table, run_dir
from ravelin.streaming.common import read_batches, write_batch

ATTRIBUTES = ["name", "brand_id", "position_id"]
_VERSION = "product_id bigint, version int, name string, brand_id bigint, position_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
_LOG = "extracted_at timestamp_ntz"


class ProductHistory:
    """The history stored at `path`. Open versions, one per product on sale, are rewritten by each load; closed
    ones are only ever added to, so a load costs as much as its extract and not as the history."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        last = read_batches(spark, f"{path}/log", _LOG).orderBy(F.desc("batch_id")).first() if has_files(spark, f"{path}/log") else None
        self.number, self.last = (last.batch_id + 1, last.extracted_at) if last else (0, None)

    def _open(self) -> DataFrame:
        if not self.number:
            return self.spark.createDataFrame([], _VERSION)
        return read_batches(self.spark, f"{self.path}/open", _VERSION).where(F.col("batch_id") == self.number - 1).drop("batch_id")

    def load(self, extract: DataFrame, extracted_at) -> None:
        """Bring the history up to date with a full extract (id and attributes). An extract that is not newer than
        the last one loaded changes nothing."""
        if self.last and extracted_at <= self.last:
            return
        now, same = ntz_literal(extracted_at), lambda side: hash_diff(*[F.col(f"{side}.{c}") for c in ATTRIBUTES])
        new, old = extract.select(F.col("id").alias("product_id"), *ATTRIBUTES).alias("n"), self._open().alias("o")
        both = old.join(new, F.col("o.product_id") == F.col("n.product_id"), "full").select(F.struct("o.*").alias("o"), F.struct("n.*").alias("n")).persist()
        gone, come = F.col("n.product_id").isNull(), F.col("o.product_id").isNull()
        kept = ~gone & ~come & (same("o") == same("n"))
        held = F.col("o.valid_to").isNull()
        closing = both.where(~come & held & ~kept).select("o.*").withColumn("valid_to", now)
        write_batch(closing, self.number, f"{self.path}/closed")
        # A product that vanished stays as its last version, so that it counts on when it comes back.
        started = F.struct(F.col("n.product_id").alias("product_id"), (F.coalesce("o.version", F.lit(0)) + 1).alias("version"), *[F.col(f"n.{c}").alias(c) for c in ATTRIBUTES],
                           now.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
        ended = F.col("o").withField("valid_to", F.coalesce("o.valid_to", now))
        state = F.when(gone, ended).when(kept & held, F.col("o")).otherwise(started)
        write_batch(both.select(state.alias("s")).select("s.*"), self.number, f"{self.path}/open")
        write_batch(self.spark.range(1).select(now.alias("extracted_at")), self.number, f"{self.path}/log")
        both.unpersist()
        self.number, self.last = self.number + 1, extracted_at

    def versions(self) -> DataFrame:
        """All versions, closed and open."""
        if not self.number:
            return self.spark.createDataFrame([], _VERSION)
        closed = read_batches(self.spark, f"{self.path}/closed", _VERSION).drop("batch_id")
        return closed.unionByName(self._open().where("valid_to is null"))


def product_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all products after loading every extract in order."""
    products = read_table(spark, data_dir, "products")
    history = ProductHistory(spark, run_dir(spark, "product-history"))
    for at, in products.select("extracted_at").distinct().orderBy("extracted_at").collect():
        history.load(products.where(F.col("extracted_at") == ntz_literal(at)).dropDuplicates(["id"]), at)
    return history.versions()


PRODUCT_HISTORY_LOAD_SQL = """
WITH extracts AS (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n FROM (SELECT DISTINCT extracted_at FROM products)),
rows AS (SELECT DISTINCT p.id, name, brand_id, position_id, n, extracted_at FROM products p JOIN extracts USING (extracted_at)),
marked AS (SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(name) OVER w IS NOT DISTINCT FROM name AND lag(brand_id) OVER w IS NOT DISTINCT FROM brand_id
             AND lag(position_id) OVER w IS NOT DISTINCT FROM position_id THEN 0 ELSE 1 END AS begins FROM rows WINDOW w AS (PARTITION BY id ORDER BY n)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY n) AS version FROM marked)
SELECT id AS product_id, CAST(version AS INTEGER) AS version, any_value(name) AS name, any_value(brand_id) AS brand_id, any_value(position_id) AS position_id,
       min(numbered.extracted_at) AS valid_from, (SELECT e.extracted_at FROM extracts e WHERE e.n = max(numbered.n) + 1) AS valid_to
FROM numbered GROUP BY id, version
"""
