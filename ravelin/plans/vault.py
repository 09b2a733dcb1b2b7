"""Purchase Data Vault: staging, hubs, satellites, link, a pre-joined wide table and two marts.

Sources: `purchases` and `products` arrive as extracts (distinct `extracted_at` values) and
are loaded oldest first; `shop_orders`, `product_categories` and `categories` are lookups.

Tables (all in one catalog database):
  staged_purchases  insert-only, one row per purchase id, with its order's time
  staged_products   upserted product dimension (category, grandparent-or-parent category)
  hub_products / hub_purchases           insert-only business keys with first-seen time
  sat_products      current product attributes per hub key, overwritten on change
  sat_purchases     insert-only purchase facts with calendar year, month and line total
  link_purchases_products                insert-only (product hk, purchase hk) pairs
  purchase_wide     the sorted join serving both marts, partitioned by c_year

Every step is idempotent: insert-only steps append only keys not already present, and upserts
write a complete new version before swapping the table's location, so rerunning a load or
resuming after a failed step changes nothing.

The large insert-only tables are bucketed (and sorted) on their key, so the anti join that
finds the new keys shuffles only the incoming batch, never the accumulated target; the hub,
satellite and link loads read only the staged rows of the extract being loaded (Parquet
min/max statistics skip the files of earlier loads).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ravelin.functions import hash_diff, hash_key, ntz_literal
from ravelin.operators.hierarchy import flatten_two_levels
from ravelin.operators.relational import first_per_key
from ravelin.operators.upsert import duplicate_keys, merge_upsert, new_rows
from ravelin.session import read_table, run_database, run_dir

PURCHASE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("variant_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("variant_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])
ORDER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("total_price", T.DoubleType()),
])
PRODUCT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("position_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])
BRIDGE_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("position", T.LongType()),
])
CATEGORY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("position_id", T.LongType()),
])

STAGED_PURCHASES = T.StructType([
    T.StructField("load_dt", T.TimestampNTZType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.LongType()),
])
STAGED_PRODUCTS = T.StructType([
    T.StructField("load_dt", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("hk_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("parent_category_id", T.LongType()),
    T.StructField("parent_category_name", T.StringType()),
    T.StructField("product_hash", T.StringType()),
])
HUB_PRODUCTS = "hk_id bigint, load_dt timestamp_ntz, product_id bigint"
HUB_PURCHASES = "hk_id bigint, load_dt timestamp_ntz, id bigint"
SAT_PRODUCT_COLS = ["hk_id", "product_hash", "load_dt", "product_id", "product_name", "category_id",
                    "category_name", "parent_category_id", "parent_category_name"]
SAT_PURCHASES = ("hk_id bigint, load_dt timestamp_ntz, id bigint, created timestamp_ntz, c_year int, c_month int, "
                 "order_id bigint, product_id bigint, price double, amount bigint, total_sum double")
#: Purchases whose product no extract has brought yet, until it comes.
WAITING = "product_hk_id bigint, purchase_hk_id bigint"
LINK = "product_hk_id bigint, purchase_hk_id bigint"
REJECTS = "load_dt timestamp_ntz, id bigint, reason string"
WIDE = ("c_year int, c_month int, parent_category_name string, category_name string, product_name string, "
        "amount bigint, total_sum double")

TABLES = ["staged_purchases", "staged_products", "hub_products", "hub_purchases", "sat_products",
          "sat_purchases", "link_purchases_products"]


def product_dimension(products: DataFrame, bridge: DataFrame, categories: DataFrame, load_dt) -> DataFrame:
    """One row per product of an extract with a known category: the bridge row of lowest position
    (then smaller category id) among existing categories, that category's grandparent-or-parent,
    the hash key and the attribute fingerprint. Products without such a category are left out."""
    known = bridge.join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi")
    best = first_per_key(known, "product_id", ["position", "category_id"])
    flat = flatten_two_levels(categories).select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name"),
        F.col("ancestor_id").alias("parent_category_id"), F.col("ancestor_name").alias("parent_category_name"),
    )
    dim = products.join(best.select(F.col("product_id").alias("id"), "category_id"), "id").join(flat, "category_id")
    attrs = ["product_name", "category_id", "category_name", "parent_category_id", "parent_category_name"]
    out = dim.select(
        ntz_literal(load_dt).alias("load_dt"), "id", hash_key("id").alias("hk_id"),
        F.col("name").alias("product_name"), "category_id", "category_name", "parent_category_id", "parent_category_name",
    )
    return out.withColumn("product_hash", hash_diff(*attrs))


def product_pairs(purchases: DataFrame) -> DataFrame:
    """Hash keys of staged purchases and their products."""
    return purchases.select(hash_key("product_id").alias("product_hk_id"), hash_key("id").alias("purchase_hk_id"))


class VaultLoad:
    """Loads the vault tables of one database from the source tables in `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str, database: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.bucket_keys: dict[str, list[str]] = {}
        self.db = database or run_database(spark, "vault")
        self.buckets = self._stored_buckets() or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root = run_dir(spark, "vault-versions")
        self._create()

    def _stored_buckets(self) -> int | None:
        """The bucket count that an existing vault was created with; later loads must keep it."""
        if not self.spark.catalog.tableExists(self.t("staged_purchases")):
            return None
        facts = self.spark.sql(f"DESCRIBE FORMATTED {self.t('staged_purchases')}")
        return int(facts.where("col_name = 'Num Buckets'").first()["data_type"])

    # -- sources ---------------------------------------------------------------------------
    def source(self, name: str, schema: T.StructType) -> DataFrame:
        """A source table read with its declared schema."""
        return read_table(self.spark, self.data_dir, name, schema=schema)

    def extracts(self) -> list:
        """Extract times, oldest first (one row per extract, collected as metadata)."""
        p = self.source("purchases", PURCHASE_SCHEMA).select("extracted_at")
        q = self.source("products", PRODUCT_SCHEMA).select("extracted_at")
        rows = p.union(q).where(F.col("extracted_at").isNotNull()).distinct().orderBy("extracted_at").collect()
        return [r[0] for r in rows]

    # -- table plumbing --------------------------------------------------------------------
    def t(self, name: str) -> str:
        """Qualified name of a vault table."""
        return f"{self.db}.{name}"

    def table(self, name: str) -> DataFrame:
        """A vault table as a DataFrame."""
        return self.spark.table(self.t(name))

    def _create_empty(self, name: str, schema, location: str | None = None, bucket_on: list[str] | None = None) -> None:
        """Create an empty table with DDL (no job runs)."""
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        ddl = f"CREATE TABLE IF NOT EXISTS {self.t(name)} ({cols}) USING parquet"
        if bucket_on:
            self.bucket_keys[name] = list(bucket_on)
            keys = ", ".join(bucket_on)
            ddl += f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS"
        if location:
            ddl += f" LOCATION '{location}'"
        self.spark.sql(ddl)

    def _create(self) -> None:
        self._create_empty("staged_purchases", STAGED_PURCHASES, bucket_on=["id"])
        self._create_empty("loaded_extracts", "load_dt timestamp_ntz")
        self._create_empty("purchase_rejects", REJECTS)
        self._create_empty("product_rejects", REJECTS)
        self._create_empty("staged_products", STAGED_PRODUCTS, self._version("staged_products"))
        self._create_empty("hub_products", HUB_PRODUCTS, bucket_on=["hk_id"])
        self._create_empty("hub_purchases", HUB_PURCHASES, bucket_on=["hk_id"])
        sat_schema = self.spark.createDataFrame([], STAGED_PRODUCTS).select(
            *[F.col("id").alias(c) if c == "product_id" else F.col(c) for c in SAT_PRODUCT_COLS]).schema
        self._create_empty("sat_products", sat_schema, self._version("sat_products"))
        self._create_empty("sat_purchases", SAT_PURCHASES, bucket_on=["hk_id"])
        self._create_empty("link_purchases_products", LINK, bucket_on=["product_hk_id", "purchase_hk_id"])
        older = not self.spark.catalog.tableExists(self.t("waiting_purchases"))
        self._create_empty("waiting_purchases", WAITING)
        if older and not self.table("staged_purchases").isEmpty():
            # A vault from before this table existed: find the purchases without a link once.
            pairs = product_pairs(self.table("staged_purchases"))
            self._append("waiting_purchases", new_rows(pairs, self.table("link_purchases_products"), ["product_hk_id", "purchase_hk_id"]))

    def _version(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"

    def _append(self, name: str, rows: DataFrame) -> None:
        """Append rows; for a bucketed table the batch is first hash-partitioned on the bucket
        key into the bucket count, so each task writes exactly one bucket file."""
        out = rows.select(*self.table(name).columns)
        keys = self.bucket_keys.get(name)
        if keys:
            out = out.repartition(self.buckets, *keys)
        out.write.insertInto(self.t(name))

    def _swap(self, name: str, merged: DataFrame) -> None:
        """Write the complete new version to a fresh folder, then point the table at it."""
        path = self._version(name)
        merged.write.mode("errorifexists").parquet(path)
        self.spark.sql(f"ALTER TABLE {self.t(name)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.t(name))

    # -- load steps ------------------------------------------------------------------------
    def stage_purchases(self, load_dt) -> None:
        """Lines of one extract with their order's time; orphans dropped, NULL prices rejected,
        ids already staged skipped."""
        lines = self.source("purchases", PURCHASE_SCHEMA).where(F.col("extracted_at") == ntz_literal(load_dt))
        bad = lines.where(F.col("price").isNull()).select(
            ntz_literal(load_dt).alias("load_dt"), "id", F.lit("price is NULL").alias("reason"))
        self._append("purchase_rejects", new_rows(bad, self.table("purchase_rejects"), ["load_dt", "id"]))
        orders = self.source("shop_orders", ORDER_SCHEMA).groupBy(F.col("id").alias("order_id")).agg(
            F.min("created").alias("created"))
        valid = lines.where(F.col("price").isNotNull()).join(orders, "order_id").select(
            ntz_literal(load_dt).alias("load_dt"), "created", "id", "order_id", "product_id", "price", "amount")
        self._append("staged_purchases", new_rows(valid, self.table("staged_purchases"), ["id"]))

    def product_batch(self, load_dt) -> DataFrame:
        """The product dimension rows of one extract; repeated ids are rejected, not loaded."""
        products = self.source("products", PRODUCT_SCHEMA).where(F.col("extracted_at") == ntz_literal(load_dt))
        dup = duplicate_keys(products, ["id"])
        rejected = dup.select(ntz_literal(load_dt).alias("load_dt"), "id",
                              F.lit("repeated id in extract").alias("reason"))
        self._append("product_rejects", new_rows(rejected, self.table("product_rejects"), ["load_dt", "id"]))
        products = products.join(dup, "id", "left_anti")
        return product_dimension(
            products, self.source("product_categories", BRIDGE_SCHEMA), self.source("categories", CATEGORY_SCHEMA), load_dt
        )

    def stage_products(self, batch: DataFrame) -> None:
        """Upsert one extract's dimension rows into the staged products."""
        target = self.table("staged_products")
        self._swap("staged_products", merge_upsert(target, batch.select(*target.columns), "hk_id", "product_hash"))

    def load_hub_products(self, batch: DataFrame) -> None:
        """Append product keys not yet in the hub."""
        rows = batch.select("hk_id", "load_dt", F.col("id").alias("product_id"))
        self._append("hub_products", new_rows(rows, self.table("hub_products"), ["hk_id"]))

    def load_sat_products(self, batch: DataFrame) -> None:
        """Upsert one extract's attributes into the product satellite."""
        target = self.table("sat_products")
        rows = batch.withColumnRenamed("id", "product_id").select(*target.columns)
        self._swap("sat_products", merge_upsert(target, rows, "hk_id", "product_hash"))

    def staged_in(self, load_dt) -> DataFrame:
        """Purchases staged by one extract's load."""
        return self.table("staged_purchases").where(F.col("load_dt") == ntz_literal(load_dt))

    def load_hub_purchases(self, load_dt) -> None:
        """Append the purchase keys staged by one load."""
        rows = self.staged_in(load_dt).select(hash_key("id").alias("hk_id"), "load_dt", "id")
        self._append("hub_purchases", new_rows(rows, self.table("hub_purchases"), ["hk_id"]))

    def load_sat_purchases(self, load_dt) -> None:
        """Append the purchase facts staged by one load."""
        s = self.staged_in(load_dt)
        day = F.to_date("created")
        rows = s.select(
            hash_key("id").alias("hk_id"), "load_dt", "id", "created",
            F.year(day).alias("c_year"), F.month(day).alias("c_month"), "order_id", "product_id", "price", "amount",
            (F.col("price") * F.col("amount")).cast("double").alias("total_sum"),
        )
        self._append("sat_purchases", new_rows(rows, self.table("sat_purchases"), ["hk_id"]))

    def load_link(self, load_dt) -> None:
        """Pairs (product hk, purchase hk) for staged purchases whose product is in the hub.
        The delta of one load is the purchases that it staged, matched against the hub, plus earlier ones
        that wait for a product which entered the hub in this load. Only those are kept to wait, so a load
        does not read the purchases staged before."""
        hub = self.table("hub_products").select(F.col("hk_id").alias("product_hk_id"), "load_dt")
        pairs = product_pairs(self.staged_in(load_dt)).persist()
        waiting = pairs.join(hub, "product_hk_id", "left_anti")
        self._append("waiting_purchases", new_rows(waiting, self.table("waiting_purchases"), ["product_hk_id", "purchase_hk_id"]))
        arrived = self.table("waiting_purchases").join(hub.where(F.col("load_dt") == ntz_literal(load_dt)), "product_hk_id", "left_semi")
        linked = pairs.join(hub, "product_hk_id", "left_semi").unionByName(arrived).distinct()
        self._append("link_purchases_products",
                     new_rows(linked, self.table("link_purchases_products"), ["product_hk_id", "purchase_hk_id"]))
        pairs.unpersist()

    def load_extract(self, load_dt) -> None:
        """All steps for one extract, in dependency order."""
        self.stage_purchases(load_dt)
        batch = self.product_batch(load_dt).persist()
        self.stage_products(batch)
        self.load_hub_products(batch)
        self.load_sat_products(batch)
        batch.unpersist()
        self.load_hub_purchases(load_dt)
        self.load_sat_purchases(load_dt)
        self.load_link(load_dt)
        done = self.spark.range(1).select(ntz_literal(load_dt).alias("load_dt"))
        self._append("loaded_extracts", new_rows(done, self.table("loaded_extracts"), ["load_dt"]))

    def load_all(self) -> "VaultLoad":
        """Load every extract that no earlier run has finished, oldest first."""
        done = {r[0] for r in self.table("loaded_extracts").collect()}
        for e in self.extracts():
            if e not in done:
                self.load_extract(e)
        return self

    def sizes(self) -> DataFrame:
        """Row counts of the seven vault tables."""
        frames = [self.table(n).select(F.lit(n).alias("table_name")) for n in TABLES]
        u = frames[0]
        for f in frames[1:]:
            u = u.unionByName(f)
        return u.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))

    # -- serving ---------------------------------------------------------------------------
    def wide_rows(self) -> DataFrame:
        """Link rows joined to both satellites, in the wide table's columns."""
        link = self.table("link_purchases_products")
        sp = self.table("sat_products").select(
            F.col("hk_id").alias("product_hk_id"), "parent_category_name", "category_name", "product_name")
        su = self.table("sat_purchases").select(
            F.col("hk_id").alias("purchase_hk_id"), "c_year", "c_month", "amount", "total_sum")
        j = link.join(sp, "product_hk_id").join(su, "purchase_hk_id")
        return j.select("c_year", "c_month", "parent_category_name", "category_name", "product_name", "amount", "total_sum")

    def refresh_wide(self) -> DataFrame:
        """Store the pre-joined table partitioned by c_year and sorted within files. A refresh writes a
        new version and then points the view `purchase_wide` at it, so readers always find one."""
        name = self.t("purchase_wide")
        order = ["c_year", "c_month", "parent_category_name", "category_name", "product_name"]
        # Range partitioning samples the sort key, so a large year or category is split over
        # many tasks; each task writes one sorted file per year it holds.
        rows = self.wide_rows().repartitionByRange(*order).sortWithinPartitions(*order)
        path, stored = self._version("purchase_wide"), f"{name}_{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").partitionBy("c_year").parquet(path)
        self.spark.catalog.createTable(stored, path=path, source="parquet")
        self.spark.catalog.recoverPartitions(stored)
        columns = ", ".join(c.split(" ")[0] for c in WIDE.split(", "))
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {stored}")
        return self.spark.table(name)


def mart_category_monthly_from(wide: DataFrame) -> DataFrame:
    """Purchase lines per (year, month, category name), most first; the NULL name counts 0."""
    return wide.groupBy("c_year", "c_month", "category_name").agg(F.count("category_name").alias("cnt")).orderBy(
        F.desc("cnt"))


def mart_product_revenue_from(wide: DataFrame) -> DataFrame:
    """Units and revenue per (year, month, product name), by revenue descending."""
    return wide.groupBy("c_year", "c_month", "product_name").agg(
        F.sum("amount").alias("total_count"), F.sum("total_sum").alias("total_sum")
    ).orderBy(F.desc("total_sum"))


def _loaded(spark, data_dir) -> VaultLoad:
    return VaultLoad(spark, data_dir).load_all()


def purchases_incremental_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged purchase lines after loading every extract in order."""
    v = VaultLoad(spark, data_dir)
    for e in v.extracts():
        v.stage_purchases(e)
    return v.table("staged_purchases")


def product_staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted product dimension after merging every extract in order."""
    v = VaultLoad(spark, data_dir)
    for e in v.extracts():
        v.stage_products(v.product_batch(e))
    return v.table("staged_products")


def product_hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product hub: every staged product key with its first-seen extract time."""
    v = VaultLoad(spark, data_dir)
    for e in v.extracts():
        v.load_hub_products(v.product_batch(e))
    return v.table("hub_products")


def product_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current product attributes per hub key after every extract."""
    v = VaultLoad(spark, data_dir)
    for e in v.extracts():
        v.load_sat_products(v.product_batch(e))
    return v.table("sat_products")


def purchase_hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase hub: every staged purchase key with its load time."""
    v = VaultLoad(spark, data_dir)
    for e in v.extracts():
        v.stage_purchases(e)
        v.load_hub_purchases(e)
    return v.table("hub_purchases")


def purchase_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only purchase facts with calendar year, month and line total."""
    v = VaultLoad(spark, data_dir)
    for e in v.extracts():
        v.stage_purchases(e)
        v.load_sat_purchases(e)
    return v.table("sat_purchases")


def purchase_product_link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of staged purchases to products held by the product hub."""
    return _loaded(spark, data_dir).table("link_purchases_products")


def vault_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seven vault tables after loading every extract."""
    return _loaded(spark, data_dir).sizes()


def purchase_wide_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored, sorted pre-joined table serving the marts, after a full load."""
    return _loaded(spark, data_dir).refresh_wide()


def mart_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per year, month and category name, most first."""
    return mart_category_monthly_from(_loaded(spark, data_dir).refresh_wide())


def mart_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per year, month and product name, by revenue descending."""
    return mart_product_revenue_from(_loaded(spark, data_dir).refresh_wide())


# Reference SQL (DuckDB) for the final state of every vault table after loading all extracts.
VAULT_TABLES_SQL = r"""
WITH o AS (SELECT id, min(created) AS created FROM shop_orders GROUP BY id),
sv AS (SELECT p.extracted_at AS load_dt, o.created, p.id, p.order_id, p.product_id, p.price, p.amount,
              row_number() OVER (PARTITION BY p.id ORDER BY p.extracted_at) AS rk
       FROM purchases p JOIN o ON p.order_id = o.id WHERE p.price IS NOT NULL),
staged_purchases AS (SELECT load_dt, created, id, order_id, product_id, price, amount FROM sv WHERE rk = 1),
cat AS (SELECT c.id AS category_id, c.name AS category_name, coalesce(g.id, p.id) AS parent_category_id,
               CASE WHEN g.id IS NOT NULL THEN g.name ELSE p.name END AS parent_category_name
        FROM categories c LEFT JOIN categories p ON c.parent_id = p.id LEFT JOIN categories g ON p.parent_id = g.id),
best AS (SELECT product_id, arg_min(category_id, (position, category_id)) AS category_id FROM product_categories
         WHERE category_id IN (SELECT id FROM categories) GROUP BY product_id),
dim0 AS (SELECT pr.extracted_at AS load_dt, pr.id, ('0x' || substr(md5(CAST(pr.id AS VARCHAR)), 1, 15))::BIGINT AS hk_id,
                pr.name AS product_name, cat.category_id, cat.category_name, cat.parent_category_id, cat.parent_category_name
         FROM products pr JOIN best ON best.product_id = pr.id JOIN cat ON cat.category_id = best.category_id),
dim AS (SELECT *, md5(concat_ws('|',
          coalesce(length(product_name)::VARCHAR || ':' || product_name, '\N'),
          coalesce(length(category_id::VARCHAR)::VARCHAR || ':' || category_id::VARCHAR, '\N'),
          coalesce(length(category_name)::VARCHAR || ':' || category_name, '\N'),
          coalesce(length(parent_category_id::VARCHAR)::VARCHAR || ':' || parent_category_id::VARCHAR, '\N'),
          coalesce(length(parent_category_name)::VARCHAR || ':' || parent_category_name, '\N'))) AS product_hash FROM dim0),
ch AS (SELECT *, lag(product_hash) OVER (PARTITION BY id ORDER BY load_dt) AS prev FROM dim),
chg AS (SELECT id, max(load_dt) AS load_dt FROM ch WHERE prev IS NULL OR prev <> product_hash GROUP BY id),
lastdim AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_dt DESC) AS rk FROM dim) WHERE rk = 1),
staged_products AS (SELECT chg.load_dt, d.id, d.hk_id, d.product_name, d.category_id, d.category_name,
                           d.parent_category_id, d.parent_category_name, d.product_hash
                    FROM lastdim d JOIN chg ON chg.id = d.id),
hub_products AS (SELECT hk_id, min(load_dt) AS load_dt, id AS product_id FROM dim GROUP BY hk_id, id),
hub_purchases AS (SELECT ('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 15))::BIGINT AS hk_id, load_dt, id FROM staged_purchases),
sat_products AS (SELECT hk_id, product_hash, load_dt, id AS product_id, product_name, category_id, category_name,
                        parent_category_id, parent_category_name FROM staged_products),
sat_purchases AS (SELECT ('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 15))::BIGINT AS hk_id, load_dt, id, created,
                         CAST(year(created) AS INTEGER) AS c_year, CAST(month(created) AS INTEGER) AS c_month,
                         order_id, product_id, price, amount, CAST(price * amount AS DOUBLE) AS total_sum FROM staged_purchases),
link_purchases_products AS (SELECT DISTINCT ('0x' || substr(md5(CAST(product_id AS VARCHAR)), 1, 15))::BIGINT AS product_hk_id,
                                   ('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 15))::BIGINT AS purchase_hk_id
                            FROM staged_purchases WHERE product_id IN (SELECT product_id FROM hub_products)),
purchase_wide AS (SELECT u.c_year, u.c_month, p.parent_category_name, p.category_name, p.product_name, u.amount, u.total_sum
                  FROM link_purchases_products l JOIN sat_products p ON p.hk_id = l.product_hk_id
                  JOIN sat_purchases u ON u.hk_id = l.purchase_hk_id)
"""

PURCHASES_INCREMENTAL_STAGE_SQL = VAULT_TABLES_SQL + "SELECT * FROM staged_purchases"
PRODUCT_STAGING_MERGE_SQL = VAULT_TABLES_SQL + "SELECT * FROM staged_products"
PRODUCT_HUB_LOAD_SQL = VAULT_TABLES_SQL + "SELECT * FROM hub_products"
PURCHASE_HUB_LOAD_SQL = VAULT_TABLES_SQL + "SELECT * FROM hub_purchases"
PRODUCT_SATELLITE_LOAD_SQL = VAULT_TABLES_SQL + "SELECT * FROM sat_products"
PURCHASE_SATELLITE_LOAD_SQL = VAULT_TABLES_SQL + "SELECT * FROM sat_purchases"
PURCHASE_PRODUCT_LINK_LOAD_SQL = VAULT_TABLES_SQL + "SELECT * FROM link_purchases_products"
PURCHASE_WIDE_REFRESH_SQL = VAULT_TABLES_SQL + "SELECT * FROM purchase_wide"
VAULT_FULL_LOAD_SQL = VAULT_TABLES_SQL + """
SELECT 'staged_purchases' AS table_name, count(*) AS row_count FROM staged_purchases
UNION ALL SELECT 'staged_products', count(*) FROM staged_products
UNION ALL SELECT 'hub_products', count(*) FROM hub_products
UNION ALL SELECT 'hub_purchases', count(*) FROM hub_purchases
UNION ALL SELECT 'sat_products', count(*) FROM sat_products
UNION ALL SELECT 'sat_purchases', count(*) FROM sat_purchases
UNION ALL SELECT 'link_purchases_products', count(*) FROM link_purchases_products
"""
MART_CATEGORY_MONTHLY_SQL = VAULT_TABLES_SQL + """
SELECT c_year, c_month, category_name, count(category_name) AS cnt FROM purchase_wide
GROUP BY c_year, c_month, category_name ORDER BY cnt DESC
"""
MART_PRODUCT_REVENUE_SQL = VAULT_TABLES_SQL + """
SELECT c_year, c_month, product_name, sum(amount)::BIGINT AS total_count, sum(total_sum) AS total_sum FROM purchase_wide
GROUP BY c_year, c_month, product_name ORDER BY total_sum DESC
"""
