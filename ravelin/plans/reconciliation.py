"""Where the purchase lines of the sources end up: in the sales marts, or lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.functions import hash_key
from ravelin.plans.vault import VAULT_TABLES_SQL, VaultLoad
from ravelin.session import read_table

OUTCOMES = ["in_marts", "no_category", "no_product", "no_price", "no_order"]


def reconcile(purchases: DataFrame, orders: DataFrame, products: DataFrame, staged: DataFrame, links: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue per outcome of the distinct purchase ids; every outcome has a row.

    `staged` and `links` are the vault's tables. A line that was not staged has the values of its latest extract."""
    value, values = F.struct("order_id", "price", "amount"), ["order_id", "price", "amount"]
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("ordered")).distinct()
    lines = purchases.join(known, "order_id", "left").groupBy("id").agg(
        F.max_by(value, "extracted_at").alias("latest"), F.max("ordered").alias("ordered"))
    kept = staged.select("id", F.col("product_id").alias("staged_product"), value.alias("staged"))
    linked = links.select("purchase_hk_id", F.lit(True).alias("linked")).distinct()
    listed = products.select(F.col("id").alias("staged_product"), F.lit(True).alias("listed")).distinct()
    found = lines.join(kept, "id", "left").withColumn("purchase_hk_id", hash_key("id")).join(linked, "purchase_hk_id", "left").join(listed, "staged_product", "left")
    outcome = (F.when(F.col("linked"), "in_marts").when(F.col("staged").isNotNull() & F.col("listed"), "no_category")
               .when(F.col("staged").isNotNull(), "no_product").when(F.col("ordered"), "no_price").otherwise("no_order"))
    counted = found.select(outcome.alias("outcome"), F.coalesce("staged", "latest").alias("v")).select("outcome", *[F.col(f"v.{c}") for c in values])
    sums = counted.groupBy("outcome").agg(
        F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"), F.sum("amount").alias("units"),
        F.sum(F.coalesce(F.col("price") * F.col("amount"), F.lit(0.0))).alias("revenue"))
    every = purchases.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(sums, "outcome", "left").na.fill(0)


def shop_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines by whether they reach the sales marts, or what keeps them out, after a full load."""
    load = VaultLoad(spark, data_dir).load_all()
    purchases, orders, products = (read_table(spark, data_dir, name) for name in ("purchases", "shop_orders", "products"))
    return reconcile(purchases, orders, products, load.table("staged_purchases"), load.table("link_purchases_products"))


SHOP_LOAD_RECONCILIATION_SQL = VAULT_TABLES_SQL + """
SELECT o.outcome, count(l.id) AS lines, count(DISTINCT l.order_id) AS orders, CAST(coalesce(sum(l.amount), 0) AS BIGINT) AS units,
       coalesce(sum(coalesce(l.price * l.amount, 0)), 0) AS revenue
FROM (SELECT unnest(['in_marts', 'no_category', 'no_product', 'no_price', 'no_order']) AS outcome) o
LEFT JOIN (
  SELECT p.id, coalesce(s.order_id, p.order_id) AS order_id, CASE WHEN s.id IS NULL THEN p.price ELSE s.price END AS price,
         CASE WHEN s.id IS NULL THEN p.amount ELSE s.amount END AS amount,
         CASE WHEN s.id IS NOT NULL AND s.id IN (SELECT h.id FROM link_purchases_products k JOIN hub_purchases h ON h.hk_id = k.purchase_hk_id) THEN 'in_marts'
              WHEN s.id IS NOT NULL AND s.product_id IN (SELECT id FROM products) THEN 'no_category'
              WHEN s.id IS NOT NULL THEN 'no_product'
              WHEN p.id IN (SELECT v.id FROM purchases v JOIN shop_orders ON shop_orders.id = v.order_id) THEN 'no_price' ELSE 'no_order' END AS outcome
  FROM (SELECT id, max_by(order_id, extracted_at) AS order_id, max_by(price, extracted_at) AS price, max_by(amount, extracted_at) AS amount
        FROM (SELECT id, extracted_at, order_id, coalesce(price, 0) AS price, amount FROM purchases) GROUP BY id) p
  LEFT JOIN staged_purchases s ON s.id = p.id) l USING (outcome)
GROUP BY o.outcome
"""
