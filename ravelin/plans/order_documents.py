"""Orders as nested documents, built from the flat order and line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.plans.shop import purchase_lines
from ravelin.session import read_table, run_database


def nested_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One document per id of `orders` (repeated rows are copies): header, line_ids, units and variant names
    per product, and the year and month it was created. An order without lines has empty collections."""
    # Lines are shuffled once, by order: both groupings and the join then find each order's rows together.
    per_product = lines.repartition("order_id").groupBy("order_id", "product_id").agg(
        F.sum("amount").alias("units"), F.array_sort(F.collect_set("variant_name")).alias("variants"), F.collect_list("id").alias("ids"))
    per_order = per_product.groupBy("order_id").agg(
        F.array_sort(F.flatten(F.collect_list("ids"))).alias("line_ids"), F.collect_list(F.struct("product_id", "units", "variants")).alias("products"))

    headers = orders.groupBy(F.col("id").alias("order_id")).agg(F.first(F.struct("created", "total_price")).alias("header"))
    return headers.join(per_order, "order_id", "left").withColumn("products", F.coalesce("products", F.array())).select(
        "order_id", "header", F.coalesce("line_ids", F.array()).alias("line_ids"),
        F.map_from_arrays("products.product_id", "products.units").alias("units"),
        F.map_from_arrays("products.product_id", "products.variants").alias("variants"),
        F.year("header.created").alias("part_year"), F.month("header.created").alias("part_month"))


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order documents stored in a table partitioned by year and month, read back."""
    lines = purchase_lines(spark, data_dir, "order_id", "product_id", "variant_name", "amount")
    documents = nested_orders(read_table(spark, data_dir, "shop_orders"), lines)
    table = f"{run_database(spark, 'order_documents')}.orders"
    # Each month's documents go to a few large files, as many as its size needs, sorted by id for lookups. Unlike
    # ranges, rebalancing needs no sample, for which all documents would be built twice.
    months = documents.hint("rebalance", F.col("part_year"), F.col("part_month"))
    months.sortWithinPartitions("part_year", "part_month", "order_id").write.partitionBy("part_year", "part_month").saveAsTable(table)
    return spark.table(table)


#: The documents with the header's fields as columns of their own.
ORDER_DOCUMENTS_FLAT_HEADER_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) AS rk FROM purchases) WHERE rk = 1),
p AS (SELECT order_id, product_id, sum(amount)::BIGINT AS units, list(id) AS ids,
             coalesce(list_sort(list(DISTINCT variant_name) FILTER (WHERE variant_name IS NOT NULL)), []) AS variants
      FROM l GROUP BY order_id, product_id),
d AS (SELECT order_id, list_sort(flatten(list(ids))) AS line_ids, map(list(product_id), list(units)) AS units,
             map(list(product_id), list(variants)) AS variants FROM p GROUP BY order_id)
SELECT o.id AS order_id, o.created, o.total_price, coalesce(d.line_ids, []) AS line_ids, coalesce(d.units, MAP {}) AS units,
       coalesce(d.variants, MAP {}) AS variants, year(o.created)::INTEGER AS part_year, month(o.created)::INTEGER AS part_month
FROM (SELECT DISTINCT id, created, total_price FROM shop_orders) o LEFT JOIN d ON d.order_id = o.id
"""
