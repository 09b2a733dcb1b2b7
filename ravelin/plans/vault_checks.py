"""Constraint audit of the shop sources feeding the purchase vault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.operators.quality import not_null_violations, reference_violations, unique_violations
from ravelin.session import read_table


def vault_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared NOT NULL, key and reference constraints, one row per check."""
    purchases = read_table(spark, data_dir, "purchases")
    orders = read_table(spark, data_dir, "shop_orders")
    products = read_table(spark, data_dir, "products")
    bridge = read_table(spark, data_dir, "product_categories")
    cats = read_table(spark, data_dir, "categories")
    checks = [
        ("purchases_price_not_null", not_null_violations(purchases, "price")),
        ("purchases_id_unique", unique_violations(purchases, ["id", "extracted_at"])),
        ("shop_orders_id_unique", unique_violations(orders, ["id"])),
        ("products_id_unique", unique_violations(products, ["id", "extracted_at"])),
        ("purchases_order_fk", reference_violations(purchases, "order_id", orders, "id")),
        ("purchases_product_fk", reference_violations(purchases, "product_id", products, "id")),
        ("bridge_category_fk", reference_violations(bridge, "category_id", cats, "id")),
        ("categories_parent_fk", reference_violations(cats, "parent_id", cats, "id", allowed=[0])),
    ]
    frames = [df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint")) for name, df in checks]
    return reduce(DataFrame.unionByName, frames)


VAULT_CONSTRAINT_CHECK_SQL = """
SELECT 'purchases_price_not_null' AS check_name, count(*) FILTER (WHERE price IS NULL) AS violations FROM purchases
UNION ALL SELECT 'purchases_id_unique', coalesce(sum(n), 0)::BIGINT FROM
  (SELECT count(*) AS n FROM purchases GROUP BY id, extracted_at HAVING count(*) > 1)
UNION ALL SELECT 'shop_orders_id_unique', coalesce(sum(n), 0)::BIGINT FROM
  (SELECT count(*) AS n FROM shop_orders GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'products_id_unique', coalesce(sum(n), 0)::BIGINT FROM
  (SELECT count(*) AS n FROM products GROUP BY id, extracted_at HAVING count(*) > 1)
UNION ALL SELECT 'purchases_order_fk', count(*) FROM purchases p
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = p.order_id)
UNION ALL SELECT 'purchases_product_fk', count(*) FROM purchases p
  WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.id = p.product_id)
UNION ALL SELECT 'bridge_category_fk', count(*) FROM product_categories b
  WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.id = b.category_id)
UNION ALL SELECT 'categories_parent_fk', count(*) FROM categories c
  WHERE (c.parent_id IS NULL OR c.parent_id <> 0) AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.id = c.parent_id)
"""
