"""Category-tree jobs over the `categories` adjacency list (parent 0 marks a root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.operators.hierarchy import ancestor_paths, flatten_two_levels
from ravelin.session import read_table


def category_ancestor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ancestor chain of every category with distances and the farthest ancestor."""
    cats = read_table(spark, data_dir, "categories").select("id", "parent_id")
    return ancestor_paths(cats)


def category_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's grandparent, else parent, else NULL, and its depth in the tree."""
    cats = read_table(spark, data_dir, "categories")
    flat = flatten_two_levels(cats)
    depth = category_ancestor_paths(spark, data_dir).groupBy(F.col("id").alias("d_id")).agg(
        F.count(F.lit(1)).alias("n_anc")
    )
    out = flat.join(depth, flat["id"] == depth["d_id"], "left")
    return out.select(
        "id", "name", "ancestor_id", "ancestor_name",
        (F.coalesce("n_anc", F.lit(0)) + 1).cast("int").alias("depth"),
    )


CATEGORY_FLATTEN_SQL = """
WITH RECURSIVE walk(id, anc, dist, path) AS (
  SELECT c.id, c.parent_id, 1, [c.id, c.parent_id] FROM categories c
  WHERE c.parent_id IN (SELECT id FROM categories) AND c.parent_id <> c.id
  UNION ALL
  SELECT w.id, c.parent_id, w.dist + 1, list_append(w.path, c.parent_id)
  FROM walk w JOIN categories c ON c.id = w.anc
  WHERE c.parent_id IN (SELECT id FROM categories) AND NOT list_contains(w.path, c.parent_id)),
d AS (SELECT id, count(*) AS n FROM walk GROUP BY id)
SELECT c.id, c.name,
  coalesce(g.id, p.id) AS ancestor_id,
  CASE WHEN g.id IS NOT NULL THEN g.name ELSE p.name END AS ancestor_name,
  CAST(coalesce(d.n, 0) + 1 AS INTEGER) AS depth
FROM categories c LEFT JOIN categories p ON c.parent_id = p.id
LEFT JOIN categories g ON p.parent_id = g.id LEFT JOIN d ON d.id = c.id
"""

CATEGORY_ANCESTOR_PATHS_SQL = """
WITH RECURSIVE walk(id, anc, dist, path) AS (
  SELECT c.id, c.parent_id, 1, [c.id, c.parent_id] FROM categories c
  WHERE c.parent_id IN (SELECT id FROM categories) AND c.parent_id <> c.id
  UNION ALL
  SELECT w.id, c.parent_id, w.dist + 1, list_append(w.path, c.parent_id)
  FROM walk w JOIN categories c ON c.id = w.anc
  WHERE c.parent_id IN (SELECT id FROM categories) AND NOT list_contains(w.path, c.parent_id)),
r AS (SELECT id, arg_max(anc, dist) AS root_id FROM walk GROUP BY id)
SELECT w.id, w.anc AS ancestor_id, CAST(w.dist AS INTEGER) AS distance, r.root_id FROM walk w JOIN r USING (id)
"""
