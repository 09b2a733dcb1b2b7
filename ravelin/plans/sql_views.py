"""Jobs written in Spark SQL over temporary views of the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ravelin.functions import register_label_prefix
from ravelin.session import read_table


def register_views(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Expose tables as temporary views named after them."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


# Per district, offence rows per type prefix and the prefix's rank in the district. The CTEs
# deduplicate the code list and keep only incidents whose code exists (EXISTS subquery); the
# prefix comes from the label_prefix SQL function; the ranks share one named window.
INCIDENT_TYPE_COUNTS_SPARK_SQL = """
WITH codes AS (
  SELECT code, min(name) AS name FROM offense_codes WHERE code IS NOT NULL GROUP BY code
),
known AS (
  SELECT i.district, i.offense_code FROM incidents i
  WHERE EXISTS (SELECT 1 FROM codes c WHERE c.code = i.offense_code)
),
typed AS (
  SELECT k.district, label_prefix(c.name) AS prefix FROM known k JOIN codes c ON c.code = k.offense_code
),
counted AS (
  SELECT district, prefix, count(*) AS rows FROM typed WHERE prefix IS NOT NULL GROUP BY district, prefix
)
SELECT district, prefix, rows,
       rank() OVER w AS type_rank,
       CAST(row_number() OVER w AS INT) AS type_pos
FROM counted
WINDOW w AS (PARTITION BY district ORDER BY rows DESC, prefix)
"""


def incident_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence rows per district and type prefix, ranked within the district (SQL form)."""
    register_views(spark, data_dir, ["incidents", "offense_codes"])
    register_label_prefix(spark)
    return spark.sql(INCIDENT_TYPE_COUNTS_SPARK_SQL)


INCIDENT_TYPE_COUNTS_SQL = """
WITH codes AS (SELECT code, min(name) AS name FROM offense_codes WHERE code IS NOT NULL GROUP BY code),
typed AS (
  SELECT i.district,
         CASE WHEN strpos(c.name, ' - ') > 0 THEN substr(c.name, 1, strpos(c.name, ' - ') - 1) ELSE c.name END AS prefix
  FROM incidents i JOIN codes c ON c.code = i.offense_code),
counted AS (SELECT district, prefix, count(*) AS rows FROM typed WHERE prefix IS NOT NULL GROUP BY district, prefix)
SELECT district, prefix, rows,
       CAST(rank() OVER (PARTITION BY district ORDER BY rows DESC, prefix) AS INTEGER) AS type_rank,
       CAST(row_number() OVER (PARTITION BY district ORDER BY rows DESC, prefix) AS INTEGER) AS type_pos
FROM counted
"""
