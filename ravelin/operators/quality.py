"""Constraint checks expressed as queries: each returns a one-row violation count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("violations"))


def unique_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once (every copy counts)."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def reference_violations(df: DataFrame, col: str, parent: DataFrame, parent_key: str, allowed=None) -> DataFrame:
    """Rows whose `col` matches no `parent_key` (an anti join); values in `allowed` pass."""
    rows = df.select(F.col(col).alias("_fk"))
    if allowed is not None:
        rows = rows.where(F.col("_fk").isNull() | ~F.col("_fk").isin(list(allowed)))
    keys = parent.select(F.col(parent_key).alias("_pk"))
    missing = rows.join(keys, rows["_fk"] == keys["_pk"], "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations"))
