"""Per-key picks, top-k and running totals written so hot keys stay cheap.

Picks use aggregate functions over structs (partial aggregation happens before the shuffle,
so a key holding a third of all rows costs one small record per map task). Top-k filters
use rank windows, which Spark turns into a partial WindowGroupLimit ahead of the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def first_per_key(df: DataFrame, keys, order: Sequence[str], payload: Sequence[str] = (), largest=False) -> DataFrame:
    """One row per key: the row whose `order` columns are smallest (largest if asked), ties broken
    by the payload columns. Implemented as min/max over a struct, a mergeable aggregate."""
    keys = _names(keys)
    fields = list(order) + [c for c in payload if c not in order]
    pick = (F.max if largest else F.min)(F.struct(*[F.col(c) for c in fields])).alias("_pick")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col("_pick")[c].alias(c) for c in fields])


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep, per key, the row of the latest `version` (e.g. the latest extract of each id)."""
    others = [c for c in df.columns if c not in (key, version)]
    picked = df.groupBy(key).agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_v"))
    return picked.select(key, *[F.col("_v")[c].alias(c) for c in [version] + others]).select(*df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """Global top-k by `order` (planned as TakeOrderedAndProject), numbered 1..k in `pos_col`."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))


def running_total_by_period(df: DataFrame, period: Sequence[str], measure: str, out: str) -> DataFrame:
    """Add the running total of `measure` over all rows up to and including each period.

    The measure is first summed per period (one small row each), accumulated over that small
    frame, then joined back, so no window ever spans the whole table.
    """
    per = df.groupBy(*period).agg(F.sum(measure).alias("_p"))
    w = Window.orderBy(*period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = per.select(*period, F.sum("_p").over(w).alias(out))
    return df.join(acc, list(period), "left")


def hot_keys(counts: DataFrame, key: str, percent: int = 1) -> DataFrame:
    """Keys of `counts` (key, count; one row per key) that hold at least `percent` of the total: never more
    than 100 / `percent` rows, so the result is safe to broadcast."""
    total = counts.select(F.sum("count")).scalar()
    return counts.where(100 * F.col("count") >= percent * total).select(key)


def salted_join(lines: DataFrame, lookup: DataFrame, key: str, spread_by: str, hot: DataFrame, salts: int = 32) -> DataFrame:
    """Inner join of `lines` to `lookup`, the rows of each key in `hot` (few keys) spread over `salts`
    parts by the column `spread_by`. Only the lookup rows of hot keys are repeated, once per part."""
    marked = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(salts))).otherwise(F.lit(0).cast("long"))
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    left = lines.join(marked, key, "left").withColumn("_salt", part).drop("_hot")
    right = lookup.join(marked, key, "left").withColumn("_salt", F.explode(parts)).drop("_hot")
    return left.join(right, [key, "_salt"]).drop("_salt")


def join_on_expressions(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                        how: str = "inner") -> DataFrame:
    """Equi-join on keys computed from each side (CASE/IF expressions). The keys are added as
    columns first, so the join stays a hash-partitioned equi-join."""
    lk = left.withColumn("_jk", left_key)
    rk = right.withColumn("_jk", right_key)
    return lk.join(rk, "_jk", how).drop("_jk")
