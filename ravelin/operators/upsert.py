"""Insert-only appends and fingerprint-based upserts for warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_rows(src: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `src` whose key is not yet in `target` (anti join): the insert-only delta.
    Appending it twice adds nothing the second time."""
    tk = target.select(*keys).distinct()
    return src.join(tk, keys, "left_anti")


def merge_upsert(target: DataFrame, src: DataFrame, key: str, diff: str) -> DataFrame:
    """The merged table: new keys inserted, rows whose fingerprint `diff` changed replaced by
    the source row, all other target rows kept as they are (including keys absent from `src`).
    Nothing is deleted. One full outer join on the key."""
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    j = t.join(s, t[f"t_{key}"] == s[f"s_{key}"], "full")
    take_src = F.col(f"t_{key}").isNull() | (
        F.col(f"s_{key}").isNotNull() & ~F.col(f"t_{diff}").eqNullSafe(F.col(f"s_{diff}"))
    )
    return j.select(*[F.when(take_src, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols])


def duplicate_keys(src: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once in a source batch."""
    return src.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
