"""Removal of boilerplate lines: lines that many different sites carry, such as notices and menus.

How many sites a line is on is estimated by one HyperLogLog sketch per line, merged by aggregation. Only
lines whose estimate is near the limit are counted exactly. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ravelin.llm.columns import unused

_BLANKS = " \t\n\x0b\x0c\r"
#: Relative width around the limit within which estimates are not trusted: over five standard errors of
#: a sketch with 2^12 registers.
_DOUBT = 0.1
ADDED = ("n_lines", "n_removed")


def _line_key(line: Column) -> Column:
    """A 64-bit hash of a line without the white space around it; null for a line without text."""
    bare = F.trim(line, F.lit(_BLANKS))
    return F.when(bare != "", F.xxhash64(bare))


def lines_on_many_sites(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of `lines` (key, site: long) that `min_sites` different sites or more have."""
    spread = lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites"))
    sure = spread.where(F.col("sites") > min_sites * (1 + _DOUBT)).select("key")
    near = spread.where(F.col("sites").between(min_sites * (1 - _DOUBT), min_sites * (1 + _DOUBT))).select("key")
    exact = lines.join(near, "key", "left_semi").distinct().groupBy("key").count().where(F.col("count") >= min_sites).select("key")
    return sure.union(exact)


def drop_boilerplate_lines(docs: DataFrame, min_sites: int = 10, id_column: str = "doc_id", text_column: str = "text", site_column: str = "source") -> DataFrame:
    """Take out of every text the lines that stand on `min_sites` different sites or more, all copies of
    them; add n_lines (lines with text before) and n_removed, both long.

    Lines are compared without the white space around them; lines without text are never removed. A null
    site is one site, a null text stays null and has no lines. Repeated rows are cleaned alike. Columns of
    `docs` with one of the added names are replaced; an empty table stays empty.
    """
    own = docs.drop(*ADDED)
    key, found = unused(own, "line_row_key", "boilerplate")
    text, site = F.col(text_column), F.when(F.col(site_column).isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(F.col(site_column)))
    keys = F.transform(F.split(text, "\n"), _line_key)
    # The document key is a hash: it can't be null, and rows that share it only share what to look for.
    row_key = F.xxhash64(F.col(id_column))
    lines = own.select(row_key.alias("row"), site.alias("site"), F.explode(F.array_distinct(F.array_compact(keys))).alias("key"))
    common = lines_on_many_sites(lines.select("key", "site"), min_sites)
    hits = lines.join(common, "key", "left_semi").groupBy("row").agg(F.collect_set("key").alias(found)).withColumnRenamed("row", key)
    marked = own.withColumn(key, row_key).join(hits, key, "left")
    is_removed = lambda line: F.coalesce(F.array_contains(F.col(found), _line_key(line)), F.lit(False))
    split = F.split(text, "\n")
    kept = F.when(F.col(found).isNull(), text).otherwise(F.array_join(F.filter(split, lambda line: ~is_removed(line)), "\n"))
    with_text = lambda lines: F.coalesce(F.size(F.filter(lines, lambda line: F.trim(line, F.lit(_BLANKS)) != "")), F.lit(0)).cast("long")
    counted = marked.withColumn("n_lines", F.when(text.isNull(), F.lit(0).cast("long")).otherwise(with_text(split)))
    counted = counted.withColumn("n_removed", F.when(F.col(found).isNull(), F.lit(0).cast("long")).otherwise(with_text(F.filter(split, is_removed))))
    return counted.withColumn(text_column, kept).select(*own.columns, *ADDED)
