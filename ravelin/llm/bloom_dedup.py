"""Exact deduplication of texts in which rows without a copy never shuffle.

A first pass counts, per cell of a Bloom filter, how many texts set it. A text whose cells were all set
at least twice may have a copy; the second pass sends only such rows through the shuffle that compares
them, and all others pass straight through.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ravelin.llm.columns import unused

#: Filter cells that each text sets.
_PROBES = 2
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def _cells_of(text_hash: Column, cells: int) -> list[Column]:
    """The filter cells of a text, from 0 on. `cells` is a power of two."""
    return [F.xxhash64(text_hash, F.lit(probe)).bitwiseAND(F.lit(cells - 1)) for probe in range(_PROBES)]


def repeated_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """A bitmap, as bytes, of the cells that rows of `hashes` (column h) set twice or more.

    Counting is an aggregation; the driver receives an eighth of `cells` in bytes at most."""
    one_up = F.array(*[cell + 1 for cell in _cells_of(F.col("h"), cells)])  # Spark's bitmaps count from 1
    twice = hashes.select(F.explode(one_up).alias("cell")).groupBy("cell").count().where("count > 1")
    maps = twice.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros((cells + 7) // 8, np.uint8)
    for bucket, part in maps.toLocalIterator():
        at = (bucket - 1) * len(part)
        bits[at:at + len(part)] = np.frombuffer(part, np.uint8)
    return bits


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bits_per_row: int = 16, max_filter_bits: int = 1 << 30) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to `docs`: of equal texts the row with the largest
    document id is kept.

    Texts are compared as they are; null counts as empty. Rows that share both text and document id are
    all kept, as nothing tells them apart, and each counts in group_size. A null document id loses to any
    other; where a whole group has none, all its rows stay. Columns of `docs` with one of the added names
    are replaced; all others pass through. An empty table stays empty.

    The filter has about `bits_per_row` cells per row, `max_filter_bits` at most: an eighth of that in
    bytes is broadcast. A table too large for the filter has more rows shuffled; the result stays exact.
    """
    rows = docs.drop(*ADDED)
    hash_name, may_name = unused(rows, "text_hash", "may_repeat")
    text = F.coalesce(F.col(text_column), F.lit(""))
    wanted = max(1, rows.select(F.lit(1)).count()) * bits_per_row
    cells = 1 << min(max(16, math.ceil(math.log2(wanted))), int(math.log2(max_filter_bits)))
    bits = docs.sparkSession.sparkContext.broadcast(repeated_cells(rows.select(F.xxhash64(text).alias("h")), cells))

    @F.pandas_udf("boolean")
    def may_repeat(first: pd.Series, second: pd.Series) -> pd.Series:
        seen = [bits.value[cell >> 3] >> (cell & 7) & 1 for cell in (first.to_numpy(), second.to_numpy())]
        return pd.Series((seen[0] & seen[1]).astype(bool))

    hashed = rows.withColumns({"text_sha256": F.sha2(text, 256), hash_name: F.xxhash64(text)})
    tested = hashed.withColumn(may_name, may_repeat(*_cells_of(F.col(hash_name), cells)))
    alone = tested.where(~F.col(may_name)).withColumns({"keep_id": F.col(id_column), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    maybe = tested.where(F.col(may_name))
    keepers = maybe.groupBy("text_sha256").agg(F.max(id_column).alias("keep_id"), F.count("*").alias("group_size"))
    compared = maybe.join(keepers, "text_sha256").withColumn("kept", F.col(id_column).eqNullSafe(F.col("keep_id")))
    return alone.unionByName(compared).select(*rows.columns, *ADDED)
