"""Nested delimited text: one delimiter per nesting level.

Layout of a line: fields separated by '|'; collection items by ','; a map key ends at the first
':'; arrays inside map values are separated by byte 0x04. An empty field is an empty collection
and a missing trailing field is NULL. Parsing and rendering are built-in Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEP = "|"
ITEM_SEP = ","
KEY_SEP = ":"
INNER_SEP = "\u0004"
NULL_MARKER = "\\N"


def _items(raw: Column) -> Column:
    return F.when(raw == "", F.array().cast("array<string>")).otherwise(F.split(raw, ITEM_SEP, -1))


def parse_array(raw: Column) -> Column:
    return F.when(raw.isNotNull(), _items(raw))


def parse_struct(raw: Column, names: list[str], types: list[str]) -> Column:
    parts = F.split(raw, ITEM_SEP, -1)
    fields = []
    for i, (n, t) in enumerate(zip(names, types)):
        v = F.get(parts, i)
        fields.append((v if t == "string" else v.try_cast(t)).alias(n))
    return F.when(raw.isNotNull(), F.struct(*fields))


def parse_map(raw: Column, value_fn) -> Column:
    """Map from 'key:value' items; on a repeated key the last item wins. Items are sorted by
    (key, position) and the last of each key is kept, O(n log n) in the items of a line."""
    entries = F.transform(
        _items(raw),
        lambda x, i: F.struct(
            F.get(F.split(x, KEY_SEP, 2), 0).alias("key"),
            i.alias("pos"),
            value_fn(F.get(F.split(x, KEY_SEP, 2), 1)).alias("value"),
        ),
    )
    ordered = F.array_sort(entries)
    last = F.filter(
        ordered, lambda e, i: (i == F.size(ordered) - 1) | (F.get(ordered, i + 1)["key"] != e["key"])
    )
    pairs = F.transform(last, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return F.when(raw.isNotNull(), F.map_from_entries(pairs))


def int_value(v: Column) -> Column:
    return v.try_cast("int")


def inner_array_value(v: Column) -> Column:
    return F.when(v.isNotNull(), F.split(v, INNER_SEP, -1))


def render_array(arr: Column, sep: str = ITEM_SEP) -> Column:
    return F.array_join(F.transform(arr, lambda x: F.coalesce(x, F.lit(NULL_MARKER))), sep)


def render_struct(s: Column, names: list[str]) -> Column:
    return F.concat_ws(ITEM_SEP, *[F.coalesce(s[n].cast("string"), F.lit(NULL_MARKER)) for n in names])


def render_map(m: Column, value_fn) -> Column:
    """Entries in ascending key order; a NULL value is written as the key alone when
    `value_fn` says so, else as the NULL marker."""
    entries = F.array_sort(F.map_entries(m))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], value_fn(e["value"]))), ITEM_SEP)


def join_fields(cols: list[Column]) -> Column:
    """Join rendered fields with '|', omitting trailing NULL fields (read back as missing)."""
    tail = F.lit(None).cast("string")
    for c in reversed(cols[1:]):
        tail = F.when(c.isNull() & tail.isNull(), F.lit(None).cast("string")).otherwise(
            F.concat(F.lit(FIELD_SEP), F.coalesce(c, F.lit(NULL_MARKER)), F.coalesce(tail, F.lit("")))
        )
    return F.concat(F.coalesce(cols[0], F.lit(NULL_MARKER)), F.coalesce(tail, F.lit("")))


def read_lines(spark, path: str) -> DataFrame:
    """Text files as one `line` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, col: str, path: str) -> None:
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)
