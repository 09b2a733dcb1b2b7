"""JSON-lines decoding into typed optional fields, using Spark's VARIANT parser.

A line counts when, stripped of white space, it parses as one JSON object. Only top-level
keys are read. A missing key, JSON null or a value of the wrong JSON type gives NULL.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ravelin.functions import strip_whitespace
from ravelin.session import scratch_root

INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# A string holding a plain decimal number (optional sign, fraction and exponent).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _kind(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def integral_field(v: Column, key: str, type_: str) -> Column:
    return F.when(_kind(v, key).isin(INTEGRAL), F.try_variant_get(v, f"$.{key}", type_))


def string_field(v: Column, key: str) -> Column:
    return F.when(_kind(v, key) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def number_or_numeric_text(v: Column, key: str) -> Column:
    kind = _kind(v, key)
    text = F.try_variant_get(v, f"$.{key}", "string")
    numeric = kind.isin(INTEGRAL + ["DOUBLE", "FLOAT"]) | kind.startswith("DECIMAL")
    return (
        F.when(numeric, F.try_variant_get(v, f"$.{key}", "double"))
        .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )


#: Put behind a text to see that nothing else stands there: parsers stop after the first value.
END = "end of text"


def parse_objects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add `_v`, the line as a VARIANT when it is one JSON object and nothing else, else NULL. If an object
    repeats a key, the last value counts."""
    closed = F.concat(F.lit("["), strip_whitespace(F.col(line_col)), F.lit(f',"{END}"]'))
    both = F.try_parse_json(closed)
    first = F.variant_get(both, "$[0]", "variant")
    alone = (F.try_variant_get(both, "$[1]", "string") == END) & F.schema_of_variant(first).startswith("OBJECT")
    # The setting applies to the plan that is analyzed here, not to what the session does later.
    conf, key = lines.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return lines.withColumn("_v", F.when(alone, first))
    finally:
        conf.set(key, before)


def key_census(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every key path in lines of JSON objects with the types that it takes: path, type, lines that hold both.

    Paths join keys by dots; elements of an array have its path and `[]`. Values are opened level by level, as
    deep as they go. The result is computed at once, so that the levels need not be kept."""
    spark = lines.sparkSession
    scratch_root(spark)
    parsed = parse_objects(lines.select(line_col), line_col).where("_v is not null")
    level = parsed.select(F.monotonically_increasing_id().alias("line"), F.lit("").alias("path"), F.col("_v").alias("value"))
    kind = F.schema_of_variant("value")
    name = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind)).otherwise("number")
    levels = []
    while not levels or not level.isEmpty():
        opened = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).toDF("pos", "key", "inner"))
        path = F.when(F.col("key").isNull(), F.concat("path", F.lit("[]"))).when(F.col("path") == "", F.col("key")).otherwise(F.concat_ws(".", "path", "key"))
        levels.append(opened.select("line", path.alias("path"), F.col("inner").alias("value")).withColumn("type", name).persist())
        level = levels[-1].where("type in ('object', 'array')").drop("type")
    found = functools.reduce(DataFrame.unionByName, (x.select("line", "path", "type") for x in levels)).distinct()
    census = found.groupBy("path", "type").agg(F.count("*").alias("lines")).checkpoint()
    for opened in levels:
        opened.unpersist()
    return census


def plain_decimal_text(c: Column) -> Column:
    """A double in plain decimal notation with at least one fractional digit (38.0, 1250.5)."""
    s = c.try_cast("decimal(38,12)").cast("string")
    stripped = F.regexp_replace(s, "0+$", "")
    return F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)
