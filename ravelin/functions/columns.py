"""Scalar Column expressions. All are built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Marker written for a NULL attribute inside fingerprints and delimited text.
NULL_MARKER = "\\N"


def ntz_literal(t) -> Column:
    """A timestamp_ntz literal for a naive datetime, independent of the session time zone
    (a plain lit(datetime) is read as an instant and shifted by the session zone)."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c) -> Column:
    """64-bit surrogate key: the integer value of the first 15 hex digits of MD5 of the text form."""
    return F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 15), 16, 10).cast("bigint")


def hash_diff(*cols) -> Column:
    """MD5 fingerprint of attributes. Each field is length-prefixed and NULL has its own marker,
    so ('ab', 'c') and ('a', 'bc') differ and NULL differs from any text."""
    parts = []
    for c in cols:
        s = _col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit(NULL_MARKER)))
    return F.md5(F.concat_ws("|", *parts))


def label_prefix(c) -> Column:
    """Text before the first ' - ' (the whole text if absent); NULL stays NULL."""
    return F.substring_index(_col(c), " - ", 1)


def register_label_prefix(spark: SparkSession, name: str = "label_prefix") -> None:
    """Expose label_prefix to SQL as a temporary SQL function (no Python in the plan)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(label STRING) RETURNS STRING "
        "RETURN substring_index(label, ' - ', 1)"
    )


def split_part(c, sep: str, index: int) -> Column:
    """Zero-based piece of `c` split on the literal `sep`; NULL past the end."""
    return F.get(F.split(_col(c), re.escape(sep), -1), index)


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind (trim() only strips spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def epoch_ms_bucket(ms, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of `width_ms` holding epoch milliseconds `ms`, as a
    timestamp. Pure arithmetic, so the result does not depend on the session time zone."""
    m = _col(ms)
    return F.timestamp_millis(m - F.pmod(m, F.lit(width_ms)))


def epoch_ms_to_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))


def class_probability(vec, index: int = 1) -> Column:
    """Element `index` of an ML probability vector."""
    from pyspark.ml.functions import vector_to_array

    return F.get(vector_to_array(_col(vec)), index)


def nested_employee(name, work_places, gender, age, skills: dict, departments: dict) -> Column:
    """Build one nested employee struct from flat columns: an array, a struct, a map of ints and
    a map of arrays. `skills` maps a key to an int column; `departments` a key to array columns."""
    skill_map = F.create_map(*[x for k, v in skills.items() for x in (F.lit(k), _col(v))])
    dept_map = F.create_map(*[x for k, v in departments.items() for x in (F.lit(k), _col(v))])
    return F.struct(
        _col(name).alias("name"),
        F.array(*[_col(w) for w in work_places]).alias("work_place"),
        F.struct(_col(gender).alias("gender"), _col(age).alias("age")).alias("gender_age"),
        skill_map.alias("skills_score"),
        dept_map.alias("depart_title"),
    )
