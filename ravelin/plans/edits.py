"""Dashboard reports over the wiki edit feed (`wiki_edits`): top lists and hourly series.

Times are epoch milliseconds; buckets are computed arithmetically in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.functions import epoch_ms_bucket
from ravelin.operators.relational import top_k
from ravelin.session import read_table

HOUR_MS = 3_600_000


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edit events table."""
    return read_table(spark, data_dir, "wiki_edits")


def national_filter(df: DataFrame) -> DataFrame:
    """Human edits outside English channels ('#en.' anywhere in the channel, case-sensitive)."""
    return df.where((F.col("isbot") == F.lit(False)) & ~F.col("channel").contains("#en."))


def _top_counts(df: DataFrame, field: str, k: int, out: str = "edits") -> DataFrame:
    counts = df.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias(out))
    return top_k(counts, [F.desc(out), F.asc(field)], k).select("pos", field, out)


def epoch_ms(ts: str) -> int:
    """Epoch milliseconds of an ISO UTC time such as '2025-03-10 12:00:00'."""
    t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def edit_top_channels(spark: SparkSession, data_dir: str, lo: str = "2025-03-10 12:00:00",
                      range_ms: int = 900_000, k: int = 10) -> DataFrame:
    """Top national channels by edits with event time in [lo, lo + range] (both ends inclusive)."""
    lo_ms = epoch_ms(lo)
    rows = national_filter(edits(spark, data_dir)).where(F.col("createdat").between(lo_ms, lo_ms + range_ms))
    return _top_counts(rows, "channel", k)


def edit_top_pages(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Top pages by edit count (repeats counted), ties by page name."""
    return _top_counts(edits(spark, data_dir), "wikipage", k)


def edit_top_editors(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Top editors by edit count (repeats counted), ties by user name."""
    return _top_counts(edits(spark, data_dir), "username", k)


def edit_pages_by_mean_bytes(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Top pages by mean byte change, with the rows averaged."""
    rows = edits(spark, data_dir).where(F.col("wikipage").isNotNull() & F.col("bytechange").isNotNull())
    agg = rows.groupBy("wikipage").agg(F.avg("bytechange").alias("mean_bytes"), F.count(F.lit(1)).alias("edits"))
    return top_k(agg, [F.desc("mean_bytes"), F.asc("wikipage")], k).select("pos", "wikipage", "mean_bytes", "edits")


def _hourly(df: DataFrame) -> DataFrame:
    return df.where(F.col("createdat").isNotNull()).withColumn("bucket_start", epoch_ms_bucket("createdat", HOUR_MS))


def rate_series(df: DataFrame) -> DataFrame:
    """Rows per UTC hour of event time."""
    return _hourly(df).groupBy("bucket_start").agg(F.count(F.lit(1)).alias("edits"))


def metric_series(df: DataFrame, col: str = "bytechange", out: str = "mean_bytes") -> DataFrame:
    """Mean of `col` per UTC hour of event time (NULL when no value)."""
    return _hourly(df).groupBy("bucket_start").agg(F.avg(col).alias(out))


def _pct(flag: str) -> Column:
    return (F.lit(100.0) * F.count_if(F.col(flag)) / F.count(F.lit(1))).alias(f"{flag[2:]}_pct")


def share_series(df: DataFrame, flags=("isbot", "isminor", "isnew", "isunpatrolled")) -> DataFrame:
    """Per bucket, percentage of rows with each flag true, all flags in one pass."""
    return _hourly(df).groupBy("bucket_start").agg(*[_pct(f) for f in flags])


def edit_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits per UTC hour of event time."""
    return rate_series(edits(spark, data_dir))


def edit_bytes_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean byte change per UTC hour of event time."""
    return metric_series(edits(spark, data_dir))


def edit_flag_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, the percentage of bot, minor, new and unpatrolled edits."""
    out = share_series(edits(spark, data_dir))
    return out.select("bucket_start", "bot_pct", "minor_pct", "new_pct", "unpatrolled_pct")


def _top_sql(field: str, where: str, k: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {field}) AS INTEGER) AS pos, {field}, count(*) AS edits
FROM wiki_edits WHERE {field} IS NOT NULL {where} GROUP BY {field} ORDER BY edits DESC, {field} LIMIT {k}
"""


EDIT_TOP_PAGES_SQL = _top_sql("wikipage", "", 25)
EDIT_TOP_EDITORS_SQL = _top_sql("username", "", 25)
EDIT_TOP_CHANNELS_SQL = _top_sql(
    "channel", "AND isbot = false AND NOT contains(channel, '#en.') AND createdat BETWEEN 1741608000000 AND 1741608900000", 10
)

EDIT_PAGES_BY_MEAN_BYTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg(bytechange) DESC, wikipage) AS INTEGER) AS pos, wikipage,
       avg(bytechange) AS mean_bytes, count(*) AS edits
FROM wiki_edits WHERE wikipage IS NOT NULL AND bytechange IS NOT NULL
GROUP BY wikipage ORDER BY mean_bytes DESC, wikipage LIMIT 25
"""

_BUCKET = "make_timestamp((createdat - createdat % 3600000) * 1000)"

EDIT_RATE_SERIES_SQL = f"""
SELECT {_BUCKET} AS bucket_start, count(*) AS edits FROM wiki_edits WHERE createdat IS NOT NULL GROUP BY 1
"""

EDIT_BYTES_SERIES_SQL = f"""
SELECT {_BUCKET} AS bucket_start, avg(bytechange) AS mean_bytes FROM wiki_edits WHERE createdat IS NOT NULL GROUP BY 1
"""

EDIT_FLAG_SHARE_SERIES_SQL = f"""
SELECT {_BUCKET} AS bucket_start,
  100.0 * count(*) FILTER (WHERE isbot) / count(*) AS bot_pct,
  100.0 * count(*) FILTER (WHERE isminor) / count(*) AS minor_pct,
  100.0 * count(*) FILTER (WHERE isnew) / count(*) AS new_pct,
  100.0 * count(*) FILTER (WHERE isunpatrolled) / count(*) AS unpatrolled_pct
FROM wiki_edits WHERE createdat IS NOT NULL GROUP BY 1
"""
