"""Wine reviews delivered as JSON lines (`wine_reviews_raw.line`): typed records and a text rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.session import read_table, run_dir
from ravelin.sources import json_records as jr
from ravelin.sources.nested_text import read_lines, write_lines

FIELDS = ["id", "points", "price", "country", "variety", "title", "winery"]


def decode_reviews(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split lines into (records with seven optional typed fields, rejected raw lines)."""
    parsed = jr.parse_objects(lines, line_col)
    v = F.col("_v")
    records = parsed.where(v.isNotNull()).select(
        jr.integral_field(v, "id", "bigint").alias("id"),
        jr.integral_field(v, "points", "int").alias("points"),
        jr.number_or_numeric_text(v, "price").alias("price"),
        *[jr.string_field(v, k).alias(k) for k in ["country", "variety", "title", "winery"]],
    )
    rejects = parsed.where(v.isNull()).select(F.col(line_col).alias("line"))
    return records, rejects


def render_reviews(records: DataFrame) -> DataFrame:
    """One line 'WinePosition(v1,...,v7)' per record, NULL written as None."""
    vals = [
        F.col("id").cast("string"),
        F.col("points").cast("string"),
        jr.plain_decimal_text(F.col("price")),
        F.col("country"), F.col("variety"), F.col("title"), F.col("winery"),
    ]
    body = F.concat_ws(",", *[F.coalesce(c, F.lit("None")) for c in vals])
    return records.select(F.concat(F.lit("WinePosition("), body, F.lit(")")).alias("line"))


def load_review_files(spark: SparkSession, text_path: str, reject_path: str) -> DataFrame:
    """Read JSON-lines text files line by line, write the malformed lines with their raw text to
    `reject_path`, and return the decoded records."""
    records, rejects = decode_reviews(read_lines(spark, text_path))
    write_lines(rejects, "line", reject_path)
    return records


def render_review_file(spark: SparkSession, records: DataFrame, out_path: str) -> DataFrame:
    """Write the rendered lines as a text file and return them read back."""
    write_lines(render_reviews(records), "line", out_path)
    return read_lines(spark, out_path)


def market_summary(records: DataFrame) -> DataFrame:
    """Per country and variety of distinct reviews: their number, mean points and price, and the title with
    the most points (ties: the lower price, then the first title). NULL is a group of its own."""
    rank = F.struct(-F.col("points"), F.col("price").isNull(), "price", "title")
    best = F.min(F.when(F.col("points").isNotNull() & F.col("title").isNotNull(), rank))
    return records.distinct().groupBy("country", "variety").agg(
        F.count("*").alias("reviews"), F.avg("points").alias("mean_points"), F.avg("price").alias("mean_price"), best["title"].alias("best_title"))


def wine_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wines compared by country and variety."""
    return market_summary(decode_reviews(read_table(spark, data_dir, "wine_reviews_raw"))[0])


def wine_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded reviews: seven optional typed fields per JSON-object line."""
    records, rejects = decode_reviews(read_table(spark, data_dir, "wine_reviews_raw"))
    return records


def wine_json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of the reviews at any depth, with the types that it takes and the lines that hold it."""
    return jr.key_census(read_table(spark, data_dir, "wine_reviews_raw"))


def wine_review_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the decoded reviews, write them as a text file and return the lines read back."""
    return render_review_file(spark, wine_review_records(spark, data_dir), run_dir(spark, "wine-render"))


_DECODE = r"""
WITH s AS (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM wine_reviews_raw),
o AS (SELECT t FROM s WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
r AS (SELECT
  CASE WHEN json_type(t, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(t, '$.points') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.points') AS INTEGER) END AS points,
  CASE WHEN json_type(t, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(t, '$.price') AS DOUBLE)
       WHEN json_type(t, '$.price') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(t, '$.price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(json_extract_string(t, '$.price') AS DOUBLE) END AS price,
  CASE WHEN json_type(t, '$.country') = 'VARCHAR' THEN json_extract_string(t, '$.country') END AS country,
  CASE WHEN json_type(t, '$.variety') = 'VARCHAR' THEN json_extract_string(t, '$.variety') END AS variety,
  CASE WHEN json_type(t, '$.title') = 'VARCHAR' THEN json_extract_string(t, '$.title') END AS title,
  CASE WHEN json_type(t, '$.winery') = 'VARCHAR' THEN json_extract_string(t, '$.winery') END AS winery
FROM o)
"""

WINE_REVIEW_RECORDS_SQL = _DECODE + "SELECT * FROM r"

WINE_MARKET_SUMMARY_SQL = f"""
WITH reviews AS (SELECT DISTINCT * FROM ({WINE_REVIEW_RECORDS_SQL})),
best AS (
  SELECT country, variety, title FROM reviews WHERE points IS NOT NULL AND title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country, variety ORDER BY points DESC, price NULLS LAST, title) = 1
)
SELECT r.country, r.variety, count(*) AS reviews, avg(points) AS mean_points, avg(price) AS mean_price, any_value(b.title) AS best_title
FROM reviews r LEFT JOIN best b ON r.country IS NOT DISTINCT FROM b.country AND r.variety IS NOT DISTINCT FROM b.variety
GROUP BY r.country, r.variety
"""

WINE_REVIEW_RENDER_SQL = _DECODE + r"""
, p AS (SELECT *, regexp_replace(CAST(TRY_CAST(price AS DECIMAL(38,12)) AS VARCHAR), '0+$', '') AS ptxt FROM r)
SELECT 'WinePosition(' || concat_ws(',', coalesce(CAST(id AS VARCHAR), 'None'), coalesce(CAST(points AS VARCHAR), 'None'),
  coalesce(CASE WHEN ends_with(ptxt, '.') THEN ptxt || '0' ELSE ptxt END, 'None'),
  coalesce(country, 'None'), coalesce(variety, 'None'), coalesce(title, 'None'), coalesce(winery, 'None')) || ')' AS line
FROM p
"""
