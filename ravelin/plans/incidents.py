"""Crime-incident jobs: the per-district profile and the code-list, grouping and grid reports.

Input tables: `incidents` (one row per offence) and `offense_codes` (code list, codes repeat).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ravelin.functions import label_prefix
from ravelin.operators.relational import join_on_expressions, running_total_by_period
from ravelin.session import read_table

INCIDENT_SCHEMA = T.StructType([
    T.StructField("incident_number", T.StringType()),
    T.StructField("offense_code", T.IntegerType()),
    T.StructField("district", T.StringType()),
    T.StructField("reporting_area", T.IntegerType()),
    T.StructField("shooting", T.StringType()),
    T.StructField("occurred_on_date", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("street", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
])

CODE_SCHEMA = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("name", T.StringType()),
])


def dedup_codes(codes: DataFrame) -> DataFrame:
    """One name per code: the smallest non-NULL name in binary order (NULL only if all are)."""
    return codes.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("name").alias("name"))


def incident_profile(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Per district value (as stored; NULL is a group): offence rows, lower median of the monthly
    counts, up to three commonest type prefixes and mean coordinates.

    The fact table is scanned once: incidents are joined to the (bounded) code list and
    aggregated to (district, year, month, prefix) with counts and coordinate sums. That small
    frame is persisted and the three branches are derived from it.
    """
    names = dedup_codes(codes)
    joined = incidents.join(
        names, incidents["offense_code"] == names["code"], "inner"
    )
    cube = (
        joined.groupBy("district", "year", "month", label_prefix("name").alias("prefix"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("lat").alias("lat_sum"),
            F.count("lat").alias("lat_n"),
            F.sum("long").alias("lng_sum"),
            F.count("long").alias("lng_n"),
        )
        .persist()
    )
    totals = cube.groupBy("district").agg(
        F.sum("n").alias("crimes_total"),
        (F.sum("lat_sum") / F.sum("lat_n")).alias("lat"),
        (F.sum("lng_sum") / F.sum("lng_n")).alias("lng"),
    )
    monthly = cube.groupBy("district", "year", "month").agg(F.sum("n").alias("n"))
    median = monthly.groupBy("district").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)").cast("bigint").alias("crimes_monthly")
    )
    per_type = cube.where(F.col("prefix").isNotNull()).groupBy("district", "prefix").agg(F.sum("n").alias("n"))
    ranked = per_type.withColumn(
        "rk", F.row_number().over(Window.partitionBy("district").orderBy(F.desc("n"), F.asc("prefix")))
    ).where(F.col("rk") <= 3)
    top = ranked.groupBy("district").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rk", "prefix"))), lambda s: s["prefix"]), ", "
        ).alias("frequent_crime_types")
    )
    median = median.withColumnRenamed("district", "_d_med")
    top = top.withColumnRenamed("district", "_d_top")
    out = (
        totals.join(median, totals["district"].eqNullSafe(median["_d_med"]), "left")
        .join(top, totals["district"].eqNullSafe(top["_d_top"]), "left")
        .select(
            "district",
            F.col("crimes_total").cast("bigint").alias("crimes_total"),
            F.col("crimes_monthly"),
            F.col("frequent_crime_types"),
            F.col("lat"),
            F.col("lng"),
        )
    )
    return out


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "") -> DataFrame:
    """CSV with a header and a declared schema; `null_value` is the text that stands for NULL
    (a quoted empty field stays an empty string)."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", null_value)
            .option("emptyValue", "").csv(path))


def incident_profile_report(spark: SparkSession, incidents_csv: str, codes_csv: str, out_path: str,
                            null_value: str = "") -> DataFrame:
    """Batch job: read the incident and code CSV files (header, declared schemas), build the
    profile and write it as a single Parquet file. Fails if `out_path` exists. Returns the
    written report read back."""
    incidents = read_csv(spark, incidents_csv, INCIDENT_SCHEMA, null_value)
    codes = read_csv(spark, codes_csv, CODE_SCHEMA, null_value)
    # repartition(1), not coalesce(1): the single-file write must not pull the upstream stage
    # into one task.
    incident_profile(incidents, codes).repartition(1).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def offense_code_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per offence code: the alphabetically first (binary order)."""
    return dedup_codes(read_table(spark, data_dir, "offense_codes"))


def offense_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed more than once, with how much an undeduplicated join would multiply rows."""
    codes = read_table(spark, data_dir, "offense_codes")
    repeated = (
        codes.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("name_rows"), F.count_distinct("name").alias("distinct_names"))
        .where(F.col("name_rows") > 1)
    )
    per_code = (
        read_table(spark, data_dir, "incidents")
        .groupBy(F.col("offense_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("incident_rows"))
    )
    out = repeated.join(per_code, "code", "left").withColumn(
        "incident_rows", F.coalesce("incident_rows", F.lit(0)).cast("bigint")
    )
    return out.select(
        "code", "name_rows", "distinct_names", "incident_rows",
        (F.col("incident_rows") * F.col("name_rows")).alias("joined_rows"),
    )


def labelled_offences(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Offences per label of the code list, and under UNLISTED those without a code, without a name for it or with a
    code that the list lacks.

    Both sides compute their key. Incidents are counted by code before the join, so the one key that gathers all
    unusable codes is a few rows however many incidents it stands for."""
    unlisted = F.lit(-1)
    counts = incidents.groupBy("offense_code").agg(F.count("*").alias("offences"), F.count_if(F.col("shooting") == "Y").alias("shootings"))
    names = dedup_codes(codes).withColumn("name", F.when(F.trim("name") != "", F.upper(F.trim("name"))))
    known = names.where("name is not null").select("code", "name")
    code_key = F.when(F.col("offense_code").isNull() | (F.col("offense_code") < 0), unlisted).otherwise(F.col("offense_code"))
    name_key = F.when(F.col("name").isNull(), unlisted).otherwise(F.col("code"))
    joined = join_on_expressions(counts, known, code_key, name_key, "left")
    label = F.coalesce(label_prefix("name"), F.lit("UNLISTED"))
    return joined.groupBy(label.alias("label")).agg(F.sum("offences").alias("offences"), F.sum("shootings").alias("shootings"), F.count("*").alias("codes"))


def incident_offence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences, shootings and codes per offence type, those without a usable code under a label of their own."""
    return labelled_offences(read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "offense_codes"))


def incident_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts at (district, year) and (district) levels in one Expand-based aggregation."""
    inc = read_table(spark, data_dir, "incidents")
    out = inc.groupingSets([["district", "year"], ["district"]], "district", "year").agg(
        F.grouping("year").cast("int").alias("level"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("shooting") == "Y").alias("shootings"),
    )
    return out.select("district", "year", "level", "rows", "shootings")


def incident_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: rows and exact distinct counts of reports, codes and districts."""
    inc = read_table(spark, data_dir, "incidents")
    return inc.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("incident_number").alias("reports"),
        F.count_distinct("offense_code").alias("codes"),
        F.count_distinct("district").alias("districts"),
        (F.count_distinct("district") + F.max(F.col("district").isNull().cast("int"))).cast("bigint")
        .alias("districts_with_null"),
    )


def incident_monthly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (district, month): rows, running rows within the district, running rows overall."""
    inc = read_table(spark, data_dir, "incidents")
    # The per-(district, month) counts are small and feed two branches; persisting them keeps
    # the fact table to one scan.
    monthly = inc.groupBy("district", "year", "month").agg(F.count(F.lit(1)).alias("rows")).persist()
    w = Window.partitionBy("district").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    per_district = monthly.withColumn("district_running", F.sum("rows").over(w))
    out = running_total_by_period(per_district, ["year", "month"], "rows", "all_running")
    return out.select(
        "district", "year", "month", "rows",
        F.col("district_running").cast("bigint").alias("district_running"),
        F.col("all_running").cast("bigint").alias("all_running"),
    )


def incident_district_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense grid: every normalized district times every month from the first to the last,
    with the offence count (0 when none).

    Incidents are scanned once into per-(normalized district, month) counts, which are small and
    persisted; the month range (scalar subqueries) and the district list come from them, and the
    grid is generated per district with explode() rather than a cartesian join."""
    inc = read_table(spark, data_dir, "incidents")
    norm = inc.select(F.upper(F.trim("district")).alias("district"), "year", "month")
    counts = norm.groupBy("district", "year", "month").agg(F.count(F.lit(1)).alias("rows")).persist()
    idx = F.col("year") * 12 + F.col("month") - 1
    lo = counts.select(F.min(idx)).scalar()
    hi = counts.select(F.max(idx)).scalar()
    districts = counts.where(F.col("district").isNotNull() & (F.col("district") != "")).select("district").distinct()
    grid = districts.select("district", F.explode(F.sequence(lo, hi)).alias("m")).select(
        "district", F.floor(F.col("m") / 12).cast("int").alias("year"), (F.pmod("m", F.lit(12)) + 1).cast("int").alias("month")
    )
    out = grid.join(counts, ["district", "year", "month"], "left")
    return out.select("district", "year", "month", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# Reference SQL (DuckDB) stating what each report returns, used by the tests.

INCIDENT_PROFILE_SQL = """
WITH codes AS (SELECT code, min(name) AS name FROM offense_codes WHERE code IS NOT NULL GROUP BY code),
j AS (
  SELECT i.district, i.year, i.month, i.lat, i.long,
         CASE WHEN strpos(c.name, ' - ') > 0 THEN substr(c.name, 1, strpos(c.name, ' - ') - 1) ELSE c.name END AS prefix
  FROM incidents i JOIN codes c ON i.offense_code = c.code),
tot AS (SELECT district, count(*) AS crimes_total, avg(lat) AS lat, avg(long) AS lng FROM j GROUP BY district),
mon AS (SELECT district, year, month, count(*) AS n FROM j GROUP BY district, year, month),
monr AS (SELECT district, n, row_number() OVER (PARTITION BY district ORDER BY n) AS rn,
                count(*) OVER (PARTITION BY district) AS cnt FROM mon),
med AS (SELECT district, n AS crimes_monthly FROM monr WHERE rn = (cnt + 1) // 2),
pc AS (SELECT district, prefix, count(*) AS n FROM j WHERE prefix IS NOT NULL GROUP BY district, prefix),
pr AS (SELECT district, prefix, row_number() OVER (PARTITION BY district ORDER BY n DESC, prefix) AS rn FROM pc),
top AS (SELECT district, string_agg(prefix, ', ' ORDER BY rn) AS frequent_crime_types FROM pr WHERE rn <= 3 GROUP BY district)
SELECT t.district, t.crimes_total, m.crimes_monthly, p.frequent_crime_types, t.lat, t.lng
FROM tot t
LEFT JOIN med m ON t.district IS NOT DISTINCT FROM m.district
LEFT JOIN top p ON t.district IS NOT DISTINCT FROM p.district
"""

OFFENSE_CODE_DEDUP_SQL = """
SELECT code, min(name) AS name FROM offense_codes WHERE code IS NOT NULL GROUP BY code
"""

OFFENSE_CODE_AUDIT_SQL = """
WITH r AS (SELECT code, count(*) AS name_rows, count(DISTINCT name) AS distinct_names
           FROM offense_codes WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1),
i AS (SELECT offense_code AS code, count(*) AS incident_rows FROM incidents GROUP BY offense_code)
SELECT r.code, r.name_rows, r.distinct_names, coalesce(i.incident_rows, 0) AS incident_rows,
       coalesce(i.incident_rows, 0) * r.name_rows AS joined_rows
FROM r LEFT JOIN i ON r.code = i.code
"""

INCIDENT_GROUPING_SETS_SQL = """
SELECT district, year, CAST(grouping(year) AS INTEGER) AS level, count(*) AS rows,
       count(*) FILTER (WHERE shooting = 'Y') AS shootings
FROM incidents GROUP BY GROUPING SETS ((district, year), (district))
"""

INCIDENT_DISTINCT_COUNTS_SQL = """
SELECT year, count(*) AS rows, count(DISTINCT incident_number) AS reports,
       count(DISTINCT offense_code) AS codes, count(DISTINCT district) AS districts,
       count(DISTINCT district) + max(CASE WHEN district IS NULL THEN 1 ELSE 0 END) AS districts_with_null
FROM incidents GROUP BY year
"""

INCIDENT_MONTHLY_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT district, year, month, count(*) AS rows FROM incidents GROUP BY district, year, month),
a AS (SELECT year, month, sum(rows) AS r FROM m GROUP BY year, month),
ar AS (SELECT year, month, sum(r) OVER (ORDER BY year, month) AS all_running FROM a)
SELECT m.district, m.year, m.month, m.rows,
       CAST(sum(m.rows) OVER (PARTITION BY m.district ORDER BY m.year, m.month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS district_running,
       CAST(ar.all_running AS BIGINT) AS all_running
FROM m JOIN ar ON m.year = ar.year AND m.month = ar.month
"""

INCIDENT_DISTRICT_MONTH_GRID_SQL = """
WITH n AS (SELECT upper(trim(district)) AS district, year, month FROM incidents),
d AS (SELECT DISTINCT district FROM n WHERE district IS NOT NULL AND district <> ''),
b AS (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM incidents),
m AS (SELECT CAST(g // 12 AS INTEGER) AS year, CAST(g % 12 + 1 AS INTEGER) AS month
      FROM b, range(b.lo, b.hi + 1) t(g)),
c AS (SELECT district, year, month, count(*) AS rows FROM n GROUP BY district, year, month)
SELECT d.district, m.year, m.month, coalesce(c.rows, 0) AS rows
FROM d CROSS JOIN m LEFT JOIN c ON c.district = d.district AND c.year = m.year AND c.month = m.month
"""

INCIDENT_OFFENCE_LABELS_SQL = """
WITH names AS (SELECT code, upper(trim(min(name))) AS name FROM offense_codes WHERE code IS NOT NULL GROUP BY code),
counts AS (SELECT offense_code AS code, count(*) AS offences, count(*) FILTER (shooting = 'Y') AS shootings FROM incidents GROUP BY 1)
SELECT coalesce(split_part(nullif(name, ''), ' - ', 1), 'UNLISTED') AS label, CAST(sum(offences) AS BIGINT) AS offences,
       CAST(sum(shootings) AS BIGINT) AS shootings, count(*) AS codes
FROM counts LEFT JOIN names USING (code) GROUP BY 1
"""
