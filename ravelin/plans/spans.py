"""Figures for any span of months, answered from stored summaries without reading the facts again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ravelin.plans.vault import purchases_incremental_stage
from ravelin.session import read_table, run_dir

#: Values that a price sketch keeps per level: its rank error is about a quarter of a percent.
SKETCH_SIZE = 2_000


def _month(date) -> Column:
    return F.trunc(date, "month")


def _months_between(first: Column, last: Column) -> Column:
    return F.sequence(first, last, F.expr("interval 1 month"))


def report_summaries(incidents: DataFrame) -> DataFrame:
    """Per district and month: how many reports have rows in it, by the last month before in which the district had
    rows of the same report (NULL if none). These numbers add up where plain distinct counts would not."""
    district = F.upper(F.trim("district"))
    months = incidents.select(district.alias("district"), "incident_number", _month("occurred_on_date").alias("month")).where("district != '' and month is not null").distinct()
    seen_before = F.lag("month").over(Window.partitionBy("district", "incident_number").orderBy("month"))
    return months.withColumn("seen_before", seen_before).groupBy("district", "month", "seen_before").agg(F.count("*").alias("reports"))


def reports_by_span(summaries: DataFrame, first, last) -> DataFrame:
    """Distinct reports per district and span of months between `first` and `last`.

    A report counts in the first month of the span that it has rows in: the one whose month before lies
    outside. So a summary row adds to all spans that begin after `seen_before` and hold `month`."""
    start, end = F.lit(first), F.lit(last)
    begins = F.coalesce(F.add_months("seen_before", 1), start)
    empty = summaries.select("district").distinct().select("district", F.explode(_months_between(start, end)).alias("from_month"))
    empty = empty.select("district", "from_month", F.explode(_months_between(F.col("from_month"), end)).alias("to_month"), F.lit(0).cast("long").alias("reports"))
    added = summaries.select("district", "month", "reports", F.explode(_months_between(begins, F.col("month"))).alias("from_month"))
    added = added.groupBy("district", "from_month", "month").agg(F.sum("reports").alias("reports"))
    added = added.select("district", "from_month", F.explode(_months_between(F.col("month"), end)).alias("to_month"), "reports")
    return empty.unionByName(added).groupBy("district", "from_month", "to_month").agg(F.sum("reports").alias("reports"))


def incident_reports_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports of every district in every span of months, from stored monthly summaries."""
    incidents, path = read_table(spark, data_dir, "incidents"), run_dir(spark, "report-months")
    report_summaries(incidents).write.parquet(path)
    # The span of the table comes from all rows, those without a district included.
    first, last = incidents.agg(_month(F.min("occurred_on_date")), _month(F.max("occurred_on_date"))).first()
    return reports_by_span(spark.read.parquet(path), first, last)


def price_summaries(lines: DataFrame) -> DataFrame:
    """Per day of `created`: number of lines and a mergeable sketch of their prices."""
    sketch = F.call_function("kll_sketch_agg_double", F.col("price").cast("double"), F.lit(SKETCH_SIZE))
    return lines.groupBy(F.col("created").cast("date").alias("day")).agg(F.count("*").alias("lines"), F.count("price").alias("priced"), sketch.alias("prices"))


def percentiles_by_span(summaries: DataFrame) -> DataFrame:
    """Lines and percentiles of their price for every span of months that has lines."""
    merged = lambda: F.call_function("kll_merge_agg_double", F.when(F.col("priced") > 0, F.col("prices")))
    totals = [F.sum("lines").alias("lines"), F.sum("priced").alias("priced"), merged().alias("prices")]
    monthly = summaries.where("day is not null").groupBy(_month("day").alias("month")).agg(*totals)
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if first is None:
        first = last = "1970-01-01"
    spans = monthly.withColumn("from_month", F.explode(_months_between(F.lit(first).cast("date"), F.col("month"))))
    spans = spans.withColumn("to_month", F.explode(_months_between(F.col("month"), F.lit(last).cast("date"))))
    of = lambda p: F.when(F.col("priced") > 0, F.call_function("kll_sketch_get_quantile_double", F.col("prices"), F.lit(p)))
    return spans.groupBy("from_month", "to_month").agg(*totals).select("from_month", "to_month", "lines", of(0.5).alias("p50"), of(0.9).alias("p90"))


def price_percentiles_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of line price in every span of months, from stored daily summaries."""
    path = run_dir(spark, "price-days")
    price_summaries(purchases_incremental_stage(spark, data_dir)).write.parquet(path)
    return percentiles_by_span(spark.read.parquet(path))


INCIDENT_REPORTS_BY_SPAN_SQL = """
WITH bounds AS (SELECT date_trunc('month', min(occurred_on_date)) AS lo, date_trunc('month', max(occurred_on_date)) AS hi FROM incidents),
months AS (SELECT CAST(m AS DATE) AS month FROM bounds, range(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)),
rows AS (SELECT DISTINCT upper(trim(district)) AS district, incident_number, CAST(date_trunc('month', occurred_on_date) AS DATE) AS month
         FROM incidents WHERE trim(district) <> '')
SELECT d.district, f.month AS from_month, t.month AS to_month, count(DISTINCT r.incident_number) AS reports
FROM (SELECT DISTINCT district FROM rows) d CROSS JOIN months f JOIN months t ON f.month <= t.month
LEFT JOIN rows r ON r.district = d.district AND r.month BETWEEN f.month AND t.month
GROUP BY ALL
"""
