"""How long bank clients stay, and which rival's messages draw them away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ravelin.session import read_table

RIVALS = ["velora", "kandor"]
FOLLOW_DAYS = 14


def retention(payments: DataFrame) -> DataFrame:
    """Per cohort (month of the first payment) and month since: clients, those who paid in that month, and those who
    never paid again from then on. Copies of a payment count once; payments without a client are left out."""
    months = payments.where("client_id is not null").select("client_id", F.trunc("paid_at", "month").alias("month")).distinct()
    # A client has at most one row per month, so the set stays small.
    clients = months.groupBy("client_id").agg(F.min("month").alias("cohort"), F.max("month").alias("last"), F.collect_set("month").alias("paid"))
    latest = months.select(F.max("month")).scalar()
    by_month = clients.withColumn("month", F.explode(F.sequence("cohort", latest, F.expr("interval 1 month"))))
    counted = by_month.groupBy("cohort", "month").agg(
        F.count("*").alias("clients"), F.count_if(F.array_contains("paid", F.col("month"))).alias("active"), F.count_if(F.col("last") < F.col("month")).alias("lost"))
    return counted.withColumn("retention", F.col("active") / F.col("clients"))


def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of clients by the month in which they started to pay."""
    return retention(read_table(spark, data_dir, "client_payments"))


def _rivals_in(text: str) -> Column:
    """The rivals that a text names, in any letter case."""
    return F.explode(F.filter(F.array(*map(F.lit, RIVALS)), lambda rival: F.lower(text).contains(rival)))


def follow_ups(contacts: DataFrame, visits: DataFrame) -> DataFrame:
    """Every message that names a rival with the client's next visit to that rival's site within two weeks.

    Time is cut into spans of two weeks. A visit that follows lies in the span of the message, where it is
    found by sorting, or is the first of the next one. So a client with very many rows is split by time."""
    span = F.expr(f"datediff(at, date'1970-01-01') div {FOLLOW_DAYS}")
    sent = contacts.where("kind = 'message' and client_id is not null").dropDuplicates(["id"])
    sent = sent.select(F.col("id").alias("contact_id"), _rivals_in("body").alias("rival"), "client_id", F.col("contacted_at").alias("at"), F.lit(None).cast("timestamp_ntz").alias("visited_at"))
    seen = visits.where("client_id is not null").select(F.lit(None).cast("long").alias("contact_id"), _rivals_in("host").alias("rival"), "client_id", F.col("visited_at").alias("at"), "visited_at")
    rows, keys = sent.unionByName(seen).withColumn("span", span), ["client_id", "rival", "span"]
    # From the latest back, a visit at the very time of a message before the message.
    back = Window.partitionBy(*keys).orderBy(F.desc("at"), F.col("contact_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    messages = rows.withColumn("visited_at", F.min("visited_at").over(back)).where("contact_id is not null")
    after = rows.where("contact_id is null").groupBy("client_id", "rival", (F.col("span") - 1).alias("span")).agg(F.min("visited_at").alias("later"))
    found = messages.join(after, keys, "left").withColumn("visited_at", F.coalesce("visited_at", "later"))
    in_time = F.when(F.col("visited_at") < F.col("at") + F.expr(f"interval {FOLLOW_DAYS} days"), F.col("visited_at"))
    return found.select("contact_id", "rival", "client_id", F.col("at").alias("contacted_at"), in_time.alias("visited_at"))


def rival_offer_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that name a rival bank, each with the visit to that bank that followed."""
    return follow_ups(read_table(spark, data_dir, "client_contacts"), read_table(spark, data_dir, "site_visits"))


CLIENT_RETENTION_COHORTS_SQL = """
WITH paid AS (SELECT DISTINCT client_id, CAST(date_trunc('month', paid_at) AS DATE) AS month FROM client_payments WHERE client_id IS NOT NULL),
clients AS (SELECT client_id, min(month) AS cohort, max(month) AS last FROM paid GROUP BY 1),
months AS (SELECT CAST(m AS DATE) AS month FROM range((SELECT CAST(min(month) AS TIMESTAMP) FROM paid), (SELECT max(month) + INTERVAL 1 MONTH FROM paid), INTERVAL 1 MONTH) t(m))
SELECT cohort, m.month, count(*) AS clients, count(p.client_id) AS active, count(*) FILTER (last < m.month) AS lost, count(p.client_id) / count(*) AS retention
FROM clients c JOIN months m ON m.month >= cohort LEFT JOIN paid p ON p.client_id = c.client_id AND p.month = m.month GROUP BY ALL
"""

RIVAL_OFFER_FOLLOWUPS_SQL = """
WITH rivals AS (SELECT unnest(['velora', 'kandor']) AS rival),
sent AS (SELECT DISTINCT c.id AS contact_id, rival, client_id, contacted_at FROM client_contacts c JOIN rivals ON contains(lower(body), rival) WHERE kind = 'message' AND client_id IS NOT NULL)
SELECT s.*, (SELECT min(visited_at) FROM site_visits v WHERE v.client_id = s.client_id AND contains(lower(host), s.rival)
             AND visited_at >= contacted_at AND visited_at < contacted_at + INTERVAL 14 DAY) AS visited_at
FROM sent s
"""
