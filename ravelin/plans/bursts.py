"""Alerts on bursts of one offence in one district, each burst reported once."""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.session import read_table


def burst_alerts(counts: DataFrame, least: int = 3, span: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Times at which a group has `least` offences or more within `span`, silent for `span` after each alert.

    `counts` has one row per district, offense_code and time `at`, with n offences. Whether a time raises an
    alert depends on the alert before, so each group is read in order of time; only the times of the last
    `span` are held in memory. Rows without a time are ignored."""
    keys = ["district", "offense_code"]

    def watch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = last = None
        recent, total = deque(), 0
        for batch in batches:
            alerts = []
            for district, code, at, n in batch.itertuples(index=False):
                if (district, code) != group:
                    group, last, recent, total = (district, code), None, deque(), 0
                recent.append((at, n))
                total += n
                while recent[0][0] <= at - span:
                    total -= recent.popleft()[1]
                if total >= least and (last is None or last <= at - span):
                    last = at
                    alerts.append((district, code, at, total))
            if alerts:
                yield pd.DataFrame(alerts, columns=[*keys, "alert_at", "offences"])

    ordered = counts.where("at is not null").select(*keys, "at", "n").repartition(*keys).sortWithinPartitions(*keys, "at")
    return ordered.mapInPandas(watch, "district string, offense_code int, alert_at timestamp_ntz, offences bigint")


def incident_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of three offences or more of one code in a district within a week."""
    rows = read_table(spark, data_dir, "incidents").distinct().withColumn("district", F.upper(F.trim("district")))
    known = rows.where("district != '' and offense_code is not null")
    return burst_alerts(known.groupBy("district", "offense_code", F.col("occurred_on_date").cast("timestamp_ntz").alias("at")).agg(F.count("*").alias("n")))
