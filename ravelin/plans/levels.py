"""Periods of steady daily offence counts per district."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.session import read_table


def best_cut(counts: np.ndarray) -> tuple[int, Fraction]:
    """Where to cut a series in two so that the squared deviations from the parts' means are least, and by how much that
    lowers them; the earliest place on ties, 0 if the series has one value only."""
    n, total = len(counts), int(counts.sum())
    if n < 2:
        return 0, Fraction(0)
    at = np.arange(1, n)
    gain = (counts.cumsum()[:-1] * float(n) - float(total) * at) ** 2 / (float(n) * at * (n - at))
    # Floating point finds the places worth a look; whole numbers decide between them.
    near = at[gain >= gain.max() * (1 - 1e-9)].tolist()
    exact = {k: Fraction((int(counts[:k].sum()) * n - total * k) ** 2, n * k * (n - k)) for k in near}
    place = max(near, key=lambda k: (exact[k], -k))
    return place, exact[place]


def steady_periods(counts: np.ndarray, penalty: int = 10) -> list[tuple[int, int]]:
    """Bounds of the periods into which a series falls. A cut must lower the squared deviations by more than `penalty`
    times the variance of the whole series."""
    n, total = len(counts), int(counts.sum())
    least = penalty * Fraction(n * int((counts ** 2).sum()) - total ** 2, n * n)
    out, open_ = [], [(0, n)]
    while open_:
        start, end = open_.pop()
        place, gain = best_cut(counts[start:end])
        if place and gain > least:
            open_ += [(start + place, end), (start, start + place)]
        else:
            out.append((start, end))
    return out


def level_periods(daily: DataFrame, first: dt.date, last: dt.date, penalty: int = 10) -> DataFrame:
    """Periods of steady counts between the days `first` and `last`, per district of `daily` (district, day, offences).
    Days without a row count 0. A group is one district's days, however many offences they had."""
    days = (last - first).days + 1

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        counts[[(day - first).days for day in rows["day"]]] = rows["offences"]
        periods = [(rows["district"].iloc[0], first + dt.timedelta(a), first + dt.timedelta(b - 1), int(counts[a:b].sum())) for a, b in steady_periods(counts, penalty)]
        return pd.DataFrame(periods, columns=["district", "from_day", "to_day", "offences"])

    found = daily.select("district", "day", "offences").groupBy("district").applyInPandas(cut, "district string, from_day date, to_day date, offences bigint")
    return found.withColumn("daily_mean", F.col("offences") / (F.datediff("to_day", "from_day") + 1))


def incident_level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When offences in each district rose or fell for good."""
    incidents = read_table(spark, data_dir, "incidents").distinct()
    day = F.col("occurred_on_date").cast("date")
    first, last = read_table(spark, data_dir, "incidents").agg(F.min(day), F.max(day)).first()
    daily = incidents.groupBy(F.upper(F.trim("district")).alias("district"), day.alias("day")).agg(F.count("*").alias("offences"))
    return level_periods(daily.where("district != ''"), first, last)
