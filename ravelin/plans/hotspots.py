"""Places where offences pile up, whatever the district borders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.operators.components import connected_components
from ravelin.session import read_table

#: Cells per degree.
CELLS = 500


def _cell_id(y: Column, x: Column) -> Column:
    """One number for a cell; numbers sort by y, then x."""
    return y * F.lit(1 << 32) + x


def hot_spots(places: DataFrame, times_mean: int = 2) -> DataFrame:
    """Groups of neighbouring cells that hold `times_mean` times the mean number of rows per cell or more, from `places`
    (lat, long; one row per offence). Cells that share a side or a corner are neighbours.

    The rows are counted per cell first; only hot cells are linked, each to the four neighbours that come after it."""
    where = {"cell_y": F.floor(F.col("lat") * CELLS), "cell_x": F.floor(F.col("long") * CELLS)}
    cells = places.select("lat", "long", *[c.alias(n) for n, c in where.items()]).groupBy("cell_y", "cell_x").agg(
        F.count("*").alias("offences"), F.sum("lat").alias("lats"), F.sum("long").alias("longs")).persist()
    rows, count = cells.agg(F.sum("offences"), F.count("*")).first()
    hot = cells.where(F.col("offences") * count >= times_mean * (rows or 0)).withColumn("node", _cell_id(F.col("cell_y"), F.col("cell_x"))).checkpoint()
    cells.unpersist()

    steps = F.explode(F.array(*[_cell_id(F.lit(y), F.lit(x)) for y, x in ((0, 1), (1, -1), (1, 0), (1, 1))]))
    near = hot.select(F.col("node").alias("a"), steps.alias("step")).select("a", (F.col("a") + F.col("step")).alias("b"))
    links = near.join(hot.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b")
    grouped = hot.join(connected_components(links), "node", "left").groupBy(F.coalesce("component", "node").alias("spot"))
    first = F.min(F.struct("cell_y", "cell_x"))
    spots = grouped.agg(first.alias("first"), F.count("*").alias("cells"), F.sum("offences").alias("offences"), F.sum("lats").alias("lats"), F.sum("longs").alias("longs"))
    return spots.select("first.*", "cells", "offences", (F.col("lats") / F.col("offences")).alias("lat"), (F.col("longs") / F.col("offences")).alias("lng"))


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot spots of the city: their cells, offences and mean place."""
    known = read_table(spark, data_dir, "incidents").distinct().where("lat is not null and long is not null and not (lat = -1.0 and long = -1.0)")
    return hot_spots(known)


INCIDENT_HOTSPOTS_SQL = """
WITH RECURSIVE placed AS (SELECT DISTINCT * FROM incidents WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT (lat = -1.0 AND long = -1.0)),
cells AS (SELECT CAST(floor(lat * 500) AS BIGINT) AS y, CAST(floor(long * 500) AS BIGINT) AS x, count(*) AS n, sum(lat) AS lats, sum(long) AS longs FROM placed GROUP BY 1, 2),
hot AS (SELECT * FROM cells WHERE n >= 2 * (SELECT avg(n) FROM cells)),
reach AS (SELECT y, x, y AS ry, x AS rx FROM hot
          UNION SELECT r.y, r.x, h.y, h.x FROM reach r JOIN hot h ON abs(h.y - r.ry) <= 1 AND abs(h.x - r.rx) <= 1),
spots AS (SELECT y, x, min((ry, rx)) AS spot FROM reach GROUP BY y, x)
SELECT spot[1] AS cell_y, spot[2] AS cell_x, count(*) AS cells, CAST(sum(n) AS BIGINT) AS offences, sum(lats) / sum(n) AS lat, sum(longs) / sum(n) AS lng
FROM spots JOIN hot USING (y, x) GROUP BY spot
"""
