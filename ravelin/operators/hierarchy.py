"""Trees stored as (id, parent_id) adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ravelin.session import scratch_root


def flatten_two_levels(nodes: DataFrame, id_col="id", parent_col="parent_id", name_col="name") -> DataFrame:
    """Each node with its grandparent if that exists, else its parent if that exists, else NULL.
    A parent exists when the parent id matches a node id. Two left self-joins."""
    n = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_pid"), F.col(name_col).alias("_name"))
    p = n.select(F.col("_id").alias("p_id"), F.col("_pid").alias("p_pid"), F.col("_name").alias("p_name"))
    g = n.select(F.col("_id").alias("g_id"), F.col("_name").alias("g_name"))
    j = n.join(p, n["_pid"] == p["p_id"], "left").join(g, F.col("p_pid") == g["g_id"], "left")
    return j.select(
        F.col("_id").alias(id_col),
        F.col("_name").alias(name_col),
        F.coalesce("g_id", "p_id").alias("ancestor_id"),
        F.when(F.col("g_id").isNotNull(), F.col("g_name")).otherwise(F.col("p_name")).alias("ancestor_name"),
    )


def fewest_steps(links: DataFrame) -> DataFrame:
    """All (start, end, steps) where `end` is reached from `start` over one or more `links` (start, end).

    Each pass joins the known paths with each other, so their length doubles and the number of passes grows
    with the logarithm of the longest path. Only the shortest path of a pair is kept, so cycles end as well;
    a node reaches itself only over a cycle."""
    scratch_root(links.sparkSession)
    paths, state = links.select("start", "end", F.lit(1).alias("steps")).distinct().checkpoint(), None
    while True:
        now = paths.agg(F.count("*"), F.sum("steps")).first()
        if now == state:
            return paths
        state = now
        onward = paths.select(F.col("start").alias("end"), F.col("end").alias("last"), F.col("steps").alias("more"))
        longer = paths.join(onward, "end").select("start", F.col("last").alias("end"), (F.col("steps") + F.col("more")).alias("steps"))
        paths = paths.union(longer).groupBy("start", "end").agg(F.min("steps").alias("steps")).checkpoint()


def ancestor_paths(nodes: DataFrame, id_col="id", parent_col="parent_id", checkpoint=True) -> DataFrame:
    """All (id, ancestor_id, distance, root_id) pairs, walking parent links until the parent is
    missing or a node repeats. One join per level; each level's frontier is checkpointed so the
    lineage stays flat however deep the tree is."""
    ids = nodes.select(F.col(id_col).alias("_nid")).distinct()
    edges = nodes.select(F.col(id_col).alias("e_id"), F.col(parent_col).alias("e_parent")).join(
        ids, F.col("e_parent") == F.col("_nid"), "left_semi"
    )
    frontier = edges.select(
        F.col("e_id").alias("id"),
        F.col("e_parent").alias("ancestor_id"),
        F.lit(1).alias("distance"),
        F.array(F.col("e_id"), F.col("e_parent")).alias("path"),
    ).where(F.col("id") != F.col("ancestor_id"))
    levels = []
    while True:
        if checkpoint:
            frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
        levels.append(frontier)
        step = frontier.join(edges, frontier["ancestor_id"] == edges["e_id"])
        frontier = step.where(~F.array_contains("path", F.col("e_parent"))).select(
            "id",
            F.col("e_parent").alias("ancestor_id"),
            (F.col("distance") + 1).alias("distance"),
            F.array_append("path", F.col("e_parent")).alias("path"),
        )
    if not levels:
        return nodes.sparkSession.createDataFrame([], "id bigint, ancestor_id bigint, distance int, root_id bigint")
    pairs = levels[0]
    for lvl in levels[1:]:
        pairs = pairs.unionByName(lvl)
    pairs = pairs.drop("path")
    roots = pairs.groupBy(F.col("id").alias("r_id")).agg(F.max_by("ancestor_id", "distance").alias("root_id"))
    out = pairs.join(roots, pairs["id"] == roots["r_id"]).select("id", "ancestor_id", "distance", "root_id")
    return out
