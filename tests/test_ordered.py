from pyspark.sql import Window
from pyspark.sql import functions as F

from ravelin.operators.ordered import RN, Positioned, ntile_of


def hot_frame(spark):
    # Invented rows: key 1 holds most rows (with repeated values), keys 2..6 a few each.
    rows = [(1, i, (i * 37) % 101) for i in range(3000)]
    rows += [(k, 10_000 * k + i, (i * 13) % 7) for k in range(2, 7) for i in range(k)]
    return spark.createDataFrame(rows, "k int, id int, v int")


def test_positions_match_window_when_a_key_spans_tasks(spark):
    df = hot_frame(spark)
    pos = Positioned(df, ["k"], [F.asc("v"), F.asc("id")], partitions=16)
    assert pos.rows.where("k = 1").select("_pid").distinct().count() > 4
    w = Window.partitionBy("k").orderBy("v", "id")
    expected = df.select("k", "id", F.row_number().over(w).alias("rn"), F.lag("v", 2).over(w).alias("lag2"),
                         F.lead("v", 1).over(w).alias("lead1"),
                         F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.max("v").over(w.rowsBetween(0, Window.unboundedFollowing)).alias("after"))
    got_rn = pos.numbered.select("k", "id", F.col(RN).cast("int").alias("rn"))
    nb = pos.neighbours("v", [-2, 1], carry=["id"]).select("k", "id", F.col("v@-2").alias("lag2"),
                                                            F.col("v@1").alias("lead1"))
    run = pos.running("v").join(pos.numbered.select("k", RN, "id"), ["k", RN]).select(
        "k", "id", F.col("_before").alias("before"), F.col("_from").alias("after"))
    got = got_rn.join(nb, ["k", "id"]).join(run, ["k", "id"])
    cols = ["k", "id", "rn", "lag2", "lead1", "before", "after"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_ranks_match_windows_when_values_span_tasks(spark):
    few_values = hot_frame(spark).withColumn("v", F.when(F.col("id") % 3 == 0, F.lit(50)).otherwise(F.col("v") % 4 * 20))
    for df in (hot_frame(spark), few_values, few_values.limit(0)):
        got = Positioned(df, ["k"], [F.desc("v"), F.asc("id")], partitions=16).ranked("v")
        by_value = Window.partitionBy("k").orderBy(F.desc("v"))
        want = df.select("k", "id", F.row_number().over(Window.partitionBy("k").orderBy(F.desc("v"), "id")), F.rank().over(by_value), F.dense_rank().over(by_value),
                         F.count("*").over(by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow)), F.count("*").over(Window.partitionBy("k")))
        assert sorted(map(tuple, got.select("k", "id", RN, "_rank", "_dense", "_upto", "_n").collect())) == sorted(map(tuple, want.collect()))


def test_ntile_formula(spark):
    for n in range(1, 12):
        df = spark.range(n).select(F.col("id").alias("i"))
        w = Window.orderBy("i")
        rows = df.select(F.ntile(4).over(w).alias("a"), ntile_of(F.row_number().over(w), F.lit(n), 4).alias("b"))
        assert all(r["a"] == r["b"] for r in rows.collect())
