"""Ordered per-group computations (row numbers, ranks, offsets, row frames) that never put a
whole group in one task.

A plain `Window.partitionBy(key).orderBy(...)` sorts each key's rows inside one task, so a key
holding a third of all rows makes one task do a third of the work. Here the rows are instead
range-partitioned on (key, order): the sampled bounds split a large key over many tasks. Each
row is tagged with its task and its position in the task, and the frame is checkpointed
(reliably, to the session's checkpoint folder) so every later branch sees the same assignment.
Per (task, key) *blocks* are tiny: their counts give each block's offset inside its key, and
their first/last values give the carries that unbounded frames need across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PID, POS, RN = "_pid", "_pos", "_rn"


class Positioned:
    """Rows of `df` in `order` within each `keys` group, with a 1-based row number `_rn`."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[Column], partitions: int | None = None):
        self.keys = list(keys)
        spark = df.sparkSession
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        sort = [F.col(k) for k in self.keys] + list(order)
        tagged = (
            df.repartitionByRange(n, *sort)
            .sortWithinPartitions(*sort)
            .withColumn(PID, F.spark_partition_id())
            .withColumn(POS, F.monotonically_increasing_id())
        )
        self.rows = tagged.checkpoint(eager=True)
        blocks = self.rows.groupBy(PID, *self.keys).agg(
            F.count(F.lit(1)).alias("_blk_cnt"), F.min(POS).alias("_blk_start")
        )
        before = Window.partitionBy(*self.keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
        # The block table is an aggregate, so AQE measures it after its shuffle and broadcasts
        # it when small; no separate counting job is needed.
        self.blocks = blocks.withColumn("_blk_off", F.coalesce(F.sum("_blk_cnt").over(before), F.lit(0)))
        joined = self.rows.join(self.blocks, [PID, *self.keys])
        self.numbered = joined.withColumn(
            RN, (F.col("_blk_off") + F.col(POS) - F.col("_blk_start") + 1).cast("long")
        ).drop("_blk_cnt", "_blk_start", "_blk_off")

    def group_sizes(self) -> DataFrame:
        return self.blocks.groupBy(*self.keys).agg(F.sum("_blk_cnt").alias("_n"))

    def ranked(self, by: str) -> DataFrame:
        """Rows with their ranks in the group by `by`, highest first; the rows must be in that order already.

        `_rn` is the row number, `_rank` one more than the rows with a higher value, `_dense` one more than
        the higher values, `_upto` the rows with this value or a higher one, and `_n` all rows of the group.
        Ranks are found within a block; where a value goes on from one task to the next, the block table
        carries where it begins and ends."""
        in_block = Window.partitionBy(PID, *self.keys).orderBy(F.desc(by))
        local = self.rows.withColumns({
            "_rank": F.rank().over(in_block), "_dense": F.dense_rank().over(in_block),
            "_upto": F.count(F.lit(1)).over(in_block.rangeBetween(Window.unboundedPreceding, Window.currentRow))})
        blocks = local.groupBy(PID, *self.keys).agg(
            F.count(F.lit(1)).alias("_cnt"), F.min(POS).alias("_start"), F.max("_dense").alias("_values"),
            F.max(by).alias("_high"), F.min("_upto").alias("_high_end"), F.min(by).alias("_low"), F.max("_rank").alias("_low_rank"))

        group, tasks = Window.partitionBy(*self.keys), Window.partitionBy(*self.keys).orderBy(PID)
        before = tasks.rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.withColumns({"_off": F.coalesce(F.sum("_cnt").over(before), F.lit(0)), "_n": F.sum("_cnt").over(group)})
        blocks = blocks.withColumns({
            "_low_rank": F.min(F.col("_off") + F.col("_low_rank")).over(Window.partitionBy(*self.keys, "_low")),
            "_high_end": F.max(F.col("_off") + F.col("_high_end")).over(Window.partitionBy(*self.keys, "_high")),
            "_goes_on": F.coalesce(F.lag("_low").over(tasks) == F.col("_high"), F.lit(False))})
        blocks = blocks.select(
            PID, *self.keys, "_off", "_n", "_start", "_high", "_low",
            F.when(F.col("_goes_on"), F.lag("_low_rank").over(tasks)).otherwise(F.col("_off") + 1).alias("_first"),
            F.when(F.lead("_high").over(tasks) == F.col("_low"), F.lead("_high_end").over(tasks)).otherwise(F.col("_off") + F.col("_cnt")).alias("_last"),
            (F.coalesce(F.sum("_values").over(before), F.lit(0)) - F.sum(F.col("_goes_on").cast("int")).over(tasks)).alias("_higher"))

        value, off = F.col(by), F.col("_off")
        ranks = {
            RN: off + F.col(POS) - F.col("_start") + 1,
            "_rank": F.when(value == F.col("_high"), F.col("_first")).otherwise(off + F.col("_rank")),
            "_dense": F.col("_higher") + F.col("_dense"),
            "_upto": F.when(value == F.col("_low"), F.col("_last")).otherwise(off + F.col("_upto"))}
        return local.join(blocks, [PID, *self.keys]).withColumns(ranks).drop("_off", "_start", "_high", "_low", "_first", "_last", "_higher")

    def neighbours(self, col: str, offsets: Sequence[int], carry: Sequence[str]) -> DataFrame:
        """One row per input row with `col` at each relative offset (NULL outside the group),
        as columns `{col}@{k}`. Each row sends its value to the positions that need it and one
        aggregation per position gathers them: a shuffle of unique keys."""
        offsets = sorted(set(offsets) | {0})
        sends = F.explode(F.array(*[F.struct(F.lit(k).alias("_k"), (F.col(RN) - k).alias("_at")) for k in offsets]))
        sent = self.numbered.select(*self.keys, RN, col, *carry, sends.alias("_s"))
        per = sent.groupBy(*self.keys, F.col("_s._at").alias(RN)).agg(
            *[F.max(F.when(F.col("_s._k") == 0, F.col(c))).alias(c) for c in carry],
            F.max(F.when(F.col("_s._k") == 0, F.lit(True))).alias("_self"),
            *[F.max(F.when(F.col("_s._k") == k, F.col(col))).alias(f"{col}@{k}") for k in offsets],
        )
        return per.where(F.col("_self")).drop("_self")

    def running(self, col: str, fn=F.max) -> DataFrame:
        """Per row: `fn` of `col` over the group's rows before it (`_before`) and over it and all
        rows after it (`_from`). Within a task this is a window over one block (bounded by the
        task's size); across tasks it is carried from the other blocks of the key."""
        w = Window.partitionBy(PID, *self.keys).orderBy(POS)
        # A frame that runs to the end is computed anew for every row; from the end backwards it grows.
        back = Window.partitionBy(PID, *self.keys).orderBy(F.desc(POS))
        local = self.numbered.select(
            *self.keys, PID, RN, col,
            fn(col).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_lb"),
            fn(col).over(back.rowsBetween(Window.unboundedPreceding, 0)).alias("_lf"),
        )
        block = self.rows.groupBy(PID, *self.keys).agg(fn(col).alias("_bv"))
        wk, wk_back = (Window.partitionBy(*self.keys).orderBy(o) for o in (F.asc(PID), F.desc(PID)))
        carries = block.select(
            PID, *self.keys,
            fn("_bv").over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_cb"),
            fn("_bv").over(wk_back.rowsBetween(Window.unboundedPreceding, -1)).alias("_ca"),
        )
        j = local.join(carries, [PID, *self.keys])
        return j.select(
            *self.keys, RN, col,
            F.greatest("_cb", "_lb").alias("_before") if fn is F.max else F.least("_cb", "_lb").alias("_before"),
            F.greatest("_lf", "_ca").alias("_from") if fn is F.max else F.least("_lf", "_ca").alias("_from"),
        )


def ntile_of(rn: Column, n: Column, tiles: int) -> Column:
    """The ntile bucket of 1-based row `rn` among `n` rows: `tiles` consecutive groups whose
    sizes differ by at most one, larger groups first."""
    base = F.floor(n / tiles)
    rem = n - base * tiles
    big = rem * (base + 1)
    return F.when(rn <= big, F.floor((rn - 1) / (base + 1)) + 1).otherwise(
        rem + F.floor((rn - big - 1) / base) + 1
    ).cast("int")
