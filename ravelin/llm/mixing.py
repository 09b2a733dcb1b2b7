"""Mixing of corpus sources to target weights.

Each source gets a target share of the words. The corpus is dealt into shards by a hash of the document
id; within a shard, blocks of equal size go to the sources with the highest Sainte-Lague quotients. The
quota of a source is then read from its documents, laid end to end in seeded order, from a seeded block
on. Everything is DataFrame operations; only one row per source and shard is ever compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ravelin.llm.columns import unused
from ravelin.session import scratch_root

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: The finest division of the corpus; shards are made of these.
_SLOTS = 4096
ADDED = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], most_copies: int) -> DataFrame:
    """Add target (double) to `sources` (source, source_size; one row each).

    Sources by code point, null last, weigh `weights`, repeating, and share the sum of all sizes. No
    target exceeds `most_copies` times the source's size; what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double")
    weighed = sources.withColumns({"weight": weight, "cap": most_copies * F.col("source_size").cast("double")})
    # With the first sources by cap per weight at their caps, the others share the rest at a level per
    # weight; that level is highest where exactly the sources that must be capped are.
    everything, first = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(first), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before("cap")) / (F.sum("weight").over(everything) - before("weight"))
    leveled = weighed.withColumn("level", level)
    return leveled.select("source", "source_size", F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def block_quotas(shares: DataFrame) -> DataFrame:
    """Add quota (whole blocks) to `shares` (shard, source, share: blocks as a fraction): Sainte-Lague.

    A shard deals out the rounded sum of its shares. Block j of a source, from 0, has the quotient
    share / (2j + 1); the highest quotients win. Those that surely win are counted by rounding; only the
    few around the limit are ranked.
    """
    shard, keys = Window.partitionBy("shard"), ["shard", "source"]
    total, sources = F.sum("share").over(shard), F.count("*").over(shard)
    near = lambda sign: F.greatest(F.lit(0), F.floor((F.round(total) + sign * sources / 2) / total * F.col("share") + 0.5)).cast("long")
    bounds = shares.withColumns({"blocks": F.round(total).cast("long"), "sure": F.when(total > 0, near(-1)).otherwise(0), "most": F.when(total > 0, near(1)).otherwise(0)})
    open_blocks = F.when(F.col("most") > F.col("sure"), F.sequence("sure", F.col("most") - 1)).otherwise(F.array().cast("array<bigint>"))
    asked = bounds.withColumn("left", F.col("blocks") - F.sum("sure").over(shard)).withColumn("block", F.explode_outer(open_blocks))
    order = Window.partitionBy("shard").orderBy((F.col("share") / (2 * F.col("block") + 1)).desc_nulls_last(), F.col("source").asc_nulls_last(), "block")
    won = F.col("block").isNotNull() & (F.row_number().over(order) <= F.col("left"))
    return asked.withColumn("won", won.cast("long")).groupBy(*keys).agg((F.first("sure") + F.sum("won")).alias("quota"))


def plan_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_copies: int = 3, seed: int = 42, block_words: int = 8, shard_words: int = 1 << 22,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Add to `docs` what the mix takes of each document: size (words), source_size, target (both of its
    source), taken (words, repeats counted) and parts, an array of word ranges (start, end), one per copy.

    No document is taken more than `most_copies` times. A null source is a source of its own, a null text
    has no words, and documents without words are never taken. Rows that share a document id are separate
    documents. Columns of `docs` with one of the added names are replaced; an empty table stays empty. The
    same rows and seed always give the same mix, up to the order of rows that share source and id.
    """
    scratch_root(docs.sparkSession)
    own = docs.drop(*[c for c in (*ADDED, "parts") if c not in (id_column, text_column, source_column)])
    key, slot, shard, start = unused(own, "source_key", "slot", "shard", "word_start")
    keyed = own.withColumns({
        "size": word_count(F.col(text_column)),
        key: F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")),  # joins by null as well
        slot: F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(_SLOTS))})
    slots = keyed.groupBy(F.col(key).alias("source_key"), F.col(slot).alias("slot")).agg(F.sum("size").alias("words")).checkpoint()

    words = slots.agg(F.sum("words")).first()[0] or 0
    shards = 1 << min((words // shard_words).bit_length(), _SLOTS.bit_length() - 1)
    named = F.when(F.col("source_key") != "", F.substring("source_key", 2, 1 << 30))
    sizes = slots.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes.select(named.alias("source"), "source_size"), weights, most_copies)
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "source_size", "target")
    cells = slots.groupBy("source_key", (F.col("slot") % shards).alias("shard")).agg(F.sum("words").alias("words")).join(targets, "source_key")
    share = F.when(F.col("source_size") > 0, F.col("target") * F.col("words") / F.col("source_size") / block_words).otherwise(0.0)
    quotas = block_quotas(cells.select("shard", F.col("source_key").alias("source"), share.alias("share"))).withColumnRenamed("source", "source_key")
    cells = cells.join(quotas, ["shard", "source_key"]).withColumn("quota", F.least(F.col("quota") * block_words, most_copies * F.col("words")))
    first_block = F.pmod(F.xxhash64("source_key", "shard", F.lit(seed)), F.greatest(F.lit(1), F.ceil(F.col("words") / block_words))) * block_words
    cell = F.struct("source_size", "target", "words", F.when(F.col("words") > 0, F.expr("quota div words")).otherwise(0).alias("copies"),
                    F.when(F.col("words") > 0, F.col("quota") % F.col("words")).otherwise(0).alias("rest"), first_block.alias("first"))
    cell_name, = unused(own, "cell")
    cells = cells.select(F.col("source_key").alias(key), F.col("shard").alias(shard), cell.alias(cell_name))

    line = Window.partitionBy(key, shard).orderBy(F.xxhash64(F.lit(seed), F.col(id_column)), id_column)
    placed = keyed.withColumn(shard, F.col(slot) % shards).withColumn(start, F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    at = placed.join(cells, [key, shard])
    c, a, size = F.col(cell_name), F.col(start), F.col("size")
    # The rest of the quota runs from the first block on and, past the end of the line, from its start.
    over = c["first"] + c["rest"]
    ranges = [(F.greatest(a, c["first"]) - a, F.least(a + size, over) - a), (F.lit(0).cast("long"), F.least(a + size, over - c["words"]) - a)]
    part = lambda lo, hi: F.struct(lo.cast("long").alias("start"), hi.cast("long").alias("end"))
    whole = F.array_repeat(part(F.lit(0), size), c["copies"].cast("int"))
    parts = F.filter(F.concat(whole, F.array(*[part(*r) for r in ranges])), lambda p: p["end"] > p["start"])
    out = at.withColumns({"source_size": c["source_size"], "target": c["target"], "parts": parts})
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["end"] - p["start"])
    return out.withColumn("taken", taken).select(*own.columns, *ADDED, "parts")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of `docs`: a row per copy, cut at word ends where the mix
    takes only part of a document. Options and rules are those of `plan_mix`."""
    text_column = options.get("text_column", "text")
    clashing = [c for c in docs.columns if c in (*ADDED, "parts")]
    renamed = dict(zip(clashing, unused(docs, *(f"own_{c}" for c in clashing))))
    planned = plan_mix(docs.withColumnsRenamed(renamed), **options)
    copy, = unused(planned, "copy")
    part, text = F.col(copy), F.col(text_column)
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(words, part["start"].cast("int") + 1, (part["end"] - part["start"]).cast("int")), "")
    whole = part["end"] - part["start"] == F.col("size")
    rows = planned.withColumn(copy, F.explode("parts")).withColumn(text_column, F.when(whole, text).otherwise(cut))
    return rows.select(*[F.col(renamed.get(c, c)).alias(c) for c in docs.columns])
