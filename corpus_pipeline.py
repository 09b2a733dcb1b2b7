"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before kept, and returns a
DataFrame that is written before the next one starts, so a lost cluster costs one stage at most. All but
the last return the columns of `documents`.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.llm import bloom_dedup, mixing, packing, quality_model, simhash
from ravelin.llm.columns import unused
from ravelin.session import read_table, run_dir


def judged(docs: DataFrame, added: Iterable[str], judge: Callable[[DataFrame], DataFrame], verdict: str) -> DataFrame:
    """Rows of `docs` that meet `verdict`, a condition on the columns `added` by `judge`. Columns of `docs` with one of
    those names come back as they were."""
    clashing = [c for c in docs.columns if c.lower() in added]
    own = dict(zip(clashing, unused(docs, *(f"own_{c}" for c in clashing))))
    kept = judge(docs.withColumnsRenamed(own)).where(verdict)
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, repeated rows as often as they come. Null and empty texts are
    scored like others, by their lack of words."""
    model = quality_model.train_quality(docs, read_table(spark, data_dir, "labels"))
    return judged(docs, ("score", "predicted"), lambda d: quality_model.score_quality(d, model), "predicted = 1")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, that with the largest id; null and empty texts are one text. Rows that share text and
    id all stay."""
    return judged(docs, bloom_dedup.ADDED, bloom_dedup.mark_copies, "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Rows without an id stay."""
    groups = simhash.mark_near_copies(docs, shingle_words=3, radius=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources brought to their target weights, by leaving documents out or repeating them. A null source is one of its
    own; documents without words go."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 2048 tokens or a smaller power of two; a null text is its end mark alone."""
    return packing.pack_by_length(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, writing each result to a fresh folder."""
    docs, path = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
