"""Corpus jobs over the tables of a data folder, each a function (spark, data_dir) -> DataFrame.

They run the operators of this subpackage with production settings over whole tables and return what a
check or a catalogue needs: ids, sizes and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.llm import bloom_dedup, lexical_search, line_spread, mixing, packing, quality_model, quality_rules, simhash, suffix_dedup, token_files, warc
from ravelin.session import read_table, run_dir

#: Id appended to every document before it is written or packed.
END_ID = 1


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def boilerplate_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten sources or more share, with how many it had and lost."""
    return line_spread.drop_boilerplate_lines(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as flat token files, read back: place, length and checksum of every document."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 1, 2, 3 takes."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: payload size and digest, record type, and for
    revisits the page that holds the payload."""
    path = run_dir(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return warc.read_warc(spark, path).select(warc.page_id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_id_of("refers_to").alias("refers_to"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens or a smaller power of two."""
    return packing.pack_by_length(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), END_ID, keep_ids=False)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.mark_near_copies(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays among those with the same text."""
    return bloom_dedup.mark_copies(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it meets the quality rules."""
    judged = quality_rules.judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a classifier trained on the labelled ones not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.train_quality(docs, read_table(spark, data_dir, "labels"))
    return quality_model.score_quality(docs, model).select("doc_id", quality_model.is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that stand earlier in the corpus."""
    left = suffix_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), top=10)
