"""Small tables for the operators' tests. All texts are made up."""

import re

ROW = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "It was a quiet morning when the old keeper walked down to the harbour and counted the boats that had come in overnight."


def documents(spark, texts, sources=None):
    """Documents 1, 2, ... with `texts`; sources default to a."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i - 1], len(t or "")) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, ROW)


def by_id(df, column="doc_id"):
    return {r[column]: r for r in df.collect()}
