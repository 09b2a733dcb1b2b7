"""Exact deduplication against grouping in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ravelin.llm.bloom_dedup import ADDED, mark_copies
from tests.llm.helpers import by_id, documents

TEXTS = ["a b", "a b", "a  b", "", None, "A b", "é", "é", "a b", *[f"alone {i}" for i in range(300)], "alone 7"]


@pytest.mark.parametrize("filter_bits", [1 << 30, 1 << 16])
def test_largest_id_of_equal_texts_stays(spark, filter_bits):
    got = by_id(mark_copies(documents(spark, TEXTS), max_filter_bits=filter_bits))
    for i, text in enumerate(TEXTS, 1):
        group = [j for j, other in enumerate(TEXTS, 1) if (other or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert len(got) == len(TEXTS)


def test_own_columns_pass_and_clashing_ones_are_replaced(spark):
    docs = documents(spark, ["x", "x"]).withColumns({"kept": F.lit("own"), "text_hash": F.lit("stays"), "MAY_REPEAT": F.lit(1)})
    out = mark_copies(docs)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "text_hash", "MAY_REPEAT", *ADDED]
    assert {r.text_hash for r in out.collect()} == {"stays"}


def test_repeated_rows_null_ids_and_no_rows(spark):
    one = documents(spark, ["x"])
    assert [r.kept for r in mark_copies(one.union(one)).collect()] == [True, True]
    mixed = one.union(one.withColumn("doc_id", F.lit(None).cast("long")))
    assert {(r.doc_id, r.kept) for r in mark_copies(mixed).collect()} == {(1, True), (None, False)}
    assert mark_copies(one.limit(0)).count() == 0
