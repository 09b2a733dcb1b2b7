"""The whole pipeline on a small table: every stage's decisions show in what it returns."""

from collections import Counter

import corpus_pipeline
from corpus_pipeline import STAGES, run
from ravelin.session import read_table
from tests.llm.helpers import PROSE


def test_stages_keep_columns_and_only_shrink_until_the_mix(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").cache()
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:4]:
        docs = stage(spark, docs, small_dir).cache()
        now = Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert docs.columns == columns and set(now) <= ids, name
        assert name == "source mix" or max(now.values()) == 1
        ids = set(now)
    assert docs.where("text is null").count() == 0


def test_run(spark, small_dir):
    rows = run(spark, small_dir)
    assert rows.count() > 0 and rows.where("size(ids) != length").count() == 0


def test_stages_keep_own_columns_and_odd_rows(spark, tmp_path):
    """Made-up documents with nulls, repeated rows and columns named like those that operators add."""
    good = PROSE + " " + " ".join(f"Boat {i} came in with the tide." for i in range(30))
    rows = [(i, good if i % 3 else None if i % 2 else "buy buy now ### " * 5, "a" if i % 2 else None, 40 + i, "mine") for i in range(60)]
    rows += [rows[1], rows[1], (None, good + "!", "b", 1, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score int, Kept string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    own = {tuple(r) for r in docs.drop("text").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and {tuple(r) for r in left.drop("text").collect()} <= own, name
        assert left.count() > 0 and stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    assert corpus_pipeline.drop_exact_copies(spark, docs, "").where("doc_id = 1").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().count() == 61
