"""The additive model on data with a known answer, and held-out accuracy on labelled documents."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from ravelin.llm.quality_model import fit_additive, is_held_out, score_quality, text_features, train_quality
from ravelin.session import read_table
from tests.llm.helpers import PROSE, documents


def test_learns_single_features_and_an_interaction():
    made = np.random.default_rng(0)
    x = made.uniform(-1, 1, (6000, 4))
    y = ((x[:, 0] * x[:, 1] > 0) ^ (x[:, 2] > 0.8)).astype(float)
    model = fit_additive(x[:4000], y[:4000])
    assert (0, 1) in model.pairs and np.mean((model.score(x[4000:]) > 0.5) == y[4000:]) > 0.9
    assert np.mean((fit_additive(x[:4000], y[:4000], pairs=0).score(x[4000:]) > 0.5) == y[4000:]) < 0.7


def test_labels_of_one_kind_or_none():
    assert (fit_additive(np.zeros((5, 2)), np.ones(5)).score(np.zeros((1, 2))) > 0.5).all()
    assert fit_additive(np.zeros((0, 2)), np.zeros(0)).score(np.ones((1, 2))) == 0.5


def test_features_of_odd_texts_are_numbers():
    assert all(np.isfinite(text_features(t)).all() for t in ("", " ", "\n", "é", "a" * 100_000))


def test_held_out_accuracy(spark, sf_dir):
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = train_quality(docs, labels)
    rows = score_quality(docs, model).join(labels, "doc_id").withColumn("held_out", is_held_out(F.col("doc_id"))).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    assert np.mean([r.predicted == r.quality for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    again = score_quality(docs.repartition(5), train_quality(docs.repartition(3), labels)).select("doc_id", "score").collect()
    assert dict(map(tuple, again)).items() >= {r.doc_id: r.score for r in rows}.items()


def test_nulls_clashing_columns_and_no_rows(spark):
    docs = documents(spark, [None, PROSE]).withColumn("score", F.lit("own"))
    out = score_quality(docs, fit_additive(np.zeros((0, 14)), np.zeros(0)))
    assert [r.score for r in out.collect()] == [0.5, 0.5] and out.columns[-2:] == ["score", "predicted"]
    assert score_quality(docs.limit(0), fit_additive(np.zeros((0, 14)), np.zeros(0))).count() == 0
