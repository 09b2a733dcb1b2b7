"""Removed passages against a plain search for every string's first place."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ravelin.llm.suffix_dedup import drop_repeated_passages, longest_previous_factors, passage_factors, stretches, string_factors
from tests.llm.helpers import documents


def plain(texts, length):
    """Per text: removed bytes, removed runs and what is left."""
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(raw[i:i + length])
        runs = int(np.sum(gone[:-1] & ~np.concatenate([[False], gone[:-2]])))
        out.append((len(raw), int(gone.sum()), runs, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


@pytest.fixture(scope="module")
def texts():
    made = random.Random(8)
    word = lambda: "".join(made.choice("abcdeé") for _ in range(made.randrange(1, 8)))
    fresh = lambda n: " ".join(word() for _ in range(n))
    passages = [fresh(made.randrange(10, 60)) for _ in range(12)]
    out = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 400, passages[0] * 3, "x" * 101]
    for _ in range(150):
        parts = [fresh(made.randrange(0, 30)) + made.choice(passages)[made.randrange(8):] for _ in range(made.randrange(4))]
        out.append(" ".join(parts) + fresh(5))
    near = out[40].split(" ")
    return out + [out[30], out[30]] + [" ".join(near[:i] + [word()] + near[i + 1:]) for i in range(0, len(near), 9)]


@pytest.mark.parametrize("length,most", [(100, 20_000), (64, 20_000), (100, 3)])
def test_same_bytes_go_as_in_a_plain_search(spark, texts, length, most):
    got = drop_repeated_passages(documents(spark, texts).repartition(6), length, most_per_part=most).collect()
    assert len(got) == len(texts)
    want = plain(texts, length)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id - 1], r.doc_id


def test_equal_strings_have_equal_stretches():
    text = bytes(random.Random(1).choices(b"abc ", k=3000))
    anchors, contents, starts, counts = stretches(text, 100)
    assert counts.sum() == len(text) - 99 and (starts == np.cumsum(counts) - counts).all()
    again = stretches(b"another beginning " + text, 100)
    assert len(set(contents[1:].tolist()) - set(again[1].tolist())) == 0


def common(one, other):
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


@pytest.mark.parametrize("least", [1, 3])
def test_factors_of_all_suffixes_equal_those_of_a_plain_search(least):
    made = random.Random(4)
    for text in [b"", b"a", b"aaaaaaaa", b"abcabcabc", *(bytes(made.choices(b"ab", k=60)) for _ in range(30))]:
        suffixes = [text[i:] for i in range(len(text))]
        order = sorted(range(len(text)), key=suffixes.__getitem__)
        shared = [0] * bool(text) + [common(suffixes[a], suffixes[b]) for a, b in zip(order, order[1:])]
        want = [max((common(s, suffixes[j]) for j in range(i)), default=0) for i, s in enumerate(suffixes)]
        want = [w if w >= least else 0 for w in want]
        assert longest_previous_factors(np.array(order, int), np.array(shared, int), least).tolist() == want
        assert passage_factors(suffixes, least).tolist() == want


def test_factors_of_many_equal_strings():
    text = np.frombuffer(b"z" * 5000, np.uint8)
    assert string_factors(text, np.arange(4900), 100).tolist() == [0] + [100] * 4899


def test_stretches_that_only_seem_equal_are_told_apart():
    texts = [b"a" * 150 + b"b", b"a" * 150 + b"c", b"d" * 151, b"a" * 150 + b"b"]
    assert passage_factors(texts, 100).tolist() == [0, 150, 0, 151]


def test_copies_longer_than_a_run(spark):
    made = random.Random(6)
    long = "".join(made.choices("abcdefgh ", k=600_000))
    got = drop_repeated_passages(documents(spark, [long, "new " + long[1000:], long + "!"])).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in got} == {1: (0, long.encode()), 2: (599_000, b"new "), 3: (600_000, b"!")}


def test_ids_repeated_null_or_missing(spark):
    long = "".join(random.Random(2).choices("abcdef ", k=300))
    docs = documents(spark, [long]).withColumn("start", F.lit("own"))
    same = drop_repeated_passages(docs.union(docs)).collect()
    assert [r.n_removed for r in same] == [0, 0]
    without = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert {(r.doc_id, r.n_removed) for r in drop_repeated_passages(without.union(docs)).collect()} == {(1, 0), (None, 300)}
    other = docs.withColumn("text", F.concat(F.lit("before "), "text"))
    assert sorted(r.n_removed for r in drop_repeated_passages(docs.union(other)).collect()) in ([0, 300],)
    assert drop_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_passages(docs, length=10)
