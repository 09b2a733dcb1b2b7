"""Mixing against water-filling and highest quotients in plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ravelin.llm.mixing import block_quotas, mixed_documents, plan_mix, source_targets
from tests.llm.helpers import WORD, documents


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        targets = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in order}
        above = {s for s in order if targets[s] > most * sizes[s] + 1e-9}
        if not above:
            return targets
        capped |= above


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 5, "c": 7, "d": 1, None: 40}, {"é": 3, "z": 900, "Z": 0}, {"a": 0}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (1, 2, 3), 3)
    assert {r.source: r.target for r in got.collect()} == pytest.approx(plain_targets(sizes))


def test_quotas_are_the_highest_quotients(spark):
    made = random.Random(2)
    shares = {(s, f"s{i}"): made.random() ** 4 * 50 for s in range(20) for i in range(12)}
    got = {(r.shard, r.source): r.quota for r in block_quotas(spark.createDataFrame([(*k, v) for k, v in shares.items()], "shard int, source string, share double")).collect()}
    for shard in range(20):
        own = {k: v for k, v in shares.items() if k[0] == shard}
        best = sorted(((-v / (2 * j + 1), k) for k, v in own.items() for j in range(200)))[:round(sum(own.values()))]
        assert {k: got[k] for k in own} == {k: Counter(k for _, k in best)[k] for k in own}


@pytest.fixture
def corpus(spark):
    made = random.Random(5)
    sources = [made.choice(["a"] * 6 + ["b", "c", None]) for _ in range(300)]
    texts = [" \n".join(f"w{i}x{j}" for j in range(made.randrange(120))) for i in range(298)] + [None, " "]
    return documents(spark, texts, sources)


@pytest.mark.parametrize("shard_words", [1 << 22, 2000])
def test_taken_words_meet_targets(corpus, shard_words):
    rows = plan_mix(corpus, shard_words=shard_words).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 8 * (1 if shard_words > 2000 else 16) for s in targets)


def test_reruns_agree_and_texts_hold_what_is_taken(corpus):
    taken = {r.doc_id: r.taken for r in plan_mix(corpus.repartition(7)).collect()}
    assert taken == {r.doc_id: r.taken for r in plan_mix(corpus).collect()}
    clashing = corpus.withColumns({"size": F.lit("own"), "slot": F.lit(1), "copy": F.lit(2)})
    out = mixed_documents(clashing)
    assert out.columns == clashing.columns
    words, texts = Counter(), {r.doc_id: r.text for r in corpus.collect()}
    for r in out.collect():
        assert r.text in texts[r.doc_id] and r.size == "own"
        words[r.doc_id] += len(WORD.findall(r.text))
    assert {d: n for d, n in taken.items() if n} == words


def test_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["one two three"])
    assert [r.taken for r in plan_mix(docs.union(docs), block_words=1).collect()] == [3, 3]
    assert plan_mix(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0
    assert plan_mix(documents(spark, [None, ""])).agg(F.sum("taken")).first()[0] == 0
