"""Fingerprints and links against a plain comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ravelin.llm.simhash import covering_masks, fingerprint, grouped, links_in_bucket, mark_near_copies
from ravelin.operators.components import connected_components
from tests.llm.helpers import PROSE, WORD, by_id, documents


def plain_fingerprint(text, n):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = WORD.findall(lower)
    runs = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] if len(words) >= n else [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Smallest id reachable, by relaxation over all pairs. prints: id to fingerprint."""
    low = {i: i for i in prints}
    while True:
        new = {i: min(low[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius) for i in prints}
        if new == low:
            return low
        low = new


def test_fingerprint_of_odd_texts():
    texts = ["", " \t\n", "One", "one two", "ONE two\x0bthree", "É é É é É", "a b c d", PROSE, "ab " * 70_000, "\x1cx y z"]
    for text in texts:
        assert fingerprint(text, 3) == plain_fingerprint(text, 3), text[:20]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_avoids_any_positions(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all(any(not m & sum(1 << p for p in at) for m in masks) for at in combinations(range(64), radius))


def test_large_and_small_buckets_link_alike():
    mask, free = covering_masks(2)[0], [i for i in range(64) if not covering_masks(2)[0] >> i & 1]
    made = random.Random(3)
    prints = np.array(sorted({sum(1 << b for b in made.sample(free, 3)) for _ in range(600)}), np.uint64)
    low = components({i: int(p) for i, p in enumerate(prints)}, 2)
    links = links_in_bucket(prints, mask, 2)
    assert len(prints) > 256 and {(int(a), int(b)) for a, b in links} == {(i, c) for i, c in low.items() if i != c}


def test_groups_equal_comparison_of_all_pairs(spark):
    made = random.Random(1)
    prints = [made.getrandbits(64) for _ in range(30)] + [0, 0]
    for _ in range(8):  # chains of small steps
        prints += [p ^ (1 << made.randrange(64)) ^ (1 << made.randrange(64)) for p in prints[-20:]]
    ids = made.sample(range(10_000), len(prints))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in zip(ids, prints)]
    got = grouped(spark.createDataFrame(rows, "doc_id long, print long"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == components(dict(zip(ids, prints)), 2)
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == dict(zip(ids, prints))


def test_texts_nulls_repeats_and_no_rows(spark):
    docs = documents(spark, [PROSE, None, PROSE.upper(), "", "other words of no concern here"])
    got = by_id(mark_near_copies(docs.withColumn("print", F.lit("own"))))
    assert [got[i].component_id for i in range(1, 6)] == [1, 2, 1, 2, 5]
    assert got[2].fingerprint == "0" * 16
    assert mark_near_copies(docs.union(docs)).count() == 10
    without = docs.withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))
    assert {r.component_id for r in mark_near_copies(without).where("doc_id is null").collect()} == {3}
    assert mark_near_copies(docs.limit(0)).count() == 0


def test_components_of_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (50, 60), (60, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {50: 50, 60: 50}
