import math
import random
import re
from collections import Counter

from ravelin.llm.lexical_search import search

from .helpers import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def plain_search(docs, items, top):
    """Scores of all documents for all items, straight from the formula."""
    counts = {i: Counter(terms(t)) for i, t in docs}
    n_docs, length = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        ranked = []
        for doc, c in counts.items():
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // max(length, 1)
            weigh = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                ranked.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:top], 1)]
    return out


def test_search_ranks_as_the_formula_does(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "ABCDEFGHijklé" for b in "aeiou0"]
    text = lambda n: "".join(rng.choice(words[:rng.choice((5, 20, 78))]) + rng.choice(" \n-_.,") for _ in range(n))
    texts = [text(rng.choice((0, 3, 30, 300))) for _ in range(400)]
    texts[7], texts[9], texts[11], texts[12] = None, "...", texts[10], texts[10]
    items = [(i, text(n)) for i, n in enumerate((1, 5, 40, 400, 0, 8))] + [(50, None), (51, "unheard of")]
    docs = documents(spark, texts).repartition(5).withColumnsRenamed({"lang": "score", "source": "rank"})
    for top in (1, 10):
        expected = plain_search(list(enumerate(texts, 1)), items, top)
        found = search(docs, spark.createDataFrame(items, "item_id long, text string"), top)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    in_blocks = search(docs, spark.createDataFrame(items, "item_id long, text string"), 10, block_terms=30)
    assert sorted(map(tuple, in_blocks.collect())) == sorted(expected)


def test_odd_rows(spark):
    rows = [(None, "One word"), (4, "one word"), (4, "one word"), (5, "Other"), (6, "Unlike the rest"), (7, "Nothing shared here at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "ONE"), (1, "word"), (None, "other")], "item_id long, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in search(docs, items).collect()]
    assert sorted(found, key=str) == [(1, 1, 4), (1, 2, 4), (1, 3, None), (None, 1, 5)]
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0


def test_very_long_text_counts_whole(spark):
    long = "common " * 400_000 + "needle"
    docs = documents(spark, [long, "common", "more", "others"])
    items = spark.createDataFrame([(1, "needle")], "item_id long, text string")
    assert [r.doc_id for r in search(docs, items).collect()] == [1]
