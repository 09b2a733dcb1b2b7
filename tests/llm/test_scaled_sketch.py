import random

from pyspark.sql import functions as F

from ravelin.llm.scaled_sketch import add_sketch, containment, fingerprint, merged

from .helpers import WORD, documents


def shingles(text, n=5):
    words = WORD.findall(text or "")
    return {" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def pairs(spark, texts):
    rows = [(i, a, b) for i, (a, b) in enumerate(texts)]
    both = add_sketch(add_sketch(spark.createDataFrame(rows, "doc_id long, a string, b string"), "x", "a"), "y", "b")
    return both.select("doc_id", containment(F.col("x"), F.col("y")).alias("near"), "x", "y").orderBy("doc_id").collect()


def test_short_texts_are_compared_exactly(spark):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice("abcd") + rng.choice([" ", "\n", " \t "]) for _ in range(n))
    texts = []
    for n in range(60):
        whole = text(n)
        texts.append((whole, whole[:len(whole) // 2] + text(n // 2)))
    for (a, b), row in zip(texts, pairs(spark, texts)):
        own, other = shingles(a), shingles(b)
        assert len(row.x) == len(own)
        assert row.near == (len(own & other) / len(own) if own else float(not other)), (a, b)


def test_estimates_hold_for_very_unequal_texts(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    texts = []
    for n in (400, 4000, 40_000, 400_000):
        part = text(4000)
        texts += [(part, f"{text(n)} {part} {text(n)}"), (part, f"{' '.join(part.split()[:2000])} {text(n)}"), (part, text(n))]
    for (a, b), row in zip(texts, pairs(spark, texts)):
        own, other = shingles(a), shingles(b)
        assert abs(row.near - len(own & other) / len(own)) < 0.08


def test_sketches_of_parts_merge_to_that_of_the_whole(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    blocks = [(text(n), text(m)) for n in (0, 3, 70, 900) for m in (1, 50, 5000)]
    rows = [(i, a, b) for i, (a, b) in enumerate(blocks)]
    frame = spark.createDataFrame(rows, "doc_id long, a string, b string")
    for one_in, least in ((8, 64), (2, 4)):
        sketched = frame
        for name in "ab":
            sketched = add_sketch(sketched, f"of_{name}", name, one_in=one_in, least=least)
        for row in sketched.select("*", merged(F.col("of_a"), F.col("of_b"), one_in, least).alias("both")).collect():
            every = add_sketch(frame.where(f"doc_id = {row.doc_id}").select(F.explode(F.array("a", "b")).alias("text")), "s", one_in=1, least=0)
            hashes = sorted({h for r in every.collect() for h in r.s})
            low = [h for h in hashes if h < (1 << 64) // one_in - (1 << 63)]
            assert row.both == (low if len(low) >= least else hashes[:least])


def test_odd_rows(spark):
    docs = documents(spark, [None, "", " \n\t", "one", "one", "One", "a b c d e f " * 50_000]).withColumn("low_hashes", F.lit("own"))
    out = add_sketch(docs, "lang").withColumn("print", fingerprint(F.col("lang"))).orderBy("doc_id").collect()
    assert out[0].print == out[1].print == out[2].print == "" and out[3].print == out[4].print != out[5].print
    assert len(out[6].lang) == 6 and out[6].low_hashes == "own"
    assert add_sketch(docs.limit(0), "s").count() == 0
