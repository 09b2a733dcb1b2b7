import struct

from pyspark.sql import functions as F

from ravelin.models import text
from ravelin.plans import tweets
from tests.helpers import assert_same_rows


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def brute_force_tf(posts):
    import re
    from collections import Counter

    out = Counter()
    for pid, tweet in posts:
        pieces = re.split(r"\s", (tweet or "").lower())
        while len(pieces) > 1 and pieces[-1] == "":
            pieces.pop()
        for tok in pieces:
            out[(pid, murmur3_32(tok.encode("utf-8")) % 1000)] += 1
    return out


def test_label_balance_matches_sql(spark, sf_dir):
    df = text.label_balance(tweets.labelled(spark, sf_dir))
    assert_same_rows(df, tweets.TWEET_LABEL_BALANCE_SQL, sf_dir)


def test_term_frequency_brute_force(spark, sf_dir):
    posts = tweets.labelled(spark, sf_dir).dropDuplicates(["id"]).select("id", "tweet").collect()
    expected = brute_force_tf([(r["id"], r["tweet"]) for r in posts])
    got = {(r["id"], r["bucket"]): r["tf"] for r in tweets.tweet_term_frequency(spark, sf_dir).collect()}
    assert got == {k: float(v) for k, v in expected.items()}


def test_term_frequency_odd_text(spark):
    # Invented posts: empty, NULL, leading/inner/trailing white space, punctuation.
    rows = [(1, ""), (2, None), (3, " A\tb  c!! "), (4, "x\n")]
    df = spark.createDataFrame(rows, "id bigint, tweet string")
    got = {(r["id"], r["bucket"]): r["tf"] for r in text.term_frequency(df).collect()}
    assert got == {k: float(v) for k, v in brute_force_tf(rows).items()}


def _accuracy(df):
    return df.where(F.col("prediction") == F.col("label")).count() / df.count()


def test_forest_quality_and_laws(spark, sf_dir):
    scored = tweets.tweet_forest_train(spark, sf_dir)
    assert scored.count() == tweets.labelled(spark, sf_dir).count()
    assert _accuracy(scored) >= 0.62
    assert scored.where((F.col("probability_1") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_logistic_quality(spark, sf_dir):
    assert _accuracy(tweets.tweet_logistic_train(spark, sf_dir)) >= 0.65


def test_reloaded_model_scores_the_same(spark, sf_dir):
    posts, model, reloaded, _ = tweets.fit_save_reload(spark, sf_dir)
    a = sorted((r["id"], r["prediction"], r["probability_1"]) for r in text.score(model, posts).collect())
    b = sorted((r["id"], r["prediction"], r["probability_1"]) for r in text.score(reloaded, posts).collect())
    assert a == b


def test_class_probabilities_sum_to_one(spark, sf_dir):
    from pyspark.ml.functions import vector_to_array

    posts, model, _, _ = tweets.fit_save_reload(spark, sf_dir)
    probs = model.transform(posts).select(vector_to_array("probability").alias("p"))
    bad = probs.where(F.abs(F.aggregate("p", F.lit(0.0), lambda a, x: a + x) - 1.0) > 1e-9)
    assert probs.count() == posts.count() and bad.count() == 0


def test_logistic_beats_majority_on_held_out_posts(spark, sf_dir):
    posts = tweets.labelled(spark, sf_dir).dropDuplicates(["id"])
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    train, test = posts.where(~held), posts.where(held)
    model = text.fit(train, text.logistic())
    scored = text.score(model, text.with_label(test))
    acc = _accuracy(scored)
    majority = text.with_label(test).groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority, (acc, majority)


def test_csv_without_line_breaks_is_split_over_tasks(spark, tmp_path):
    # Invented posts.
    rows = spark.range(20_000).selectExpr("4 * (id % 2)", "id", "'Tue Apr 16'", "'NO_QUERY'", "'ann'", "'good day, all'")
    rows.coalesce(1).write.csv(str(tmp_path / "posts"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        whole, split = (text.read_labelled_csv(spark, str(tmp_path / "posts"), multi_line) for multi_line in (True, False))
        tasks = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
        assert tasks[0] == 1 and tasks[1] > 4
        assert sorted(whole.collect()) == sorted(split.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
