"""Text statistics against plain Python, and the verdicts of the cascade."""

import random
from collections import Counter

from pyspark.sql import functions as F

from ravelin.llm.quality_rules import by_rejection_per_cost, judge_quality, passes_all, text_statistics
from tests.llm.helpers import PROSE, WORD, by_id, documents


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_statistics(spark):
    made = random.Random(4)
    texts = [None, "", " \n\t ", "a", "\x1cé 👍🏽 #a*$ <b>|%&", "x\nx\n \n\nx \ny", " ".join(["so"] * 9), " ".join(["so"] * 8), PROSE + " " + PROSE, "a b c d e f g h " * 3 + "i", "w " * 30_000]
    texts += [" ".join(made.choice("abc") for _ in range(made.randrange(200))) for _ in range(60)]
    got = by_id(text_statistics(documents(spark, texts).withColumns({"words": F.lit(1), "n_words": F.lit("own")})))
    for i, text in enumerate(texts, 1):
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain(text), repr(text)[:50]


def test_verdicts(spark):
    # Made-up junk of several kinds after two clean texts.
    texts = [PROSE, PROSE + "\nIt wasn't much & cost $5.", "too short", f"{PROSE} " * 4, PROSE.replace(" ", "### "), PROSE.upper(), PROSE.replace(" ", "!! "), PROSE.replace(" ", " | "), None]
    got = by_id(judge_quality(documents(spark, texts)))
    assert [got[i].kept for i in range(1, 10)] == [True, True] + [False] * 7
    assert [i for i in got if got[i].base_failed] == [3, 4, 9]
    assert judge_quality(documents(spark, ["a"]).limit(0)).count() == 0


def test_order_and_short_circuit(spark):
    rows = spark.range(1000)
    rules = {"none": F.col("id") >= 0, "most": F.col("id") < 10}
    assert by_rejection_per_cost(rows, rules) == ["most", "none"]
    # The second rule would fail on the rows that the first rejects.
    strict = {"first": F.col("id") < 5, "second": F.when(F.col("id") >= 5, F.raise_error(F.lit("tested")).cast("boolean")).otherwise(True)}
    assert rows.where(passes_all(strict, ["first", "second"])).count() == 5


def test_very_long_text_is_exact(spark):
    made = random.Random(6)
    words = [str(made.randrange(10**5)) for _ in range(1_500_000)]
    text = " ".join(words + words[70:80])
    assert by_id(text_statistics(documents(spark, [text])))[1].n_repeat_words == plain(text)[-1] >= 20
