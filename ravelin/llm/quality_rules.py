"""Rule-based quality filtering as a short-circuit cascade.

Text statistics are Spark expressions. The rules that judge them run one after the other, and a document
that fails one is not tested further; the order that saves most work is found on a sample, from how many
documents each rule rejects and how long it takes.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ravelin.llm.columns import unused

_BLANKS = " \t\n\x0b\x0c\r"
_BLANK, _OTHER, _SYMBOL = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]", r"[#*$%&|<>]"
_WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _with_repeated_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Add the number of words in windows of eight that occur twice or more in the array column `words`.

    Every array that a lambda looks into is a column of its own, so that it is computed once per row."""
    hashes, placed, places = unused(df, "window_hashes", "placed_hashes", "places")
    get, h = F.get, F.col(hashes)
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):  # hashes of two, four and eight words in a row
        first = F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0)))
        df = df.withColumn(hashes, F.transform(first, lambda x, i: F.xxhash64(x, get(h, i + step))))
    # Few texts repeat a window; counting distinct hashes spares the others the rest. Hashes are sorted with
    # their places, which leaves equal ones next to each other.
    with_place = F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
    df = df.withColumn(placed, F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(with_place)).otherwise(F.array().cast("array<struct<hash: bigint, place: int>>")))
    p = F.col(placed)
    same = lambda x, i: F.coalesce(x["hash"] == get(p, i)["hash"], F.lit(False))
    repeated = F.filter(p, lambda x, i: same(x, i - 1) | same(x, i + 1))
    df = df.withColumn(places, F.sort_array(F.transform(repeated, lambda x: x["place"])))
    # Sorted by place, each window adds the words up to the next one, eight at most.
    gaps = F.transform(places, lambda x, i: F.least(F.lit(_WINDOW), F.coalesce(get(places, i + 1) - x, F.lit(_WINDOW))))
    return df.withColumn(out, F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add to `docs`, all long: n_words, word_chars (characters in words), n_symbols (any of #*$%&|<>),
    n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words (words in runs of eight
    words that the text holds twice or more, the first included).

    Words are runs of anything but ASCII white space; a null text has none. Columns of `docs` with one of
    these names are replaced; repeated rows and extra columns pass through.
    """
    own = docs.drop(*STATISTICS)
    words, = unused(own, "words")
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.trim(text, F.lit(_BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_OTHER))
    split = own.withColumn(words, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _BLANK)))
    counted = split.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, _BLANK, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")})
    return _with_repeated_words(counted, words, "n_repeat_words").select(*own.columns, *STATISTICS)


def prose_rules(text_column: str = "text") -> dict[str, Column]:
    """Conditions on a row with `text_statistics` that prose of any language meets, by name."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "few symbols": F.col("n_symbols") <= 0.08 * F.col("word_chars"),
        "few capitals": share(r"\p{Lu}") <= 0.4,
        "few exclamations": share("!") <= 0.05,
        "words of usual length": (F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))).between(2, 20),
        "few repeated lines": F.col("n_dup_lines") <= 0.3 * F.size(F.split(text, "\n")),
    }


def by_rejection_per_cost(sample: DataFrame, rules: Mapping[str, Column], times: int = 10) -> list[str]:
    """Names of `rules`, those first that reject most rows of `sample` per second of testing.

    Every row is tested `times` times, and the time of a job without a rule is taken off, so that the cost is that
    of the rule and not that of starting a job."""
    turn, = unused(sample, "turn")
    sample = sample.withColumn(turn, F.explode(F.sequence(F.lit(1), F.lit(times)))).persist()

    def timed(rule: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(~rule)).first()[0]
        return rejected, time.perf_counter() - began

    try:
        timed(F.col(turn) > 0)  # fills the cache
        idle = min(timed(F.col(turn) > 0)[1] for _ in range(2))
        found = {name: timed(rule) for name, rule in rules.items()}
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: found[name][0] / max(found[name][1] - idle, 1e-3), reverse=True)


def passes_all(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Whether a row meets all rules; those after the first failure are not evaluated."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], verdict).otherwise(F.lit(False))
    return verdict


def judge_quality(docs: DataFrame, text_column: str = "text", min_words: int = 20, max_repeat_percent: int = 30, sample_rows: int = 1000) -> DataFrame:
    """Add `text_statistics`, base_failed and kept to `docs`.

    base_failed: fewer than `min_words` words, or over `max_repeat_percent` of them in repeated windows.
    kept: not base_failed, and all `prose_rules` met. `sample_rows` bounds the rows on which the rules are timed,
    which come from the first partitions; they set the order of testing and never its outcome. Columns of `docs` with one of the added
    names are replaced. Null and empty texts fail for want of words; an empty table stays empty.
    """
    docs, rules = docs.drop("base_failed", "kept"), prose_rules(text_column)
    own = text_statistics(docs, text_column)
    # One task reads on until it has enough rows; a plain limit would take that many of every partition.
    order = by_rejection_per_cost(text_statistics(docs.coalesce(1).limit(sample_rows), text_column), rules)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return own.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes_all(rules, order))
