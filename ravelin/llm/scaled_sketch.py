"""Document fingerprints that estimate how much of one text another contains.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so it grows with the text
and long and short texts are compared on the same hashes. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ravelin.llm.columns import unused

_BLANKS, _BLANK = " \t\n\x0b\x0c\r", r"[\x20\x09-\x0D]+"
#: A sketch keeps one hash in so many, and of short texts so many hashes at least.
ONE_IN, LEAST = 8, 64
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def _limit(one_in: int) -> int:
    """The highest hash, as a signed integer, that a sketch of one hash in `one_in` keeps in any case."""
    return _LOWEST + (1 << 64) // one_in - 1


def add_sketch(docs: DataFrame, out: str, text_column: str = "text", shingle_words: int = 5, one_in: int = ONE_IN, least: int = LEAST) -> DataFrame:
    """Add to `docs` the sketch of its texts as `out`: a sorted array of distinct shingle hashes.

    Words are runs of anything but ASCII white space, taken as they are. A shingle is `shingle_words` words in
    a row; a text of fewer words is one shingle, and a null, empty or blank one has none and an empty sketch.
    The sketch keeps each hash in the lowest 1 / `one_in` of the range. Texts with fewer than `least` of those
    keep their `least` lowest hashes, or all, so that short texts are compared exactly.

    A column named `out` is replaced, all others pass through; repeated rows get equal sketches. Whole texts
    count, and an empty table stays empty.
    """
    source, = unused(docs, "sketched_text")
    own = docs.withColumn(source, F.col(text_column)).drop(out)
    hashes, low = unused(own, "shingle_hashes", "low_hashes")
    trimmed, h = F.trim(F.coalesce(F.col(source), F.lit("")), F.lit(_BLANKS)), F.col(hashes)
    # Arrays that a lambda looks into are columns of their own, so that they are computed once per row.
    words = own.withColumn(hashes, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _BLANK)))
    words = words.withColumn(hashes, F.transform(h, lambda w: F.xxhash64(w)))
    starts = F.slice(h, 1, F.greatest(F.size(h) - shingle_words + 1, F.least(F.size(h), F.lit(1))))
    shingles = words.withColumn(hashes, F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + step) for step in range(1, shingle_words)])))
    kept = shingles.withColumn(low, F.array_distinct(F.filter(h, lambda x: x <= _limit(one_in))))
    sketch = F.when(F.size(low) >= least, F.sort_array(low)).otherwise(F.slice(F.sort_array(F.array_distinct(h)), 1, least))
    return kept.withColumn(out, sketch).select(*own.drop(source).columns, out)


def _known(sketch: Column, one_in: int, least: int) -> Column:
    """The hash up to which a sketch holds all hashes of its text."""
    return F.when(F.size(sketch) < least, F.lit(_HIGHEST)).otherwise(F.greatest(F.lit(_limit(one_in)), F.element_at(sketch, -1)))


def _both(a: Column, b: Column, one_in: int, least: int) -> list[Column]:
    """Two sketches cut to the hashes that both texts are known by."""
    known = F.least(_known(a, one_in, least), _known(b, one_in, least))
    return [F.filter(s, lambda x: x <= known) for s in (a, b)]


def containment(sketch: Column, other: Column, one_in: int = ONE_IN, least: int = LEAST) -> Column:
    """Estimated share (0 to 1) of a text's distinct shingles that stand in another text as well.

    Equal sketches give 1, two empty ones included. A text without a hash among those that both sketches
    cover gives 0 otherwise. Sketches must be made with the same parameters; null sketches give null."""
    own, others = _both(sketch, other, one_in, least)
    return F.when(sketch == other, 1.0).when(F.size(own) == 0, 0.0).when(sketch.isNotNull() & other.isNotNull(), F.size(F.array_intersect(own, others)) / F.size(own))


def merged(sketch: Column, other: Column, one_in: int = ONE_IN, least: int = LEAST) -> Column:
    """The sketch of two texts taken together, shingles across their border aside."""
    union = F.sort_array(F.array_union(sketch, other))
    low = F.filter(union, lambda x: x <= _limit(one_in))
    return F.when(F.size(low) >= least, low).otherwise(F.slice(union, 1, least))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in ascending order with blanks between them."""
    return F.concat_ws(" ", sketch.cast("array<string>"))
