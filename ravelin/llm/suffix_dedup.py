"""Removal of passages that an earlier document, or an earlier place in the same one, holds already.

A byte goes if some string of `length` bytes over it also starts earlier in the corpus. Longest-previous-factor
arrays tell: for a suffix, the longest beginning that it shares with an earlier one, which is found among its
neighbours in suffix order. No machine could sort all suffixes of a large corpus, so hashes first bring together
the texts that may match:

1. Every string of `length` bytes contains an anchor: the 32 bytes in it with the smallest hash. Equal
   strings have equal anchors. Strings in a row with the same anchor form a stretch, kept as two hashes
   (of the anchor and of all its bytes) and a place.
2. Sorted by these hashes, a stretch that seems to repeat an earlier one whole lies next to it. Such stretches in
   a row that follow the same earlier text form a run. The texts of both meet, and of these only the suffixes at
   their beginnings need sorting.
3. Stretches that share an anchor but differ elsewhere repeat in part or not at all. Their texts meet by anchor,
   and all their suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ravelin.session import run_dir

_ANCHOR = 32
_U = np.uint64
#: Odd factors that mix 64-bit words, and the inverse of the first.
_MIX, _SPREAD = _U(0x9E3779B97F4A7C15), _U(0xBF58476D1CE4E5B9)
_UNMIX = _U(pow(int(_MIX), -1, 1 << 64))
#: Bytes of text that are hashed or sorted at once.
_BLOCK = 2 << 20
#: Runs of copied stretches end where their document passes a multiple of this many bytes.
_RUN = 1 << 18
_NO_ID = (1 << 63) - 1
_PLACE = "doc long, version int, start int"


def _words(text: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on as one number, without copying."""
    return np.lib.stride_tricks.as_strided(text[:8].view(kind), (len(text) - 7,), (1,))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


class _Powers:
    """Powers of the mixing factor and of its inverse, extended as needed."""

    up = down = np.ones(1, _U)

    @classmethod
    def to(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            cls.up, cls.down = (np.multiply.accumulate(np.concatenate([[_U(1)], np.full(2 * size, f)])) for f in (_MIX, _UNMIX))
        return cls.up[:size], cls.down[:size]


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, start and number of strings of each stretch of one text."""
    if len(text) < length:
        return np.empty(0, _U), np.empty(0, _U), np.empty(0, np.int64), np.empty(0, np.int64)
    size = len(text) - _ANCHOR + 1
    words, hashes = _words(np.frombuffer(text, np.uint8)), np.zeros(size, _U)
    for at in range(0, _ANCHOR, 8):
        hashes += words[at:at + size]
        hashes *= _MIX
        hashes ^= hashes >> _U(29)
    hashes *= _SPREAD
    hashes ^= hashes >> _U(32)
    # The position in the low bits makes the first of equal minima win, here as in any copy.
    low = _U((1 << int(size).bit_length()) - 1)
    anchors = (_sliding_min(hashes & ~low | np.arange(size, dtype=_U), length - _ANCHOR + 1) & low).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    ends = np.append(starts[1:], len(anchors))
    up, down = _Powers.to(size)
    sums = np.concatenate([[_U(0)], np.cumsum(hashes * up)])
    content = (sums[ends + length - _ANCHOR] - sums[starts]) * down[starts] + (ends - starts).astype(_U) * _SPREAD
    return hashes[anchors[starts]], content, starts, ends - starts


def longest_previous_factors(order: np.ndarray, shared: np.ndarray, least: int) -> np.ndarray:
    """For each suffix, how many bytes it shares with the earlier suffix most like it; 0 if fewer than `least`.

    `order` holds the positions of all suffixes, from 0 on, in suffix order, and `shared` what each shares with the
    one before it there. The earlier suffix most like a given one is the nearest with a smaller position, above or
    below it; both share the least that any neighbours on the way do."""
    factors = np.zeros(len(order), np.int64)
    for step, likeness in ((-1, shared), (1, np.append(shared[1:], 0))):
        near, common, open_ = np.arange(len(order)) + step, likeness.astype(np.int64), np.flatnonzero(likeness >= least)
        while len(open_):
            at = near[open_]
            earlier = order[at] < order[open_]
            done = order[open_[earlier]]
            factors[done] = np.maximum(factors[done], common[open_[earlier]])
            # Go on past later suffixes, to where they stand in their own search.
            open_, at = open_[~earlier], at[~earlier]
            common[open_], near[open_] = np.minimum(common[open_], common[at]), near[at]
            open_ = open_[common[open_] >= least]
    return factors


def string_factors(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Longest previous factors of the strings of `length` bytes at `starts`, each seen as a suffix that ends there:
    `length` for a string that comes before it in `starts` as well, else 0.

    Prefix doubling puts the strings in suffix order."""
    ranks, depth = np.unique(_words(np.concatenate([text, np.zeros(length + 8, np.uint8)]), ">u8").astype(_U), return_inverse=True)[1], 8
    while 2 * depth < length:
        ranks, depth = np.unique(ranks[:-depth].astype(_U) << _U(32) | ranks[depth:].astype(_U), return_inverse=True)[1], 2 * depth
    whole = ranks[starts].astype(_U) << _U(32) | ranks[starts + length - depth].astype(_U)
    order = np.argsort(whole)
    keys = whole[order]
    return longest_previous_factors(order, np.concatenate([[0], np.where(keys[1:] == keys[:-1], length, 0)]), length)


def passage_factors(passages: list[bytes], least: int) -> np.ndarray:
    """Longest previous factors of whole passages, given in the order of their places; 0 where under `least`."""
    order = sorted(range(len(passages)), key=passages.__getitem__)
    shared = [0] + [_shared(passages[a], passages[b], least) for a, b in zip(order, order[1:])]
    return longest_previous_factors(np.array(order), np.array(shared), least)


def _shared(one: bytes, other: bytes, least: int) -> int:
    size = min(len(one), len(other))
    if one[:least] != other[:least]:
        return 0
    if one[:size] == other[:size]:
        return size
    return int((np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size)).argmax())


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64) if kind != "binary" else c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [n for n, _ in fields])


_STRETCH = f"anchor long, content long, {_PLACE}, strings int"
#: A stretch to compare, with the place of the one that it seems to repeat whole; that has the start -1 if there is none.
_FOUND = f"anchor long, {_PLACE}, strings int, source_doc long, source_version int, source_start int"


def _stretch_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for doc, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                anchor, content, start, strings = stretches(text.as_py(), length)
                held.append((anchor.view(np.int64), content.view(np.int64), np.full(len(start), doc), np.full(len(start), version), start, strings))
                size += len(start)
                if size > 100_000:
                    yield _batch(_STRETCH, *map(np.concatenate, zip(*held)))
                    held, size = [], 0
            if size:
                yield _batch(_STRETCH, *map(np.concatenate, zip(*held)))
    return rows


def _sorted_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches in order: those that seem to repeat the one before them whole, and the first of each
    content whose anchor has other contents as well. What lies at either end of a partition may go on in the
    next, so it is always compared by anchor."""
    alone = lambda rows: _batch(_FOUND, *rows[[0, 2, 3, 4, 5]], *np.full((3, rows.shape[1]), [[0], [0], [-1]]))
    before, held, at_edge = None, None, True  # the last row; a first stretch whose successor isn't known
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        last = np.concatenate([np.full((6, 1), -1) if before is None else before, rows[:, :-1]], 1)
        same_anchor, same_content = rows[0] == last[0], (rows[:2] == last[:2]).all(0)
        if before is None:
            same_anchor[0] = same_content[0] = False
        repeated_row = same_content & (rows[2:5] == last[2:5]).all(0)
        before = rows[:, -1:]
        if (copies := same_content & ~repeated_row).any():
            yield _batch(_FOUND, *rows[[0, 2, 3, 4, 5]][:, copies], *last[2:5, copies])
        firsts = rows[:, ~same_content]
        if held is not None:
            firsts = np.concatenate([held[0], firsts], 1)
        if not firsts.shape[1]:
            continue
        alike = firsts[0, 1:] == firsts[0, :-1]
        near = np.concatenate([[at_edge or (held is not None and held[1])], alike]) | np.append(alike, False)
        at_edge, held = False, (firsts[:, -1:], bool(near[-1]))
        if (mixed := firsts[:, :-1][:, near[:-1]]).shape[1]:
            yield alone(mixed)
    if held is not None:
        yield alone(held[0])


def copied_runs(copies: DataFrame) -> DataFrame:
    """Both texts of every run of copied stretches as rows (anchor, part, parts, doc, version, start, strings) with the
    same anchor, a hash of the run's place, and part -1.

    Each copy follows the one before it, not the first, so a text with any number of copies forms pairs only."""
    place = ["doc", "version"]
    in_text = Window.partitionBy(*place).orderBy("start")
    source = F.struct("source_doc", "source_version", (F.col("source_start") - F.col("start")).alias("shift"))
    before = lambda column: F.lag(column).over(in_text)
    goes_on = (before(source) == source) & (before(F.col("start") + F.col("strings")) == F.col("start")) & (before(F.floor(F.col("start") / _RUN)) == F.floor(F.col("start") / _RUN))
    begins = copies.withColumn("begins", F.when(goes_on, 0).otherwise(1))
    runs = begins.withColumn("run", F.sum("begins").over(in_text)).groupBy(*place, "run").agg(
        F.min_by(F.struct("source_doc", "source_version", "source_start"), "start").alias("source"), F.min("start").alias("start"), F.sum("strings").cast("int").alias("strings"))
    pair = F.array(F.struct(*place, "start"), F.struct(F.col("source.source_doc").alias("doc"), F.col("source.source_version").alias("version"), F.col("source.source_start").alias("start")))
    rows = runs.select(F.xxhash64(*place, "start").alias("anchor"), "strings", F.explode(pair).alias("at"))
    return rows.select("anchor", F.lit(-1).alias("part"), F.lit(1).alias("parts"), "at.*", "strings")


_PASSAGE = f"anchor long, part int, parts int, {_PLACE}, passage binary"
#: Bytes from a place on that come again; `string` instead where that is still open.
_STRING = f"{_PLACE}, bytes int, string binary"


def _passages(length: int):
    """The texts of stretches and runs that wait for comparison, cut out of their documents."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for doc, version, text, waiting in (r.values() for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            for w in waiting:
                held.append((w["anchor"], w["part"], w["parts"], doc, version, w["start"], text[w["start"]:w["start"] + w["strings"] - 1 + length]))
                size += len(held[-1][-1])
                if size > _BLOCK:
                    yield batch_of(held)
                    held, size = [], 0
        if held:
            yield batch_of(held)

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        *numbers, texts = zip(*held)
        return _batch(_PASSAGE, *map(np.array, numbers), np.array([*texts, None], object)[:-1])
    return rows


def _compared(length: int):
    """What passages share with earlier ones: bytes from the start of a run on, single strings of other passages.
    Of anchors dealt into several parts also the strings that come first in their part: for these `string` holds a
    128-bit hash."""
    def compare(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        if runs := [r for r in rows if r["part"] < 0]:
            yield from compare_runs(runs)
        if others := [r for r in rows if r["part"] >= 0]:
            yield from compare_strings(others)

    def compare_runs(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        texts: dict[tuple, bytes] = {}
        for r in rows:
            place = r["doc"], r["version"], r["start"]
            texts[place] = max(texts.get(place, b""), r["passage"], key=len)
        places = sorted(texts)
        factors = passage_factors([texts[p] for p in places], length)
        if (again := factors > 0).any():
            yield _batch(_STRING, *np.array(places)[again].T, factors[again], np.full(again.sum(), None))

    def compare_strings(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        rows = list({(r["anchor"], r["doc"], r["version"], r["start"]): r for r in rows}.values())
        rows.sort(key=lambda r: (r["doc"], r["version"], r["start"]))
        sizes = np.array([len(r["passage"]) for r in rows])
        text, counts = b"".join(r["passage"] for r in rows), sizes - length + 1
        own = np.repeat(np.arange(len(rows)), counts)
        into = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (np.cumsum(sizes) - sizes)[own] + into
        later = string_factors(np.frombuffer(text, np.uint8), at, length) == length
        doc, version, start, parts = (np.array([r[k] for r in rows])[own] for k in ("doc", "version", "start", "parts"))
        first = np.flatnonzero(~later & (parts > 1))
        digests = np.array([None, *(xxhash.xxh3_128_digest(text[i:i + length]) for i in at[first])], object)
        chosen, strings = np.concatenate([np.flatnonzero(later), first]), np.concatenate([np.full(later.sum(), None), digests[1:]])
        if len(chosen):
            yield _batch(_STRING, doc[chosen], version[chosen], (start + into)[chosen], np.full(len(chosen), length), strings)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, key = [], 0, None
        for row in (r for batch in batches for r in batch.to_pylist()):
            if size > _BLOCK and (row["anchor"], row["part"]) != key:
                yield from compare(held)
                held, size = [], 0
            held.append(row)
            key, size = (row["anchor"], row["part"]), size + len(row["passage"])
        if held:
            yield from compare(held)
    return rows


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, starts, ends in zip(*(batch.column(i) for i in range(4))):
                doc, text, gone = doc.as_py(), text.as_py(), []
                if starts.is_valid:
                    # Bytes under more starts than ends are covered.
                    starts, ends = (x.values.to_numpy(zero_copy_only=False) for x in (starts, ends))
                    depth = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
                    covered = np.diff(np.concatenate([[0], (np.cumsum(depth) > 0).astype(np.int8)]))
                    gone = list(zip(np.flatnonzero(covered > 0).tolist(), np.flatnonzero(covered < 0).tolist()))
                kept = b"".join(text[a:b] for a, b in zip([0, *(g[1] for g in gone)], [*(g[0] for g in gone), len(text)]))
                out.append((None if doc == _NO_ID else doc, len(text), len(text) - len(kept), len(gone), kept))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [f.split()[0] for f in _RESULT.split(", ")])
    return rows


def drop_repeated_passages(docs: DataFrame, length: int = 100, most_per_part: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove from every text the bytes under any string of `length` bytes (64 at least) that also starts
    earlier: in a document with a smaller id, or further up in the same one.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the remaining bytes. These may cut
    through a character, as texts are treated as UTF-8 bytes. Strings are judged on the texts as they come in.

    A null text is empty. A null document id comes after all others. Rows with equal id and text are one
    document that comes as often as they do, so they are no copies of each other; rows with equal ids and
    different texts are different documents in arbitrary order. Other columns are ignored; an empty table gives no rows.

    An anchor with over `most_per_part` different surroundings is compared in parts, whose first strings are
    then matched by hash, so no task has to hold a whole group.
    """
    if length < 64:
        raise ValueError("length must be 64 or more")
    spark, place = docs.sparkSession, ["doc", "version"]
    path = run_dir(spark, "passages")
    raw = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("doc"), raw.alias("text"))
    texts = texts.select("doc", F.hash("text").alias("version"), "text")

    order = ["anchor", "content", "doc", "version", "start"]
    sorted_rows = texts.mapInArrow(_stretch_rows(length), _STRETCH).repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.mapInArrow(_sorted_neighbours, _FOUND).write.parquet(path)
    found = spark.read.schema(_FOUND).parquet(path)
    copies, waiting = found.where("source_start >= 0"), found.where("source_start < 0").select("anchor", *place, "start", "strings")

    crowded = waiting.groupBy("anchor").count().where(F.col("count") > most_per_part).select("anchor", F.ceil(F.col("count") / most_per_part).cast("int").alias("parts"))
    dealt = waiting.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(*place, "start"), F.col("parts")).cast("int"))
    by_doc = dealt.unionByName(copied_runs(copies)).groupBy(*place).agg(F.collect_list(F.struct("anchor", "part", "parts", "start", "strings")).alias("waiting"))
    passages = texts.join(by_doc, place).select(*place, "text", "waiting").mapInArrow(_passages(length), _PASSAGE)
    strings = passages.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(_compared(length), _STRING)
    strings.write.parquet(f"{path}-strings")
    strings = spark.read.schema(_STRING).parquet(f"{path}-strings")
    firsts = strings.where("string is not null")
    earliest = firsts.groupBy("string").agg(F.min(F.struct(*place, "start")).alias("earliest"))
    again = firsts.join(earliest, "string").where(F.struct(*place, "start") != F.col("earliest"))

    spans = strings.where("string is null").union(again.select(strings.columns)).select(*place, "start", (F.col("start") + F.col("bytes")).alias("end"))
    ranges = spans.groupBy(*place).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return texts.join(ranges, place, "left").select("doc", "text", "starts", "ends").mapInArrow(_cut(length), _RESULT)
