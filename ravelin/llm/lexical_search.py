"""Ranked search for the documents that share most and rarest terms with each of a set of query texts.

A first pass reads all texts and keeps, block by block, where the terms of the queries occur. The second pass
ranks from these postings alone. For each query it sets one bit per term in a mask per document, groups a
block's documents by mask, and scores the groups in the order of the highest score that their mask allows,
until no group left can reach the ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ravelin.session import run_dir

#: Digits, letters and everything beyond ASCII form terms; only A to Z are lower-cased.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_PIECE = 1 << 20
_NO_ID = (1 << 63) - 1
_BLOCK = "documents long, words long, ids array<long>, sizes array<long>, terms array<int>, holders array<int>, places array<int>, counts array<int>"
_HIT = "item int, doc_id long, score long"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, in lists that cover about a megabyte of it each."""
    folded, at = text.translate(_FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + _PIECE)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


def _postings(vocabulary: dict[bytes, int], ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row: the block's documents with their lengths, and per term of `vocabulary` (numbers from 1) in it
    how many documents hold it, which, and how often."""
    found, per_text, sizes = [], np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for place, text in enumerate(texts.cast(pa.binary())):
        for words in terms_of(text.as_py() or b""):
            known = np.fromiter(filter(None, map(vocabulary.get, words)), np.int64)
            sizes[place] += len(words)
            per_text[place] += len(known)
            found.append(known)
    keys = (np.concatenate(found) if found else np.empty(0, np.int64)) << 32 | np.repeat(np.arange(len(texts)), per_text)
    keys, counts = np.unique(keys, return_counts=True)
    terms, holders = np.unique(keys >> 32, return_counts=True)
    row = [(sizes > 0).sum(), sizes.sum(), ids.to_numpy(zero_copy_only=False), sizes, terms, holders, keys & 0xFFFFFFFF, counts]
    kinds = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.int32())] * 4
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], [f.split()[0] for f in _BLOCK.split(", ")])


class _Block:
    """Postings of one block of documents with the score that each would add."""

    def __init__(self, row: dict[str, np.ndarray], documents: int, words: int, weights: np.ndarray):
        self.ids, self.places = row["ids"], row["places"]
        ends = np.cumsum(row["holders"])
        length = 10 + 90 * row["sizes"] * documents // max(words, 1)
        counts = row["counts"].astype(np.int64)
        self.scores = np.repeat(weights[row["terms"]], row["holders"]) * (1_000_000_000 * counts // (1000 * counts + 8 * length[self.places]))
        highest = np.maximum.reduceat(self.scores, ends - row["holders"]) if len(ends) else ends
        self.terms = {t: (e - n, e, h) for t, e, n, h in zip(row["terms"].tolist(), ends.tolist(), row["holders"].tolist(), highest.tolist())}

    def best(self, terms: Iterable[int], top: int, held: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """`held`, the best (negative score, doc_id) so far in order, with this block's documents."""
        spans = [self.terms[t] for t in terms if t in self.terms]
        limit = -held[-1][0] if len(held) == top else 1
        if sum(s[2] for s in spans) < limit:
            return held
        masks = np.zeros((-(-len(spans) // 64), len(self.ids)), np.uint64)
        for bit, (start, end, _) in enumerate(spans):
            masks[bit // 64, self.places[start:end]] |= np.uint64(1 << bit % 64)
        group = np.zeros(len(self.ids), np.int64)
        for mask in masks:
            _, part = np.unique(mask, return_inverse=True)
            _, first, group = np.unique(group * (part.max() + 1) + part, return_index=True, return_inverse=True)
        most = np.zeros(len(first), np.int64)  # the highest score that each mask allows
        for bit, (_, _, highest) in enumerate(spans):
            most += (masks[bit // 64, first] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64) * highest

        order = np.argsort(-most)
        order = order[most[order] >= limit]
        rank = np.full(len(first), len(first))
        rank[order] = np.arange(len(order))
        by_rank = np.argsort(rank[group], kind="stable")
        ends, at, step = np.cumsum(np.bincount(rank[group], minlength=len(first) + 1)), 0, top
        while at < len(order) and most[order[at]] >= limit:
            upto = min(at + step, len(order))
            documents = np.sort(by_rank[ends[at - 1] if at else 0:ends[upto - 1]])
            total = np.zeros(len(documents), np.int64)
            for start, end, _ in spans:
                where = start + np.searchsorted(self.places[start:end], documents)
                hit = self.places[np.minimum(where, end - 1)] == documents
                total[hit] += self.scores[where[hit]]
            good = total >= limit
            held = sorted([*held, *zip((-total[good]).tolist(), self.ids[documents[good]].tolist())])[:top]
            limit = -held[-1][0] if len(held) == top else 1
            at, step = upto, 2 * step
        return held


def _item_blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Items with their distinct terms, in lists of about `block_terms` terms."""
    held, size = [], 0
    rows = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).orderBy("item_id")
    for item_id, same in groupby(rows.toLocalIterator(), lambda row: row.item_id):
        terms = {t for row in same for words in terms_of(bytes(row.text)) for t in words}
        held.append((item_id, terms))
        size += len(terms)
        if size >= block_terms:
            yield held
            held, size = [], 0
    if held:
        yield held


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_terms: int = 200_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The `top` documents for every item of `items` (item_id, text): item_id, rank (from 1), doc_id, score.

    Terms are runs of digits, letters and characters beyond ASCII, with A to Z in lower case. Of N documents
    with a term, df hold a given one; it weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A document in which it
    stands tf times among n terms, where N documents have L, adds w * (10^9 tf div (1000 tf + 8m)), with
    m = 10 + 90nN div L, to its score. Each distinct term of an item counts once. Documents with a score above
    0 are ranked, equal ones by ascending id.

    All documents and whole texts are read once per block of items; a block has about `block_terms` distinct
    terms, which every task holds. Null texts have no terms. Repeated documents are ranked each; a null id
    comes last among equals. Rows of `items` that share an item_id are one item with the terms of all. Items
    without a match have no rows. Other columns are ignored.
    """
    spark, out = docs.sparkSession, None
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text_column).alias("text"))
    for block in _item_blocks(items, block_terms):
        hits = _search_block(texts, block, top)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "item int, item_id long")
        named = hits.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
        out = named if out is None else out.unionByName(named)
    return out if out is not None else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def _search_block(texts: DataFrame, items: list[tuple[int | None, set[bytes]]], top: int) -> DataFrame:
    spark, numbers = texts.sparkSession, {}
    wanted = [sorted(numbers.setdefault(t, len(numbers) + 1) for t in terms) for _, terms in items]
    vocabulary, path = spark.sparkContext.broadcast(numbers), run_dir(spark, "postings")
    texts.mapInArrow(lambda batches: (_postings(vocabulary.value, b.column(0), b.column(1)) for b in batches), _BLOCK).write.parquet(path)
    blocks = spark.read.parquet(path)

    documents, words = (int(v or 0) for v in blocks.agg(F.sum("documents"), F.sum("words")).first())
    holders = blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders").alias("df"))
    weights = np.zeros(len(numbers) + 1, np.int64)
    for term, df in holders.toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    queries = spark.sparkContext.broadcast((wanted, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = queries.value
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for batch in batches:
            for i in range(len(batch)):
                row = {n: c[i].values.to_numpy(zero_copy_only=False) for n, c in zip(batch.schema.names, batch.columns)}
                block = _Block(row, documents, words, weights)
                for item, terms in enumerate(wanted):
                    best[item] = block.best(terms, top, best[item])
        rows = [(item, doc_id, -score) for item, found in enumerate(best) for score, doc_id in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

    found = blocks.select("ids", "sizes", "terms", "holders", "places", "counts").mapInArrow(rank, _HIT)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
