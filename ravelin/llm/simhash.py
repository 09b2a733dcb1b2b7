"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints are compared through tables of masked bits. The masks come from a linear code: with radius
r there are 2^(r+1) - 1 of them, and for any r bit positions at least one mask leaves all of them out.
So every pair of fingerprints within the radius agrees in some table, with no chance involved.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ravelin.operators.components import connected_components
from ravelin.session import scratch_root

_BITS = 64
_SEED = 42
#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set if more than half of the shingle hashes have it.

    Letters A to Z count as lower case, words are split at ASCII white space, and shingles are words
    joined by blanks. A text of fewer words is one shingle; one without words gives 0."""
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = [b" ".join(words)] if len(words) < shingle_words else map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(run, _SEED) for run in runs], "<u8")
    counts = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one has none of any `radius` positions.

    Every position gets a non-zero code word of radius + 1 bits. Mask v holds the positions whose code
    word has an odd number of bits in common with v. For `radius` code words some non-zero v has an even
    number in common with each, as there are more unknowns than equations."""
    words = [1 + i % (2 ** (radius + 1) - 1) for i in range(_BITS)]
    return [sum(1 << i for i, w in enumerate(words) if (w & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _forest(size: int, pairs: list[np.ndarray]) -> np.ndarray:
    """Links from each of `size` nodes to the smallest node that `pairs` connect it with."""
    a, b = np.concatenate(pairs).T if pairs else np.empty((2, 0), int)
    low = np.arange(size)
    while True:
        new, near = low.copy(), np.minimum(low[a], low[b])
        np.minimum.at(new, a, near)
        np.minimum.at(new, b, near)
        new = new[new]
        if np.array_equal(new, low):
            moved = np.flatnonzero(low < np.arange(size))
            return np.stack([moved, low[moved]], 1)
        low = new


def links_in_bucket(prints: np.ndarray, mask: int, radius: int) -> np.ndarray:
    """Links between positions in `prints` (distinct, ascending, equal under `mask`) that connect all of
    them that are within `radius` bits, at most one per fingerprint.

    A small bucket is compared row by row. In a large one each fingerprint is looked up under every way to
    flip up to `radius` of the free bits, so time grows with the bucket and not with its square."""
    found, held = [], 0
    if len(prints) <= 256:
        for i in range(len(prints) - 1):
            near = np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= radius)
            found.append(np.stack([np.full(len(near), i), near + i + 1], 1))
        return _forest(len(prints), found)
    free = [1 << i for i in range(_BITS) if not mask >> i & 1]
    for bits in (x for flips in range(1, radius + 1) for x in combinations(free, flips)):
        other = prints ^ np.uint64(sum(bits))
        at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
        hit = np.flatnonzero((other > prints) & (prints[at] == other))
        found.append(np.stack([hit, at[hit]], 1))
        held += len(hit)
        if held > 4 * len(prints):
            found, held = [_forest(len(prints), found)], 0
    return _forest(len(prints), found)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the nodes of `prints` (node: long, print: long, each print once) whose prints
    differ in `radius` bits or fewer. A bucket holds distinct fingerprints only."""
    masks = covering_masks(radius)
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)]))
    keyed = prints.select("node", "print", tables.alias("at")).select("at.*", "node", "print")
    buckets = keyed.groupBy("table", "key").agg(F.collect_list(F.struct("print", "node")).alias("members")).where(F.size("members") > 1)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for table, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = members.values
                values, nodes = (own.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                order = np.argsort(values.view(np.uint64))
                found = links_in_bucket(values.view(np.uint64)[order], masks[table], radius)
                pairs.append(nodes[order][found])
            both = np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return buckets.select("table", "members").mapInArrow(link, "a long, b long")


def mark_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints and near-duplicate groups of `docs`: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest document id reachable over fingerprints `radius` bits apart or fewer.

    A null text counts as empty; texts without words have fingerprint zero and are linked like any other.
    Repeated rows are returned as often as they come. A row without a document id gets a fingerprint and
    joins a component, but never names one; if no row of a component has an id, component_id is null.
    Other columns are ignored. An empty table gives no rows.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "print"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    hashed = texts.mapInArrow(prints, "doc_id long, print long")
    return grouped(hashed, radius)


def grouped(hashed: DataFrame, radius: int) -> DataFrame:
    """Components of documents with known fingerprints (doc_id, print)."""
    scratch_root(hashed.sparkSession)
    hashed = hashed.checkpoint()
    # Equal fingerprints are one node, named by their smallest document id.
    nodes = hashed.groupBy("print").agg(F.min("doc_id").alias("node")).where("node is not null")
    moved = connected_components(near_links(nodes, radius)).where("node != component")
    named = nodes.join(moved, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    out = hashed.join(named, "print", "left")
    return out.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
