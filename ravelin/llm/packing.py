"""Packing of tokenized documents into training sequences without padding.

Each document is cut into pieces whose lengths are powers of two: as many of the longest length as
fit, then the binary digits of the rest. A piece is a sequence of its own, so attention never crosses
documents, and pieces of equal length form full batches without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.llm.encoding import ids_crc32, text_encoder


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Piece lengths of a document of `tokens` ids, longest first. `longest` is a power of two."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


def pack_by_length(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 2048, keep_ids: bool = True,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every whole text, append `end_id`, and cut it into pieces of binary length.

    One row per piece: doc_id, start (ids of its document before it), length, ids_crc32, doc_tokens,
    sequence_id, offset (0: each piece fills its sequence) and, with `keep_ids`, ids. `write_buckets` stores
    the result in one bucket of equal sequences per length.

    Null texts count as empty and give the end id alone. Rows that share a document id are packed
    separately. Other columns are ignored; an empty table gives no pieces. `longest` must be a power of
    two, else ValueError. sequence_id is unique within a result; it stays the same once the result is stored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    fields = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            rows: list[list] = [[] for _ in fields]
            for doc_id, text_ids in encoder.encode_batch(batch):
                ids = np.append(text_ids, encoder.dtype.type(end_id))
                start = 0
                for length in binary_lengths(len(ids), longest):
                    piece = ids[start:start + length]
                    for column, value in zip(rows, (doc_id, start, length, ids_crc32(piece), len(ids), piece)):
                        column.append(value)
                    start += length
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * keep_ids
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows, kinds, strict=True)], fields)

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = texts.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


_BUCKETED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>, sequence_id long, offset long"


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the result of `pack_by_length`, ids included, to a new folder `path` with a bucket `length=N` for each
    length. Any rows of one bucket form a full batch without padding."""
    pieces.write.partitionBy("length").parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """All sequences that `write_buckets` stored at `path`. A filter on length reads that bucket only; a folder written
    from no pieces gives no rows."""
    names = [column.split()[0] for column in _BUCKETED.split(", ")]
    return spark.read.schema(_BUCKETED).parquet(path).select(names)
