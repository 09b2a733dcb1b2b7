"""Tokenized corpora as flat binary files that trainers memory-map.

A corpus folder holds, per part, three flat little-endian files: `.bin` with the token ids as
unsigned 16- or 32-bit integers, `.idx` with 64-bit document offsets into it (one more than there
are documents) and `.doc` with the 64-bit document ids. The Parquet table `parts` lists the parts in
document order with their sizes and their base: the number of ids in all parts before.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ravelin.llm.encoding import ids_crc32, text_encoder

_PART = "part int, name string, id_bytes int, documents long, tokens long"
#: Stands for a null document id in `.doc` files.
_NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Tokenize every whole text, append `end_id` to it, and write the ids to `path` in ascending
    order of document id.

    A null text counts as empty and gives just the end id. A null document id comes first. Rows that
    share an id are all written, next to each other. Other columns are ignored; an empty table gives an
    empty list of parts. Each attempt at a part writes files of its own, and only those of finished
    tasks get into `parts`, so a lost executor leaves nothing wrong behind. `path` is a URI that all
    executors reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name, lengths, ids = f"part-{part:06d}-{uuid.uuid4().hex[:12]}", [np.zeros(1, np.int64)], []
        end = np.array([end_id], encoder.dtype).tobytes()
        with store.open_output_stream(f"{folder}/{name}.bin") as out:
            for batch in batches:
                sizes = np.empty(batch.num_rows, np.int64)
                for i, (_, tokens) in enumerate(encoder.encode_batch(batch)):
                    out.write(tokens.tobytes() + end)
                    sizes[i] = len(tokens) + 1
                lengths.append(sizes)
                ids.append(batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
        offsets = np.cumsum(np.concatenate(lengths)).astype("<i8")
        if len(offsets) == 1:
            return
        for ending, values in ((".idx", offsets), (".doc", np.concatenate(ids))):
            with store.open_output_stream(f"{folder}/{name}{ending}") as out:
                out.write(values.tobytes())
        row = [part], [name], [encoder.dtype.itemsize], [len(offsets) - 1], [int(offsets[-1])]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                                         ["part", "name", "id_bytes", "documents", "tokens"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    parts = texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, _PART)
    parts.write.parquet(f"{path}/written")
    # One row per part file: a running total over them gives each part's base.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written = docs.sparkSession.read.schema(_PART).parquet(f"{path}/written")
    written.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{path}/parts")


def _mapped(store: fs.FileSystem, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the store is a local folder."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, dtype, "r")
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a corpus folder in file order per part: doc_id, start (ids of all documents
    before it), n_tokens (with the end id) and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for part in (row for batch in batches for row in batch.to_pylist()):
            name = os.path.join(folder, part["name"])
            tokens = _mapped(store, f"{name}.bin", f"<u{part['id_bytes']}")
            offsets, ids = _mapped(store, f"{name}.idx", "<i8"), _mapped(store, f"{name}.doc", "<i8")
            for at in range(0, len(ids), 10_000):
                cuts = np.asarray(offsets[at:at + 10_001])
                own = np.asarray(ids[at:at + 10_000])
                sums = [ids_crc32(tokens[a:b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == _NO_ID), pa.array(part["base"] + cuts[:-1]), pa.array(np.diff(cuts)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = spark.read.parquet(f"{path}/parts").select("name", "id_bytes", "base")
    # The list is one small file; without this, one task would read the whole corpus.
    spread = parts.repartition(max(1, parts.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
