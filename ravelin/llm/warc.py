"""Web pages to WARC archives and back.

Written archives hold one record per page: a `response` with the HTTP message, or a `revisit` that
refers to the response with the same payload. Long messages are split over `continuation` records, as
the format asks for. The reader joins such segments again, checks their total length, removes chunked
transfer framing and checks the payload digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PAGE = "urn:page:"
_RECORD = "record_id string, type string, refers_to string, digest string, origin_id string, segment int, total_length long, block binary"
_PAYLOAD = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; ValueError if a chunk is cut short."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size, start = int(body[at:end].partition(b";")[0], 16), end + 2
        if not size:
            return b"".join(out)
        if body[start + size:start + size + 2] != b"\r\n":
            raise ValueError("chunk cut short")
        out.append(body[start:start + size])
        at = start + size + 2


def _record(kind: str, record_id: str, headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that a reader can start at any record."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **headers, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _page_records(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    # The digest in a record id keeps rows of one page with different payloads apart, and a revisit knows it as well.
    digest, dated = payload_digest(payload), {"WARC-Date": date}
    own, common = f"{_PAGE}{page_id}:{digest}", {**dated, "WARC-Target-URI": " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record("revisit", own, common | {"WARC-Refers-To": f"<{_PAGE}{refers_to}:{digest}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, http)
        return
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk_bytes)
    if len(message) <= segment_bytes:
        yield _record("response", own, common, message)
        return
    for number, at in enumerate(range(0, len(message), segment_bytes), 1):
        block, headers = message[at:at + segment_bytes], {"WARC-Segment-Number": number}
        if number > 1:
            headers["WARC-Segment-Origin-ID"] = f"<{own}>"
        if at + segment_bytes >= len(message):
            headers["WARC-Segment-Total-Length"] = len(message)
        yield _record("response" if number == 1 else "continuation", own if number == 1 else f"{own}:{number}", (common if number == 1 else dated) | headers, block)


def payload_keepers(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Per payload that several pages share: its digest, length and the largest page_id, whose record
    keeps the payload. `pages` has page_id, digest and bytes. Payloads under `min_bytes` are left out."""
    shared = pages.where(F.col("bytes") >= min_bytes).groupBy("digest", "bytes").agg(F.max("page_id").alias("keeper"), F.count("*").alias("pages"))
    return shared.where("pages > 1").drop("pages")


def write_warc(pages: DataFrame, path: str, min_bytes: int = 0, segment_bytes: int = 65_536, chunk_bytes: int = 8_192, date: datetime | None = None) -> None:
    """Write one record per row of `pages` (page_id, url, html) to gzipped archives under `path`.

    The payload is the html in UTF-8; a null html is an empty payload and a null url an empty target.
    Of pages with equal payloads of at least `min_bytes` the one with the largest page_id becomes the
    response and the others revisit it; repeated rows of one page_id all become responses. Rows without
    a page_id have no record id and raise an error. Records carry `date` (UTC; the time of the call by default). Other
    columns are ignored. `path` is a URI that all
    executors reach; the table `archives` in it lists the files of finished tasks.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    own = own.select("*", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes"))
    marked = own.join(payload_keepers(own.drop("url", "html"), min_bytes), ["digest", "bytes"], "left")
    rows = marked.select("page_id", "url", "html", F.when(F.col("keeper") != F.col("page_id"), F.col("keeper")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if page_id is None:
                        raise ValueError("a page without page_id has no record id")
                    for record in _page_records(page_id, url, html.encode(), refers_to, stamp, segment_bytes, chunk_bytes):
                        out.write(record)
                        records += 1
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["name", "records"])

    rows.mapInArrow(write, "name string, records long").write.parquet(f"{path}/archives")


def _records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive."""
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = file.read(length := int(headers["content-length"]))
        if len(block) != length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def _payload_row(record_id: str, kind: str, refers_to: str | None, digest: str, block: bytes) -> tuple:
    """A record's payload, taken out of its HTTP message and checked against its digest."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if kind == "revisit":
        return record_id, kind, refers_to, digest, int(fields[b"content-length"]), None
    payload = dechunked(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    if payload_digest(payload) != digest:
        raise ValueError(f"the payload of {record_id} does not match its digest")
    return record_id, kind, refers_to, digest, len(payload), payload


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows, the last field of each a block of bytes, in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[-1] or b"")
        if size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow_schema(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Payloads of the archives that `write_warc` lists under `path`: record_id, record_type (response
    or revisit), refers_to (a record id), payload_digest, payload_bytes and payload (null for revisits).

    Continuation records are grouped by their origin, ordered by segment number and checked for gaps and
    total length, wherever in the archives they lie. A damaged record raises an error.
    """
    names = spark.read.parquet(f"{path}/archives").select("name")
    names = names.repartition(max(1, names.count()))
    bare = lambda value: value and value.strip("<>")

    def records(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[tuple]:
        store, folder = fs.FileSystem.from_uri(path)
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.open(io.BufferedReader(raw, 1 << 20)) as file:
                for head, block in _records(file):
                    if ("warc-segment-number" in head) is segmented:
                        own, number = bare(head["warc-record-id"]), head.get("warc-segment-number")
                        yield (own, head["warc-type"], bare(head.get("warc-refers-to")), head.get("warc-payload-digest", "").removeprefix("sha1:"), bare(head.get("warc-segment-origin-id")) or own,
                               number and int(number), int(head["warc-segment-total-length"]) if "warc-segment-total-length" in head else None, block)

    whole = names.mapInArrow(lambda x: _batches((_payload_row(*r[:4], r[-1]) for r in records(x, False)), _arrow_schema(_PAYLOAD)), _PAYLOAD)
    segments = names.mapInArrow(lambda x: _batches(records(x, True), _arrow_schema(_RECORD)), _RECORD)
    return whole.unionByName(_joined(segments))


def _joined(segments: DataFrame) -> DataFrame:
    """Payloads of segmented records. A group is one record, so its size is that of one page. Of a record that stands in
    the archives several times each segment is kept once, and the payload comes as often as the first one does."""
    pieces = segments.groupBy("origin_id").agg(
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("pieces"), F.max("total_length").alias("total_length"), F.count_if(F.col("segment") == 1).alias("copies"),
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "refers_to", "digest")])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for row in (r for batch in batches for r in batch.to_pylist()):
                block = b"".join(p["block"] for p in row["pieces"])
                if [p["segment"] for p in row["pieces"]] != list(range(1, len(row["pieces"]) + 1)) or len(block) != row["total_length"]:
                    raise ValueError(f"segments of {row['origin_id']} are missing or repeated")
                payload = _payload_row(row["origin_id"], row["type"], row["refers_to"], row["digest"], block)
                yield from itertools.repeat(payload, row["copies"])
        return _batches(rows(), _arrow_schema(_PAYLOAD))

    return pieces.mapInArrow(join, _PAYLOAD)


def page_id_of(record_id) -> Column:
    """The page_id that a record id stands for."""
    return F.split_part(record_id, F.lit(":"), F.lit(3)).cast("long")
