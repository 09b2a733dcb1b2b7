"""Archives round-trip exactly, in one record or many segments."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from ravelin.llm.warc import chunked, dechunked, page_id_of, read_warc, write_warc
from ravelin.session import run_dir
from tests.llm.helpers import by_id

# Made-up pages, among them equal, empty, missing and long ones, and one that looks like a record.
PAGES = [None, "", "<p>a</p>", "<p>a</p>", "WARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n", "é" * 70_000, "<p>a</p>", "x" * 300, "é" * 70_000]


def archived(spark, pages, **options):
    path = run_dir(spark, "warc")
    rows = spark.createDataFrame([(i, f"http://a.example/{i}\n" if i % 2 else None, p, "own") for i, p in enumerate(pages)], "page_id long, url string, html string, digest string")
    write_warc(rows, path, **options)
    return by_id(read_warc(spark, path).withColumns({"page_id": page_id_of("record_id"), "refers": page_id_of("refers_to")}), "page_id")


@pytest.mark.parametrize("options", [{}, {"segment_bytes": 100, "chunk_bytes": 33}, {"min_bytes": 9}])
def test_round_trip(spark, options):
    got = archived(spark, PAGES, **options)
    assert len(got) == len(PAGES)
    for i, page in enumerate(PAGES):
        payload = (page or "").encode()
        last = max(j for j, p in enumerate(PAGES) if (p or "") == (page or "")) if len(payload) >= options.get("min_bytes", 0) else i
        assert (got[i].record_type, got[i].refers) == (("response", None) if i == last else ("revisit", last))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert got[i].payload == (payload if i == last else None)


def test_chunks():
    assert dechunked(chunked(b"abcdef", 4)) == b"abcdef" and dechunked(b"2;x=1\r\nab\r\n0\r\n\r\n") == b"ab"
    with pytest.raises(ValueError):
        dechunked(b"5\r\nab\r\n0\r\n\r\n")


def test_missing_segment_is_an_error(spark):
    from ravelin.llm.warc import _RECORD, _joined

    rows = [("urn:page:1", "response", None, "", "urn:page:1", 1, None, bytearray(b"ab")), ("urn:page:1:3", "continuation", None, "", "urn:page:1", 3, 4, bytearray(b"cd"))]
    with pytest.raises(Exception, match="missing or repeated"):
        _joined(spark.createDataFrame(rows, _RECORD)).collect()


def test_no_pages_and_no_id(spark):
    assert archived(spark, []) == {}
    with pytest.raises(Exception, match="no record id"):
        write_warc(spark.createDataFrame([(None, "u", "h")], "page_id long, url string, html string").where(F.lit(True)), run_dir(spark, "warc"))


def test_repeated_rows_of_long_pages(spark):
    long, other = "é" * 40_000, "y" * 70_000
    rows = [(1, long), (1, long), (1, other), (2, "short"), (2, "short"), (3, other), (3, None)]
    path = run_dir(spark, "warc")
    write_warc(spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' as url").repartition(3), path)
    got = read_warc(spark, path).select(page_id_of("record_id"), "record_type", page_id_of("refers_to"), F.decode("payload", "utf-8")).collect()
    whole = [(1, "response", None, long)] * 2 + [(1, "revisit", 3, None)] + [(2, "response", None, "short")] * 2 + [(3, "response", None, other), (3, "response", None, "")]
    assert sorted(map(tuple, got), key=str) == sorted(whole, key=str)


def test_every_record_has_a_date_and_a_type(spark, tmp_path):
    import datetime
    import gzip

    rows = spark.createDataFrame([(1, "u", "z" * 200), (2, "u", "z" * 200)], "page_id long, url string, html string")
    write_warc(rows, str(tmp_path), segment_bytes=100, date=datetime.datetime(2025, 1, 2, 3, 4, 5))
    text = b"".join(gzip.decompress(p.read_bytes()) for p in tmp_path.glob("*.warc.gz"))
    assert text.count(b"WARC/1.1") == text.count(b"WARC-Date: 2025-01-02T03:04:05Z") == text.count(b"Content-Type: application/http") > 3
