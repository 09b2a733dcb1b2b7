"""Token files and packed sequences against the tokenizer's own output."""

import os
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ravelin.llm import encoding
from ravelin.llm.encoding import TextEncoder
from ravelin.llm.packing import binary_lengths, pack_by_length, read_buckets, write_buckets
from ravelin.llm.token_files import read_token_files, write_token_files
from ravelin.session import run_dir
from tests.llm.helpers import PROSE, by_id, documents

TEXTS = ["", None, " ", "a", " a", "a ", "\n", "a\n\nb", "a\n b", "a \n b", "x  y   z ", " \t a\tb", "it's a 'quote' they'll", "İstanbul ǅ", "ﬁ ½ 1a a_b",
         "a b  c", "é x́y ́ a", "a <|endoftext|> b<|startoftext|>", "日本語 テキスト", "a\x1cb \x1c c\x85d", "ok\U0001f44d\U0001f3fd !!! ... a...b",
         "Σας ΟΔΟΣ.", "a\r\nb \rc", "\0a \0 b", PROSE, (PROSE + "\n") * 300]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_whole_texts(name):
    encoder = TextEncoder(tokenizer_file(name), remember=20)
    for text in TEXTS * 2:
        assert [*encoder.encode(text or "").tolist(), 1] == expected(name, text), repr(text)[:40]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batches_keep_texts_apart(name, monkeypatch):
    monkeypatch.setattr(encoding, "_AT_ONCE", 50)
    texts = [*TEXTS, "a\u00a0 b \u2003c \u3000", "\u2028 a", "“a” – b", "ends ", " starts", "\n", "", None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts) + 1)), pa.array(["left out", *texts])], ["id", "text"])
    for part in (batch.slice(1), batch.slice(0, 0)):
        got = [(i, [*ids.tolist(), 1]) for i, ids in TextEncoder(tokenizer_file(name)).encode_batch(part)]
        assert got == [(i, expected(name, text)) for i, text in enumerate(texts, 1)][:len(part)]


def test_each_distinct_word_is_encoded_once(monkeypatch):
    encoder, asked = TextEncoder(tokenizer_file("byte_bpe_50k.json")), []
    whole = encoder._words.whole
    monkeypatch.setattr(encoder._words, "whole", lambda text: asked.append(text) or whole(text))
    for text in ["First 1st word", "First 2nd word", "First 1st word"]:
        encoder.encode(text)
    assert asked == ["First", " 1st", " 2nd"]


def test_files_round_trip_in_order_of_id(spark):
    docs = documents(spark, TEXTS).withColumn("id", F.lit("own")).repartition(5)
    path = run_dir(spark, "tokens")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), 1)
    got, start = by_id(read_token_files(spark, path)), 0
    for i, text in enumerate(TEXTS, 1):
        ids = expected("word_bpe_49k.json", text)
        assert tuple(got[i]) == (i, start, len(ids), crc(ids))
        start += len(ids)


def test_files_of_no_rows_repeated_rows_and_null_ids(spark):
    docs = documents(spark, ["a b"])
    odd = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    for rows, want in ((docs.limit(0), []), (odd, [(None, 0), (1, 3), (1, 6)])):
        path = run_dir(spark, "tokens")
        write_token_files(rows, path, tokenizer_file("word_bpe_49k.json"), 1)
        assert sorted(((r.doc_id, r.start) for r in read_token_files(spark, path).collect()), key=lambda r: r[1]) == want


def test_pieces_are_binary_and_cover_each_document(spark):
    rows = pack_by_length(documents(spark, TEXTS), tokenizer_file("byte_bpe_50k.json"), 1, longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    found = {k: sorted(v, key=lambda r: r.start) for k, v in groupby(sorted(rows, key=lambda r: r.doc_id), lambda r: r.doc_id)}
    for i, text in enumerate(TEXTS, 1):
        ids = expected("byte_bpe_50k.json", text)
        assert [x for r in found[i] for x in r.ids] == ids
        for r in found[i]:
            assert r.length & (r.length - 1) == 0 and r.length <= 256 and r.offset == 0
            assert (r.doc_tokens, r.ids_crc32) == (len(ids), crc(ids[r.start:r.start + r.length]))


def test_buckets_hold_equal_lengths_and_lasting_sequence_ids(spark):
    docs = documents(spark, TEXTS).withColumns({"length": F.lit("own"), "ids": F.lit("own")}).repartition(4)
    path, none = run_dir(spark, "packed"), run_dir(spark, "packed")
    pieces = pack_by_length(docs, tokenizer_file("byte_bpe_50k.json"), 1, longest=256)
    write_buckets(pieces, path)
    got = read_buckets(spark, path)
    assert got.where("size(ids) != length").count() == 0
    without_id = [c for c in pieces.columns if c != "sequence_id"]
    assert sorted(map(str, got.select(without_id).collect())) == sorted(map(str, pieces.select(without_id).collect()))
    number = lambda: {r.sequence_id: (r.doc_id, r.start) for r in read_buckets(spark, path).collect()}
    assert number() == number() and len(number()) == got.count()
    assert {r.length for r in spark.read.parquet(f"{path}/length=256").selectExpr("size(ids) AS length").collect()} == {256}
    write_buckets(pieces.limit(0), none)
    assert read_buckets(spark, none).count() == 0


def test_packing_rules(spark):
    assert binary_lengths(2048 * 2 + 5, 2048) == [2048, 2048, 4, 1] and binary_lengths(1, 1) == [1]
    with pytest.raises(ValueError):
        pack_by_length(documents(spark, ["a"]), tokenizer_file("byte_bpe_50k.json"), 1, longest=1000)
    docs = documents(spark, ["a"])
    assert pack_by_length(docs.limit(0), tokenizer_file("byte_bpe_50k.json"), 1).count() == 0
    assert pack_by_length(docs.union(docs), tokenizer_file("byte_bpe_50k.json"), 1).count() == 2
