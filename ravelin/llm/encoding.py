"""Whole-text tokenization with the tokenizers library, at the speed of a word cache.

A BPE tokenizer merges within words only, so the ids of a text are the ids of its words in a row.
Invented, misspelt and rare words make up most of the work; each distinct one is encoded once per
Python worker and remembered. Texts are cut, looked up and put together again by the batch.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters that form words of their own when they follow letters. The apostrophe is not among
# them: tokenizers treat endings such as 's as words.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_ONE_BYTE_SPACES = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21)])
_LONGER_SPACES = [c.encode() for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
_LEADS = np.isin(np.arange(256), [c[0] for c in _LONGER_SPACES])
#: Bytes of text that are cut and looked up at once, which bounds the memory of a worker.
_AT_ONCE = 8 << 20


def _byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: printable bytes stand
    for themselves, the others follow in order from code point 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


def _is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text belongs to a white-space character."""
    space = _ONE_BYTE_SPACES[data]
    leads = np.flatnonzero(_LEADS[data])
    if len(leads):
        after = [data[np.minimum(leads + i, len(data) - 1)] for i in range(3)]
        for char in _LONGER_SPACES:
            found = leads[np.logical_and.reduce([column == byte for column, byte in zip(after, char)])]
            for i in range(len(char)):
                space[found + i] = True
    return space


class _Words:
    """Ids, as bytes, of units of text: a word and what follows it, with the blank or line feed before it."""

    def __init__(self, tokenizer, code: str):
        self.tokenizer, self.code = tokenizer, code
        self.normalizer, self.merge, self.symbols = tokenizer.normalizer, tokenizer.model.tokenize, _byte_symbols()
        # How a blank before a word enters its first token: as a symbol, or not at all.
        probe = [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" a.")] if tokenizer.pre_tokenizer else []
        self.blank = probe[0][:-1] if len(probe) == 2 and probe[0][-1:] == "a" and probe[1] == "." else None
        self.lower = self.normalizer is not None and self.normalizer.normalize_str("A") == "a"
        self.feed = tokenizer.encode("\n", add_special_tokens=False).ids

    def whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, unit: str) -> bytes:
        if unit[0] not in " \n":
            return self.whole(unit)
        feed, word = unit[0] == "\n", unit[1:]
        if self.normalizer is not None:
            if not word.isascii():
                word = self.normalizer.normalize_str(word)
            elif self.lower:
                word = word.lower()
        stem = word.rstrip(_MARKS)
        if self.blank is None or not stem.isalpha():
            return self.whole(unit)
        # Letters followed by marks go straight to the merge model.
        marks = word[len(stem):]
        if not stem.isascii():
            stem = stem.encode().decode("latin-1").translate(self.symbols)
        tokens = self.merge(stem if feed else self.blank + stem)
        if marks:
            tokens += self.merge(marks)
        got = [t.id for t in tokens]
        return array(self.code, self.feed + got if feed else got).tobytes()


class TextEncoder:
    """Encodes texts exactly as `Tokenizer.encode(text, add_special_tokens=False)` does. Texts that hold the
    string of an added token, such as an end mark, go to the tokenizer whole.

    `remember` bounds the number of cached words and with it the memory of a worker.
    """

    def __init__(self, tokenizer_file: str, remember: int = 700_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        small = tokenizer.get_vocab_size() <= 0x10000
        self.tokenizer, self.remember, self.dtype = tokenizer, remember, np.dtype("<u2" if small else "<u4")
        self._words = _Words(tokenizer, "H" if small else "I")
        added = tokenizer.get_added_tokens_decoder().values()
        self._added, self._normalized = [t.content for t in added], any(t.normalized for t in added)
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _with_added_tokens(self, texts: pa.Array) -> np.ndarray:
        """Positions of texts that hold the string of an added token."""
        if self._normalized and self.tokenizer.normalizer:
            texts = pa.array([self.tokenizer.normalizer.normalize_str(t) for t in texts.to_pylist()], pa.large_string())
        held = [pc.match_substring(texts, token).to_numpy(zero_copy_only=False) for token in self._added]
        return np.flatnonzero(np.logical_or.reduce(held)) if held else np.empty(0, np.int64)

    def _units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All texts cut into units, and the number of units before each text and in all.

        A text is cut before a single blank or line feed that stands between two other characters. No token of a
        word-based BPE tokenizer spans such a place.
        """
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first, size = bounds[0], bounds[-1] - bounds[0]
        if not size:
            return pa.array([], pa.large_string()), np.zeros(len(bounds), np.int64)
        held = texts.buffers()[2].slice(first, size)
        data, bounds = np.frombuffer(held, np.uint8), bounds - first
        space, edge = _is_space(data), np.zeros(size + 1, bool)
        edge[1:-2] = ((data == 0x20) | (data == 0x0A))[1:-1] & ~space[:-2] & ~space[2:]
        edge[bounds[1:] - 1] = False
        for i in self._with_added_tokens(texts):
            edge[bounds[i]:bounds[i + 1]] = False
        edge[bounds] = True
        edges = np.flatnonzero(edge)
        units = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), held])
        return units, np.searchsorted(edges, bounds)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, in the smallest unsigned type that holds the vocabulary, and the number of
        ids before each text and in all. Null texts count as empty."""
        units, before = self._units(texts.cast(pa.large_string()).fill_null(""))
        # Known words are distinct and come first, so each keeps its place as its code.
        coded = pa.concat_arrays([self._known, units]).dictionary_encode()
        codes, fresh = coded.indices[len(self._known):], coded.dictionary[len(self._known):]
        fresh_ids = pa.array(map(self._words.encode, fresh.to_pylist()), pa.large_binary())
        self._known, self._known_ids = coded.dictionary, pa.concat_arrays([self._known_ids, fresh_ids])
        found = self._known_ids.take(codes)
        if len(self._known) > self.remember or self._known.nbytes > 64 * self.remember:
            self._forget()
        ends = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1] // self.dtype.itemsize
        ids = np.frombuffer(found.buffers()[2] or b"", self.dtype)[:ends[-1]]
        return ids, ends[before]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text."""
        return self.encode_all(pa.array([text], pa.large_string()))[0]

    def encode_batch(self, batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each row's first column, an id, with the token ids of its second, a text."""
        sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(sizes // _AT_ONCE)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(start, end - start)
            ids, ends = self.encode_all(part.column(1))
            for row_id, a, b in zip(part.column(0).to_pylist(), ends.tolist(), ends[1:].tolist()):
                yield row_id, ids[a:b]


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker, so that its cache lasts over tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_file)


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of token ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
