"""Token ids of whole documents by a byte-level BPE vocabulary, cut into pieces of bounded length.

A byte-level tokenizer first splits a text into words and never merges across them.  The bytes of
a batch are cut at places that are word ends for certain, each distinct chunk is tokenised once,
and the chunks' ids are put together again.  Texts that spell out a special token go through the
tokenizer whole, because the special token is found before words are.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablens.llm.flat import distinct, flat, gather, slices, text_array, with_ends

#: How a byte-level BPE tokenizer splits text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "piece int, start long, length long, ids_crc32 long"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: Chunks whose ids a task remembers; the frequent ones come early.
KNOWN_WORDS = 100_000


class ByteTokenizer:
    """Ids of texts by the vocabulary in a tokenizer's JSON file (given as its text)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.definition = definition
        self.special = [t["content"].encode() for t in model["added_tokens"]]
        alphabet = byte_alphabet()
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {
            bytes(alphabet[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special
        }
        words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.encode = words.encode_ordinary
        self.known: dict[str, bytes] = {}

    @cached_property
    def whole(self) -> Tokenizer:
        """The tokenizer itself, only for texts with special tokens: it takes much memory, and few have any."""
        return Tokenizer.from_str(self.definition)

    def ids(self, texts: pa.Array, end: int | None) -> tuple[memoryview, np.ndarray]:
        """All texts' ids in a row, little-endian unsigned 32-bit, and the byte offset of each text's ids.

        ``end``, if given, follows the ids of every text.
        """
        data, rows = flat(texts)
        bounds = np.flatnonzero(word_ends(data, rows))
        values, codes = distinct(data, bounds)
        coded = list(map(self._word, values.cast(pa.string()).to_numpy(zero_copy_only=False)))
        coded.append(packed([] if end is None else [end]))
        codes, firsts = with_ends(codes, bounds, rows, len(coded) - 1)
        out, at = gather(pa.array(coded, pa.binary()), codes)
        found = [i for i in range(len(texts)) if self._has_special(data[rows[i] : rows[i + 1]])] if self.special else []
        if not found:
            return out, at[firsts]
        parts = [out[at[a] : at[b]] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        for i in found:
            ids = self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids
            parts[i] = memoryview(packed(ids) + coded[-1])
        return memoryview(b"".join(parts)), np.cumsum([0, *map(len, parts)])

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = packed(self.encode(word))
            if len(self.known) < KNOWN_WORDS:
                self.known[word] = ids
        return ids

    def _has_special(self, text: np.ndarray) -> bool:
        view = text.tobytes()
        return any(s in view for s in self.special)


def packed(ids: list[int]) -> bytes:
    """The numbers as little-endian unsigned 32-bit."""
    return np.array(ids, "<u4").tobytes() if len(ids) > 64 else struct.pack(f"<{len(ids)}I", *ids)


def word_ends(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks the byte bounds that are word bounds for certain, the rows' bounds among them.

    A word ends where a letter a-z or A-Z meets another ASCII character, and where white space
    follows anything else; bytes that can end a wide white-space character are left uncut.
    """
    marks = np.zeros(len(data) + 1, bool)
    if len(data):
        letter = ((data | 32) - np.uint8(97)) < 26
        marks[1:-1] = letter[:-1] & ~letter[1:] & (data[1:] < 128)
        space = (data == 32) | ((data - np.uint8(9)) < 5)
        closed = (data > 32) & (data < 128)
        wide = np.flatnonzero(data[2:] > 127) + 2
        lead, middle = data[wide - 2], data[wide - 1]
        # U+0085 and U+00A0 start with C2; U+1680, U+2000 to U+205F and U+3000 with E1, E2 and E3.
        closed[wide] = (middle != 0xC2) & ~((lead >= 0xE1) & (lead <= 0xE3) & np.isin(middle, (0x80, 0x81, 0x9A)))
        marks[1:-1] |= closed[:-1] & space[1:]
    marks[rows] = True
    return marks


def tokenize_pieces(
    docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", longest: int = 2048, end: int = 0
) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``longest`` tokens.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before the piece), ``length``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers).  The id ``end`` closes each
    document.  Documents of up to ``longest`` ids stay whole; longer ones are cut so that only the first piece may
    be shorter.  A null or empty text has the closing id alone.  Other columns of ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(shared.value)
        for batch in slices(batches, "text"):
            ids, at = tokenizer.ids(text_array(batch.column("text")), end)
            totals = np.diff(at) // 4
            counts = -(-totals // longest)
            rows = np.repeat(np.arange(len(totals)), counts)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = totals - (counts - 1) * longest
            start = np.where(piece == 0, 0, first[rows] + (piece - 1) * longest)
            length = np.where(piece == 0, first[rows], longest)
            begin = at[:-1][rows] + 4 * start
            sums = [zlib.crc32(ids[b : b + 4 * n]) for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(sums, pa.int64())],
                names=[key, "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(cut, f"`{key}` {kind}, {PIECES}")
