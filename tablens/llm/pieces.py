"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The texts of a batch are cut where no vocabulary piece can reach across, and each distinct chunk is
encoded once.  All chunks are merged together in flat numpy arrays: a round finds the best
pair of each chunk by a segmented minimum over pair ranks, merges its leftmost place in every
chunk at once, and closes the gaps, until no pair is left.  A chunk of very many characters would need as
many rounds, so it is merged with a priority queue instead.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tablens.llm.flat import distinct, flat, gather, slices, text_array

SPACE = "▁"
#: No pair: worse than any rank.
NONE = np.int32(2**31 - 1)
#: Chunks with more characters are merged by the priority queue.
LONG = 256
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@lru_cache(maxsize=1)
def piece_tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer, made once in each process."""
    return PieceTokenizer(model)


class PieceTokenizer:
    """Encodes and decodes as a SentencePiece BPE model (given as its file's bytes) does.

    The model must have byte fallback, put a space before each text, and change nothing else in it.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        trained, rules = proto.trainer_spec, proto.normalizer_spec
        plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.escape_whitespaces
        if not (trained.model_type == trained.BPE and trained.byte_fallback and rules.add_dummy_prefix and plain):
            raise ValueError("the model needs BPE, byte fallback, a leading space and no other normalisation")
        kinds = {p.type for p in proto.pieces}
        if not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"the model has pieces of other types: {kinds}")
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.bytes = np.array([i for i, p in enumerate(proto.pieces) if p.type == BYTE], np.int32)
        self.surface = pa.array([self._surface(p) for p in proto.pieces], pa.binary())
        self.decimal = pa.array([b"%d," % i for i in range(len(proto.pieces))], pa.binary())
        self._index(normal, {i: proto.pieces[i].score for i in normal.values()})

    @staticmethod
    def _surface(piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:-1], 16)])
        if piece.type == UNKNOWN:
            return " ⁇ ".encode()
        return b"" if piece.type == CONTROL else piece.piece.replace(SPACE, " ").encode()

    def _index(self, normal: dict[str, int], scores: dict[int, float]) -> None:
        """Tables of the characters' symbols, of the pairs that merge, and of the bytes that pieces hold side by side."""
        # Characters that only occur inside pieces get symbols beyond the ids.
        self.inner = dict(enumerate(sorted({c for piece in normal for c in piece} - normal.keys()), len(self.surface)))
        symbols = normal | {c: i for i, c in self.inner.items()}
        self.character = -np.arange(1, 0x110001, dtype=np.int32)
        for s, i in symbols.items():
            if len(s) == 1:
                self.character[ord(s)] = i
        self.character[ord(" ")] = self.character[ord(SPACE)]
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.many = np.int64(max(symbols.values()) + 1)
        pairs = sorted(
            (symbols[p[:k]] * int(self.many) + symbols[p[k:]], order[scores[i]], i)
            for p, i in normal.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        )
        self.keys, self.ranks, self.merged = (np.array(x, t) for x, t in zip(zip(*pairs), ("i8", "i4", "i4"), strict=True))
        self.joins = np.zeros(1 << 16, bool)
        for a, b in {p[k : k + 2] for p in normal for k in range(len(p) - 1)}:
            for x in (a, " ") if a == SPACE else (a,):
                for y in (b, " ") if b == SPACE else (b,):
                    self.joins[x.encode()[-1] << 8 | y.encode()[0]] = True

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair of symbols and the id that it merges into; ``NONE`` where it doesn't merge."""
        key = left * self.many + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NONE), self.merged[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the ``len + 1`` offsets where each text's ids start and end."""
        data, rows = flat(texts)
        filled = np.diff(rows) > 0
        data = np.insert(data, rows[:-1][filled], ord(" "))
        rows = rows + np.concatenate([[0], np.cumsum(filled)])
        marks = np.zeros(len(data) + 1, bool)
        if len(data):
            inside = (data[1:] & 0xC0) == 0x80
            marks[1:-1] = ~(self.joins[data[:-1].astype(np.uint16) << 8 | data[1:]] | inside)
        marks[rows] = True
        bounds = np.flatnonzero(marks)
        values, codes = distinct(data, bounds)
        ids, ends = self._encode_chunks(values)
        coded = pa.BinaryArray.from_buffers(
            pa.binary(), len(values), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
        )
        out, at = gather(coded, codes)
        return np.frombuffer(out, "<u4", at[-1] // 4), at[np.searchsorted(bounds, rows)] // 4

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The texts' UTF-8 bytes in a row and their offsets, from what ``encode`` returns."""
        out, at = gather(self.surface, ids)
        starts, ends = at[bounds[:-1]], at[bounds[1:]]
        # The space that encoding put before each text goes again.
        keep = b"".join(out[a + 1 : b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
        return memoryview(keep), np.concatenate([[0], np.cumsum(np.maximum(ends - starts - 1, 0))])

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The chunks' ids in a row and their ``len + 1`` offsets."""
        data, bounds = flat(chunks)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        symbols, ends = self.merge(self.character[points], first[bounds])
        unknown = np.flatnonzero((symbols < 0) | (symbols >= len(self.surface)))
        if not len(unknown):
            return symbols, ends
        # Characters without a piece become the pieces of their bytes.
        spelled = [(chr(-s - 1) if s < 0 else self.inner[s]).encode() for s in symbols[unknown].tolist()]
        size = np.ones(len(symbols), np.int64)
        size[unknown] = [len(s) for s in spelled]
        starts = np.concatenate([[0], np.cumsum(size)])
        ids = np.repeat(symbols, size)
        ids[np.repeat(size > 1, size) | np.isin(np.arange(len(ids)), starts[unknown])] = self.bytes[
            np.frombuffer(b"".join(spelled), np.uint8)
        ]
        return ids, starts[ends]

    def merge(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each chunk ``symbols[bounds[i]:bounds[i + 1]]`` until no pair is left."""
        sizes = np.diff(bounds)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # chunk numbers, sizes, symbols
        for i in np.flatnonzero(sizes > LONG):
            out = self._merge_long(symbols[bounds[i] : bounds[i + 1]].tolist())
            done.append((np.array([i]), np.array([len(out)]), np.array(out, np.int32)))
        chunk = np.flatnonzero(sizes <= LONG)
        symbols = symbols[np.repeat(sizes <= LONG, sizes)]
        sizes = sizes[chunk]
        rank, merged = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int32)
        if len(symbols) > 1:
            rank[:-1], merged[:-1] = self.pair(symbols[:-1], symbols[1:])
        rank[np.cumsum(sizes) - 1] = NONE
        while len(chunk):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(rank, starts)
            over = best == NONE
            if over.any():
                gone = np.repeat(over, sizes)
                done.append((chunk[over], sizes[over], symbols[gone]))
                symbols, rank, merged = symbols[~gone], rank[~gone], merged[~gone]
                chunk, sizes, best = chunk[~over], sizes[~over], best[~over]
                if not len(chunk):
                    break
            owner = np.repeat(np.arange(len(chunk)), sizes)
            places = np.flatnonzero(rank == best[owner])
            at = places[np.diff(owner[places], prepend=-1) > 0]
            symbols[at] = merged[at]
            rank[at] = rank[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, rank, merged = symbols[keep], rank[keep], merged[keep]
            sizes = sizes - 1
            at = at - np.arange(len(at))
            ends = np.cumsum(sizes)
            for left in (at[at > ends - sizes] - 1, at[at < ends - 1]):
                rank[left], merged[left] = self.pair(symbols[left], symbols[left + 1])
        return in_order(done, len(bounds) - 1)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one chunk with a queue of its pairs, best rank and leftmost first."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        rank, merged = self.pair(np.array(symbols[:-1], np.int64), np.array(symbols[1:], np.int64))
        queue = [(int(r), i, symbols[i], symbols[i + 1], int(m)) for i, (r, m) in enumerate(zip(rank, merged, strict=True)) if r != NONE]
        heapq.heapify(queue)
        known = {(a, b): (r, m) for r, _, a, b, m in queue}
        while queue:
            _, i, a, b, m = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = m, None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else -1
                if right >= 0:
                    two = symbols[left], symbols[right]
                    if two not in known:
                        r, joined = self.pair(np.array(two[:1], np.int64), np.array(two[1:], np.int64))
                        known[two] = int(r[0]), int(joined[0])
                    if known[two][0] != NONE:
                        heapq.heappush(queue, (known[two][0], left, *two, known[two][1]))
        return [s for s in symbols if s is not None]


def in_order(done: list[tuple[np.ndarray, np.ndarray, np.ndarray]], many: int) -> tuple[np.ndarray, np.ndarray]:
    """Put finished chunks back into their order."""
    if not done:
        return np.zeros(0, np.int32), np.zeros(many + 1, np.int64)
    chunk, size, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(chunk)
    start = (np.cumsum(size) - size)[order]
    ends = np.concatenate([[0], np.cumsum(size[order])])
    return symbols[np.repeat(start - ends[:-1], size[order]) + np.arange(len(symbols))], ends


def encode(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``key`` and ``ids`` (array of int); a null or empty text has none."""

    def ids(batch: pa.RecordBatch, tokenizer: PieceTokenizer) -> dict[str, pa.Array]:
        flat_ids, bounds = tokenizer.encode(text_array(batch.column("text")))
        return {"ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat_ids.astype(np.int32)))}

    return _by_slice(docs, model, key, text, ids, "ids array<int>")


def round_trip(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document, decode its ids, and return digests of both.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (hex, of the decimal ids joined by commas) and ``decoded_sha256``
    (hex, of the decoded text in UTF-8).  A null or empty text has no ids and decodes to the empty text.
    """

    def digests(batch: pa.RecordBatch, tokenizer: PieceTokenizer) -> dict[str, pa.Array]:
        ids, bounds = tokenizer.encode(text_array(batch.column("text")))
        decimal, at = gather(tokenizer.decimal, ids)
        decoded, ends = tokenizer.decode(ids, bounds)
        return {
            "n_tokens": pa.array(np.diff(bounds)),
            "ids_sha256": pa.array(sha256_each(decimal, at[bounds[:-1]], np.maximum(at[bounds[1:]] - 1, at[bounds[:-1]]))),
            "decoded_sha256": pa.array(sha256_each(decoded, ends[:-1], ends[1:])),
        }

    return _by_slice(docs, model, key, text, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def sha256_each(data: memoryview, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The hex digest of each span of ``data``."""
    return [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _by_slice(docs: DataFrame, model: bytes, key: str, text: str, make, returns: str) -> DataFrame:
    """``key`` and what ``make`` returns for each slice of the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(shared.value)
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({key: batch.column("key"), **make(batch, tokenizer)})

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, f"`{key}` {kind}, {returns}")
