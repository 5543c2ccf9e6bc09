"""Flat views of Arrow text columns: all texts of a batch as one byte array with offsets.

Vectorised text work runs over the bytes of a whole batch at once.  ``chunks`` cuts the bytes
into pieces that tile the buffer, and ``distinct`` gives each different piece one number, so that
costly work (tokenising, for example) is done once per distinct piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most text bytes handled at once; a single longer text is handled alone.
SLICE_BYTES = 1 << 20


def text_array(column: pa.Array) -> pa.Array:
    """``column`` as strings, null read as the empty text."""
    return pc.fill_null(column.cast(pa.string()), "")


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the ``len + 1`` offsets where each starts and ends."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts in ``column`` hold ``most`` bytes or are one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        # Workers stay alive between tasks; what Arrow has freed goes back to the system.
        pa.default_memory_pool().release_unused()


def distinct(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct values of the pieces ``data[bounds[i]:bounds[i + 1]]`` and each piece's number among them."""
    if len(bounds) < 2:
        return pa.array([], pa.binary()), np.zeros(0, np.int32)
    pieces = pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    )
    coded = pieces.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def with_ends(codes: np.ndarray, bounds: np.ndarray, rows: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the code ``end`` to each row's codes; also return where each row starts among the codes.

    ``bounds`` are the byte bounds of the pieces and ``rows`` those of the rows, a subset of them.
    """
    firsts = np.searchsorted(bounds, rows)
    return np.insert(codes, firsts[1:], end), firsts + np.arange(len(rows))


def gather(values: pa.Array, codes: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The bytes of ``values[codes]`` in a row, and the offsets of the ``len(codes) + 1`` bounds."""
    taken = values.cast(pa.large_binary()).take(pa.array(codes))
    _, offsets, data = taken.buffers()
    bounds = np.frombuffer(offsets, np.int64)[: len(codes) + 1] if len(codes) else np.zeros(1, np.int64)
    return memoryview(data if data is not None else b""), bounds
