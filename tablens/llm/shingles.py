"""Sets of word shingles of whole texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tablens.llm.flat import distinct, flat

#: Odd multipliers that mix 64-bit hashes.
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between ``values`` over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts in a row, and the offsets of each text's words.

    Words are runs of bytes other than ASCII white space; A to Z are read as a to z.
    """
    data, rows = flat(texts)
    data = data + (((data - np.uint8(65)) < 26) * np.uint8(32))
    word = ~((data == 32) | ((data - np.uint8(9)) < 5))
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    inner = rows[:-1][np.diff(rows) > 0]
    starts[inner] = word[inner]
    firsts = np.flatnonzero(starts)
    packed = np.cumsum(word)
    values, codes = distinct(data[word], np.append(packed[firsts] - 1, packed[-1] if len(packed) else 0))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)), np.uint64, len(values))
    return hashes[codes], np.searchsorted(firsts, rows)


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``words``-word shingles, sorted by hash, in a row, and the offsets of each text's.

    A text of fewer words has them all as its one shingle; a text without words has none.
    """
    hashes, bounds = word_hashes(texts)
    sizes = np.diff(bounds)
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        rolled = rolled * STEP + hashes[k : k + len(rolled)]
    rolled = mixed(rolled)
    sets = []
    for start, size in zip(bounds[:-1].tolist(), sizes.tolist(), strict=True):
        if size >= words:
            found = np.sort(rolled[start : start + size - words + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif size:
            whole = np.full(1, size, np.uint64)
            for h in hashes[start : start + size]:
                whole = whole * STEP + h
            sets.append(mixed(whole))
        else:
            sets.append(rolled[:0])
    return np.concatenate(sets) if sets else rolled[:0], np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def set_tags(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set, the same for equal sets, as signed numbers."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + STEP))])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
