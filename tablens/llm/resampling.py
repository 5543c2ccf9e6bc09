"""Draw documents so that their words resemble those of a target collection.

A document's features are its words and its runs of a few words, hashed into buckets.  How much more often the target
uses a bucket than the documents do is the bucket's gain, and a document's weight is its mean gain.  Random noise that
depends only on a seed and the document's id turns the highest weights into a weighted draw without replacement.

All counts and weights come from arrays over many texts at a time.  The CRC-32 of a run of words follows from those of its
words, so each different word is hashed once.  The draw needs the exact score of its last member.
Each round, every partition reports the median of what may still be that score, and how much that is.  The weighted median
of these medians rules out at least a quarter of it, so the score is found without sorting all documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.llm.flat import distinct, flat, slices, text_array
from tablens.operators.ranking import global_rank
from tablens.workspace import materialize

#: The reversed polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
SCORED = "doc_id long, n_words long, n_features long, weight long, score long"
KEY = ["below", "id", "row"]
MEDIANS = "low boolean, size long, below long, id long, row long"


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, run: int = 2, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs`` (``doc_id`` long, ``text``).

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn, rounded down: those with the
    highest scores, ties to smaller ids.  They have ranks from 1 on, the others null.  ``target`` has a column ``text``.
    Features are runs of 1 to ``run`` words.  A text that is null or without words has no features and the weight 0.
    Rows with equal ids are drawn in any order, and a row without an id comes after equal scores and has the noise of an
    empty id.  Other columns are ignored.  Without documents the result is empty, and an empty target is fine.
    """
    gains = bucket_gains(bucket_counts(docs, run, buckets), bucket_counts(target, run, buckets))
    rows = docs.select("doc_id", "text").mapInArrow(_scores(gains, run, seed), SCORED)
    below = (-F.col("score")).alias("below")
    keyed = rows.select("*", below, F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.monotonically_increasing_id().alias("row"))
    scored = materialize(keyed, "scores")
    able = F.col("n_words") >= least_words
    last = smallest_key(scored.where(able).select(*KEY), scored.where(able).count() * percent // 100)
    drawn = able & (_up_to(last) if last else F.lit(False))
    result = ["doc_id", "n_features", "weight", "score"]
    winners = global_rank(scored.where(drawn).select(*result, *KEY), KEY, "rank").select(*result, "rank")
    return winners.union(scored.where(~drawn).select(*result, F.lit(None).cast("long")))


def bucket_counts(texts: DataFrame, run: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` lie in each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            for values, _ in _features(*_words(text_array(batch.column("text"))), run):
                total += np.bincount(values % buckets, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target uses each bucket, rounded down."""
    ratios = (target + 1.0) * (source.sum() + float(len(source))) / ((source + 1.0) * (target.sum() + float(len(source))))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def _scores(gains: np.ndarray, run: int, seed: int):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            crcs, sizes, bounds = _words(text_array(batch.column("text")))
            total = np.zeros(len(batch), np.int64)
            n_features = np.zeros(len(batch), np.int64)
            for values, starts in _features(crcs, sizes, bounds, run):
                sums = np.concatenate([[0], np.cumsum(gains[values % len(gains)])])
                total += np.diff(sums[starts])
                n_features += np.diff(starts)
            weights = total // np.maximum(n_features, 1)
            noises = np.array([noise(seed, i) for i in batch.column("doc_id").to_pylist()], np.int64)
            columns = [batch.column("doc_id"), *map(pa.array, (np.diff(bounds), n_features, weights, weights + noises))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    return score


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise of a document in thousandths, rounded down; the same for equal seeds and ids."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in a row, as CRC-32 of word and of space plus word (two columns), and sizes in bytes.

    Also returns the offsets of each text's words.  Words are runs of digits, letters and bytes beyond ASCII.
    """
    data, rows = flat(texts)
    data = data + ((data - np.uint8(65)) < 26) * np.uint8(32)
    inside = ((data - np.uint8(97)) < 26) | ((data - np.uint8(48)) < 10) | (data > 127)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = rows[:-1][np.diff(rows) > 0]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    place = np.cumsum(inside)
    cuts = np.append(place[starts] - 1, place[-1] if len(place) else 0)
    values, codes = distinct(data[inside], cuts)
    known = values.to_pylist()
    crcs = np.array([(zlib.crc32(w), zlib.crc32(b" " + w)) for w in known], np.uint32).reshape(-1, 2)
    return crcs[codes], np.diff(cuts), np.searchsorted(starts, rows)


def _features(crcs: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, run: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The CRC-32 of all runs of 1 to ``run`` words within a text, one length at a time, and each text's offsets."""
    values, ends = crcs[:, 0], np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(sizes))
    yield values, bounds
    for more in range(1, run):
        inside = at + more < ends
        at, ends, values = at[inside], ends[inside], values[inside]
        values = after_zeros(values, sizes[at + more] + 1) ^ crcs[at + more, 1]
        yield values, np.searchsorted(at, bounds)


def after_zeros(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What each CRC-32 adds to that of a longer text in which ``sizes`` bytes follow."""
    crcs = crcs.copy()
    for power in range(int(sizes.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(sizes >> power & 1)
        crcs[chosen] = _moved(_zeros(power), crcs[chosen])
    return crcs


def _moved(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


@cache
def _zeros(power: int) -> np.ndarray:
    """For each byte of a CRC-32 and its value, the effect of ``2 ** power`` more zero bytes."""
    if power:
        half = _zeros(power - 1)
        return _moved(half, half)
    crcs = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(8):
        crcs = crcs >> 1 ^ (crcs & 1) * np.uint32(POLYNOMIAL)
    return crcs


def _up_to(key: tuple[int, ...]) -> Column:
    """A condition on rows whose key is ``key`` or a smaller one."""
    first, second, third = map(F.lit, key)
    ties = (F.col("id") < second) | ((F.col("id") == second) & (F.col("row") <= third))
    # The first part alone can skip parts of a file.
    return (F.col("below") <= first) & ((F.col("below") < first) | ties)


def smallest_key(keys: DataFrame, n: int) -> tuple[int, ...] | None:
    """The ``n``-th smallest of ``keys`` (columns ``below, id, row``, no two equal); None if ``n`` is 0.

    Each round is one job over the keys that are still possible.  It returns at most two rows for each partition.
    """
    if n == 0:
        return None
    pivot = above = up_to = None
    while True:
        rest = keys
        if above:
            rest = rest.where(~_up_to(above))
        if up_to:
            rest = rest.where(_up_to(up_to))
        found = rest.mapInArrow(_medians(pivot), MEDIANS).toArrow().to_pylist()
        low, high = ([m for m in found if m["low"] is side] for side in (True, False))
        smaller = sum(m["size"] for m in low)
        if pivot and smaller + 1 == n:
            return pivot
        if smaller >= n:
            up_to, side = pivot, low
        else:
            above, side = pivot, high
            n -= smaller + 1 if pivot else 0
        pivot = weighted_median([(tuple(m[k] for k in KEY), m["size"]) for m in side])


def weighted_median(medians: list[tuple[tuple[int, ...], int]]) -> tuple[int, ...]:
    """The first key, in order, up to which the keys have at least half of all weight."""
    half, reached = sum(size for _, size in medians) / 2, 0
    for key, size in sorted(medians):
        reached += size
        if reached >= half:
            break
    return key


def _medians(pivot: tuple[int, ...] | None):
    """For one partition, the number of keys below ``pivot`` and their median, and the same for those above."""

    def medians(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([batch.column(k).to_numpy() for k in KEY]) for batch in batches if len(batch)]
        if not parts:
            return
        keys = np.concatenate(parts, axis=1)
        below, ids, rows = keys
        if pivot is None:
            low = np.zeros(len(below), bool)
            high = ~low
        else:
            first, second, third = pivot
            low = (below < first) | ((below == first) & ((ids < second) | ((ids == second) & (rows < third))))
            high = ~low & ~((below == first) & (ids == second) & (rows == third))
        for side, chosen in ((True, keys[:, low]), (False, keys[:, high])):
            if size := chosen.shape[1]:
                middle = np.lexsort(chosen[::-1])[(size - 1) // 2]
                values = [side, size, *chosen[:, middle].tolist()]
                yield pa.RecordBatch.from_pylist([dict(zip(["low", "size", *KEY], values, strict=True))])

    return medians
