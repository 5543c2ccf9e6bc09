"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins.  Cyclic boosting visits the features in turn and adds a
shallow tree's small correction to the feature's lookup table; then it does the same for the
pairs of features that explain most of what is left.  A score is the sum of one table entry for each feature
and pair, so scoring a batch is a few vectorised lookups and additions, and every table can be read and plotted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.llm.flat import SLICE_BYTES, flat, text_array
from tablens.llm.shingles import word_hashes

#: Most labelled rows that the model is fitted on.
TRAINING_ROWS = 20_000
#: Bins of a feature alone and in a pair, pairs kept, passes over the features, and the step of a correction.
BINS, PAIR_BINS, PAIRS, PASSES, RATE = 32, 8, 6, 150, 0.1
#: Fewest rows in a leaf.
LEAF = 10

FEATURES = (
    "log_bytes", "symbols", "bars", "capitals", "digits", "line_ends", "wide", "word_bytes", "repeated_words", "distinct_words",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text, as shares of its bytes, letters or words."""
    data, rows = flat(texts)
    running = np.zeros(len(data) + 1, np.int32)

    def count(mark: np.ndarray) -> np.ndarray:
        np.cumsum(mark, out=running[1:])
        return np.diff(running[rows]).astype(float)

    size = np.diff(rows).astype(float)
    capital, small = (data - np.uint8(65)) < 26, (data - np.uint8(97)) < 26
    digit = (data - np.uint8(48)) < 10
    plain = np.isin(data, np.frombuffer(b" \t\r\n.,;:'\"-()?", np.uint8))
    capitals, smalls, lines = count(capital), count(small), count(data == 10)
    symbols = count((data < 128) & ~(capital | small | digit | plain))
    features = [np.log1p(size), symbols / (size + 1), count(data == 124) / (size + 1), capitals / (capitals + smalls + 1)]
    features += [count(digit) / (size + 1), lines / (size + 1), count(data > 127) / (size + 1)]
    hashes, bounds = word_hashes(texts)
    words = np.diff(bounds).astype(float)
    same = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes):
        again = np.append(False, hashes[1:] == hashes[:-1])
        again[bounds[:-1][words > 0]] = False
        same[1:] = np.cumsum(again)
    owner = np.repeat(np.arange(len(words), dtype=np.uint64), words.astype(int))
    different = np.bincount((np.unique((hashes >> np.uint64(24)) | (owner << np.uint64(40))) >> np.uint64(40)).astype(int), minlength=len(words))
    features += [size / (words + 1), np.diff(same[bounds]) / (words + 1), different / (words + 1)]
    return np.stack(features, 1)


@dataclass(frozen=True)
class AdditiveModel:
    """Lookup tables over binned features and pairs of them."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        for x, edges, table in zip(features.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, x, side="right")]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[_bins(features, self.coarse, a), _bins(features, self.coarse, b)]
        return 1 / (1 + np.exp(-total))


def _bins(features: np.ndarray, edges: list[np.ndarray], k: int) -> np.ndarray:
    return np.searchsorted(edges[k], features[:, k], side="right")


def _splits(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
    """The corrections of a shallow tree over a feature's bins, from the bins' sums."""
    step = gradient.sum() / (weight.sum() + 1)
    if depth == 0 or len(gradient) < 2:
        return np.full(len(gradient), step)
    g, h, n = (np.cumsum(x)[:-1] for x in (gradient, weight, rows))
    g_all, h_all, n_all = gradient.sum(), weight.sum(), rows.sum()
    gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1)
    gain[(n < LEAF) | (n_all - n < LEAF)] = -np.inf
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= g_all**2 / (h_all + 1):
        return np.full(len(gradient), step)
    sides = (slice(None, cut), slice(cut, None))
    return np.concatenate([_splits(gradient[s], weight[s], rows[s], depth - 1) for s in sides])


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the corrections of the best tree that cuts each feature of a pair once."""
    g, h = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight))

    def parts(x: np.ndarray) -> list[np.ndarray]:
        inner, right, below = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1]
        return [inner, right - inner, below - inner, x[-1, -1] - right - below + inner]

    quarters = list(zip(parts(g), parts(h), strict=True))
    gain = sum(a**2 / (b + 1) for a, b in quarters)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    out = np.empty_like(gradient)
    spans = ((slice(None, i + 1), slice(i + 1, None)), (slice(None, j + 1), slice(j + 1, None)))
    for k, (a, b) in enumerate(quarters):
        out[spans[0][k // 2], spans[1][k % 2]] = a[i, j] / (b[i, j] + 1)
    return float(gain[i, j]), out


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model to rows of features with labels 0 and 1.  Without rows every score is 0.5."""
    positive = labels.sum()
    base = float(np.log((positive + 0.5) / (len(labels) - positive + 0.5)))
    edges, coarse = (
        [np.unique(np.quantile(x, np.linspace(0, 1, many + 1)[1:-1])) if len(x) else np.zeros(0) for x in features.T]
        for many in (BINS, PAIR_BINS)
    )
    binned = [_bins(features, edges, k) for k in range(len(edges))]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(labels), base)

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(PASSES if len(labels) else 0):
        for bins, table in zip(binned, tables, strict=True):
            sums = [np.bincount(bins, w, len(table)) for w in (*slope(), np.ones(len(bins)))]
            change = RATE * _splits(*sums, depth=2)
            table += change
            total += change[bins]
    cells, gains = {}, {}
    for a, b in combinations(range(len(edges)), 2) if len(labels) else ():
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        if min(shape) > 1:
            cells[a, b] = shape, _bins(features, coarse, a) * shape[1] + _bins(features, coarse, b)
            gains[a, b] = _quarters(*(np.bincount(cells[a, b][1], w, shape[0] * shape[1]).reshape(shape) for w in slope()))[0]
    pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    pair_tables = [np.zeros(cells[p][0]) for p in pairs]
    for _ in range(PASSES // 3):
        for pair, table in zip(pairs, pair_tables, strict=True):
            shape, at = cells[pair]
            change = RATE * _quarters(*(np.bincount(at, w, table.size).reshape(shape) for w in slope()))[1]
            table += change
            total += change.ravel()[at]
    return AdditiveModel(base, edges, tables, coarse, pairs, pair_tables)


def held_out(key: Column) -> Column:
    """True for the fifth of the keys that no model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to at most ``rows`` labelled documents outside the held-out fifth.

    ``labels`` has ``key`` and ``label`` (0 or 1; null is no label).  The rows are chosen by a hash of their
    keys, so the choice doesn't depend on the order of the tables.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
    chosen = usable.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).orderBy(F.xxhash64("key"), "label").limit(rows)
    features = _array_udf(text_features, "array<double>")
    # The chosen labels are at most ``rows`` small rows.
    found = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "key")
        .select("key", "label", features("text").alias("features"))
        .toArrow()
    )
    values = np.array(found["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*values.T, found["label"].to_numpy(), found["key"].to_numpy()))
    return fit(values[order], found["label"].to_numpy()[order])


def quality_score(model: AdditiveModel, text: Column | str) -> Column:
    """The model's score of a text column, from 0 to 1; null and empty texts get the empty text's score."""
    return _array_udf(lambda texts: model.scores(text_features(texts)), "double")(text)


def _array_udf(make, returns: str):
    """A column function of whole texts that works on bounded slices of each batch."""

    def run(texts: pa.Array) -> pa.Array:
        texts = text_array(texts)
        ends = pc.binary_length(texts).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, SLICE_BYTES)))
        bounds = np.unique([0, *cuts, len(texts)])
        out = [make(texts[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        values = np.concatenate(out) if out else np.zeros(0)
        # Workers stay alive between tasks; what Arrow has freed goes back to the system.
        del texts
        pa.default_memory_pool().release_unused()
        return pa.array(list(values) if values.ndim > 1 else values, pa.list_(pa.float64()) if returns.startswith("array") else pa.float64())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, returns)
