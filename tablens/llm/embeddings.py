"""Near-duplicate embeddings by sorted projection passes.

Each pass sorts all vectors by their concatenated random hashes (the sides of random hyperplanes on which they lie), so
similar vectors tend to meet, and compares each vector with its next neighbours by exact cosine.  Where vectors are dense, more
of them than a window share the first bits of their hashes; such a run is compared in full, in blocks spread over tasks.  The
number of passes grows slowly with the table, so that a pair at the threshold is found about as often at every size.
A pair that several passes find is counted once: each vector carries its places and runs in all passes, which tell
whether an earlier one has compared the two.  Equal vectors are compared as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablens.operators.components import connected_components
from tablens.llm.vectors import matrix, usable
from tablens.operators.ranking import global_rank
from tablens.workspace import materialize

#: Random hyperplanes in a pass.
HASH_BITS = 62
#: Neighbours that a vector is compared with in a pass.
WINDOW = 1024
#: Windows in a block of a long run.
BLOCK_WINDOWS = 4
#: How often a pair exactly at the threshold should be found.
RECALL = 0.97


def shared_bits(many: int, window: int) -> float:
    """Hash bits in which neighbours agree: about as many as it takes to cut the table down to a window."""
    return max(math.log2(max(many, 2) / window) + 1, 0)


def passes(many: int, cosine: float, window: int, recall: float = RECALL) -> int:
    """Passes needed so that a pair with this cosine meets with probability ``recall``."""
    meet = (1 - math.acos(cosine) / math.pi) ** shared_bits(many, window)
    return max(math.ceil(math.log(1 - recall) / math.log(1 - min(meet, recall))), 1)


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding", window: int = WINDOW
) -> DataFrame:
    """``key``, ``n_links`` (other vectors linked directly), ``component_id`` and ``kept`` for every vector.

    Vectors link when their cosine is at least ``cosine``.  ``component_id`` is the smallest key reachable by links, and ``kept`` marks
    the vectors that have it.  Null, zero and not finite vectors link with nothing, nor do vectors of different lengths.
    """
    rows = vectors.select(vectors[key].alias("key"), vectors[vector].alias("vector"))
    good = rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    distinct = materialize(good.groupBy("vector").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("copies")), "embeddings")
    many = distinct.count()
    turns = passes(many, cosine, window)
    hashed = distinct.select("id", F.explode(_hashes("vector", turns)).alias("hash"))
    ranked = global_rank(hashed, [F.col("hash.turn"), F.col("hash.bits"), F.col("id")], "place")
    ranked = ranked.select("id", "place", "hash.turn", F.shiftright("hash.bits", HASH_BITS - int(shared_bits(many, window))).alias("prefix"))
    runs = ranked.groupBy("turn", "prefix").agg(F.min("place").alias("run"), F.count(F.lit(1)).alias("size")).where(F.col("size") > window)
    # Written first, so that Spark knows their size when it joins them.
    runs = materialize(runs, "embedding_runs")
    # Places start at 1, so run 0 is none.
    at = F.struct("place", F.coalesce("run", F.lit(0)).alias("run"), F.coalesce("size", F.lit(0)).alias("size"))
    places = ranked.join(runs, ["turn", "prefix"], "left").groupBy("id").agg(F.sort_array(F.collect_list(at)).alias("at"))
    placed = materialize(distinct.join(places, "id"), "embeddings")
    dealt = placed.select("id", "copies", "vector", F.col("at.place").alias("places"), F.col("at.run").alias("runs"), F.posexplode("at").alias("turn", "now"))
    dealt = dealt.select("*", "now.*").drop("now")
    # Each block of a pass also gets the block before it, whose windows reach into it.  Each block of a long run meets every other.
    own = F.floor(F.col("place") / window)
    block = F.floor((F.col("place") - F.col("run")) / (BLOCK_WINDOWS * window))
    last = F.floor((F.col("size") - 1) / (BLOCK_WINDOWS * window))
    near = dealt.withColumn("run", F.lit(0)).withColumn("own", own).withColumn("other", F.explode(F.array(own, own + 1)))
    near = near.withColumn("low", F.col("other")).withColumn("high", F.col("other"))
    far = dealt.where("run > 0").withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    far = far.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    blocks = near.unionByName(far).drop("size", "other")

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["place"].to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        ids, copies, place, own = (table[c].to_numpy() for c in ("id", "copies", "place", "own"))
        places, runs = (table[c].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for c in ("places", "runs"))
        turn, run, low, high = (table[c][0].as_py() for c in ("turn", "run", "low", "high"))
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in close_pairs(table["vector"].combine_chunks(), cosine):
            within = np.abs(place[a] - place[b]) <= window
            if run:
                # Pairs within a window are found there, and pairs within one of two blocks are that block's own.
                chosen = ~within & ((low == high) | (own[a] != own[b]))
            else:
                # Pairs within the block before are that block's own.
                chosen = within & ((own[a] == low) | (own[b] == low))
            a, b = a[chosen], b[chosen]
            met = (np.abs(places[a, :turn] - places[b, :turn]) <= window) | (runs[a, :turn] == runs[b, :turn]) & (runs[a, :turn] > 0)
            fresh = ~met.any(1)
            np.add.at(links, a[fresh], copies[b[fresh]])
            np.add.at(links, b[fresh], copies[a[fresh]])
            root = _merged(root, a, b)
        keep = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"id": ids[keep], "links": links[keep], "other": ids[root[keep]]})

    kind = vectors.schema[key].dataType.simpleString()
    found = materialize(
        blocks.groupBy("turn", "run", "low", "high").applyInArrow(compare, f"id {kind}, links long, other {kind}"), "embeddings"
    )
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    linked = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", F.coalesce("root", "id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    # Vectors that aren't usable find no partner here, as null and undefined components don't reach ``linked``.
    return rows.join(linked, "vector", "left").select(
        F.col("key").alias(key),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.coalesce("root", "key"), F.lit(True)).alias("kept"),
    )


def close_pairs(vectors: pa.Array, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with at least this cosine in parts, by a fast product and an exact check near the threshold."""
    lengths = vectors.value_lengths().to_numpy()
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        exact = matrix(vectors.take(pa.array(rows)))
        exact /= np.abs(exact).max(1, keepdims=True)
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        rough = exact.astype(np.float32)
        for start in range(0, len(rows), 512):
            a, b = np.nonzero(np.triu(rough[start : start + 512] @ rough[start:].T >= cosine - 1e-4, 1))
            for k in range(0, len(a), 1 << 16):
                i, j = a[k : k + (1 << 16)] + start, b[k : k + (1 << 16)] + start
                near = np.einsum("ij,ij->i", exact[i], exact[j]) >= cosine
                yield rows[i[near]], rows[j[near]]


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each row's component, after links between ``a`` and ``b`` join components."""
    a, b = root[a], root[b]
    a, b = a[a != b], b[a != b]
    joined = np.arange(len(root))
    while len(a):
        least = joined.copy()
        np.minimum.at(least, a, joined[b])
        np.minimum.at(least, b, joined[a])
        if np.array_equal(least, joined):
            break
        joined = least
    return joined[root]


def _hashes(vector: str, turns: int):
    """For each pass, its number and the bits that tell on which sides of random hyperplanes a vector lies."""

    def run(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().to_numpy()
        bits = np.zeros((len(column), turns), np.int64)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            values = matrix(column.take(pa.array(rows)))
            for turn in range(turns):
                planes = np.random.default_rng(turn).standard_normal((size, HASH_BITS))
                bits[rows, turn] = (values @ planes > 0) @ (1 << np.arange(HASH_BITS - 1, -1, -1))
        pairs = pa.StructArray.from_arrays([pa.array(np.tile(np.arange(turns, dtype=np.int32), len(column))), pa.array(bits.ravel())], ["turn", "bits"])
        return pa.ListArray.from_arrays(pa.array(np.arange(0, bits.size + 1, turns), pa.int32()), pairs)

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<struct<turn:int, bits:long>>")(vector)
