"""Exact top-k search by inner product with MaxScore.

A vector's components are terms and their values impacts.  For a block of candidates, each query's terms have an
upper bound: the most that the term can add to any score in the block.  The terms with the smallest bounds, which together can't
lift a candidate into the query's current top k, aren't essential.  Only the others are traversed for all candidates, by
groups of queries that need about equally many; the rest is looked up only for candidates that can still compete, and a query that
no candidate of the block can reach costs nothing.  Each task keeps the top k of its share of
the candidates, and the shares are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablens.llm.vectors import matrix, usable

#: Queries in a task, and queries and candidates scored at once.
QUERY_BLOCK, QUERY_GROUP, CANDIDATE_BLOCK = 8192, 256, 2048


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """For each query, its ``k`` best other rows: ``query_id``, ``rank`` (from 1), ``key`` and ``score``.

    Components are scaled and rounded down to whole numbers, so scores are exact; ties go to the smaller key.  ``is_query``
    is a condition on ``vectors``.  Null vectors and those with null or not finite components take no part, and vectors of
    different lengths don't match.  Sums of more than 64 bits aren't supported.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.where(usable(vectors[vector])).select(
        vectors[key].alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.transform(vectors[vector], lambda x: F.floor(x.cast("double") * scale)).alias("terms"),
    ).where("id is not null")
    blocks = max(-(-rows.where("asks").count() // QUERY_BLOCK), 1)
    slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks, 1)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    slot = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slots))
    # Every share of the candidates meets every block of queries; neither side is gathered in one place.
    asked = rows.where("asks").withColumn("block", block).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    offered = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("slot", slot).withColumn("asks", F.lit(False))
    dealt = asked.unionByName(offered).withColumn("size", F.size("terms"))
    ordered = dealt.repartition("block", "slot").sortWithinPartitions("block", "slot", "size", F.desc("asks"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best = None, None
        for batch in batches:
            codes = np.stack([batch.column(c).to_numpy() for c in ("block", "slot", "size")], 1)
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            change = np.any(np.diff(codes, axis=0), 1) | (asks[1:] != asks[:-1])
            bounds = np.concatenate([[0], np.flatnonzero(change) + 1, [len(batch)]]) if len(batch) else [0]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if group != tuple(codes[a]):
                    if best:
                        yield best.rows()
                    group, best = tuple(codes[a]), TopMatches(k)
                part = batch.slice(a, b - a)
                (best.ask if asks[a] else best.offer)(part.column("id").to_numpy(), matrix(part.column("terms")))
        if best:
            yield best.rows()

    found = ordered.mapInArrow(search, f"query_id {kind}, id {kind}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


class TopMatches:
    """The best candidates so far for a block of queries."""

    def __init__(self, k: int):
        self.k, self.queries, self.ids = k, None, np.zeros(0, np.int64)
        self.found = [np.zeros(0, np.int64)] * 3  # query numbers, candidate ids, scores

    def ask(self, ids: np.ndarray, terms: np.ndarray) -> None:
        """Add queries; all come before the candidates."""
        self.ids = np.concatenate([self.ids, ids])
        self.queries = terms if self.queries is None else np.concatenate([self.queries, terms])
        self.least = np.full(len(self.ids), -np.inf)

    def offer(self, ids: np.ndarray, terms: np.ndarray) -> None:
        """Score candidates."""
        for a in range(0, len(ids) if len(self.ids) else 0, CANDIDATE_BLOCK):
            self._offer(ids[a : a + CANDIDATE_BLOCK], terms[a : a + CANDIDATE_BLOCK])

    def _offer(self, ids: np.ndarray, terms: np.ndarray) -> None:
        queries = self.queries
        if np.abs(terms).max() * np.abs(queries).max() * terms.shape[1] >= 2**53:
            # Doubles would round: count in whole numbers.
            terms, queries = terms.astype(np.int64), queries.astype(np.int64)
        bounds = np.maximum(np.maximum(queries * terms.max(0), queries * terms.min(0)), 0)
        # One order of terms for the block; a query's first ones can't lift a candidate up by themselves.
        order = np.argsort(bounds.sum(0))
        reach = np.concatenate([np.zeros((len(queries), 1), bounds.dtype), bounds[:, order].cumsum(1)], 1)
        needless = (reach[:, 1:] < self.least[:, None]).sum(1)
        terms, queries = terms[:, order], queries[:, order]
        by_need = np.argsort(needless)
        by_need = by_need[needless[by_need] < terms.shape[1]]
        parts = []
        for at in range(0, len(by_need), QUERY_GROUP):
            group = by_need[at : at + QUERY_GROUP]
            first = needless[group[0]]
            scores = terms[:, first:] @ queries[group, first:].T
            row, column = np.nonzero((scores + reach[group, first] >= self.least[group]) & (ids[:, None] != self.ids[group]))
            found, query = scores[row, column], group[column]
            for a in range(0, len(row), 1 << 16) if first else ():
                part = slice(a, a + (1 << 16))
                found[part] += np.einsum("ij,ij->i", terms[row[part], :first], queries[query[part], :first])
            good = found >= self.least[query]
            parts.append((query[good], ids[row[good]], found[good].astype(np.int64)))
        if parts:
            self._keep(*map(np.concatenate, zip(*parts, strict=True)))

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(x) for x in zip(self.found, (query, ids, scores), strict=True))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        counts = np.bincount(query, minlength=len(self.ids))
        place = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
        top = place < self.k
        self.found = [query[top], ids[top], scores[top]]
        last = place == self.k - 1
        self.least[query[last]] = scores[last]

    def rows(self) -> pa.RecordBatch:
        query, ids, scores = self.found
        return pa.RecordBatch.from_pydict({"query_id": self.ids[query], "id": ids, "score": scores})
