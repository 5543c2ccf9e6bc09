"""Best-fit packing of token sequences: as few fixed-size sequences as possible, nothing cut.

The method is bulk-synchronous best fit.  Pieces and gaps are kept sorted by size as runs of equal
sizes, so one sweep places a whole run: the longest pieces still to place meet their successor, the
smallest gap that holds them; where many pieces meet many gaps, the r-th piece takes the r-th gap; the
gaps shrink and the next sweep follows.  Sizes are whole numbers up to the capacity, so the sweeps need one
count for each size, however many pieces there are.  The pieces themselves never leave their
tasks: each one finds its sequence from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablens.workspace import materialize

RUNS = ("run_length", "first_rank", "last_rank", "first_sequence", "run_offset")


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Returns runs ``(length, first_rank, last_rank, first_sequence, offset)``: the piece of that length
    with rank r, ``first_rank <= r <= last_rank``, lies at ``offset`` of sequence ``first_sequence + r - first_rank``.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> heap of (first sequence, how many)
    sizes: list[int] = []  # the gaps that exist, sorted
    opened = 0

    def free(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            heapq.heappush(gaps[gap], (first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} doesn't fit sequences of {capacity}")
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                many = -(-left // (capacity // length))
                free(capacity, opened, many)
                opened += many
                continue
            gap = sizes[at]
            first, many = heapq.heappop(gaps[gap])
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            placed = min(left, many)
            runs.append((length, rank, rank + placed - 1, first, capacity - gap))
            free(gap - length, first, placed)
            free(gap, first + placed, many - placed)
            rank, left = rank + placed, left - placed
    return runs


def pack(pieces: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is from 1 to ``capacity``.

    The pieces of a sequence lie side by side from offset 0 without gaps.  Equal rows are separate
    pieces.  A length that is null, below 1 or above ``capacity`` is an error.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    columns = [F.col(f"`{c}`") for c in pieces.columns]
    # Ranks are counted within slots, so pieces of one frequent length spread over many tasks.
    dealt = materialize(
        pieces.select(F.struct(*columns).alias("piece"), F.coalesce(F.col(length), F.lit(-1)).cast("long").alias("size"))
        .withColumn("slot", F.pmod(F.xxhash64("piece"), F.lit(slots))),
        "packing",
    )
    sizes = materialize(dealt.groupBy("size", "slot").agg(F.count(F.lit(1)).alias("many")), "packing")
    total = {r["size"]: r["many"] for r in sizes.groupBy("size").agg(F.sum("many").alias("many")).collect()}
    # An Arrow table goes to Spark as it is; a list of rows would be converted by Python workers of its own.
    placed_runs = np.array(best_fit_runs(total, capacity), np.int64).reshape(-1, len(RUNS))
    runs = spark.createDataFrame(pa.table(dict(zip(RUNS, placed_runs.T, strict=True))))
    by_slot = Window.partitionBy("size").orderBy("slot")
    before = sizes.withColumn("before", F.sum("many").over(by_slot) - F.col("many")).drop("many")
    local = F.row_number().over(Window.partitionBy("size", "slot").orderBy("hash")) - 1
    ranked = (
        dealt.withColumn("hash", F.xxhash64("piece", F.lit(1)))
        .withColumn("local", local)
        .join(before, ["size", "slot"])
        .withColumn("rank", F.col("before") + F.col("local"))
    )
    # One row for each run of equal lengths: the capacity bounds them, not the data.
    placed = ranked.join(
        F.broadcast(runs),
        (F.col("size") == F.col("run_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    )
    return placed.select(
        "piece.*",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("run_offset").alias("offset"),
    )
