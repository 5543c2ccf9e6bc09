"""A seeded screening sample of each column's cells that does not depend on partitioning.

Each cell is kept with probability ``p`` (``large_rate`` for columns of more
than ``threshold`` cells, else ``small_rate``) and at most ``limit`` kept cells
remain.  Copies of a cell are told apart by their occurrence number, so the
draw for the k-th copy of a value is a hash of ``(seed, column, value, k)``: it
does not depend on partitioning or row order, and the same seed gives the same
sample.  The kept cells with the smallest draws remain, which is a uniform
choice among the kept cells.

Copies are counted first (a map-side combined aggregate), and the occurrences
of a value are then drawn in chunks of ``chunk`` per row, so a value repeated
a billion times is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_UNIT = float(1 << 53)


def adaptive_sample(
    cells: DataFrame,
    keys: Sequence[str],
    seed: int = 0,
    small_rate: float = 0.9,
    large_rate: float = 0.1,
    threshold: int = 1000,
    limit: int = 100,
    chunk: int = 50_000,
) -> DataFrame:
    """``keys, value`` rows of the sample (NULL cells can be drawn too)."""
    keys = list(keys)
    copies = cells.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_copies"))
    sizes = copies.groupBy(*keys).agg(F.sum("_copies").alias("_cells"))
    rate = F.when(F.col("_cells") > threshold, F.lit(large_rate)).otherwise(F.lit(small_rate))
    with_rate = copies.join(sizes, keys).withColumn("_rate", rate)
    chunks = with_rate.select(
        *keys,
        "value",
        "_rate",
        "_copies",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / chunk).cast("bigint"))).alias("_chunk"),
    )
    spread = chunks.repartition(*keys, "value", "_chunk")
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk)

    def draw(k):
        h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys], F.col("value"), k)
        return F.shiftrightunsigned(h, 11) / F.lit(_UNIT)

    kept = F.slice(
        F.array_sort(F.filter(F.transform(F.sequence(lo, hi), draw), lambda u: u < F.col("_rate"))), 1, limit
    )
    drawn = spread.select(*keys, "value", F.explode(kept).alias("_draw"))
    w = Window.partitionBy(*keys).orderBy("_draw", "value")
    return drawn.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit).select(*keys, "value")
