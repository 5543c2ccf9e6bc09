"""A global 1-based rank over a total order, computed without gathering rows into one task.

``orderBy`` range-partitions and sorts the rows; ``monotonically_increasing_id``
then encodes each row's partition (upper bits) and place within it (lower 33
bits).  The per-partition row counts, one small row per partition, give each
partition its offset.  The sorted rows and the offsets are written first, so every step
sees the same partitioning even if an executor is lost in between, and Spark knows the size of the offsets when it joins them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablens.workspace import materialize

_LOW_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``df`` with a bigint column ``name``: the 1-based rank of each row under ``order``.

    The order should be total (end with a unique key) for the rank to be deterministic.
    """
    indexed = materialize(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    sizes = indexed.groupBy(_partition().alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    return with_ranks(indexed, sizes, name)


def _partition() -> Column:
    return F.shiftright("_row_id", _LOW_BITS)


def with_ranks(indexed: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    """Turn ``_row_id`` into a rank ``name``, given the rows (``_size``) of each partition (``_part``)."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    offsets = materialize(sizes.select("_part", before.alias("_before")), "rank_offsets")
    place = F.col("_row_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)) + 1
    ranked = indexed.withColumn("_part", _partition()).join(offsets, "_part")
    return ranked.withColumn(name, F.col("_before") + place).drop("_part", "_before", "_row_id")
