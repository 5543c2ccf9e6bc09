"""Leave out copies of rows without moving the rows that have none."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablens.workspace import materialize

#: Bytes of repeated keys that are sent to every task; with more, all rows are shuffled instead, once.
BROADCAST_BYTES = 8 << 20


def without_copies(
    rows: DataFrame, key: Sequence[str], one: Callable[[DataFrame], DataFrame] | None = None, most: int = BROADCAST_BYTES
) -> DataFrame:
    """One of the rows for each ``key``; rows with equal keys are copies, and those with a null in it are all kept.

    ``one`` picks one row for each key (default: any).  Keys are counted first, without the rest of the rows.  Where few
    repeat, only their rows are shuffled.
    """
    key = list(key)
    one = one or (lambda copies: copies.dropDuplicates(key))
    filled = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    repeated = materialize(rows.where(filled).groupBy(*key).count().where("count > 1").select(*key), "repeated_keys")
    size = F.sum(reduce(lambda a, b: a + b, [F.octet_length(F.col(k).cast("string")) + 16 for k in key]))
    if (repeated.agg(size).first()[0] or 0) > most:
        return one(rows.where(filled)).unionByName(rows.where(~filled))
    few = F.broadcast(repeated)
    return rows.join(few, key, "left_anti").unionByName(one(rows.join(few, key, "left_semi")))
