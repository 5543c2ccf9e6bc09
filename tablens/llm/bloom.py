"""A membership filter of fixed size, to leave most rows out before an expensive step or a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the filter (2 MB), however many keys there are.
BITS = 1 << 24


def likely_among(keys: DataFrame, key: str) -> Column:
    """A condition on rows with a column ``key``: true for every key in ``keys`` and for few others.

    With very many keys more others pass, so rows that pass need an exact check later on.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(BITS))
    words = keys.select(spot.alias("spot")).groupBy(F.shiftright("spot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(spot & 63 as int)))").alias("bits")
    ).toArrow()
    filled = np.zeros(BITS // 64, np.int64)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy()
    # Spark tests the bits itself: a Python function here would take a second worker in tasks that go on in Python.
    column = pa.ListArray.from_arrays(pa.array([0, len(filled)], pa.int32()), pa.array(filled))
    bits = keys.sparkSession.createDataFrame(pa.table({"bits": column})).scalar()
    return F.getbit(F.get(bits, F.shiftright(spot, 6).cast("int")), F.pmod(spot, F.lit(64)).cast("int")) == 1
