"""Per-column statistics of a long table of cells, in one grouped aggregate.

The grouping keys identify a column (``column_position, column_name`` for one
table; ``dataset_id`` in front of them for a corpus).  Every statistic is a
built-in aggregate, so Spark combines partial results map-side and shuffles
one small buffer per column and task, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.functions.readings import date_reading, integer_reading, real_reading

STAT_COLUMNS = [
    "number_non_empty_cells",
    "number_empty_cells",
    "integer_count",
    "integer_min",
    "integer_max",
    "integer_mean",
    "integer_stddev",
    "real_count",
    "real_min",
    "real_max",
    "real_mean",
    "real_stddev",
    "date_count",
    "date_min",
    "date_max",
    "text_count",
    "text_average_length",
]


def with_readings(
    cells: DataFrame,
    keys: Sequence[str],
    truncate_integers: bool = False,
    date_patterns: Sequence[str] | None = None,
) -> DataFrame:
    """Add the integer, real and date readings ``i``, ``r`` and ``d`` of each cell."""
    return cells.select(
        *keys,
        "value",
        integer_reading("value", truncate_integers).alias("i"),
        real_reading("value").alias("r"),
        date_reading("value", date_patterns).alias("d"),
    )


def _nonzero(c: Column) -> Column:
    return F.nullif(c, F.lit(0).cast("bigint"))


def text_block_applies(non_empty: Column, real_count: Column) -> Column:
    """A column gets a TEXT block when it has cells and not all of them read as reals."""
    return (non_empty > 0) & (F.coalesce(real_count, F.lit(0)) < non_empty)


def cell_statistics(
    cells: DataFrame,
    keys: Sequence[str],
    truncate_integers: bool = False,
    date_patterns: Sequence[str] | None = None,
) -> DataFrame:
    """Fill, integer, real, date and text statistics per column.

    Counts of a reading are NULL when no cell has it; means and sample standard
    deviations follow Spark's ``avg`` and ``stddev_samp`` (NULL under two values).
    The text statistics are NULL when the column has no cell or every cell is real.
    ``truncate_integers`` and ``date_patterns`` are passed to the readings.
    """
    r = with_readings(cells, keys, truncate_integers, date_patterns)
    non_empty = F.count("value")
    real_count = F.count("r")
    text = text_block_applies(non_empty, real_count)
    return r.groupBy(*keys).agg(
        non_empty.alias("number_non_empty_cells"),
        F.count_if(F.col("value").isNull()).alias("number_empty_cells"),
        _nonzero(F.count("i")).alias("integer_count"),
        F.min("i").alias("integer_min"),
        F.max("i").alias("integer_max"),
        F.avg("i").alias("integer_mean"),
        F.stddev_samp("i").alias("integer_stddev"),
        _nonzero(real_count).alias("real_count"),
        F.min("r").alias("real_min"),
        F.max("r").alias("real_max"),
        F.avg("r").alias("real_mean"),
        F.stddev_samp("r").alias("real_stddev"),
        _nonzero(F.count("d")).alias("date_count"),
        F.min("d").alias("date_min"),
        F.max("d").alias("date_max"),
        F.when(text, non_empty).alias("text_count"),
        F.when(text, F.avg(F.length("value"))).alias("text_average_length"),
    )


def fill_counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-empty (non-NULL) and empty (NULL) cells per column."""
    return cells.groupBy(*keys).agg(
        F.count("value").alias("number_non_empty_cells"),
        F.count_if(F.col("value").isNull()).alias("number_empty_cells"),
    )


def approx_distinct_counts(cells: DataFrame, keys: Sequence[str], rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL values per column, at relative error ``rsd``."""
    return cells.groupBy(*keys).agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))

