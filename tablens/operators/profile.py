"""Column profiles: statistics, distinct counts and top-k lists joined per column.

``profile_cells`` is the generic profiler.  It takes a long table of cells and
the grouping keys of a column, and returns one row per column with the
statistics of :mod:`tablens.operators.stats` and the lists of
:mod:`tablens.operators.topk`.  The statistics are one map-side combined aggregate
per column (a tiny shuffle); the distinct count and the three lists share one
value count per ``(column, value)``, whose exchange Spark reuses, so the plan
reads the source twice and has one large shuffle.  The per-column results are small (one row per column) and are joined on
the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablens.operators.stats import approx_distinct_counts, cell_statistics
from tablens.operators.topk import (
    distinct_counts,
    frequent_values,
    length_extremes,
    ranked_list,
    value_counts,
)

PROFILE_COLUMNS = [
    "number_non_empty_cells",
    "number_empty_cells",
    "number_distinct_values",
    "frequent_values",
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
    "shortest_values",
    "longest_values",
]

TYPE_BLOCKS = [
    ("INTEGER (LONG)", "integer_count"),
    ("REAL", "real_count"),
    ("DATE/TIME", "date_count"),
    ("TEXT", "text_count"),
]


def profile_cells(
    cells: DataFrame,
    keys: Sequence[str],
    columns: DataFrame | None = None,
    k: int = 5,
    exact_distinct: bool = True,
    rsd: float = 0.05,
    truncate_integers: bool = False,
    date_patterns: Sequence[str] | None = None,
) -> DataFrame:
    """Generic profile of every column of a long table of cells.

    ``cells`` has the ``keys`` and a string ``value`` (NULL for an empty cell).
    ``columns`` lists every column to report, so that columns of empty tables
    still get a row; by default it is the set of keys seen in ``cells``.  Its
    other fields (such as the column name) are kept in the result, so the keys
    shuffled with every cell can stay narrow (a position instead of a name).
    ``exact_distinct=False`` replaces the exact distinct count by a
    HyperLogLog++ estimate with relative standard error ``rsd``.
    ``truncate_integers`` and ``date_patterns`` change the readings (see
    :mod:`tablens.functions.readings`).
    """
    keys = list(keys)
    stats = cell_statistics(cells, keys, truncate_integers, date_patterns)
    counts = value_counts(cells, keys)
    if exact_distinct:
        distinct = distinct_counts(counts, keys)
    else:
        distinct = approx_distinct_counts(cells, keys, rsd).withColumnRenamed(
            "approx_distinct", "number_distinct_values"
        )
    frequent = ranked_list(frequent_values(counts, keys, k), keys, "frequent_values")
    extremes = length_extremes(counts, keys, k)
    shortest = ranked_list(extremes.where(F.col("kind") == "shortest"), keys, "shortest_values")
    longest = ranked_list(extremes.where(F.col("kind") == "longest"), keys, "longest_values")

    base = columns if columns is not None else stats.select(*keys)
    joined = (
        base.join(stats, keys, "left")
        .join(distinct, keys, "left")
        .join(frequent, keys, "left")
        .join(shortest, keys, "left")
        .join(longest, keys, "left")
    )
    has_text = F.col("text_count").isNotNull()
    return joined.select(
        *base.columns,
        F.coalesce("number_non_empty_cells", F.lit(0).cast("bigint")).alias("number_non_empty_cells"),
        F.coalesce("number_empty_cells", F.lit(0).cast("bigint")).alias("number_empty_cells"),
        F.coalesce("number_distinct_values", F.lit(0).cast("bigint")).alias("number_distinct_values"),
        F.coalesce("frequent_values", F.array().cast("array<string>")).alias("frequent_values"),
        *PROFILE_COLUMNS[4:19],
        F.when(has_text, F.coalesce("shortest_values", F.array().cast("array<string>"))).alias(
            "shortest_values"
        ),
        F.when(has_text, F.coalesce("longest_values", F.array().cast("array<string>"))).alias(
            "longest_values"
        ),
    )


def data_type_blocks(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The type blocks a column gets, with their cell counts.

    One row per column and block, in the order INTEGER (LONG), REAL, DATE/TIME,
    TEXT; a block appears only when its count is set (above 0, and for TEXT
    when the column has cells and is not wholly real).  Blocks overlap: ``12``
    counts as integer, real and text.
    """
    blocks = F.array(
        *[
            F.struct(F.lit(name).alias("type"), F.lit(i + 1).alias("type_order"), F.col(c).alias("cell_count"))
            for i, (name, c) in enumerate(TYPE_BLOCKS)
        ]
    )
    return (
        stats.select(*keys, F.inline(blocks))
        .where(F.col("cell_count").isNotNull() & (F.col("cell_count") > 0))
        .select(*keys, "type", F.col("type_order").cast("int").alias("type_order"), "cell_count")
    )


def inferred_types(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One storage type per column: empty, integer, real, date or string.

    ``integer`` when every non-NULL cell reads as an integer, else ``real`` when
    every one reads as a real, else ``date`` when every one reads as a date.
    """
    n = F.col("number_non_empty_cells")

    def every(c: str):
        return F.coalesce(F.col(c), F.lit(0)) == n

    return stats.select(
        *keys,
        F.when(n == 0, "empty")
        .when(every("integer_count"), "integer")
        .when(every("real_count"), "real")
        .when(every("date_count"), "date")
        .otherwise("string")
        .alias("inferred_type"),
    )
