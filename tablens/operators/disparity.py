"""Group disparity: where does a rate differ most between groups, and between which two?

The facts are rows of an entity (a school), a group (a demographic), a
denominator and a numerator.  Rates are ratios of sums per area and group; the
listed groups are pivoted into columns, each pair of them gets an absolute gap,
and each area gets its widest gap and the pair that produces it.  Every step is
a grouped aggregate or a per-row expression, so hot areas or groups are
combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A listed group: the value in the data and the short label used in pair names.
Group = tuple[str, str]
# An area is one column or several (for example postcode and cohort).
Area = str | Sequence[str]


def _area(area: Area) -> list[str]:
    return [area] if isinstance(area, str) else list(area)


def group_totals(facts: DataFrame, keys: Sequence[str], den: Column, num: Column) -> DataFrame:
    """Sum the denominator and the numerator per key; each sum skips its own NULLs and is
    NULL when the key has no readable value."""
    return facts.groupBy(*keys).agg(
        F.sum(den).alias("total_cohort"),
        F.sum(num).alias("total_grad"),
    )


def area_group_rates(joined: DataFrame, area: Area, group: str) -> DataFrame:
    """Ratio of sums per area and group, unrounded; NULL when the denominator sum is 0."""
    return (
        joined.groupBy(*_area(area), group)
        .agg(F.sum("total_cohort").alias("total_cohort"), F.sum("total_grad").alias("total_grad"))
        .withColumn("grad_per", F.try_divide(F.col("total_grad"), F.col("total_cohort")))
    )


def pivot_rates(rates: DataFrame, area: Area, group: str, rate: str, columns: Sequence[Group]) -> DataFrame:
    """One row per area with one rate column per listed group (``(value, column_name)``).

    Areas whose groups are all unlisted keep a row of NULL rates.
    """
    return rates.groupBy(*_area(area)).agg(
        *[F.max(F.when(F.col(group) == value, F.col(rate))).alias(name) for value, name in columns]
    )


def gap_pairs(labels: Sequence[str]) -> list[tuple[int, int, str]]:
    """Pairs of listed groups in list order, named ``X_Y`` from their labels."""
    return [(i, j, f"{labels[i]}_{labels[j]}") for i, j in combinations(range(len(labels)), 2)]


def pairwise_gaps(pivoted: DataFrame, area: Area, rate_columns: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """``|a - b|`` for each pair of rate columns, rounded half up to 3 places; NULL when either
    rate is NULL.  Spark rounds the shortest decimal text of the double."""
    return pivoted.select(
        *_area(area),
        *[
            F.round(F.abs(F.col(rate_columns[i]) - F.col(rate_columns[j])), 3).alias(name)
            for i, j, name in gap_pairs(labels)
        ],
    )


def widest_gap(gaps: DataFrame, area: Area, pair_names: Sequence[str]) -> DataFrame:
    """The largest non-NULL gap per area (``g_per``) and the first pair in list order that has it
    (``grp``); both NULL when the area has no gap."""
    cols = [F.col(p) for p in pair_names]
    g = F.greatest(*cols) if len(cols) > 1 else cols[0]
    withg = gaps.withColumn("g_per", g)
    grp = F.lit(None).cast("string")
    for p in reversed(pair_names):
        grp = F.when(F.col(p) == F.col("g_per"), F.lit(p)).otherwise(grp)
    return withg.select(*_area(area), "g_per", grp.alias("grp"))


def pair_tally(widest: DataFrame) -> DataFrame:
    """How many areas each pair wins; areas without a winner count under NULL."""
    return widest.groupBy("grp").agg(F.count(F.lit(1)).alias("n_postcodes"))


def top_gaps(widest: DataFrame, area: str, k: int) -> DataFrame:
    """The ``k`` areas with the widest gap, ranked by gap descending then area ascending.

    ``orderBy().limit()`` plans as a distributed top-k; only ``k`` rows reach the ranking window.
    """
    top = widest.where(F.col("g_per").isNotNull()).orderBy(F.desc("g_per"), F.asc(area)).limit(k)
    w = Window.orderBy(F.desc("g_per"), F.asc(area))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), area, "g_per", "grp")
