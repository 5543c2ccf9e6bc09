"""Quantiles and histograms from summaries of bounded size, which can be stored and combined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a sketch: ranks are off by about 0.3 % of all numbers, at most 0.5 % in nearly all cases.
SKETCH_SIZE = 1000
#: Quantiles among which the edges of a histogram are placed.
POINTS = 400


def summaries(numbers: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, n, low, high, sketch`` of the numbers that aren't null, for each of ``keys`` that has any."""
    filled = numbers.where(F.col(value).isNotNull())
    return filled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch")
    )


def combined(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summaries put together by other ``keys``, as if made from all their numbers."""
    return parts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.kll_merge_agg_double("sketch").alias("sketch")
    )


def quantiles(steps: int = 20) -> Column:
    """The numbers at ``steps + 1`` equally spaced ranks of a summary, from the exact minimum to the exact maximum."""
    inner = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(i / steps) for i in range(1, steps)]))
    return F.concat(F.array("low"), inner, F.array("high"))


def histogram(bins: int = 20) -> Column:
    """How many numbers of a summary lie in each of ``bins`` equally wide ranges from its minimum to its maximum."""
    # In halves, as the width of a range of doubles can be too large for one.
    half = F.col("high") / 2 - F.col("low") / 2
    edges = F.array(*[F.col("low") + half * (i / bins) + half * (i / bins) for i in range(1, bins)])
    # Sketches give ranks of constants only, so the edges are placed among quantiles.
    inner = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)]))
    placed = F.transform(edges, lambda e: F.round(F.size(F.filter(inner, lambda q: q <= e)) / POINTS * F.col("n")).cast("long"))
    upper = F.concat(placed, F.array("n"))
    lower = F.concat(F.array(F.lit(0).cast("long")), placed)
    return F.zip_with(upper, lower, lambda a, b: a - b)
