"""Semantic profiles: which meanings a column's cells hold, and how many cells hold each.

A column is identified by grouping keys and has a name.  Detector counts are
one grouped aggregate of ``count_if``s over the cells, combined map-side, so a
column holding a third of all cells costs one partial buffer per task.  The
name rules and the ``other`` fallback are per-row array expressions on the
aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablens.functions.detectors import NAME_RULES, Detector, name_rule_holds, name_tokens

PROFILE_FIELDS = ["type_order", "semantic_type", "label", "count"]


def _count_col(i: int) -> str:
    return f"_d{i}"


def detector_aggregates(
    cells: DataFrame,
    keys: Sequence[str],
    detectors: Sequence[Detector],
    gate: Sequence[Column] | None = None,
) -> DataFrame:
    """``keys``, ``non_null`` and one match count per detector (``_d0``, ``_d1``, ...).

    ``gate`` optionally gives one boolean per detector that must hold before the
    detector's rule is evaluated (used to skip detectors ruled out by screening).
    """
    value = F.col("value")
    aggs = [F.count(value).alias("non_null")]
    for i, d in enumerate(detectors):
        hit = d.matches(value)
        if gate is not None:
            hit = gate[i] & hit
        aggs.append(F.count_if(hit).alias(_count_col(i)))
    return cells.groupBy(*keys).agg(*aggs)


def detector_counts(cells: DataFrame, keys: Sequence[str], detectors: Sequence[Detector]) -> DataFrame:
    """One row per column and detector with its match count, zero counts included."""
    agg = detector_aggregates(cells, keys, detectors)
    rows = F.array(
        *[
            F.struct(F.lit(d.semantic_type).alias("semantic_type"), F.col(_count_col(i)).alias("match_count"))
            for i, d in enumerate(detectors)
        ]
    )
    return agg.select(*keys, F.inline(rows))


def _entry(semantic_type: Column, label: Column, count: Column) -> Column:
    return F.struct(semantic_type.alias("semantic_type"), label.alias("label"), count.alias("count"))


def reported_types(
    agg: DataFrame,
    keys: Sequence[str],
    name: str,
    detectors: Sequence[Detector],
    name_rules: bool = True,
) -> DataFrame:
    """Turn detector aggregates into profile rows ``type_order, semantic_type, label, count``.

    Detectors with a count above 0 come first, in registry order; then the name
    rules that hold on the column name's tokens, with the non-NULL cell count;
    a column with neither is ``other``, labelled with its name.
    """
    null_label = F.lit(None).cast("string")
    entries = [
        F.when(
            F.col(_count_col(i)) > 0,
            _entry(F.lit(d.semantic_type), null_label, F.col(_count_col(i))),
        )
        for i, d in enumerate(detectors)
    ]
    if name_rules:
        tokens = name_tokens(F.col(name))
        for semantic_type, required, any_of in NAME_RULES:
            entries.append(
                F.when(
                    name_rule_holds(tokens, required, any_of),
                    _entry(F.lit(semantic_type), null_label, F.col("non_null")),
                )
            )
    found = F.array_compact(F.array(*entries))
    other = F.array(_entry(F.lit("other"), F.col(name), F.col("non_null")))
    types = F.when(F.size(found) > 0, found).otherwise(other)
    return agg.select(*keys, F.posexplode(types).alias("pos", "t")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("type_order"),
        "t.semantic_type",
        "t.label",
        F.col("t.count").alias("count"),
    )


def semantic_profile(
    cells: DataFrame, keys: Sequence[str], name: str, detectors: Sequence[Detector], name_rules: bool = True
) -> DataFrame:
    """Semantic profile rows of every column of a long table of cells.

    ``keys`` identify a column and must include ``name``, the column name used by the name rules.
    """
    agg = detector_aggregates(cells, keys, detectors)
    return reported_types(agg, keys, name, detectors, name_rules)


def name_labels(counts: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Columns recognised by their names alone: ``keys, semantic_type, count``.

    ``counts`` has one row per column with its ``keys`` (including ``name``) and
    its non-NULL cell count ``non_null``.
    """
    tokens = name_tokens(F.col(name))
    rows = F.array_compact(
        F.array(
            *[
                F.when(
                    name_rule_holds(tokens, req, any_of),
                    F.struct(F.lit(t).alias("semantic_type"), F.col("non_null").alias("count")),
                )
                for t, req, any_of in NAME_RULES
            ]
        )
    )
    return counts.select(*keys, F.inline(rows))


def type_summary(profile: DataFrame, column_keys: Sequence[str]) -> DataFrame:
    """Per semantic type: columns reporting it, their total count, and the columns where it has
    the largest count of that column's rows (ties all count)."""
    w = Window.partitionBy(*column_keys)
    marked = profile.withColumn("_top", F.col("count") == F.max("count").over(w))
    return marked.groupBy("semantic_type").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.sum("count").alias("total_count"),
        F.count_if("_top").alias("dominant_columns"),
    )
