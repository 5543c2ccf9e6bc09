"""Columns, and pairs of columns, whose cells identify the lines of a dataset.

Counting all pairs would repeat every line thousands of times in a wide dataset, so most pairs are ruled out before:
a key has no NULL, a pair needs at least as many combinations as there are lines, and all lines that share a value in one
column need different values in the other.  What is left is tried on some lines of each dataset, where a repeated
combination already disproves a key, and then on all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.operators.lines import fields
from tablens.workspace import materialize

#: About so many lines of each dataset are tried first.
FIRST_LINES = 1000


def single_and_possible_keys(counts: DataFrame, rows: DataFrame) -> DataFrame:
    """``path, n_rows, singles, pairs`` from value counts (``path, column_position, value, value_count``, NULL included).

    ``singles`` are the positions that are keys, and ``pairs`` the pairs that may be.  ``rows`` has ``path, n_rows``.
    """
    filled = F.col("value").isNotNull()
    columns = counts.groupBy("path", "column_position").agg(
        F.count_if(~filled).alias("n_null"), F.count_if(filled).alias("n_values"), F.max("value_count").alias("largest")
    )
    # One entry for each header field, so the lists are small.
    listed = columns.where("n_null = 0").groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("column_position", "n_values", "largest"))).alias("columns")
    )
    repeated = F.filter("columns", lambda c: c["largest"] > 1)

    def possible(a: Column, b: Column) -> Column:
        many = a["n_values"].cast("double") * b["n_values"] >= F.col("n_rows")
        return (a["column_position"] < b["column_position"]) & many & (a["largest"] <= b["n_values"]) & (b["largest"] <= a["n_values"])

    def partners(a: Column) -> Column:
        found = F.filter("repeated", lambda b: possible(a, b))
        return F.transform(found, lambda b: F.struct(a["column_position"].alias("a"), b["column_position"].alias("b")))

    both = rows.join(listed, "path", "left").withColumn("repeated", repeated)
    return both.select(
        "path",
        "n_rows",
        F.transform(F.filter("columns", lambda c: c["largest"] == 1), lambda c: c["column_position"]).alias("singles"),
        F.flatten(F.transform("repeated", partners)).alias("pairs"),
    )


def _repeated_pairs(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``path, a, b``) in which two of the ``lines`` (``path, line``) agree."""
    wanted = pairs.groupBy("path").agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
    each = lines.join(wanted, "path").select("path", fields().alias("cells"), F.explode("pairs").alias("pair"))
    combined = each.select("path", "pair.*", F.col("cells")[F.col("pair.a") - 1].alias("x"), F.col("cells")[F.col("pair.b") - 1].alias("y"))
    return combined.groupBy("path", "a", "b", "x", "y").count().where("count > 1").select("path", "a", "b").distinct()


def candidate_keys(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """``path, n_rows, keys`` for each dataset with data lines (``path, line_no, line``, each once).

    ``keys`` lists all single positions that are keys, then all pairs without one, each in ascending order.
    """
    rows = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))
    known = materialize(single_and_possible_keys(counts, rows), "possible_keys")
    pairs = known.select("path", F.inline("pairs"))
    share = F.greatest(F.floor(F.col("n_rows") / FIRST_LINES), F.lit(1))
    first = lines.join(known.select("path", "n_rows"), "path").where(F.pmod(F.xxhash64("line_no"), share) == 0)
    pairs = materialize(pairs.join(_repeated_pairs(first, pairs), ["path", "a", "b"], "left_anti"), "likely_keys")
    proven = pairs.join(_repeated_pairs(lines, pairs), ["path", "a", "b"], "left_anti")
    listed = proven.groupBy("path").agg(F.array_sort(F.collect_list(F.array("a", "b"))).alias("doubles"))
    none = F.array().cast("array<array<int>>")
    singles = F.coalesce(F.transform("singles", lambda p: F.array(p)), none)
    return known.join(listed, "path", "left").select("path", "n_rows", F.concat(singles, F.coalesce("doubles", none)).alias("keys"))
