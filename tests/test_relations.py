"""Relations between columns, against DuckDB SQL and on small made-up folders."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest
from tablens.plans.sql import load
from tests.oracle import check


def folder(spark, tmp_path, tables: dict[str, list[str]]) -> str:
    """A data folder with the given lines of each file."""
    lines = [(path, i, line) for path, rows in tables.items() for i, line in enumerate(rows)]
    spark.createDataFrame(lines + lines[-2:], "path string, line_no long, line string").write.parquet(f"{tmp_path}/dataset_lines.parquet")
    listed = spark.createDataFrame([(p, 1) for p in tables], "path string, size_bytes long").selectExpr("*", "timestamp_ntz'2019-01-01' modified_at")
    listed.write.parquet(f"{tmp_path}/dataset_files.parquet")
    spark.createDataFrame([], "dataset_id string, title string").write.parquet(f"{tmp_path}/dataset_catalog.parquet")
    return str(tmp_path)


def test_few_pairs_are_left_to_count(spark):
    """Of 4950 pairs of columns, only those that could tell all lines apart are counted."""
    from tablens.operators.keys import single_and_possible_keys

    counts = [(1, p, str(v), 10) for p in range(1, 99) for v in range(10)] + [(1, p, str(v), 1 + 99 * (v == 0)) for p in (99, 100) for v in range(1)]
    counts += [(1, 101, str(v), 2) for v in range(50)]
    rows = spark.createDataFrame([("1", 100)], "path string, n_rows long")
    table = spark.createDataFrame([(str(a), *rest) for a, *rest in counts], "path string, column_position int, value string, value_count long")
    (found,) = single_and_possible_keys(table, rows).collect()
    pairs = {tuple(p) for p in found["pairs"]}
    assert pairs == {*combinations(range(1, 99), 2), *((p, 101) for p in range(1, 99))} and found.singles == []
