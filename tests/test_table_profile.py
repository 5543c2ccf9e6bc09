"""Generic profile of a wide table, checked against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from tablens.plans import table_profile as tp
from tablens.plans.sql import load
from tests.oracle import check

JOBS = [
    "cell_counts",
    "distinct_values_exact",
    "integer_stats",
    "real_stats",
    "date_stats",
    "text_stats",
    "column_data_types",
    "frequent_values",
    "shortest_longest_values",
    "profile_table",
    "longest_values_documents",
    "profile_lineitem",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_is_within_bounds(spark, data_root, sf):
    import os

    d = os.path.join(data_root, sf)
    approx = {r.column_name: r.approx_distinct for r in tp.distinct_values_approx(spark, d).collect()}
    exact = {r.column_name: r.number_distinct_values for r in tp.distinct_values_exact(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for name, n in exact.items():
        if n <= 1:
            assert approx[name] == n
        assert abs(approx[name] - n) <= 0.15 * n, name


def test_profile_of_an_empty_table_lists_every_column(spark):
    df = spark.createDataFrame([], "a string, b long")
    rows = tp.profile_dataframe(df).collect()
    assert [(r.column_name, r.number_non_empty_cells, r.number_empty_cells, r.frequent_values) for r in rows] == [
        ("a", 0, 0, []),
        ("b", 0, 0, []),
    ]


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_documents_at_other_scales(spark, data_root, sf):
    import os

    d = os.path.join(data_root, sf)
    check(tp.longest_values_documents(spark, d), d, load("longest_values_documents"))
