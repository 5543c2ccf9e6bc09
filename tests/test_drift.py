"""Monthly changes of columns, against DuckDB SQL and on a small made-up table."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tablens.operators.copies import without_copies
from tablens.plans.sql import load
from tablens.plans.table_profile import distinct_values_exact, profile_drift_by_month, value_drift
from tests.oracle import check


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    check(profile_drift_by_month(spark, d), d, load("profile_drift_by_month"))


def test_new_values_add_up_to_all_values(spark, sf001):
    new = profile_drift_by_month(spark, sf001).groupBy("column_name").agg(F.sum("new_values")).collect()
    assert dict(map(tuple, new)) == dict(map(tuple, distinct_values_exact(spark, sf001).collect()))


def test_values_are_new_once(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (2, "a"), (2, " a"), (2, ""), (3, None), (4, "a"), (4, "")]
    month = F.make_date(F.lit(2019), "m", F.lit(1))
    got = value_drift(spark.createDataFrame(rows, "m int, `a.b` string"), month, ["a.b"]).collect()
    assert sorted(tuple(r) for r in got) == [
        (datetime.date(2019, m, 1), "a.b", *rest) for m, *rest in [(1, 3, 2, 1, 1, 2), (2, 3, 3, 3, 2, 2), (3, 1, 0, 0, 0, 0), (4, 2, 2, 2, 0, 0)]
    ]


def test_copies_are_left_out_once(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (None, "z"), (None, "z")], "id int, v string")
    assert sorted(map(repr, map(tuple, without_copies(rows, ["id"]).collect()))) == ["(1, 'x')", "(2, 'y')", "(None, 'z')", "(None, 'z')"]
