"""Laws of the generic profile over generated tables, and plan checks."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tablens.operators.cells import COLUMN_KEYS, table_cells
from tablens.plans.table_profile import profile_dataframe

CELL = st.one_of(st.none(), st.sampled_from(["", " ", "7", "007", "3.5", "1e3", "12F", "1/2/2019", "abc", "Abc", "abc "]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(CELL, CELL, CELL), max_size=30))
def test_profile_laws(spark, rows):
    df = spark.createDataFrame(rows, "a string, `b.c` string, d string")
    prof = {r.column_name: r for r in profile_dataframe(df).collect()}
    assert set(prof) == {"a", "b.c", "d"}
    for i, name in enumerate(["a", "b.c", "d"]):
        col = [r[i] for r in rows]
        p = prof[name]
        assert p.number_non_empty_cells + p.number_empty_cells == len(rows)
        assert p.number_distinct_values == len({v for v in col if v is not None})
        assert (p.integer_count or 0) <= (p.real_count or 0)
        assert len(p.frequent_values) == min(5, p.number_distinct_values)
        if p.text_count is not None:
            assert p.text_count == p.number_non_empty_cells
            assert len(p.shortest_values) == min(5, p.number_distinct_values)


def _rounded(row):
    return tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)


def test_exact_results_ignore_partitioning(spark):
    rows = [(str(i % 7), str(i % 3) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "x string, y string")
    a = sorted(map(_rounded, profile_dataframe(df).collect()), key=repr)
    b = sorted(map(_rounded, profile_dataframe(df.repartition(5)).collect()), key=repr)
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_scans_do_not_grow_with_columns(spark, sf001):
    import os

    table = spark.read.parquet(os.path.join(sf001, "service_requests.parquet"))
    narrow = _plan(profile_dataframe(table, table.columns[:3]))
    wide = _plan(profile_dataframe(table, [c for c in table.columns if c != "loaded_at"]))
    for plan in (narrow, wide):
        assert "Python" not in plan and "ArrowEval" not in plan
    assert narrow.count("FileScan parquet") == wide.count("FileScan parquet")
    # Top-k ranks are trimmed in each task before the window's exchange.
    assert "WindowGroupLimit" in wide


def test_scan_reads_only_profiled_columns(spark, sf001):
    import os

    table = spark.read.parquet(os.path.join(sf001, "service_requests.parquet"))
    plan = _plan(table_cells(table, ["borough", "status"]).groupBy(*COLUMN_KEYS).count())
    assert "ReadSchema: struct<borough:string,status:string>" in plan
