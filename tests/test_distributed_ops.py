"""The custom distributed operators: global ranks and chunked sampling."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablens.operators.ranking import global_rank, with_ranks
from tablens.operators.sampling import adaptive_sample


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 20), max_size=60), st.integers(1, 7))
def test_global_rank_numbers_rows_in_order(spark, sizes, parts):
    rows = [(f"p{i:03d}", s) for i, s in enumerate(sizes)]
    df = spark.createDataFrame(rows, "path string, size long").repartition(parts)
    got = sorted((r.position, r.size, r.path) for r in global_rank(df, [F.asc("size"), F.asc("path")]).collect())
    want = sorted((s, p) for p, s in rows)
    assert [(pos, s, p) for pos, s, p in got] == [(i + 1, s, p) for i, (s, p) in enumerate(want)]


def test_ranks_go_beyond_32_bits(spark):
    indexed = spark.createDataFrame([("a", 0), ("b", 1 << 33), ("c", (2 << 33) + 4)], "name string, _row_id long")
    sizes = spark.createDataFrame([(0, 3 << 31), (1, 1 << 31), (2, 5)], "_part long, _size long")
    assert {r.name: r.rank for r in with_ranks(indexed, sizes, "rank").collect()} == {"a": 1, "b": (3 << 31) + 1, "c": (4 << 31) + 5}


def test_sample_does_not_depend_on_the_chunk_size(spark):
    # One hot value (a third of the cells) and many distinct ones, in two extracts.
    rows = [("hot.a.txt.gz", "same") for _ in range(400)] + [("hot.a.txt.gz", f"v{i}") for i in range(800)]
    rows += [("small.b.txt.gz", "x") for _ in range(30)] + [("small.b.txt.gz", None) for _ in range(10)]
    cells = spark.createDataFrame(rows, "file_name string, value string")
    big = sorted(map(tuple, adaptive_sample(cells, ["file_name"], seed=3).collect()), key=repr)
    tiny = sorted(map(tuple, adaptive_sample(cells, ["file_name"], seed=3, chunk=7).collect()), key=repr)
    assert big == tiny
    per = {}
    for f, _ in big:
        per[f] = per.get(f, 0) + 1
    assert per["hot.a.txt.gz"] == 100 and 20 <= per["small.b.txt.gz"] <= 40
    other = sorted(map(tuple, adaptive_sample(cells, ["file_name"], seed=4).collect()), key=repr)
    assert other != big
