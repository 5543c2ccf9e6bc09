"""Spellings, quantiles and copies against comparing or sorting everything."""

from __future__ import annotations

import bisect
import os
import random

import pytest
from pyspark.sql import functions as F

from tablens.operators.copies import without_copies
from tablens.operators.lines import distinct_lines
from tablens.operators.quantiles import combined, histogram, quantiles, summaries
from tablens.operators.spellings import STEP, one_edit_apart
from tablens.plans import corpus
from tablens.plans.sql import load
from tablens.sources.files import storage_types
from tests.oracle import check
from tests.test_relations import folder


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return short[start:] == long[start + 1 :]
    return a[start + 1 :] == b[start + 1 :] or (a[start : start + 2] == b[start : start + 2][::-1] and a[start + 2 :] == b[start + 2 :])


def test_one_edit_apart_equals_comparing_all(spark):
    chosen = random.Random(6)
    texts = {"".join(chosen.choices("abé", k=chosen.randint(2, 6))) for _ in range(300)}
    for size in (STEP - 1, STEP, STEP + 1, 2 * STEP, 300):
        base = "".join(chosen.choices("ab漢 ", k=size))
        places = {0, 1, size - 2, size - 1, *(x for x in (STEP - 2, STEP - 1, STEP, STEP + 1) if x < size - 1)}
        for i in places:
            texts |= {base, base[:i] + "x" + base[i:], base[:i] + base[i + 1 :], base[:i] + "y" + base[i + 1 :], base[:i] + base[i : i + 2][::-1] + base[i + 2 :], base + "z"}
    rows = [(i, i % 7 == 0, t) for i, t in enumerate(sorted(texts))]
    got = one_edit_apart(spark.createDataFrame(rows, "id long, group boolean, text string")).collect()
    want = {(i, j) for i, g, a in rows for j, h, b in rows if g == h and one_edit(a, b)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_texts_taken_apart_are_not_broadcast(spark):
    """However small the files of the texts are, what they are taken apart into is too much to send to every task."""
    texts = spark.createDataFrame([(i, 1, "street" + "abcdefghij"[i]) for i in range(10)], "id long, group int, text string")
    found = one_edit_apart(texts)
    assert found.count() == 90 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def within_a_hundredth(numbers: list[float], found: list[float], bins: list[int]) -> bool:
    """Whether 21 quantiles and 20 bins fit ``numbers`` but for one in a hundred ranks."""
    numbers, n = sorted(numbers), len(numbers)
    good = [found[0] == numbers[0], found[-1] == numbers[-1], sum(bins) == n, min(bins) >= 0]
    for i, q in enumerate(found):
        good.append(bisect.bisect_left(numbers, q) / n <= i / 20 + 0.01 and bisect.bisect_right(numbers, q) / n >= i / 20 - 0.01)
    low, high, reached = numbers[0], numbers[-1], 0
    for i, count in enumerate(bins[:-1], 1):
        reached += count
        edge, slack = low * (1 - i / 20) + high * (i / 20), 0.01 * n
        good.append(bisect.bisect_left(numbers, edge - 1e-9 * abs(edge)) - slack <= reached <= bisect.bisect_right(numbers, edge + 1e-9 * abs(edge)) + slack)
    return all(good)


def test_quantiles_of_merged_summaries_stay_within_their_error(spark):
    chosen = random.Random(8)
    numbers = {
        "skewed": [chosen.lognormvariate(0, 3) for _ in range(60_000)],
        "repeated": [float(chosen.choice([1, 1, 1, 2, 50])) for _ in range(20_000)],
        "one": [-3.5],
        "huge": [-1.7e308, 0.0, 1.7e308],
    }
    rows = [(name, i % 5, x) for name, values in numbers.items() for i, x in enumerate(values)] + [("none", 0, None)]
    table = spark.createDataFrame(rows, "name string, day int, x double")
    direct = summaries(table, ["name"], "x")
    merged = combined(summaries(table, ["name", "day"], "x"), ["name"])
    for made in (direct, merged):
        found = {r.name: (r.n, r.q, r.h) for r in made.select("name", "n", quantiles().alias("q"), histogram().alias("h")).collect()}
        assert found.keys() == numbers.keys()
        for name, (n, q, h) in found.items():
            assert n == len(numbers[name]) and within_a_hundredth(numbers[name], q, h), name


def test_column_quantiles_of_columns_and_of_equal_names(spark, tmp_path):
    lines = {"a.tsv.gz": ["n\tn\tx", "1\t5\tword", "3\t\t"], "b.tsv.gz": ["n", "9", "NaN", "7"]}
    got = {(r.path, r.column_position, r.column_name): (r.real_count, r.quantiles[0], r.quantiles[20]) for r in corpus.column_quantiles(spark, folder(spark, tmp_path, lines)).collect()}
    assert got == {("a.tsv.gz", 1, "n"): (2, 1, 3), ("a.tsv.gz", 2, "n"): (1, 5, 5), ("b.tsv.gz", 1, "n"): (2, 7, 9), ("", 0, "n"): (5, 1, 9)}


@pytest.mark.parametrize("most", [0, 1 << 20])
def test_copies_are_left_out_however_many_there_are(spark, most):
    rows = spark.createDataFrame([(i % 7, None if i == 3 else i % 2, "x") for i in range(30)] + [(3, None, "x"), (99, 0, "y")], "a int, b int, c string")
    got = sorted(map(str, without_copies(rows, ["a", "b"], most=most).collect()))
    assert got == sorted(map(str, [*rows.where("b is not null").distinct().collect(), *rows.where("b is null").collect()]))


@pytest.mark.parametrize("many", [False, True])
def test_line_text_is_shuffled_once_at_most(spark, tmp_path, monkeypatch, many):
    if many:
        monkeypatch.setattr(without_copies, "__defaults__", (None, 0))
    text = spark.range(2000).select(F.lit("a").alias("path"), (F.col("id") % 1500).alias("line_no"), F.concat(F.lit("t"), F.col("id") % 1500).alias("line"))
    text.write.parquet(f"{tmp_path}/lines")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = distinct_lines(spark.read.parquet(f"{tmp_path}/lines"), F.broadcast(spark.createDataFrame([("a", "id")], "path string, dataset_id string")))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
        assert found.count() == 1500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_storage_types_of_a_file(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("n\treal\tname\n1\t2.5\tx\n2\t3\t\n")
    assert {r.column_name: r.dtype for r in storage_types(spark, f"{tmp_path}/a.tsv").collect()} == {"n": "int", "real": "double", "name": "string"}
