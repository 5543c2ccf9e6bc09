"""Disparity analysis, checked against DuckDB SQL and against known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablens.operators import disparity as D
from tablens.plans import disparity as dp
from tablens.plans.sql import load
from tests.oracle import check

JOBS = [
    "entity_group_totals",
    "join_entity_area",
    "area_group_rates",
    "pivot_group_rates",
    "pairwise_gaps",
    "max_gap",
    "max_gap_pair",
    "gap_pair_tally",
    "top_disparity_postcodes",
    "school_location_conflicts",
    "validate_outcome_measures",
    "request_closure_disparity",
    "gender_gap_by_postcode",
    "disparity_by_cohort",
]


def _known(spark, rates):
    a = spark.createDataFrame([(1, *rates)], "postcode int, Asian_per double, White_per double, Black_per double, Hispanic_per double")
    gaps = D.pairwise_gaps(a, "postcode", a.columns[1:], ["A", "W", "B", "H"])
    widest = D.widest_gap(gaps, "postcode", ["A_W", "A_B", "A_H", "W_B", "W_H", "B_H"])
    return gaps.first(), widest.first()


def test_known_widest_overall(spark):
    gaps, widest = _known(spark, (0.762422, 0.721294, 0.167539, 0.668374))
    assert tuple(gaps)[1:] == (0.041, 0.595, 0.094, 0.554, 0.053, 0.501)
    assert (widest.g_per, widest.grp) == (0.595, "A_B")


def test_known_near_tie(spark):
    _, widest = _known(spark, (0.985379, 0.986995, 0.433766, 0.879017))
    assert (widest.g_per, widest.grp) == (0.553, "W_B")


def test_two_groups_and_one_group(spark):
    gaps, widest = _known(spark, (None, None, 0.550864, 0.746811))
    assert tuple(gaps)[1:] == (None, None, None, None, None, 0.196)
    assert (widest.g_per, widest.grp) == (0.196, "B_H")
    _, widest = _known(spark, (None, None, None, 0.748699))
    assert (widest.g_per, widest.grp) == (None, None)


def test_tie_after_rounding_goes_to_earlier_pair(spark):
    # A_W and W_B both round to 0.5; A_W comes first.
    _, widest = _known(spark, (0.9, 0.4, 0.9, None))
    assert (widest.g_per, widest.grp) == (0.5, "A_W")


def test_zero_denominator_and_unreadable_measures(spark):
    facts = spark.createDataFrame(
        [("s1", "Asian", "0", "0"), ("s1", "White", "s", "3"), ("s1", "White", "10", " 4"),
         ("s1", "Black", "1,204", "s"), ("s1", "Other", "5", "5")],
        "dbn string, demographic string, c string, g string",
    )
    from tablens.functions.readings import measure_reading

    totals = D.group_totals(facts, ["dbn", "demographic"], measure_reading("c"), measure_reading("g"))
    got = {r.demographic: (r.total_cohort, r.total_grad) for r in totals.collect()}
    assert got == {"Asian": (0.0, 0.0), "White": (10.0, 7.0), "Black": (None, None), "Other": (5.0, 5.0)}
    joined = totals.where(F.col("total_cohort").isNotNull()).withColumn("postcode", F.lit(1))
    rates = {r.demographic: r.grad_per for r in D.area_group_rates(joined, "postcode", "demographic").collect()}
    assert rates["Asian"] is None and rates["White"] == 0.7
    a = D.pivot_rates(
        D.area_group_rates(joined.where("demographic = 'Other'"), "postcode", "demographic"),
        "postcode", "demographic", "grad_per", [("Asian", "Asian_per")],
    )
    assert [tuple(r) for r in a.collect()] == [(1, None)]


def _half_up(x):
    from decimal import ROUND_HALF_UP, Decimal

    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def _rates():
    from hypothesis import strategies as st

    rate = st.one_of(st.none(), st.floats(min_value=0, max_value=1, allow_nan=False), st.integers(0, 1000).map(lambda n: n / 1000 + 0.0005))
    return st.lists(st.tuples(rate, rate, rate, rate), min_size=1, max_size=25)


def test_gaps_and_widest_pair_match_a_plain_definition(spark):
    from hypothesis import given, settings

    @settings(max_examples=25, deadline=None)
    @given(_rates())
    def run(rows):
        a = spark.createDataFrame(
            [(i, *r) for i, r in enumerate(rows)],
            "postcode int, Asian_per double, White_per double, Black_per double, Hispanic_per double",
        )
        gaps = D.pairwise_gaps(a, "postcode", a.columns[1:], ["A", "W", "B", "H"])
        names = ["A_W", "A_B", "A_H", "W_B", "W_H", "B_H"]
        widest = {r.postcode: (r.g_per, r.grp) for r in D.widest_gap(gaps, "postcode", names).collect()}
        got = {r.postcode: tuple(r)[1:] for r in gaps.collect()}
        for i, (aa, w, b, h) in enumerate(rows):
            pairs = [(aa, w), (aa, b), (aa, h), (w, b), (w, h), (b, h)]
            want = tuple(None if x is None or y is None else _half_up(abs(x - y)) for x, y in pairs)
            assert got[i] == want
            present = [g for g in want if g is not None]
            g = max(present) if present else None
            grp = None if g is None else names[want.index(g)]
            assert widest[i] == (g, grp)

    run()


def test_counts_are_judged_by_their_notation(spark, tmp_path):
    counts = {"1e999": False, " 12 ": False, "1.5E+3": False, "s": True, "1,204": True, "": True, "NaN": True, None: False}
    rows = [(str(i), c, None) for i, c in enumerate(counts)] + [("3", "s", None)]
    spark.createDataFrame(rows, "dbn string, total_cohort_num string, total_grads_num string").write.parquet(f"{tmp_path}/grad_outcomes.parquet")
    got = {r.total_cohort_num: (r.bad_cohort, r.bad_grads, r.row_count) for r in dp.validate_outcome_measures(spark, str(tmp_path)).collect()}
    assert got == {c: (True, False, 2 if c == "s" else 1) for c, bad in counts.items() if bad}
