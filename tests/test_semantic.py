"""Semantic detectors, name rules, sampling and profiles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablens.functions import detectors as det
from tablens.operators import semantic as S
from tablens.operators.sampling import adaptive_sample
from tablens.plans import semantic as sp
from tablens.plans.sql import load
from tests.oracle import check

JOBS = [
    "format_detector_counts",
    "keyword_detector_counts",
    "dormant_detector_counts",
    "scan_column_manifest",
    "label_from_column_name",
    "vocabulary_detector_counts",
    "semantic_profile_corpus",
    "label_other_fallback",
    "semantic_type_summary",
    "semantic_profile_table",
    "semantic_profile_datasets",
    "semantic_type_conflicts",
]


# One cell that matches and one near miss per detector.
HIT_MISS = {
    "zip_code": ("11201", "12201"),
    "phone_number": ("(212) 555-0100 x7", "555-0100"),
    "Latitude": ("40.71", "41.71"),
    "Longitude": ("-73.99", "73.99"),
    "lat_lon_cord": ("(40.71, -73.99)", "40.71, -73.99"),
    "website": ("https://example.com", "example.com"),
    "address": ("12 Main St", "Main St"),
    "building_classification": ("R4-CONDO", "r4-condo"),
    "MiddleInitial": ("J.", "j"),
    "school_name": ("Harbor Academy", "PS 11"),
    "street_name": ("Ocean Avenue", "Bowery"),
    "college_name": ("City College", "Polytechnic"),
    "park_playground": ("Central Park", "Playground"),
    "business_name": ("Acme LLC", "Acme Co"),
    "city_agency": ("Fire Department", "FDNY"),
    "school_level": ("K-8", "K-5"),
    "borough": ("BRONX", "The Bronx"),
    "subject_in_school": ("Algebra", "Algebra II"),
    "neighbourhood": ("Astoria", "Hoboken"),
    "area_of_study": ("Engineering", "Civil Engineering"),
    "car_make": ("TOYOTA CAMRY", "Toyota Camry"),
    "location_type": ("BUS STOP", "bus stop"),
    "color": ("RED", "red"),
}


def test_every_detector_has_a_hit_and_a_miss(spark):
    detectors = det.registered_detectors() + det.dormant_detectors()
    assert sorted(d.semantic_type for d in detectors) == sorted(HIT_MISS)
    rows = [(d, v) for d, pair in HIT_MISS.items() for v in pair] + [(d, None) for d in HIT_MISS]
    cells = spark.createDataFrame(rows, "column_name string, value string")
    got = {(r.column_name, r.semantic_type): r.match_count for r in S.detector_counts(cells, ["column_name"], detectors).collect()}
    for name in HIT_MISS:
        assert got[(name, name)] == 1, name


def test_keywords_match_inside_words_and_vocabularies_need_the_whole_cell(spark):
    cells = spark.createDataFrame(
        [("c", "STANDARD"), ("c", "Lincoln"), ("c", " Bronx"), ("c", "Queens "), ("c", "queens")],
        "column_name string, value string",
    )
    got = {r.semantic_type: r.match_count for r in S.detector_counts(cells, ["column_name"], det.registered_detectors()).collect()}
    # "standard" holds "st" and "lincoln" holds "ln"; "lincoln" also holds "inc".
    assert got["street_name"] == 2 and got["business_name"] == 1 and got["borough"] == 1


def test_name_rules_and_other_fallback(spark):
    cells = spark.createDataFrame(
        [("First_Name", "x"), ("OWNER_LAST_NAME", None), ("Vehicle_Body_Type", "SEDAN"),
         ("VEHICLE_TYPE_CODE_1", "4D"), ("FirstName", "Ann"), ("empty_col", None)],
        "column_name string, value string",
    )
    prof = S.semantic_profile(cells, ["column_name"], "column_name", det.registered_detectors())
    got = {(r.column_name, r.semantic_type): (r.label, r["count"], r.type_order) for r in prof.collect()}
    assert got[("First_Name", "person_name")] == (None, 1, 1)
    assert got[("OWNER_LAST_NAME", "person_name")] == (None, 0, 1)
    assert got[("Vehicle_Body_Type", "vehicle_body_type")] == (None, 1, 1)
    assert got[("VEHICLE_TYPE_CODE_1", "vehicle_type_code")] == (None, 1, 1)
    assert got[("FirstName", "other")] == ("FirstName", 1, 1)
    assert got[("empty_col", "other")] == ("empty_col", 0, 1)


def test_sample_laws(spark, sf001):
    extracts = spark.read.parquet(os.path.join(sf001, "column_extracts.parquet"))
    a = {tuple(r) for r in adaptive_sample(extracts, ["file_name"], seed=0).groupBy("file_name", "value").count().collect()}
    b = {tuple(r) for r in adaptive_sample(extracts.repartition(3), ["file_name"], seed=0).groupBy("file_name", "value").count().collect()}
    assert a == b, "sample must not depend on partitioning"
    occurs = {tuple(r) for r in extracts.groupBy("file_name", "value").count().collect()}
    occ = {(f, v): n for f, v, n in occurs}
    for f, v, n in a:
        assert n <= occ[(f, v)]
    sizes = {r.file_name: r["count"] for r in extracts.groupBy("file_name").count().collect()}
    per = {}
    for f, _, n in a:
        per[f] = per.get(f, 0) + n
    for f, c in sizes.items():
        p = 0.1 if c > 1000 else 0.9
        mean, sd = c * p, (c * p * (1 - p)) ** 0.5
        k = per.get(f, 0)
        assert k <= 100
        assert k == 100 or abs(k - mean) <= 4 * sd + 1, (f, c, k)


def test_screened_is_subset_of_unscreened(spark, sf001):
    screened = {tuple(r) for r in sp.semantic_candidates_screened(spark, sf001).collect()}
    full = sp.extract_counts(spark, sf001, det.registered_detectors()).where(F.col("match_count") > 0)
    full = {tuple(r) for r in full.collect()}
    assert screened <= full
    assert len(screened) > 0


def test_profile_corpus_reports_types_in_registry_order(spark, sf001):
    prof = sp.semantic_profile_corpus(spark, sf001).collect()
    order = [d.semantic_type for d in det.registered_detectors()] + [t for t, _, _ in det.NAME_RULES]
    by_file = {}
    for r in prof:
        by_file.setdefault(r.file_name, []).append((r.type_order, r.semantic_type))
    for rows in by_file.values():
        types = [t for _, t in sorted(rows)]
        if types != ["other"]:
            assert types == sorted(types, key=order.index)


def test_whole_word_keywords(spark):
    cells = spark.createDataFrame(
        [("c", "STANDARD"), ("c", "Ocean Ave"), ("c", "12 st."), ("c", "Lincoln")], "column_name string, value string"
    )
    detectors = [det.whole_words(det.STREET_NAME), det.whole_words(det.BUSINESS_NAME)]
    got = {r.semantic_type: r.match_count for r in S.detector_counts(cells, ["column_name"], detectors).collect()}
    assert got == {"street_name": 2, "business_name": 0}


def test_batches_respect_count_and_bytes():
    from tablens.plans.corpus import dataset_batches

    todo = [("a", 5), ("b", 5), ("c", 20), ("d", 1), ("e", 1), ("f", 1)]
    assert dataset_batches(todo, batch_size=2, batch_bytes=100) == [["a", "b"], ["c", "d"], ["e", "f"]]
    assert dataset_batches(todo, batch_size=10, batch_bytes=12) == [["a", "b"], ["c"], ["d", "e", "f"]]


def test_batches_do_not_multiply_with_the_folder():
    import inspect

    from tablens.plans.corpus import dataset_batches, profile_corpus_resume

    size = inspect.signature(profile_corpus_resume).parameters["batch_size"].default
    for many, batches in [(0, 0), (64, 1), (130, 3), (5000, 8), (27001, 8)]:
        ids = [str(i) for i in range(many)]
        groups = dataset_batches([(i, 1) for i in ids], size, 1 << 40)
        assert len(groups) == batches
        assert [i for g in groups for i in g] == ids
