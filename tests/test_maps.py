"""Boundary features, projection and map layers against DuckDB SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablens.functions.geo import mercator_x, mercator_y
from tablens.plans import maps
from tablens.plans.sql import load
from tests.oracle import check

JOBS = [
    "scan_boundaries",
    "project_boundaries",
    "join_boundary_rates",
    "join_boundary_gaps",
    "join_boundary_max_gap",
    "request_counts_by_postcode",
    "boundary_map_layers",
    "requests_within_boundaries",
]


def test_projection_of_a_known_point(spark):
    x, y = spark.range(1).select(mercator_x(F.lit(-74.0)), mercator_y(F.lit(40.7))).first()
    assert round(x, 3) == -8237642.319 and round(y, 3) == 4940322.381


def test_map_layers_combine_the_three_fill_rules(spark, sf001):
    layers = {r.feature_no: r for r in maps.boundary_map_layers(spark, sf001).collect()}
    rates = {r.feature_no: r for r in maps.join_boundary_rates(spark, sf001).collect()}
    gaps = {r.feature_no: r for r in maps.join_boundary_gaps(spark, sf001).collect()}
    widest = {r.feature_no: r for r in maps.join_boundary_max_gap(spark, sf001).collect()}
    assert set(layers) == set(rates) == set(gaps) == set(widest)
    for k, row in layers.items():
        assert row.Asian_per == rates[k].Asian_per and row.B_H == gaps[k].B_H and row.grp == widest[k].grp


def test_invalid_features_are_set_aside(spark):
    # Made-up features: a truncated text, a point geometry, a string id and a number id.
    feats = spark.createDataFrame(
        [
            (0, '{"type": "Feature", "id": "10001", "geometry": {"type": "Polygon", "coordinates": [[[1, 2], [3, 4]]]}}'),
            (1, '{"type": "Feature", "id": 10002, "geometry": {"type": "MultiPolygon", "coordinates": [[[[1, 2]]], [[[5, 6]]]]}}'),
            (2, '{"type": "Feature", "id": "x", "geometry": {"type": "Point", "coordinates": [1, 2]}}'),
            (3, '{"type": "Feature", "id": 10004, "geometry": {"type": "Polygon", "coordinates": [[[1, 2'),
        ],
        "feature_no long, feature string",
    )
    from tablens.sources.boundaries import scan_boundaries

    valid, rejected = scan_boundaries(feats)
    got = {r.feature_no: (r.postcode, len(r.polygons)) for r in valid.collect()}
    assert got == {0: (10001, 1), 1: (10002, 2)}
    assert sorted(r.feature_no for r in rejected.collect()) == [2, 3]


def test_feature_collection_file(spark, tmp_path):
    from tablens.sources.boundaries import read_feature_collection, scan_boundaries

    # A made-up collection: one polygon with a string id, one multipolygon with a number id.
    path = tmp_path / "zips.geojson"
    path.write_text(
        '{"type": "FeatureCollection", "features": [\n'
        ' {"type": "Feature", "id": "10001", "properties": {"borough": "QUEENS"},'
        ' "geometry": {"type": "Polygon", "coordinates": [[[-74.0, 40.7], [-73.99, 40.7], [-74.0, 40.71]]]}},\n'
        ' {"type": "Feature", "id": 10002, "properties": {},'
        ' "geometry": {"type": "MultiPolygon", "coordinates": [[[[-74.0, 40.7]]], [[[-73.0, 40.0]]]]}}\n'
        "]}\n"
    )
    valid, rejected = scan_boundaries(read_feature_collection(spark, str(path)))
    got = sorted((r.feature_no, r.postcode, r.borough, len(r.polygons)) for r in valid.collect())
    assert got == [(0, 10001, "QUEENS", 1), (1, 10002, None, 2)]
    assert rejected.count() == 0


def square(x: float, y: float, size: float) -> list[list[float]]:
    return [[float(a), float(b)] for a, b in [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]]


def test_points_on_edges_in_holes_and_in_overlapping_shapes(spark):
    from tablens.operators.spatial import points_in_polygons

    shapes = [
        ("ring", [[square(0, 0, 8), square(2, 2, 4)]]),
        ("in hole", [[square(3, 3, 1)], [square(3.5, 3.5, 1)]]),
        ("large", [[square(-500, -500, 600)]]),
        ("small", [[square(0.001, 0.001, 1e-6)]]),
        ("slanted", [[[[20.0, 0.0], [24.0, 4.0], [20.0, 8.0], [16.0, 4.0]]]]),
        ("nothing", []),
        ("no corners", [[]]),
    ]
    points = {
        (1, 1): {"ring", "large"}, (0, 5): {"ring", "large"}, (8, 8): {"ring", "large"}, (2, 3): {"ring", "large"},
        (3, 3): {"in hole", "large"}, (3.75, 3.75): {"in hole", "large"}, (5, 5): {"large"}, (100, 100): {"large"}, (100.5, 0): set(),
        (0.001, 0.001): {"ring", "large", "small"}, (22, 2): {"slanted", "large"}, (22.25, 2): {"large"}, (20, 4): {"slanted", "large"},
        (16, 4): {"slanted", "large"}, (None, 1): set(),
    }
    table = spark.createDataFrame(shapes, "name string, polygons array<array<array<array<double>>>>")
    placed = spark.createDataFrame([(i, *[None if v is None else float(v) for v in p]) for i, p in enumerate(points)], "id int, x double, y double")
    joined = points_in_polygons(placed, table, "x", "y")
    assert "CartesianProduct" not in joined._jdf.queryExecution().toString() and "NestedLoop" not in joined._jdf.queryExecution().toString()
    found = joined.select("id", "name").distinct().collect()
    assert {p: {r["name"] for r in found if r["id"] == i} for i, p in enumerate(points)} == points
    assert points_in_polygons(placed, table.limit(0), "x", "y").count() == 0


@pytest.mark.parametrize("change", ["single quotes", "NaN"])
def test_text_that_only_resembles_json_is_set_aside(spark, change):
    from tablens.sources.boundaries import scan_boundaries

    good = '{"type": "Feature", "id": 10001, "geometry": {"type": "Polygon", "coordinates": [[[1, 2], [3, 4]]]}}'
    bad = good.replace('"', "'") if change == "single quotes" else good.replace("4", "NaN")
    valid, rejected = scan_boundaries(spark.createDataFrame([(0, good), (1, bad)], "feature_no long, feature string"))
    assert [r.feature_no for r in valid.collect()] == [0] and [r.feature_no for r in rejected.collect()] == [1]
