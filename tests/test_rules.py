"""Small literal cases of single rules; all values are made up."""

from __future__ import annotations

import gzip
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from tablens.functions import detectors
from tablens.plans import semantic
from tablens.plans.sql import WEBSITE
from tablens.sources import boundaries, files


@pytest.mark.parametrize(
    ("text", "match"),
    [
        ("see www.ab.com for info", True), ("www.ab.com/x now", True), ("http://wwwfoo.com", True), ("https://www.torric", True),
        ("HTTP://A-B.org", True), ("at http://a-b.org", False), ("at http://ab.org", True), ("www.a-b.org", True), ("www.-ab.org", False),
        ("www.ab-.org", False), ("www.ab.c", False), ("www.ab. co", False), ("http:/ab.org", False), ("ab.org", False), ("www..org", False), ("", False),
    ],
)
def test_web_addresses(spark, text, match):
    assert spark.range(1).select(detectors.WEBSITE.matches(F.lit(text))).first()[0] is match
    assert duckdb.execute(f"SELECT {WEBSITE} FROM (SELECT lower(?) AS lv)", [text]).fetchone()[0] is match


def test_boundary_texts_must_be_one_json_value_with_a_plain_id(spark):
    def feature(ident: object) -> str:
        shape = {"type": "Polygon", "coordinates": [[[1.0, 2.0], [3.0, 4.0], [1.0, 2.0]]]}
        return json.dumps({"type": "Feature", "id": ident, "properties": {}, "geometry": shape})

    good = feature(10001)
    texts = [good, feature("10002"), feature(" 10001 "), good + " more", good + "}", good + "," + good, good[:-3], "", None]
    valid, rejected = boundaries.scan_boundaries(spark.createDataFrame(list(enumerate(texts)), "feature_no long, feature string"))
    assert {r.feature_no: r.postcode for r in valid.collect()} == {0: 10001, 1: 10002, 2: None}
    assert {r.feature_no for r in rejected.collect()} == {3, 4, 5, 6, 7, 8}


def test_files_with_odd_names_and_empty_lines_are_read_whole(spark, tmp_path):
    for name, text in {"ab12-cd34.First Name.txt.gz": "x\n\ny\tz\n", "ab12-cd34.100%+.txt.gz": "\n\n"}.items():
        (tmp_path / name).write_bytes(gzip.compress(text.encode()))
    cells = sorted((r.file_name, r.value or "") for r in files.read_extracts(spark, str(tmp_path)).collect())
    odd, plain = "ab12-cd34.100%+.txt.gz", "ab12-cd34.First Name.txt.gz"
    assert cells == [(odd, ""), (odd, ""), (plain, ""), (plain, "x"), (plain, "y")]
    listed = {r.path for r in files.list_folder(spark, str(tmp_path)).collect()}
    assert {r.path for r in files.read_lines(spark, str(tmp_path)).collect()} == listed


def test_given_names_mean_that_there_is_no_header(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("1,a\n2,b\n")
    assert files.read_delimited(spark, str(tmp_path), sep=",", names=["n", "t"]).collect() == [("1", "a"), ("2", "b")]
    assert files.read_delimited(spark, str(tmp_path), sep=",").columns == ["1", "a"]


def test_columns_without_cells_are_reported(spark, tmp_path):
    spark.createDataFrame([], "size string, `first name` string").write.parquet(f"{tmp_path}/nothing.parquet")
    found = semantic.semantic_profile_table(spark, str(tmp_path), "nothing").collect()
    assert {(r.column_name, r.semantic_type, r["count"]) for r in found} >= {("size", "other", 0)}
    assert {r.column_name for r in found} == {"size", "first name"}
