"""The command line runs a job end to end and writes its results."""

from __future__ import annotations

import json
import os

import pytest

from tablens.__main__ import main


def test_disparity_command(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    assert main(["disparity", sf001, "--out", out]) == 0
    assert sorted(n for n in os.listdir(out)) == ["A", "B", "C", "tally"]
    assert os.path.exists(os.path.join(out, "C", "_SUCCESS"))


def test_disparity_folder_command(spark, tmp_path):
    import gzip

    # Made-up schools: two in postcode 10001 with three groups, one without a postcode.
    outcomes, locations, out = tmp_path / "outcomes.tsv.gz", tmp_path / "locations.tsv.gz", str(tmp_path / "report")
    with gzip.open(outcomes, "wt") as f:
        f.write("Demographic\tDBN\tTotal Cohort Num\tTotal Grads Num\n")
        f.write("Asian\tA1\t10\t9\nWhite\tA1\t20\t10\nWhite\tA2\t20\t20\nBlack\tA2\ts\ts\nAsian\tA3\t5\t5\n")
    with gzip.open(locations, "wt") as f:
        f.write("dbn\tschool_name\tpostcode\nA1\t\"One\t10001\nA2\tTwo\t10001\nA3\tThree\t\n")
    assert main(["disparity-folder", str(outcomes), str(locations), "--out", out]) == 0

    def rows(part):
        return [tuple(r) for r in spark.read.csv(os.path.join(out, part)).collect()]

    assert rows("A") == [("10001", "0.9", "0.75", None, None)]
    assert rows("B") == [("10001", "0.15", None, None, None, None, None)]
    assert rows("C") == [("10001", "0.15", "A_W")]
    assert rows("tally") == [("A_W", "1")]


@pytest.mark.parametrize("one_per_line", [False, True])
def test_map_layers_command(spark, tmp_path, one_per_line):
    # Made-up boundaries: a postcode with rates and one without.
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]
    features = [{"type": "Feature", "id": i, "geometry": {"type": "Polygon", "coordinates": square}} for i in ("10001", "10002")]
    source, rates, out = tmp_path / "shapes.json", tmp_path / "A.csv", str(tmp_path / "layers")
    collection = {"type": "FeatureCollection", "features": features}
    source.write_text("\n".join(map(json.dumps, features if one_per_line else [collection])) + "\n")
    rates.write_text("10001,0.9,0.75,,\n")
    assert main(["map-layers", str(source), str(rates), "--out", out, *["--one-per-line"] * one_per_line]) == 0
    columns = ["postcode", "Asian_per", "Black_per", "A_W", "A_B", "g_per", "grp"]
    rows = [tuple(r) for r in spark.read.parquet(out).orderBy("postcode").select(columns).collect()]
    assert rows == [(10001, 0.9, 0.0, 0.15, 0.0, 0.15, "A_W"), (10002, 0.0, 0.0, None, None, None, None)]


def test_profile_tables_command(spark, sf0001, tmp_path):
    out = str(tmp_path / "profiles")
    assert main(["profile-tables", sf0001, "--out", out]) == 0
    for part in ("corpus", "extracts/profiles", "service_requests"):
        assert os.path.exists(os.path.join(out, part, "_SUCCESS"))


def test_semantic_folder_command(spark, tmp_path):
    import gzip

    # Made-up extract files: a zip code column and a colour column, and a manifest naming both.
    folder = tmp_path / "extracts"
    folder.mkdir()
    with gzip.open(folder / "ab12-cd34.zip.txt.gz", "wt") as f:
        f.write("11201\n10001\n\nabc\n")
    with gzip.open(folder / "ab12-cd34.Vehicle_Color.txt.gz", "wt") as f:
        f.write("RED\nBLUE\n")
    manifest = tmp_path / "manifest.txt"
    manifest.write_text("['ab12-cd34.zip.txt.gz', 'ab12-cd34.Vehicle_Color.txt.gz', 'zz99-xx00.gone.txt.gz']\n")
    out = str(tmp_path / "task2")
    assert main(["semantic-folder", str(folder), str(manifest), "--out", out]) == 0
    records = {}
    for name in os.listdir(out):
        if name.endswith(".json"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                for line in f:
                    r = json.loads(line)
                    records[r["column_name"]] = [(t["semantic_type"], t["count"]) for t in r["semantic_types"]]
    assert records["zip"] == [("zip_code", 2)]
    assert records["Vehicle_Color"] == [("color", 2)]
