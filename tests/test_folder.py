"""The corpus jobs on real files: a folder written from the test tables gives the same profiles."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from tablens.plans import corpus as cp
from tablens.plans import folder as fp
from tablens.plans import semantic as sp
from tablens.sources import files


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(
        (tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()),
        key=repr,
    )


@pytest.fixture(scope="module")
def corpus_folder(spark, sf001):
    root = tempfile.mkdtemp(prefix="tablens-test-")
    data = os.path.join(root, "data")
    os.makedirs(data)
    lines = spark.read.parquet(os.path.join(sf001, "dataset_lines.parquet")).dropDuplicates(["path", "line_no"]).collect()
    by_path = {}
    for r in lines:
        by_path.setdefault(r.path, []).append((r.line_no, r.line))
    listed = spark.read.parquet(os.path.join(sf001, "dataset_files.parquet")).collect()
    for f in listed:
        if not f.path.endswith(".gz") or f.size_bytes == 0:
            continue
        name = f.path.rsplit("/", 1)[1]
        with gzip.open(os.path.join(data, name), "wt", encoding="utf-8") as out:
            for _, text in sorted(by_path.get(f.path, [])):
                out.write(text + "\n")
    catalog = os.path.join(root, "datasets.tsv")
    with open(catalog, "w", encoding="utf-8") as out:
        for r in spark.read.parquet(os.path.join(sf001, "dataset_catalog.parquet")).collect():
            out.write(f"{r.dataset_id}\t{r.title if r.title is not None else ''}\n")
    return data, catalog


def test_lines_are_numbered_from_the_header(spark, corpus_folder):
    data, _ = corpus_folder
    lines = files.read_lines(spark, data)
    assert lines.groupBy("path", "line_no").count().where("count > 1").count() == 0
    headers = lines.where("line_no = 0").count()
    assert headers == len([n for n in os.listdir(data) if n.endswith(".gz")])


def test_profile_folder_matches_the_table_profile(spark, sf001, corpus_folder):
    data, catalog = corpus_folder
    got = fp.profile_folder(spark, data, catalog)
    assert _rows(got) == _rows(cp.profile_corpus(spark, sf001))


def test_semantic_profile_folder_matches_the_extract_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="tablens-test-")
    extracts = spark.read.parquet(os.path.join(sf001, "column_extracts.parquet")).collect()
    cells = {}
    for r in extracts:
        cells.setdefault(r.file_name, []).append(r.value)
    for name, values in cells.items():
        with gzip.open(os.path.join(root, name), "wt", encoding="utf-8") as out:
            for v in values:
                out.write(("" if v is None else v) + "\n")
    manifest = os.path.join(tempfile.mkdtemp(prefix="tablens-test-"), "manifest.txt")
    line = spark.read.parquet(os.path.join(sf001, "extract_manifest.parquet")).orderBy("line_no").first().line
    with open(manifest, "w", encoding="utf-8") as out:
        out.write(line + "\n")
    got = fp.semantic_profile_folder(spark, root, manifest)
    want = sp.semantic_profile_corpus(spark, sf001)
    assert _rows(got) == _rows(want)


def test_line_numbers_across_splits_of_a_plain_file(spark, tmp_path):
    folder = tmp_path / "plain"
    folder.mkdir()
    lines = ["h1\th2"] + [f"{i}\t{'x' * (i % 13)}" for i in range(3000)]
    (folder / "big.tsv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = files.read_lines(spark, str(folder))
        assert read.rdd.getNumPartitions() > 1
        got = sorted((r.line_no, r.line) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    numbers = [n for n, _ in got]
    assert len(set(numbers)) == len(lines) and numbers[0] == 0
    assert [text for _, text in got] == lines


def test_profile_folder_command(spark, corpus_folder, tmp_path):
    import json

    from tablens.__main__ import main

    data, catalog = corpus_folder
    out = str(tmp_path / "task1")
    assert main(["profile-folder", data, "--catalog", catalog, "--n", "3", "--out", out]) == 0
    records = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                records += [json.loads(line) for line in f if line.strip()]
    assert 1 <= len(records) <= 3
    assert all(r["columns"] for r in records)
