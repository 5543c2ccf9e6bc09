"""Resumable corpus profiling and the profile store's upsert, against the one-shot profile."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablens.plans import corpus as cp

KEY = ["dataset_id", "column_position"]


def _rows(df):
    return sorted(
        (tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r) for r in df.collect()),
        key=repr,
    )


@pytest.fixture(scope="module")
def expected(spark, sf001):
    return _rows(cp.profile_corpus(spark, sf001))


def test_stopped_and_restarted_runs_follow_the_folder(spark, sf001, expected, monkeypatch, tmp_path):
    store, write, written = str(tmp_path / "store"), cp.write_table, []

    def stop_at_the_second(frame, path):
        if written:
            raise OSError("stopped for the test")
        written.append(path)
        write(frame, path)

    # An earlier state of the folder: another time for one file, and one more file (made up for the test).
    files, lines, catalog = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("dataset_files", "dataset_lines", "dataset_catalog"))
    first = files.where("path like '%.gz' and size_bytes > 0").orderBy("size_bytes", "path").first().path
    gone = "hdfs:///gone/zz99-gone.tsv.gz"
    changed = F.when(F.col("path") == first, F.lit("2001-01-01").cast("timestamp_ntz")).otherwise(F.col("modified_at"))
    extra = files.where(F.col("path") == first).withColumns({"path": F.lit(gone), "size_bytes": F.lit(1).cast("long")})
    earlier = files.withColumn("modified_at", changed).unionByName(extra)
    earlier_lines = lines.where(F.col("path") != first).unionByName(
        lines.where((F.col("path") == first) & (F.col("line_no") == 0))
    ).unionByName(lines.where(F.col("path") == first).withColumn("path", F.lit(gone)))

    def tables(spark, data_dir):
        return (earlier, earlier_lines, catalog) if data_dir == "earlier" else (files, lines, catalog)

    monkeypatch.setattr(cp, "_tables", tables)
    monkeypatch.setattr(cp, "write_table", stop_at_the_second)
    with pytest.raises(OSError, match="stopped"):
        cp.profile_corpus_resume(spark, "earlier", store=store, batch_size=3)
    monkeypatch.setattr(cp, "write_table", write)
    before = cp.profile_corpus_resume(spark, "earlier", store=store, batch_size=3)
    assert before.where("dataset_id = 'zz99-gone'").count() > 0
    for _ in range(2):
        assert _rows(cp.profile_corpus_resume(spark, sf001, store=store, batch_size=3)) == expected


def test_upsert_replaces_changed_adds_new_and_drops_removed(spark, sf001, expected):
    root = tempfile.mkdtemp(prefix="tablens-test-")
    store = os.path.join(root, "store")
    stale = os.path.join(root, "stale")
    os.makedirs(stale)
    files = spark.read.parquet(os.path.join(sf001, "dataset_files.parquet"))
    gz = [r.path for r in files.where("path like '%.gz' and size_bytes > 0").orderBy("path").collect()]
    changed, removed = gz[0], gz[1]
    # An earlier state of the folder: one file had another modification time, one file is
    # not yet listed, and a dataset that no longer exists was listed (made up for the test).
    earlier_files = (
        files.where(F.col("path") != removed)
        .withColumn("modified_at", F.when(F.col("path") == changed, F.lit("2001-01-01").cast("timestamp_ntz")).otherwise(F.col("modified_at")))
    )
    gone = files.where(F.col("path") == gz[2]).withColumn("path", F.lit("hdfs:///gone/zz99-gone.tsv.gz"))
    lines = spark.read.parquet(os.path.join(sf001, "dataset_lines.parquet"))
    gone_lines = lines.where(F.col("path") == gz[2]).withColumn("path", F.lit("hdfs:///gone/zz99-gone.tsv.gz"))
    earlier_files.unionByName(gone).write.parquet(os.path.join(stale, "dataset_files.parquet"))
    lines.unionByName(gone_lines).write.parquet(os.path.join(stale, "dataset_lines.parquet"))
    spark.read.parquet(os.path.join(sf001, "dataset_catalog.parquet")).write.parquet(os.path.join(stale, "dataset_catalog.parquet"))

    before = cp.profile_upsert_by_dataset(spark, stale, store=store)
    assert "zz99-gone" in {r.dataset_id for r in before.select("dataset_id").collect()}
    after = cp.profile_upsert_by_dataset(spark, sf001, store=store)
    assert after.groupBy(*KEY).count().where("count > 1").count() == 0
    assert _rows(after) == expected
