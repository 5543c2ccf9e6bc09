"""Streaming jobs resume from their checkpoint without losing or double counting rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tablens.functions.detectors import ZIP_CODE
from tablens.streaming import jobs

SCHEMA = "file_name string, value string"


def _stream(spark, feed):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*/*.parquet")


def test_extract_counts_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="tablens-test-")
    feed, state = f"{root}/feed", f"{root}/state"
    first = [("a.zip.txt.gz", "11201"), ("a.zip.txt.gz", "11201"), ("a.zip.txt.gz", None), ("b.c.txt.gz", "RED")]
    second = [("a.zip.txt.gz", "10001"), ("b.c.txt.gz", "Central Park"), ("b.c.txt.gz", "RED")]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{feed}/part=0")
    got1 = {(r.file_name, r.semantic_type): r.match_count for r in jobs.extract_detector_counts(spark, _stream(spark, feed), state).collect()}
    assert got1[("a.zip.txt.gz", "zip_code")] == 2 and got1[("b.c.txt.gz", "color")] == 1
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(f"{feed}/part=1")
    got2 = {(r.file_name, r.semantic_type): r.match_count for r in jobs.extract_detector_counts(spark, _stream(spark, feed), state).collect()}
    assert got2[("a.zip.txt.gz", "zip_code")] == 3
    assert got2[("b.c.txt.gz", "color")] == 2
    assert got2[("b.c.txt.gz", "park_playground")] == 1


def test_request_copies_count_once_across_batches(spark):
    root = tempfile.mkdtemp(prefix="tablens-test-")
    feed, state = f"{root}/feed", f"{root}/state"
    schema = "unique_key long, status string, loaded_at timestamp"
    rows1 = [(1, "Closed", None), (2, None, None)]
    rows2 = [(1, "Closed", None), (3, "closed", None)]
    spark.createDataFrame(rows1, schema).coalesce(1).write.parquet(f"{feed}/part=0")
    spark.createDataFrame(rows2, schema).coalesce(1).write.parquet(f"{feed}/part=1")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*/*.parquet")
    got = {r.column_name: tuple(r)[1:] for r in jobs.request_profile(spark, stream.withColumn("unique_key", F.col("unique_key").cast("string")), state).collect()}
    assert got["unique_key"] == (3, 0, 3)
    assert got["status"] == (2, 1, 2)


def test_data_lines_wait_for_their_header(spark):
    root = tempfile.mkdtemp(prefix="tablens-test-")
    feed, state = f"{root}/feed", f"{root}/state"
    schema = "path string, line_no long, line string"
    files = spark.createDataFrame(
        [("hdfs:///d/ab12-cd34.tsv.gz", 100, None)], "path string, size_bytes long, modified_at timestamp"
    )
    path = "hdfs:///d/ab12-cd34.tsv.gz"
    spark.createDataFrame([(path, 1, "x\t"), (path, 2, "y\tz\textra"), (path, 2, "y\tz\textra")], schema).coalesce(1).write.parquet(f"{feed}/part=0")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*/*.parquet")
        return {r.column_position: tuple(r)[2:] for r in jobs.dataset_profiles(spark, stream, files, state).collect()}

    assert run() == {}
    spark.createDataFrame([(path, 0, "a\tb")], schema).coalesce(1).write.parquet(f"{feed}/part=1")
    # Line 2 arrived twice and counts once; its extra field is ignored; line 1 has an empty field.
    assert run() == {1: ("a", 2, 0, 2), 2: ("b", 1, 1, 1)}


def test_only_line_keys_are_kept_as_state(spark):
    root = tempfile.mkdtemp(prefix="tablens-test-")
    feed, state = f"{root}/feed", f"{root}/state"
    path, schema = "hdfs:///d/ab12-cd34.tsv.gz", "path string, line_no long, line string"
    files = spark.createDataFrame([(path, 100, None)], "path string, size_bytes long, modified_at timestamp")
    lines = [(path, 0, "a\tb\tc"), *[(path, i, f"x{i}\ty{i}\tz") for i in range(1, 11)]]
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{feed}/part=0")
    spark.createDataFrame([*lines[5:], (path, 11, "x1\ty11\tz")], schema).coalesce(1).write.parquet(f"{feed}/part=1")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*/*.parquet")
    got = {r.column_name: tuple(r)[3:] for r in jobs.dataset_profiles(spark, stream, files, state).collect()}
    assert got == {"a": (11, 0, 10), "b": (11, 0, 11), "c": (11, 0, 1)}
    kept = spark.read.format("state-metadata").load(f"{state}/checkpoint").select("operatorName").distinct().collect()
    assert [r.operatorName for r in kept] == ["dedupe"]


def test_results_stay_current_while_the_query_runs(spark):
    from tablens.streaming.log import start_logged

    root = tempfile.mkdtemp(prefix="tablens-test-")
    feed, state = f"{root}/feed", f"{root}/state"
    spark.createDataFrame([("a.zip.txt.gz", "11201")], SCHEMA).coalesce(1).write.parquet(f"{feed}/part=0")
    detectors = [ZIP_CODE]
    query = start_logged(jobs.extract_detector_state(_stream(spark, feed), detectors), f"{state}/log", f"{state}/checkpoint", available_now=False)
    try:
        query.processAllAvailable()
        first = {r.file_name: r.match_count for r in jobs.extract_detector_current(spark, state, detectors).collect()}
        spark.createDataFrame([("a.zip.txt.gz", "10001"), ("b.x.txt.gz", "11111")], SCHEMA).coalesce(1).write.parquet(f"{feed}/part=1")
        query.processAllAvailable()
        second = {r.file_name: r.match_count for r in jobs.extract_detector_current(spark, state, detectors).collect()}
    finally:
        query.stop()
    assert first == {"a.zip.txt.gz": 1}
    assert second == {"a.zip.txt.gz": 2, "b.x.txt.gz": 1}
