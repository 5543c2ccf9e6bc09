"""Readers for folders of delimited text files, the raw form of the corpus.

The jobs in :mod:`tablens.plans` work on three shapes: a listing
``(path, size_bytes, modified_at)``, the lines of every file
``(path, line_no, line)`` and a catalog ``(dataset_id, title)``.  These readers
produce them from a folder on any Hadoop file system, so a folder of gzipped
TSV files can be profiled as it is.

Line numbers come from the file layout: a split of a file that starts at byte
``b`` numbers its lines ``b, b + 1, ...``.  A split can hold at most as many
lines as it has bytes, so these numbers are unique within a file and keep the
file's order, and the header (the first line of the split at byte 0) is line
0.  Gzipped files cannot be split, so each is read whole by one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "path string, line_no long, line string"


def _plain(name: F.Column) -> F.Column:
    """A file's name as listed, from the URL-encoded form that Spark's metadata columns give."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def list_folder(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """``path, size_bytes, modified_at`` of every file under ``folder`` (file contents are not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder).select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def _number_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the lines of each file split in the order the partition delivers them."""
    last_key, count = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        key = pdf["path"] + "\u0000" + pdf["block"].astype(str)
        starts = key != key.shift()
        if last_key is not None and key.iloc[0] == last_key:
            starts.iloc[0] = False
        run = starts.cumsum()
        index = pdf.groupby(run).cumcount()
        if last_key is not None and key.iloc[0] == last_key:
            index[run == run.iloc[0]] += count
        last_key = key.iloc[-1]
        count = int(index.iloc[-1]) + 1
        yield pd.DataFrame({"path": pdf["path"], "line_no": pdf["block"] + index, "line": pdf["line"]})


def read_lines(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """``path, line_no, line`` of every text line of every file under ``folder``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.text(folder).select(
        _plain(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    return raw.mapInPandas(_number_lines, LINES_SCHEMA)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    header: bool = True,
    names: Sequence[str] | None = None,
    quoted: bool = False,
) -> DataFrame:
    """A delimited file (or folder) with every column as a string, cells as written.

    ``names`` names the columns of a file without a header line.  Without ``names`` the first line
    does, or with ``header=False`` Spark's ``_c0, _c1, ...``.  Quoting is off, as in many tab-separated exports,
    unless ``quoted``: then a field in double quotes can hold separators, line breaks and doubled quotes, and each file is
    read by one task.  Empty fields are NULL.
    """
    reader = spark.read.option("sep", sep).option("header", header and names is None).option("inferSchema", False)
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"').option("multiLine", True)
    else:
        reader = reader.option("quote", "\u0000")
    if names is not None:
        reader = reader.schema(", ".join(f"`{n}` string" for n in names))
    return reader.csv(path)


def storage_types(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """``column_name, dtype`` as Spark's schema inference reads a delimited file with a header."""
    df = spark.read.option("sep", sep).option("header", True).option("inferSchema", True).csv(path)
    return spark.createDataFrame(df.dtypes, "column_name string, dtype string")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """A headerless tab-separated catalog: dataset id, then title."""
    return read_delimited(spark, path, header=False).select(
        F.col("_c0").alias("dataset_id"), F.col("_c1").alias("title")
    )


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, value`` of single-column extract files: the first tab-separated field of each line."""
    # The CSV reader skips empty lines, which are empty cells here.
    lines = spark.read.text(folder)
    cell = F.nullif(F.split_part("value", F.lit("\t"), F.lit(1)), F.lit(""))
    return lines.select(_plain(F.col("_metadata.file_name")).alias("file_name"), cell.alias("value"))
