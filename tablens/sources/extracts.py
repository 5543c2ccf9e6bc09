"""Single-column extracts and the manifest that lists which of them to type.

Extracts arrive as one row per cell, ``column_extracts(file_name, value)``,
where the file name is ``<dataset_id>.<column_name>.<ext>.<ext>`` and the
column name may itself contain dots.  The manifest holds lines of the form
``['a.b.txt.gz', 'c.d.txt.gz']``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.operators.ranking import global_rank


def extract_dataset_id(file_name: Column) -> Column:
    """The file name up to its first dot."""
    return F.substring_index(file_name, ".", 1)


def extract_column_name(file_name: Column) -> Column:
    """What lies between the first dot and the last two dot-separated parts."""
    return F.regexp_extract(file_name, r"^[^.]*\.(.*)\.[^.]*\.[^.]*$", 1)


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """``position, file_name``: every quoted entry of every line, lines in ``line_no`` order and
    entries in written order, numbered from 1 across lines."""
    entries = manifest.select(
        "line_no", F.posexplode(F.regexp_extract_all("line", F.lit(r"'([^']*)'"), 1)).alias("pos", "file_name")
    )
    return global_rank(entries, [F.asc("line_no"), F.asc("pos")]).select("position", "file_name")


def scan_column_manifest(manifest: DataFrame, extracts: DataFrame) -> DataFrame:
    """Manifest entries with dataset, column, whether the extract was delivered and its cell count."""
    cells = extracts.groupBy("file_name").agg(F.count(F.lit(1)).alias("cells"))
    entries = manifest_entries(manifest)
    joined = entries.join(cells, "file_name", "left")
    return joined.select(
        "position",
        "file_name",
        extract_dataset_id(F.col("file_name")).alias("dataset_id"),
        extract_column_name(F.col("file_name")).alias("column_name"),
        F.col("cells").isNotNull().alias("delivered"),
        F.coalesce("cells", F.lit(0).cast("bigint")).alias("cells"),
    )


def profiled_extracts(manifest: DataFrame, extracts: DataFrame, n: int | None = None) -> DataFrame:
    """Delivered manifest entries (each file once, at its first position), the first ``n``."""
    return delivered_extracts(scan_column_manifest(manifest, extracts), n)


def delivered_extracts(scanned: DataFrame, n: int | None = None) -> DataFrame:
    """From scanned manifest entries: the delivered files, each once at its first position, the first ``n``."""
    first = scanned.where("delivered").groupBy("file_name").agg(F.min("position").alias("position"))
    chosen = first
    if n is not None:
        chosen = first.orderBy("position").limit(n)
    return chosen.select("file_name", "position")


def cells_of(extracts: DataFrame, files: DataFrame) -> DataFrame:
    """The cells of the listed extracts (``files`` has one row per file name)."""
    return extracts.select("file_name", "value").join(files.select("file_name"), "file_name", "left_semi")
