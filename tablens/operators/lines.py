"""Raw dataset lines to cells.

Lines arrive as ``(path, line_no, line)``; line 0 of a path is its header and
the other lines are data.  Fields are split on every tab without quoting;
field k of a data line belongs to header field k, empty and missing fields are
NULL and extra fields are ignored.  Re-delivered copies of a line (same path
and line number) count once.

Copies are found by counting ``(path, line_no)`` alone: unless very many lines have copies, the text of a line
without any is neither shuffled nor sorted, and the keys are unique per line, so a file holding a third of all
lines still spreads evenly.  Headers are one row per dataset; adaptive execution broadcasts them when they are
small and otherwise splits the partition of a hot file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablens.operators.copies import without_copies

SEP = "\t"


def fields(line: str = "line"):
    return F.split(F.col(line), SEP, -1)


LINE = ["path", "line_no"]


def lines_of(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """``path, line_no, line, dataset_id`` of the given datasets (``path, dataset_id``), copies included."""
    return lines.select(*LINE, "line").join(datasets.select("path", "dataset_id"), "path", "inner")


def _one_of_each(lines: DataFrame) -> DataFrame:
    # Copies of a line are equal, so any aggregate picks the line.  ``min`` is deterministic;
    # the ``first`` behind ``dropDuplicates`` is not, and a non-deterministic plan keeps Spark
    # from reusing the exchanges above it, so every consumer would recompute them.
    return lines.groupBy(*LINE).agg(F.min("line").alias("line"), F.min("dataset_id").alias("dataset_id"))


def distinct_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """The lines of the given datasets, each ``(path, line_no)`` once; their text is shuffled once at most."""
    return without_copies(lines_of(lines, datasets), LINE, _one_of_each)


def header_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """The header lines of the given datasets, each once."""
    return _one_of_each(lines_of(lines.where(F.col("line_no") == 0), datasets))


def headers(distinct: DataFrame) -> DataFrame:
    """One row per dataset with a header line: ``dataset_id, path, header`` (array of names)."""
    return distinct.where(F.col("line_no") == 0).select("dataset_id", "path", fields().alias("header"))


def header_columns(head: DataFrame) -> DataFrame:
    """``dataset_id, column_position (1-based), column_name`` of every header field."""
    return head.select("dataset_id", F.posexplode("header").alias("pos", "column_name")).select(
        "dataset_id", (F.col("pos") + 1).cast("int").alias("column_position"), "column_name"
    )


def data_lines(distinct: DataFrame, head: DataFrame) -> DataFrame:
    """Data lines of datasets that have a header, with the header attached."""
    return distinct.where(F.col("line_no") != 0).join(head.select("path", "header"), "path")


def line_cells(with_header: DataFrame) -> DataFrame:
    """One row per data line and header position:
    ``dataset_id, line_no, column_position, column_name, value``."""
    f = fields()
    aligned = F.arrays_zip(F.col("header").alias("name"), F.slice(f, 1, F.size("header")).alias("text"))
    exploded = with_header.select("dataset_id", "line_no", F.posexplode(aligned).alias("pos", "cell"))
    return exploded.select(
        "dataset_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("column_position"),
        F.col("cell.name").alias("column_name"),
        F.nullif(F.col("cell.text"), F.lit("")).alias("value"),
    )


def ragged_lines(with_header: DataFrame) -> DataFrame:
    """Data lines whose field count (tabs + 1) differs from their header's.

    ``with_header`` may still hold re-delivered copies: the test runs on every
    row and only the few ragged lines are de-duplicated, so this needs no
    shuffle of all lines.
    """
    checked = with_header.select(
        "dataset_id",
        "line_no",
        F.size(fields()).cast("int").alias("n_fields"),
        F.size("header").cast("int").alias("n_header_fields"),
        "line",
    ).where(F.col("n_fields") != F.col("n_header_fields"))
    return checked.groupBy("dataset_id", "line_no").agg(
        F.min("n_fields").alias("n_fields"),
        F.min("n_header_fields").alias("n_header_fields"),
        F.min("line").alias("line"),
    )


def raw_data_lines(lines: DataFrame, datasets: DataFrame, head: DataFrame) -> DataFrame:
    """Data lines of datasets with a header, copies included, with the header attached."""
    return data_lines(lines_of(lines, datasets), head)


def header_issues(head: DataFrame) -> DataFrame:
    """Header fields that break naive column handling: ``empty`` (empty or only spaces),
    ``repeated`` (the same text elsewhere in the header) and ``dotted`` (contains a dot)."""
    cols = head.select("dataset_id", "header", F.posexplode("header").alias("pos", "column_name"))
    name = F.col("column_name")
    issues = F.array_compact(
        F.array(
            F.when(F.trim(name) == "", F.lit("empty")),
            F.when(F.size(F.filter("header", lambda x: x == name)) > 1, F.lit("repeated")),
            F.when(name.contains("."), F.lit("dotted")),
        )
    )
    return cols.select(
        "dataset_id",
        (F.col("pos") + 1).cast("int").alias("column_position"),
        "column_name",
        F.explode(issues).alias("issue"),
    )
