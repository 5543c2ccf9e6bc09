"""A folder of datasets: its file listing and its catalog of titles.

The listing ``dataset_files(path, size_bytes, modified_at)`` names one file per
row; a dataset's id is its file name up to the first dot.  The catalog
``dataset_catalog(dataset_id, title, ...)`` may repeat ids with different
titles and may list ids that have no file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.operators.ranking import global_rank


def file_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def dataset_id(name: Column) -> Column:
    """A file name up to its first dot (all of it when there is none)."""
    return F.substring_index(name, ".", 1)


def with_file_parts(files: DataFrame) -> DataFrame:
    """Add ``file_name``, ``dataset_id`` and ``extension`` (after the first dot, '' when none)."""
    name = file_name("path")
    dot = F.instr(name, ".")
    return files.select(
        "*",
        name.alias("file_name"),
        dataset_id(name).alias("dataset_id"),
        F.when(dot > 0, F.substr(name, dot + 1)).otherwise(F.lit("")).alias("extension"),
    )


def _with_positions(files: DataFrame) -> DataFrame:
    """Number files from 1, smallest first, then by path."""
    ranked = global_rank(files, [F.asc("size_bytes"), F.asc("path")])
    return ranked.withColumn("position", F.col("position").cast("int"))


def list_datasets(files: DataFrame) -> DataFrame:
    """Every file with its dataset id, extension and size, ranked smallest first (then by path)."""
    parts = with_file_parts(files).select("path", "file_name", "dataset_id", "extension", "size_bytes")
    return _with_positions(parts)


def dataset_candidates(files: DataFrame) -> DataFrame:
    """Gzipped, non-empty files: the datasets that can be profiled."""
    return with_file_parts(files).where(F.col("path").endswith(".gz") & (F.col("size_bytes") > 0))


def select_datasets(
    files: DataFrame, skip: Sequence[str] = (), n: int | None = None, ranked: bool = True
) -> DataFrame:
    """Candidates smallest first (then by path), skipped ids removed, the first ``n`` kept.

    ``ranked=False`` skips numbering the positions when no ``n`` is given and
    the caller needs only the set of datasets.
    """
    cand = dataset_candidates(files)
    if skip:
        cand = cand.where(~F.col("dataset_id").isin(list(skip)))
    cand = cand.select("path", "dataset_id", "size_bytes", "modified_at")
    if n is None and not ranked:
        return cand
    numbered = _with_positions(cand)
    if n is not None:
        numbered = numbered.where(F.col("position") <= n)
    return numbered


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """Per catalog id: the smallest non-NULL title (code point order) and the number of distinct titles."""
    return catalog.groupBy("dataset_id").agg(
        F.min("title").alias("dataset_name"),
        F.count_distinct("title").alias("n_titles"),
    )


def lookup_dataset_name(datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``dataset_name`` and ``n_titles`` to datasets; ids without a title get NULL and 0."""
    titled = datasets.join(catalog_titles(catalog), "dataset_id", "left")
    return titled.withColumn("n_titles", F.coalesce("n_titles", F.lit(0).cast("bigint")))


def catalog_consistency(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Problems between folder and catalog, one row per id and issue:
    ``no_title`` (a dataset without a non-NULL title), ``no_file`` (a catalog id without a
    dataset file) and ``many_titles`` (several distinct titles)."""
    ids = dataset_candidates(files).select("dataset_id").distinct().withColumn("has_file", F.lit(True))
    titles = catalog.groupBy("dataset_id").agg(F.count_distinct("title").alias("n_titles"))
    both = ids.join(titles, "dataset_id", "full_outer")
    n = F.coalesce("n_titles", F.lit(0).cast("bigint"))
    issues = F.array_compact(
        F.array(
            F.when(F.col("has_file") & (n == 0), F.lit("no_title")),
            F.when(F.col("has_file").isNull() & F.col("n_titles").isNotNull(), F.lit("no_file")),
            F.when(n > 1, F.lit("many_titles")),
        )
    )
    return both.select("dataset_id", F.explode(issues).alias("issue"), n.alias("n_titles"))
