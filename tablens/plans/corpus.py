"""Generic profiling of a folder of delimited datasets.

Tables: ``dataset_files`` (the folder listing), ``dataset_lines`` (every text
line of every file) and ``dataset_catalog`` (titles).  Datasets are the
gzipped, non-empty files; each has its own header line, so columns are data
(``dataset_id, column_position, column_name``) and one grouped plan profiles
the whole folder at once instead of one file after another.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablens import __version__
from tablens.functions.readings import real_reading
from tablens.operators import lines as L
from tablens.operators import quantiles as Q
from tablens.operators.profile import PROFILE_COLUMNS, data_type_blocks, inferred_types, profile_cells
from tablens.operators.stats import cell_statistics
from tablens.sinks import write_json_lines, write_table
from tablens.sources import listing
from tablens.sources.tables import read_table
from tablens.workspace import committed_children, job_path, materialize, scratch_path

KEYS = ["dataset_id", "column_position", "column_name"]
#: Datasets that are always profiled in one batch, and batches that a larger folder is cut into.
SMALL_BATCH, MOST_BATCHES = 64, 8
CORPUS_COLUMNS = ["dataset_id", "dataset_name", "column_position", "column_name", *PROFILE_COLUMNS]


def _store_name(kind: str, *parts: object) -> str:
    """A stable store folder name for one input folder, parameter set and library version
    (a newer version never reads rows an older one computed)."""
    digest = hashlib.sha256(repr((__version__, CORPUS_COLUMNS, parts)).encode()).hexdigest()[:16]
    return f"{kind}/{digest}"


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "dataset_files"),
        read_table(spark, data_dir, "dataset_lines"),
        read_table(spark, data_dir, "dataset_catalog"),
    )


class Corpus:
    """The parsed lines of a set of datasets: distinct lines, headers, data lines and cells."""

    def __init__(self, lines: DataFrame, datasets: DataFrame):
        self.datasets = datasets
        self.lines = lines
        self.head = L.headers(L.header_lines(lines, datasets))
        self.columns = L.header_columns(self.head)

    @cached_property
    def data(self) -> DataFrame:
        """Distinct data lines with their header."""
        return L.data_lines(L.distinct_lines(self.lines, self.datasets), self.head)

    @cached_property
    def cells(self) -> DataFrame:
        """The cells of the distinct data lines."""
        return L.line_cells(self.data)

    @property
    def ragged(self) -> DataFrame:
        """Ragged data lines, found on the raw lines and then de-duplicated."""
        return L.ragged_lines(L.raw_data_lines(self.lines, self.datasets, self.head))


def _row_counts(corpus: Corpus) -> DataFrame:
    """Distinct data lines per dataset, counted without reading their text."""
    return corpus.data.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))


def list_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of the folder with dataset id, extension and size, smallest first."""
    return listing.list_datasets(read_table(spark, data_dir, "dataset_files"))


def select_datasets(
    spark: SparkSession, data_dir: str, skip: Sequence[str] = (), n: int | None = None
) -> DataFrame:
    """Gzipped non-empty files, smallest first, skipped ids removed, up to ``n``."""
    sel = listing.select_datasets(read_table(spark, data_dir, "dataset_files"), skip, n)
    return sel.select("path", "dataset_id", "size_bytes", "position")


def lookup_dataset_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset file with its catalog title (smallest of several; NULL when none)."""
    files, _, catalog = _tables(spark, data_dir)
    datasets = listing.dataset_candidates(files).select("path", "dataset_id")
    return listing.lookup_dataset_name(datasets, catalog).select("path", "dataset_id", "dataset_name", "n_titles")


def catalog_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets without a title, titles without a file, and ids with several titles."""
    files, _, catalog = _tables(spark, data_dir)
    return listing.catalog_consistency(files, catalog)


def folder_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """The parsed lines of every dataset (gzipped, non-empty file) of the folder."""
    files, lines, _ = _tables(spark, data_dir)
    return Corpus(lines, listing.dataset_candidates(files).select("path", "dataset_id"))


def file_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """:func:`folder_corpus` with each file's path as its dataset's id, for files whose names repeat."""
    files, lines, _ = _tables(spark, data_dir)
    return Corpus(lines, listing.dataset_candidates(files).select("path", F.col("path").alias("dataset_id")))


def parse_dataset_cells(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The long table of cells of every dataset, written once and read back; ragged lines are
    written beside it as a report."""
    out = output_dir or scratch_path(spark, "dataset_cells")
    corpus = folder_corpus(spark, data_dir)
    write_table(corpus.cells, f"{out}/cells")
    write_table(corpus.ragged, f"{out}/ragged_lines")
    return spark.read.parquet(f"{out}/cells")


def quarantine_ragged_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Data lines with too few or too many fields for their header, written to their own table."""
    out = output_dir or scratch_path(spark, "ragged_lines")
    write_table(folder_corpus(spark, data_dir).ragged, out)
    return spark.read.parquet(out)


def dataset_header_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty, repeated and dotted header names of every dataset."""
    return L.header_issues(folder_corpus(spark, data_dir).head)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct data lines and header fields of every dataset with a header line."""
    corpus = folder_corpus(spark, data_dir)
    rows = _row_counts(corpus)
    return (
        corpus.head.join(rows, "dataset_id", "left")
        .select(
            "dataset_id",
            F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
            F.size("header").cast("int").alias("n_columns"),
        )
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One storage type per dataset column: empty, integer, real, date or string."""
    corpus = folder_corpus(spark, data_dir)
    stats = corpus.columns.join(cell_statistics(corpus.cells, KEYS), KEYS, "left").withColumn(
        "number_non_empty_cells", F.coalesce("number_non_empty_cells", F.lit(0).cast("bigint"))
    )
    return inferred_types(stats, KEYS)


def column_quantiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How the numbers of every column are distributed: 21 quantiles and a histogram of 20 equally wide bins.

    Each header name also has a row for all its columns together, with an empty path.  The summaries behind the columns are
    saved under ``output_dir``; :func:`tablens.operators.quantiles.combined` puts those of several runs together.
    """
    corpus = file_corpus(spark, data_dir)
    numbers = corpus.cells.select(F.col("dataset_id").alias("path"), "column_position", "column_name", real_reading("value").alias("number"))
    keys = ["path", "column_position", "column_name"]
    out = output_dir or scratch_path(spark, "column_quantiles")
    write_table(Q.summaries(numbers, keys, "number"), out)
    own = spark.read.parquet(out)
    named = Q.combined(own, ["column_name"]).select(F.lit("").alias("path"), F.lit(0).alias("column_position"), "*")
    return own.unionByName(named).select(*keys, F.col("n").alias("real_count"), Q.quantiles().alias("quantiles"), Q.histogram().alias("histogram"))


def profile_datasets(lines: DataFrame, datasets: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Profile rows of the given datasets (``path, dataset_id``), with catalog titles."""
    corpus = Corpus(lines, datasets)
    cells = corpus.cells.select("dataset_id", "column_position", "value")
    prof = profile_cells(cells, ["dataset_id", "column_position"], corpus.columns, k=k)
    names = listing.catalog_titles(catalog).select("dataset_id", "dataset_name")
    return prof.join(names, "dataset_id", "left").select(*CORPUS_COLUMNS)


def profile_records(profile: DataFrame) -> DataFrame:
    """One nested record per dataset: ``dataset_id, dataset_name, columns[]`` in column order.

    A record holds one entry per header column, so its size is bounded by the header width.
    """
    column = F.struct(*[c for c in CORPUS_COLUMNS if c not in ("dataset_id", "dataset_name")])
    return profile.groupBy("dataset_id", "dataset_name").agg(
        F.array_sort(F.collect_list(column)).alias("columns")
    )


def profile_corpus(
    spark: SparkSession,
    data_dir: str,
    skip: Sequence[str] = (),
    n: int | None = None,
    output_dir: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Profile the selected datasets of the folder; write one JSON line per dataset
    (overwriting earlier output) and return the flat profile rows."""
    files, lines, catalog = _tables(spark, data_dir)
    selected = listing.select_datasets(files, skip, n, ranked=False).select("path", "dataset_id")
    profile = materialize(profile_datasets(lines, selected, catalog, k))
    write_json_lines(profile_records(profile), output_dir or scratch_path(spark, "profile_corpus"))
    return profile


def corpus_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per dataset: rows, columns, share of empty cells and columns per type block."""
    files, lines, catalog = _tables(spark, data_dir)
    corpus = Corpus(lines, listing.select_datasets(files, ranked=False).select("path", "dataset_id"))
    stats = cell_statistics(corpus.cells, KEYS)
    blocks = data_type_blocks(stats, KEYS)
    per_block = blocks.groupBy("dataset_id").agg(
        *[
            F.count_if(F.col("type") == t).cast("int").alias(name)
            for t, name in [
                ("INTEGER (LONG)", "integer_columns"),
                ("REAL", "real_columns"),
                ("DATE/TIME", "date_columns"),
                ("TEXT", "text_columns"),
            ]
        ]
    )
    empties = stats.groupBy("dataset_id").agg(F.sum("number_empty_cells").alias("empty_cells"))
    rows = _row_counts(corpus)
    names = listing.catalog_titles(catalog).select("dataset_id", "dataset_name")
    out = (
        corpus.head.select("dataset_id", F.size("header").cast("int").alias("n_columns"))
        .join(rows, "dataset_id", "left")
        .join(empties, "dataset_id", "left")
        .join(per_block, "dataset_id", "left")
        .join(names, "dataset_id", "left")
    )
    n_rows = F.coalesce("n_rows", F.lit(0).cast("bigint"))
    zero = F.lit(0).cast("int")
    return out.select(
        "dataset_id",
        "dataset_name",
        n_rows.alias("n_rows"),
        "n_columns",
        F.when(n_rows > 0, F.col("empty_cells") / (n_rows * F.col("n_columns"))).alias("empty_share"),
        *[F.coalesce(c, zero).alias(c) for c in ["integer_columns", "real_columns", "date_columns", "text_columns"]],
    )


def profile_corpus_resume(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    skip: Sequence[str] = (),
    n: int | None = None,
    batch_size: int | None = None,
    batch_bytes: int = 256 << 30,
) -> DataFrame:
    """Corpus profiling in batches of datasets that can be stopped and restarted.

    Each batch is one Spark write into its own folder under ``store``; a folder
    counts only once its ``_SUCCESS`` marker exists, so a stopped run leaves no
    partly written dataset behind.  A restart skips every unchanged dataset of a
    committed batch and writes new folders for the rest.  A batch holds at
    most ``batch_size`` datasets (see :func:`dataset_batches` for the default) and,
    unless it is a single dataset, at most ``batch_bytes`` of stored files.

    A dataset is profiled again when its file's path, size or modification time has changed.
    Only the rows of datasets that are selected now are returned, with their current titles.
    """
    store = store or job_path(spark, _store_name("profile_corpus_resume", data_dir, sorted(skip), n))
    files, lines, catalog = _tables(spark, data_dir)
    state = ["dataset_id", "path", "size_bytes", "modified_at"]
    chosen = listing.select_datasets(files, skip, n).select("path", "dataset_id", "position")
    selected = materialize(chosen.join(files.select("path", "size_bytes", "modified_at"), "path"))
    batches_dir = f"{store}/batches"
    committed = committed_children(spark, batches_dir)
    todo = selected
    if committed:
        todo = materialize(selected.join(spark.read.parquet(*committed).select(*state).distinct(), state, "left_anti"))
    # Only the listing comes to the driver, never the lines.
    listed = todo.orderBy("position").select("position", "size_bytes", "path").collect()
    paths = {r.position: r.path for r in listed}
    run = uuid.uuid4().hex[:12]
    for number, some in enumerate(dataset_batches([(r.position, r.size_bytes) for r in listed], batch_size, batch_bytes)):
        batch = todo.where(F.col("position").between(some[0], some[-1]))
        # Literal paths let the scan skip row groups of other files; for many, their range does, and keeps the plan small.
        named = [paths[i] for i in some]
        own = lines.where(F.col("path").isin(named) if len(some) <= SMALL_BATCH else F.col("path").between(min(named), max(named)))
        profile = profile_datasets(own, batch.select("path", "dataset_id"), catalog).drop("dataset_name")
        write_table(profile.join(batch.select(*state), "dataset_id"), f"{batches_dir}/{run}-{number:06d}")
    committed = committed_children(spark, batches_dir)
    if not committed:
        return profile_datasets(lines, selected.limit(0).select("path", "dataset_id"), catalog)
    names = listing.catalog_titles(catalog).select("dataset_id", "dataset_name")
    current = spark.read.parquet(*committed).join(selected.select(*state), state, "left_semi")
    return current.join(names, "dataset_id", "left").select(*CORPUS_COLUMNS)


def dataset_batches(todo: list[tuple], batch_size: int | None, batch_bytes: int) -> list[list]:
    """Consecutive groups of datasets, each within ``batch_size`` datasets and ``batch_bytes``.

    Every batch reads the folder's lines again, so by default the number of datasets in a batch grows with the folder: an
    eighth of them, at least 64.
    """
    if batch_size is None:
        batch_size = max(SMALL_BATCH, -(-len(todo) // MOST_BATCHES))
    groups: list[list] = []
    current: list = []
    size = 0
    for dataset, nbytes in todo:
        if current and (len(current) >= batch_size or size + nbytes > batch_bytes):
            groups.append(current)
            current, size = [], 0
        current.append(dataset)
        size += nbytes
    if current:
        groups.append(current)
    return groups


def profile_upsert_by_dataset(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring a stored corpus profile up to date with the folder.

    The store keeps one version folder per run, each a complete table keyed by
    ``(dataset_id, column_position)`` with the file's ``path`` and
    ``modified_at``.  A run reads the newest committed version, keeps the rows
    of datasets whose file is unchanged, profiles only new and changed
    datasets, drops datasets that are no longer listed, and commits the result
    as the next version.  Titles are attached from the current catalog.
    """
    store = store or job_path(spark, _store_name("profile_store", data_dir))
    files, lines, catalog = _tables(spark, data_dir)
    current = listing.select_datasets(files, ranked=False).select("path", "dataset_id", "modified_at")
    versions = committed_children(spark, f"{store}/versions")
    stored_cols = ["path", "modified_at", *[c for c in CORPUS_COLUMNS if c != "dataset_name"]]
    meta = ["dataset_id", "path", "modified_at"]
    if versions:
        previous = spark.read.parquet(versions[-1])
        kept = previous.join(current.select(*meta), meta, "left_semi")
        changed = current.join(previous.select(*meta).distinct(), meta, "left_anti")
    else:
        kept = None
        changed = current
    fresh = profile_datasets(lines, changed.select("path", "dataset_id"), catalog).drop("dataset_name")
    fresh = fresh.join(changed.select(*meta), "dataset_id").select(*stored_cols)
    merged = fresh if kept is None else kept.select(*stored_cols).unionByName(fresh)
    # One more than the newest number, so that removing old versions can't bring an older one back.
    newest = int(versions[-1].rstrip("/").rpartition("/")[2].partition("-")[0]) if versions else 0
    target = f"{store}/versions/{newest + 1:08d}-{uuid.uuid4().hex[:8]}"
    write_table(merged, target)
    names = listing.catalog_titles(catalog).select("dataset_id", "dataset_name")
    return spark.read.parquet(target).join(names, "dataset_id", "left").select(*CORPUS_COLUMNS)
