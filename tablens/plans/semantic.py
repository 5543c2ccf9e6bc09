"""Semantic profiling: what the cells of a column mean.

The main input is ``column_extracts`` (one row per cell of single-column
extracts) with the ``extract_manifest`` that lists which extracts to type.
The same detectors, name rules and fallback also type every column of a wide
table (``service_requests``) and every column of the datasets of a folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablens.functions import detectors as det
from tablens.operators import semantic as S
from tablens.operators.cells import column_list, table_cells
from tablens.operators.sampling import adaptive_sample
from tablens.plans.corpus import folder_corpus
from tablens.sinks import write_json_lines, write_table
from tablens.sources import extracts as X
from tablens.sources.tables import read_table
from tablens.workspace import materialize, scratch_path

EXTRACT_KEYS = ["file_name"]


def _count_entry(detector: det.Detector, i: int):
    """``(semantic_type, match_count)`` of the ``i``-th detector of an aggregate row."""
    return F.struct(F.lit(detector.semantic_type).alias("semantic_type"), F.col(f"_d{i}").alias("match_count"))


def _extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_extracts").select("file_name", "value")


def extract_counts(spark: SparkSession, data_dir: str, detectors: Sequence[det.Detector]) -> DataFrame:
    """Match counts of the given detectors per extract, zero counts included."""
    counts = S.detector_counts(_extracts(spark, data_dir), EXTRACT_KEYS, detectors)
    return counts.select("file_name", "semantic_type", "match_count")


def format_detector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: cells matching zip code, phone, coordinate pair, website, building class, middle initial."""
    return extract_counts(spark, data_dir, det.format_detectors())


def keyword_detector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: cells whose lower-cased text contains a keyword of each keyword detector."""
    return extract_counts(spark, data_dir, det.keyword_detectors())


def vocabulary_detector_counts(spark: SparkSession, data_dir: str, **lists: Sequence[str]) -> DataFrame:
    """Per extract: cells equal to an entry of each vocabulary (lists replaceable by name)."""
    return extract_counts(spark, data_dir, det.vocabulary_detectors(**lists))


def dormant_detector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: cells matching the latitude, longitude and street address detectors,
    which are defined but not part of the default registry."""
    return extract_counts(spark, data_dir, det.dormant_detectors())


def scan_column_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered manifest entries with dataset, column, delivery status and cell count."""
    return X.scan_column_manifest(read_table(spark, data_dir, "extract_manifest"), _extracts(spark, data_dir))


def label_from_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts recognised by their column names: person names, vehicle body types, vehicle type codes."""
    counts = _extracts(spark, data_dir).groupBy("file_name").agg(F.count("value").alias("non_null"))
    named = counts.withColumn("column_name", X.extract_column_name(F.col("file_name")))
    return S.name_labels(named, ["file_name", "column_name"], "column_name").select("file_name", "semantic_type", "count")


def sample_adaptive(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The screening sample of each extract: a seeded share of its cells (10 % above 1,000 cells,
    else 90 %), at most 100."""
    return adaptive_sample(_extracts(spark, data_dir), EXTRACT_KEYS, seed=seed)


def screened_aggregates(extracts: DataFrame, detectors: Sequence[det.Detector], seed: int = 0) -> DataFrame:
    """Detector aggregates (``file_name, non_null, _d0, ...``) counted only for the detectors that
    hit the extract's screening sample; the others count 0.

    The sample's hits become one flag per detector and extract; the flags are
    joined onto the cells so that the full count evaluates a detector's rule
    only where the sample found it.
    """
    sample = adaptive_sample(extracts, EXTRACT_KEYS, seed=seed)
    hits = S.detector_aggregates(sample, EXTRACT_KEYS, detectors)
    flags = hits.select("file_name", *[(F.col(f"_d{i}") > 0).alias(f"_f{i}") for i in range(len(detectors))])
    gated = extracts.join(flags, "file_name", "inner")
    gate = [F.col(f"_f{i}") for i in range(len(detectors))]
    return S.detector_aggregates(gated, EXTRACT_KEYS + [f"_f{i}" for i in range(len(detectors))], detectors, gate)


def screened_counts(extracts: DataFrame, detectors: Sequence[det.Detector], seed: int = 0) -> DataFrame:
    """Counts over whole extracts of the detectors that hit the extract's sample."""
    full = screened_aggregates(extracts, detectors, seed)
    rows = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"_f{i}"), _count_entry(d, i))
                for i, d in enumerate(detectors)
            ]
        )
    )
    return full.select("file_name", F.inline(rows))


def semantic_candidates_screened(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Screened profile: detectors are tried on the sample first and counted on the whole extract
    only when they hit it."""
    return screened_counts(_extracts(spark, data_dir), det.registered_detectors(), seed)


def extract_profile(extracts: DataFrame, detectors: Sequence[det.Detector]) -> DataFrame:
    """Semantic profile rows of every extract in ``extracts`` (``file_name, value``)."""
    agg = S.detector_aggregates(extracts, EXTRACT_KEYS, detectors)
    agg = agg.withColumn("column_name", X.extract_column_name(F.col("file_name")))
    prof = S.reported_types(agg, ["file_name", "column_name"], "column_name", detectors)
    return prof.select(
        "file_name",
        X.extract_dataset_id(F.col("file_name")).alias("dataset_id"),
        "column_name",
        *S.PROFILE_FIELDS,
    )


def semantic_profile_corpus(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Semantic profile of the delivered extracts named in the manifest (the first ``n``).

    Writes one JSON line per extract (``dataset_id, column_name, semantic_types``)
    with overwrite semantics, and a report of listed extracts that were not
    delivered; returns the flat profile rows.
    """
    out = output_dir or scratch_path(spark, "semantic_profile_corpus")
    manifest = read_table(spark, data_dir, "extract_manifest")
    extracts = _extracts(spark, data_dir)
    scanned = X.scan_column_manifest(manifest, extracts)
    write_table(scanned.where(~F.col("delivered")), f"{out}/not_delivered")
    chosen = X.delivered_extracts(scanned, n)
    profile = extract_profile(X.cells_of(extracts, chosen), det.registered_detectors())
    # Extracts whose cells are all NULL still get a row: the aggregate sees them as groups.
    profile = materialize(profile)
    write_json_lines(profile_json_records(profile), f"{out}/profiles")
    return profile


def profile_json_records(profile: DataFrame) -> DataFrame:
    """One record per extract: ``file_name, dataset_id, column_name, semantic_types[]`` in order.

    A record holds at most one entry per detector and name rule.
    """
    return profile.groupBy("file_name", "dataset_id", "column_name").agg(
        F.array_sort(F.collect_list(F.struct(*S.PROFILE_FIELDS))).alias("semantic_types")
    )


def label_other_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled extracts that no detector or name rule recognises, labelled with their column name."""
    manifest = read_table(spark, data_dir, "extract_manifest")
    extracts = _extracts(spark, data_dir)
    chosen = X.profiled_extracts(manifest, extracts)
    profile = extract_profile(X.cells_of(extracts, chosen), det.registered_detectors())
    return profile.where(F.col("semantic_type") == "other").select("file_name", "label", "count")


def semantic_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semantic type across the profiled extracts: columns, total count, dominant columns."""
    manifest = read_table(spark, data_dir, "extract_manifest")
    extracts = _extracts(spark, data_dir)
    chosen = X.profiled_extracts(manifest, extracts)
    profile = extract_profile(X.cells_of(extracts, chosen), det.registered_detectors())
    return S.type_summary(profile, ["file_name"])


def semantic_type_conflicts(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """Extracts where two or more registered detectors each match at least ``share`` of the
    non-NULL cells: ``file_name, semantic_type, match_count, non_null``.

    Such overlaps point at rules that are too broad (keywords match inside words,
    so ``street_name`` also fires on many agency names).
    """
    detectors = det.registered_detectors()
    agg = S.detector_aggregates(_extracts(spark, data_dir), EXTRACT_KEYS, detectors)
    rows = F.array(
        *[_count_entry(d, i) for i, d in enumerate(detectors)]
    )
    strong = agg.select("file_name", "non_null", F.inline(rows)).where(
        (F.col("non_null") > 0) & (F.col("match_count") >= F.lit(share) * F.col("non_null"))
    )
    # At most one row per registered detector and extract: the window groups are bounded.
    n_strong = F.count(F.lit(1)).over(Window.partitionBy("file_name"))
    return strong.withColumn("_n", n_strong).where(F.col("_n") >= 2).select(
        "file_name", "semantic_type", "match_count", "non_null"
    )


def semantic_profile_table(spark: SparkSession, data_dir: str, table: str = "service_requests") -> DataFrame:
    """Semantic profile of every column of a wide table (service requests without id and load time)."""
    df = read_table(spark, data_dir, table)
    columns = [c for c in df.columns if c not in ("unique_key", "loaded_at")]
    cells = table_cells(df, columns)
    prof = _column_profile(column_list(spark, columns), cells, ["column_position", "column_name"])
    return prof.select("column_name", *S.PROFILE_FIELDS)


def semantic_profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic profile of every column of every dataset in the folder, from the parsed lines."""
    corpus = folder_corpus(spark, data_dir)
    keys = ["dataset_id", "column_position", "column_name"]
    return _column_profile(corpus.columns, corpus.cells, keys).select(*keys, *S.PROFILE_FIELDS)


def _column_profile(columns: DataFrame, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semantic profile of all ``columns``; those without any cell are ``other`` with count 0."""
    detectors = det.registered_detectors()
    counts = columns.select(*keys).join(S.detector_aggregates(cells, keys, detectors), list(keys), "left")
    return S.reported_types(counts.fillna(0), keys, "column_name", detectors)
