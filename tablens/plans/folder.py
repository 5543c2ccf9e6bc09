"""The corpus jobs on a folder of files instead of tables.

``profile_folder`` lists the folder, reads every line of every file and the
catalog, and runs the same corpus profile as :func:`tablens.plans.corpus.profile_corpus`;
``semantic_profile_folder`` types the single-column extract files named in a manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablens.functions import detectors as det
from tablens.plans.corpus import profile_datasets, profile_records
from tablens.plans.semantic import extract_profile
from tablens.sinks import write_json_lines
from tablens.sources import extracts as X
from tablens.sources import files, listing
from tablens.workspace import materialize, scratch_path


def profile_folder(
    spark: SparkSession,
    folder: str,
    catalog_path: str | None = None,
    skip: Sequence[str] = (),
    n: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Generic profile of the gzipped files of ``folder`` (smallest first, minus ``skip``, up to
    ``n``), with titles from a headerless catalog; writes one JSON line per dataset."""
    listed = files.list_folder(spark, folder)
    lines = files.read_lines(spark, folder, "*.gz")
    catalog = (
        files.read_catalog(spark, catalog_path)
        if catalog_path
        else spark.createDataFrame([], "dataset_id string, title string")
    )
    selected = listing.select_datasets(listed, skip, n, ranked=False).select("path", "dataset_id")
    profile = materialize(profile_datasets(lines, selected, catalog))
    write_json_lines(profile_records(profile), output_dir or scratch_path(spark, "profile_folder"))
    return profile


def semantic_profile_folder(
    spark: SparkSession, folder: str, manifest_path: str, n: int | None = None
) -> DataFrame:
    """Semantic profile of the extract files of ``folder`` named in the manifest file."""
    manifest = files.read_lines(spark, manifest_path)
    extracts = files.read_extracts(spark, folder)
    chosen = X.profiled_extracts(manifest.select("line_no", "line"), extracts, n)
    return extract_profile(X.cells_of(extracts, chosen), det.registered_detectors())

