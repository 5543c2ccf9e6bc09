"""Streaming jobs: rates, dataset profiles, extract typing and service request profiles.

Each job comes in three parts:

- ``*_state(stream, ...)``: the streaming aggregate whose state Spark keeps, or ``*_entries(stream, ...)``: values
  of rows that are new, for which Spark only keeps the rows' keys
- ``*_current(spark, state_dir, ...)``: the current result, read from the update log
- the job itself, which runs the stream until everything available has been
  processed (the ``availableNow`` trigger) and returns the current result

To keep results current continuously, start the state with
:func:`tablens.streaming.log.start_logged` and a processing-time trigger, and
read ``*_current`` whenever needed.  ``state_dir`` holds the checkpoint and the
update log; rerunning a job with the same ``state_dir`` resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablens.functions import detectors as det
from tablens.functions.readings import measure_reading
from tablens.operators import disparity as D
from tablens.operators import lines as L
from tablens.operators import semantic as S
from tablens.operators.cells import table_cells
from tablens.sources import listing
from tablens.streaming.log import latest_rows, run_logged, total_counts


def _log(state_dir: str) -> str:
    return f"{state_dir}/log"


def _run(state: DataFrame, state_dir: str, counted: Sequence[str] | None = None) -> None:
    run_logged(state, _log(state_dir), f"{state_dir}/checkpoint", counted)


# Graduation rates -------------------------------------------------------------------------


def area_group_rates_state(outcomes: DataFrame) -> DataFrame:
    """School totals per ``(dbn, demographic)``, summed as outcome rows arrive."""
    return D.group_totals(
        outcomes, ["dbn", "demographic"], measure_reading("total_cohort_num"), measure_reading("total_grads_num")
    )


def area_group_rates_current(spark: SparkSession, state_dir: str, locations: DataFrame) -> DataFrame:
    """Rates per postcode and demographic from the current totals and the static directory."""
    current = latest_rows(
        spark, _log(state_dir), ["dbn", "demographic"], "dbn string, demographic string, total_cohort double, total_grad double"
    )
    located = locations.where(F.col("postcode").isNotNull()).select("dbn", "postcode")
    joined = current.join(located, "dbn").where(F.col("total_cohort").isNotNull() & F.col("total_grad").isNotNull())
    return D.area_group_rates(joined, "postcode", "demographic").select(
        "postcode", "demographic", "total_cohort", "total_grad", "grad_per"
    )


def area_group_rates(spark: SparkSession, outcomes: DataFrame, locations: DataFrame, state_dir: str) -> DataFrame:
    """Graduation rates per postcode and demographic as outcome rows arrive."""
    _run(area_group_rates_state(outcomes), state_dir)
    return area_group_rates_current(spark, state_dir, locations)


# Dataset profiles ---------------------------------------------------------------------------

_LINE_KEYS = ["dataset_id", "kind", "k", "value"]


def dataset_profiles_entries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per dataset: header names (``h``), data lines (``n``) and non-empty values at each field
    position (``d``), with copies of a ``(path, line_no)`` dropped across batches."""
    datasets = listing.dataset_candidates(files).select("path", "dataset_id")
    kept = lines.join(datasets, "path").dropDuplicates(["path", "line_no"])
    fields = F.split(F.col("line"), L.SEP, -1)
    header_entries = F.transform(fields, lambda x, i: F.struct(F.lit("h").alias("kind"), (i + 1).alias("k"), x.alias("value")))
    data_entries = F.concat(
        F.array(F.struct(F.lit("n").alias("kind"), F.lit(0).alias("k"), F.lit(None).cast("string").alias("value"))),
        F.filter(
            F.transform(fields, lambda x, i: F.struct(F.lit("d").alias("kind"), (i + 1).alias("k"), x.alias("value"))),
            lambda e: e["value"] != "",
        ),
    )
    return kept.select("dataset_id", F.inline(F.when(F.col("line_no") == 0, header_entries).otherwise(data_entries)))


def dataset_profiles_current(spark: SparkSession, state_dir: str) -> DataFrame:
    """Fill and exact distinct counts per dataset column; data lines that arrived before their
    header are matched to it here, and fields beyond the header are ignored."""
    current = total_counts(spark, _log(state_dir), _LINE_KEYS, "dataset_id string, kind string, k int, value string, n long")
    header = current.where("kind = 'h'").select("dataset_id", F.col("k").alias("column_position"), F.col("value").alias("column_name"))
    n_lines = current.where("kind = 'n'").groupBy("dataset_id").agg(F.sum("n").alias("n_lines"))
    values = (
        current.where("kind = 'd'")
        .groupBy("dataset_id", F.col("k").alias("column_position"))
        .agg(F.sum("n").alias("non_empty"), F.count(F.lit(1)).alias("distinct"))
    )
    out = header.join(n_lines, "dataset_id", "left").join(values, ["dataset_id", "column_position"], "left")
    zero = F.lit(0).cast("bigint")
    non_empty = F.coalesce("non_empty", zero)
    return out.select(
        "dataset_id",
        F.col("column_position").cast("int").alias("column_position"),
        "column_name",
        non_empty.alias("number_non_empty_cells"),
        (F.coalesce("n_lines", zero) - non_empty).alias("number_empty_cells"),
        F.coalesce("distinct", zero).alias("number_distinct_values"),
    )


def dataset_profiles(spark: SparkSession, lines: DataFrame, files: DataFrame, state_dir: str) -> DataFrame:
    """Fill and exact distinct counts per dataset column as lines arrive."""
    _run(dataset_profiles_entries(lines, files), state_dir, _LINE_KEYS)
    return dataset_profiles_current(spark, state_dir)


# Extract typing -----------------------------------------------------------------------------


def extract_detector_state(extracts: DataFrame, detectors: Sequence[det.Detector]) -> DataFrame:
    """Non-NULL cells and detector matches per extract, counted as cells arrive."""
    return S.detector_aggregates(extracts.select("file_name", "value"), ["file_name"], detectors)


def extract_detector_current(spark: SparkSession, state_dir: str, detectors: Sequence[det.Detector]) -> DataFrame:
    """The current detector counts above 0 per extract."""
    schema = "file_name string, non_null long, " + ", ".join(f"_d{i} long" for i in range(len(detectors)))
    current = latest_rows(spark, _log(state_dir), ["file_name"], schema)
    rows = F.array(
        *[F.struct(F.lit(d.semantic_type).alias("semantic_type"), F.col(f"_d{i}").alias("match_count")) for i, d in enumerate(detectors)]
    )
    return current.select("file_name", F.inline(rows)).where(F.col("match_count") > 0)


def extract_detector_counts(
    spark: SparkSession, extracts: DataFrame, state_dir: str, detectors: Sequence[det.Detector] | None = None
) -> DataFrame:
    """Detector counts per extract as cells arrive; returns the counts above 0."""
    detectors = list(detectors or det.registered_detectors())
    _run(extract_detector_state(extracts, detectors), state_dir)
    return extract_detector_current(spark, state_dir, detectors)


# Service request profile --------------------------------------------------------------------

_VALUE_KEYS = ["column_position", "column_name", "value"]


def request_profile_entries(requests: DataFrame, key: str = "unique_key") -> DataFrame:
    """The values of each column (load time excluded) over distinct request ids.

    Copies of a request id count once however late they arrive; no row is
    dropped for lateness, so the de-duplication state keeps every id.
    """
    columns = [c for c in requests.columns if c != "loaded_at"]
    return table_cells(requests.dropDuplicates([key]), columns).select(*_VALUE_KEYS)


def request_profile_current(spark: SparkSession, state_dir: str) -> DataFrame:
    """Fill and exact distinct counts of every column from the current value counts."""
    current = total_counts(spark, _log(state_dir), _VALUE_KEYS, "column_position int, column_name string, value string, n long")
    per = current.groupBy("column_position", "column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("number_non_empty_cells"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("number_empty_cells"),
        F.count("value").alias("number_distinct_values"),
    )
    return per.select("column_name", "number_non_empty_cells", "number_empty_cells", "number_distinct_values")


def request_profile(spark: SparkSession, requests: DataFrame, state_dir: str, key: str = "unique_key") -> DataFrame:
    """Fill and exact distinct counts of every column over distinct requests, as rows load."""
    _run(request_profile_entries(requests, key), state_dir, _VALUE_KEYS)
    return request_profile_current(spark, state_dir)
