"""Graduation-rate disparity between demographic groups per postcode.

Inputs are ``grad_outcomes`` (one row per school, cohort and demographic, with
counts as text) and ``school_locations`` (the school directory with postcodes).

- totals: cohort size and graduates summed per school and demographic
- joined: totals with the school's postcode (schools without postcode and
  missing totals dropped; a school listed twice counts twice)
- rates: graduates / cohort per postcode and demographic
- A: one rate column per listed group; B: the six pairwise gaps;
  C: the widest gap and its pair; the tally of winning pairs
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablens.functions.readings import REAL_FORM, measure_reading
from tablens.operators import disparity as D
from tablens.sinks import write_csv, write_table
from tablens.sources.files import read_delimited
from tablens.sources.tables import read_table
from tablens.workspace import materialize, scratch_path

# The four listed demographic groups, in pair order, with the initials used in pair names.
GROUPS: list[tuple[str, str]] = [("Asian", "A"), ("White", "W"), ("Black", "B"), ("Hispanic", "H")]


def rate_columns(groups: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """``(group value, rate column)`` of each listed group, e.g. ``("Asian", "Asian_per")``."""
    return [(value, f"{value}_per") for value, _ in groups]


def entity_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sizes and graduates summed per school (dbn) and demographic, exact keys."""
    return _entity_totals(read_table(spark, data_dir, "grad_outcomes"))


def _entity_totals(outcomes: DataFrame) -> DataFrame:
    return D.group_totals(
        outcomes,
        ["dbn", "demographic"],
        measure_reading("total_cohort_num"),
        measure_reading("total_grads_num"),
    )


def join_entity_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group totals with each listing's postcode; schools without postcode and missing totals dropped."""
    return _totals_by_area(read_table(spark, data_dir, "grad_outcomes"), read_table(spark, data_dir, "school_locations"))


def _totals_by_area(outcomes: DataFrame, locations: DataFrame) -> DataFrame:
    located = locations.where(F.col("postcode").isNotNull()).select("dbn", "postcode")
    joined = _entity_totals(outcomes).join(located, "dbn")
    return joined.where(F.col("total_cohort").isNotNull() & F.col("total_grad").isNotNull()).select(
        "postcode", "dbn", "demographic", "total_cohort", "total_grad"
    )


def area_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduation rate per postcode and demographic (all demographics kept)."""
    return D.area_group_rates(join_entity_area(spark, data_dir), "postcode", "demographic").select(
        "postcode", "demographic", "total_cohort", "total_grad", "grad_per"
    )


def pivot_group_rates(
    spark: SparkSession, data_dir: str, groups: Sequence[tuple[str, str]] = tuple(GROUPS)
) -> DataFrame:
    """Result A: one row per postcode with the rate of each listed group."""
    return D.pivot_rates(area_group_rates(spark, data_dir), "postcode", "demographic", "grad_per", rate_columns(groups))


def gaps_from_rates(rates_a: DataFrame, groups: Sequence[tuple[str, str]]) -> DataFrame:
    """Result B from result A."""
    return D.pairwise_gaps(
        rates_a, "postcode", [c for _, c in rate_columns(groups)], [label for _, label in groups]
    )


def pair_names(groups: Sequence[tuple[str, str]]) -> list[str]:
    """Names of the gap columns in pair order, e.g. ``A_W``."""
    return [name for _, _, name in D.gap_pairs([label for _, label in groups])]


def pairwise_gaps(spark: SparkSession, data_dir: str, groups: Sequence[tuple[str, str]] = tuple(GROUPS)) -> DataFrame:
    """Result B: the absolute rate gap of each pair of listed groups per postcode."""
    return gaps_from_rates(pivot_group_rates(spark, data_dir, groups), groups)


def max_gap_pair(spark: SparkSession, data_dir: str, groups: Sequence[tuple[str, str]] = tuple(GROUPS)) -> DataFrame:
    """Result C: the widest gap per postcode and the first pair in list order that has it."""
    return D.widest_gap(pairwise_gaps(spark, data_dir, groups), "postcode", pair_names(groups))


def max_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widest of the pairwise gaps per postcode."""
    return max_gap_pair(spark, data_dir).select("postcode", "g_per")


def gap_pair_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many postcodes each pair wins, postcodes without a winner under NULL."""
    return D.pair_tally(max_gap_pair(spark, data_dir))


def top_disparity_postcodes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` postcodes with the widest gap, ranked, with the responsible pair."""
    return D.top_gaps(max_gap_pair(spark, data_dir), "postcode", k)


def disparity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups: Sequence[tuple[str, str]] = tuple(GROUPS),
) -> DataFrame:
    """The whole analysis: writes A, B, C (widest gap descending, NULLs last, then postcode) as
    headerless CSV and the pair tally, and returns C.

    Rates A are computed once and checkpointed to the shared checkpoint folder,
    so B, C and the tally read them instead of recomputing the joins.
    """
    return _write_report(pivot_group_rates(spark, data_dir, groups), output_dir or scratch_path(spark, "disparity_report"), groups)


def disparity_report_of_files(
    spark: SparkSession,
    outcomes_file: str,
    locations_file: str,
    output_dir: str,
    groups: Sequence[tuple[str, str]] = tuple(GROUPS),
    quoted: bool = False,
) -> DataFrame:
    """:func:`disparity_report` of the two tab-separated exports as delivered, plain or gzipped.

    Columns are found by their header, in any case and order.  The outcomes need ``DBN``, ``Demographic``,
    ``Total Cohort Num`` and ``Total Grads Num``, the locations ``dbn`` and ``postcode``; a postcode that isn't a whole number
    counts as missing.  With ``quoted``, fields in double quotes can hold tabs, quotes and line breaks.
    """
    outcomes = _picked(
        read_delimited(spark, outcomes_file, quoted=quoted),
        {"dbn": "dbn", "demographic": "demographic", "total cohort num": "total_cohort_num", "total grads num": "total_grads_num"},
    )
    locations = _picked(read_delimited(spark, locations_file, quoted=quoted), {"dbn": "dbn", "postcode": "postcode"})
    locations = locations.withColumn("postcode", F.col("postcode").try_cast("int"))
    rates = D.area_group_rates(_totals_by_area(outcomes, locations), "postcode", "demographic")
    return _write_report(D.pivot_rates(rates, "postcode", "demographic", "grad_per", rate_columns(groups)), output_dir, groups)


def _picked(table: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns whose headers are ``names`` in any case, renamed."""
    found = {c.lower(): c for c in reversed(table.columns)}
    return table.select(*[F.col(f"`{found[header]}`").alias(name) for header, name in names.items()])


def read_result(spark: SparkSession, path: str, name: str, groups: Sequence[tuple[str, str]] = tuple(GROUPS)) -> DataFrame:
    """The rates ``A``, gaps ``B`` or widest gaps ``C`` that a disparity report wrote, their columns named by position."""
    numbers = {"A": [c for _, c in rate_columns(groups)], "B": pair_names(groups), "C": ["g_per"]}[name]
    schema = ["postcode int", *[f"{c} double" for c in numbers], *["grp string"] * (name == "C")]
    return spark.read.schema(", ".join(schema)).csv(path)


def disparity_results_of_files(
    spark: SparkSession, outcomes_file: str, locations_file: str, output_dir: str, quoted: bool = True
) -> DataFrame:
    """Write the report of two delivered files, and return its rates, gaps and widest gaps as saved, one row per postcode."""
    disparity_report_of_files(spark, outcomes_file, locations_file, output_dir, quoted=quoted)
    rates_a, gaps_b, widest_c = (read_result(spark, f"{output_dir.rstrip('/')}/{name}", name) for name in "ABC")
    return rates_a.join(gaps_b, "postcode").join(widest_c, "postcode")


def _write_report(rates: DataFrame, out: str, groups: Sequence[tuple[str, str]]) -> DataFrame:
    rates_a = materialize(rates)
    gaps_b = gaps_from_rates(rates_a, groups)
    widest_c = D.widest_gap(gaps_b, "postcode", pair_names(groups))
    write_csv(rates_a.orderBy("postcode"), f"{out}/A")
    write_csv(gaps_b.orderBy("postcode"), f"{out}/B")
    write_csv(widest_c.orderBy(F.desc_nulls_last("g_per"), F.asc("postcode")), f"{out}/C")
    write_csv(D.pair_tally(widest_c).orderBy(F.desc("n_postcodes"), F.asc_nulls_last("grp")), f"{out}/tally")
    return widest_c


# The two gender groups of the outcomes, with the initials used in pair names.
GENDERS: list[tuple[str, str]] = [("Female", "F"), ("Male", "M")]


def gender_gap_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graduation-rate gap between female and male students per postcode (pair ``F_M``)."""
    return max_gap_pair(spark, data_dir, GENDERS)


def disparity_by_cohort(
    spark: SparkSession, data_dir: str, groups: Sequence[tuple[str, str]] = tuple(GROUPS)
) -> DataFrame:
    """The widest gap between the listed groups per postcode and cohort year, and its pair.

    Totals are kept per school, demographic and cohort, so a gap compares
    students who graduated in the same cohort.
    """
    outcomes = read_table(spark, data_dir, "grad_outcomes")
    totals = D.group_totals(
        outcomes,
        ["dbn", "demographic", "cohort"],
        measure_reading("total_cohort_num"),
        measure_reading("total_grads_num"),
    )
    locations = read_table(spark, data_dir, "school_locations").where(F.col("postcode").isNotNull())
    joined = totals.join(locations.select("dbn", "postcode"), "dbn").where(
        F.col("total_cohort").isNotNull() & F.col("total_grad").isNotNull()
    )
    area = ["postcode", "cohort"]
    rates = D.area_group_rates(joined, area, "demographic")
    pivoted = D.pivot_rates(rates, area, "demographic", "grad_per", rate_columns(groups))
    gaps = D.pairwise_gaps(pivoted, area, [c for _, c in rate_columns(groups)], [label for _, label in groups])
    return D.widest_gap(gaps, area, pair_names(groups))


def validate_outcome_measures(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Outcome rows whose counts are present but not numbers (``s``, ``1,204``), grouped with their
    repeats, with flags saying which count failed; written to a quarantine table."""
    outcomes = read_table(spark, data_dir, "grad_outcomes")
    # The notation counts: 1e999 is a number, if too large a one to compute with.
    bad_cohort, bad_grads = (F.col(c).isNotNull() & ~F.trim(c).rlike(REAL_FORM) for c in ("total_cohort_num", "total_grads_num"))
    cols = outcomes.columns
    flagged = (
        outcomes.where(bad_cohort | bad_grads)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(*cols, bad_cohort.alias("bad_cohort"), bad_grads.alias("bad_grads"), "row_count")
    )
    out = quarantine_dir or scratch_path(spark, "outcome_quarantine")
    write_table(flagged, out)
    return spark.read.parquet(out)


def school_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools listed more than once in the directory, with their distinct postcodes."""
    locations = read_table(spark, data_dir, "school_locations")
    return (
        locations.groupBy("dbn")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("postcode").alias("n_postcodes"),
            F.sort_array(F.collect_set("postcode")).alias("postcodes"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("conflict", F.col("n_postcodes") > 1)
    )


# Boroughs of service requests in pair order, with the initials used in pair names.
BOROUGHS: list[tuple[str, str]] = [
    ("MANHATTAN", "M"),
    ("BROOKLYN", "K"),
    ("QUEENS", "Q"),
    ("BRONX", "X"),
    ("STATEN ISLAND", "S"),
]


def request_closure_disparity(
    spark: SparkSession, data_dir: str, groups: Sequence[tuple[str, str]] = tuple(BOROUGHS)
) -> DataFrame:
    """Closure rate of service requests by borough per five-digit zip code, and the pair of
    boroughs whose rates differ most."""
    requests = read_table(spark, data_dir, "service_requests").select(
        "unique_key", "incident_zip", "borough", "status"
    )
    # Copies of a request are equal, so those left out needn't be compared.
    rows = requests.where(F.col("incident_zip").rlike(r"^[0-9]{5}\z")).dropDuplicates(["unique_key"])
    facts = rows.select(
        F.col("incident_zip").alias("area"),
        F.upper(F.trim("borough")).alias("grp_value"),
        F.lit(1.0).alias("den"),
        F.when(F.lower(F.trim("status")) == "closed", 1.0).otherwise(0.0).alias("num"),
    ).where(F.col("grp_value").isin([v for v, _ in groups]))
    rates = (
        facts.groupBy("area", "grp_value")
        .agg(F.sum("den").alias("den"), F.sum("num").alias("num"))
        .withColumn("rate", F.try_divide(F.col("num"), F.col("den")))
    )
    names = [(v, f"r_{label}") for v, label in groups]
    pivoted = D.pivot_rates(rates, "area", "grp_value", "rate", names)
    labels = [label for _, label in groups]
    gaps = D.pairwise_gaps(pivoted, "area", [c for _, c in names], labels)
    return D.widest_gap(gaps, "area", [n for _, _, n in D.gap_pairs(labels)])
