"""Map layers: postcode boundaries joined to disparity results and request counts.

The boundary table is small and fixed in size (one row per postcode shape),
while the results it is joined to have one row per postcode; both joins are
left joins from the boundaries, broadcast at run time when the results are small.  Each layer has its
own rule for missing values:

- rates: NULL becomes 0 after the join, so unmatched boundaries read 0
- gaps: NULL becomes 0 before the join, so unmatched boundaries stay NULL
- widest gap: no filling
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablens.functions.geo import project_polygons
from tablens.functions.readings import real_reading
from tablens.operators import disparity as D
from tablens.operators.spatial import points_in_polygons
from tablens.plans import disparity as dp
from tablens.sinks import write_table
from tablens.sources import boundaries as B
from tablens.sources.tables import read_table
from tablens.workspace import materialize, scratch_path

RATE_COLUMNS = [c for _, c in dp.rate_columns(dp.GROUPS)]
GAP_COLUMNS = dp.pair_names(dp.GROUPS)


def _features(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    valid, rejected = B.scan_boundaries(read_table(spark, data_dir, "zip_boundaries"))
    if rejected_dir is not None:
        write_table(rejected, rejected_dir)
    return valid


def scan_boundaries(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Valid boundary features with integer postcodes and normalised polygons; invalid ones are
    written aside."""
    valid = _features(spark, data_dir, rejected_dir or scratch_path(spark, "rejected_boundaries"))
    return valid.select("feature_no", "postcode", "geometry_type", "borough", "polygons")


def project_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary polygons reprojected to World Mercator metres."""
    return _features(spark, data_dir).select("feature_no", "postcode", project_polygons(F.col("polygons")).alias("polygons"))


def filled_rates() -> list[Column]:
    """The rate columns with missing values, also those of unmatched boundaries, read as 0."""
    return [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in RATE_COLUMNS]


def filled_gaps(gaps_b: DataFrame) -> DataFrame:
    """Gaps by postcode with missing values read as 0."""
    return gaps_b.select("postcode", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in GAP_COLUMNS])


def rates_layer(features: DataFrame, rates_a: DataFrame) -> DataFrame:
    joined = features.select("feature_no", "postcode").join(rates_a, "postcode", "left")
    return joined.select("feature_no", "postcode", *filled_rates())


def gaps_layer(features: DataFrame, gaps_b: DataFrame) -> DataFrame:
    return features.select("feature_no", "postcode").join(filled_gaps(gaps_b), "postcode", "left").select(
        "feature_no", "postcode", *GAP_COLUMNS
    )


def max_gap_layer(features: DataFrame, widest_c: DataFrame) -> DataFrame:
    return features.select("feature_no", "postcode").join(widest_c, "postcode", "left").select(
        "feature_no", "postcode", "g_per", "grp"
    )


def join_boundary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid boundary with its postcode's four group rates; missing values read 0."""
    return rates_layer(_features(spark, data_dir), dp.pivot_group_rates(spark, data_dir))


def join_boundary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid boundary with its postcode's six gaps (0 for missing gaps of matched postcodes)."""
    return gaps_layer(_features(spark, data_dir), dp.pairwise_gaps(spark, data_dir))


def join_boundary_max_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid boundary with its postcode's widest gap and pair, unfilled."""
    return max_gap_layer(_features(spark, data_dir), dp.max_gap_pair(spark, data_dir))


def boundary_map_layers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All map layers in one table, written once: projected shapes, rates, gaps and widest gap.

    Rates A are written first, so that the three results share one computation of the joins; the
    features are parsed once and joined once to all results.
    """
    rates_a = materialize(dp.pivot_group_rates(spark, data_dir))
    return _write_layers(_features(spark, data_dir), rates_a, output_dir or scratch_path(spark, "boundary_map_layers"))


def map_layers_of_files(
    spark: SparkSession, boundary_file: str, rates_dir: str, output_dir: str, one_per_line: bool = False
) -> DataFrame:
    """:func:`boundary_map_layers` of a GeoJSON file and the rates that a disparity report wrote (its folder ``A``).

    The file is a ``FeatureCollection``, or with ``one_per_line`` has one feature per line.
    Features that aren't valid are left out.
    """
    read = B.read_feature_lines if one_per_line else B.read_feature_collection
    valid, _ = B.scan_boundaries(read(spark, boundary_file))
    return _write_layers(valid, dp.read_result(spark, rates_dir, "A"), output_dir)


def map_layers_of_report(spark: SparkSession, boundary_file: str, report_dir: str, output_dir: str) -> DataFrame:
    """The map table of a GeoJSON ``FeatureCollection`` and the results A, B and C of a disparity report, as saved.

    One row per valid feature; ``position`` is its 1-based place in the file.
    """
    valid, _ = B.scan_boundaries(B.read_feature_collection(spark, boundary_file))
    results = [dp.read_result(spark, f"{report_dir.rstrip('/')}/{name}", name) for name in "ABC"]
    layers = _layers(valid, *results)
    write_table(layers.select((F.col("feature_no") + 1).cast("int").alias("position"), *layers.columns[1:-1]), output_dir)
    return spark.read.parquet(output_dir)


def _write_layers(features: DataFrame, rates_a: DataFrame, out: str) -> DataFrame:
    gaps_b = dp.gaps_from_rates(rates_a, dp.GROUPS)
    write_table(_layers(features, rates_a, gaps_b, D.widest_gap(gaps_b, "postcode", GAP_COLUMNS)), out)
    return features.sparkSession.read.parquet(out)


def _layers(features: DataFrame, rates_a: DataFrame, gaps_b: DataFrame, widest_c: DataFrame) -> DataFrame:
    shapes = features.select("feature_no", "postcode", project_polygons(F.col("polygons")).alias("polygons"))
    results = rates_a.join(filled_gaps(gaps_b), "postcode").join(widest_c, "postcode")
    return shapes.join(results, "postcode", "left").select(*shapes.columns, *filled_rates(), *GAP_COLUMNS, "g_per", "grp")


def request_counts_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct service requests per boundary postcode (ZIP+4 counted by its first five digits)."""
    requests = read_table(spark, data_dir, "service_requests").select("unique_key", "incident_zip")
    counts = (
        requests.select("unique_key", stated_postcode("incident_zip").alias("postcode"))
        .where(F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(F.count_distinct("unique_key").alias("n_requests"))
    )
    joined = _features(spark, data_dir).select("feature_no", "postcode").join(counts, "postcode", "left")
    return joined.select("feature_no", "postcode", F.coalesce("n_requests", F.lit(0).cast("bigint")).alias("n_requests"))


def stated_postcode(text: str) -> Column:
    """The first five characters of a trimmed zip code if they are digits, as an integer."""
    head = F.substring(F.trim(text), 1, 5)
    return F.when(head.rlike(r"^[0-9]{5}\z"), head.cast("int"))


def requests_within_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct service requests located in each boundary, and how many of them state its postcode or none."""
    requests = read_table(spark, data_dir, "service_requests").select(
        "unique_key", stated_postcode("incident_zip").alias("stated"), real_reading("longitude").alias("x"), real_reading("latitude").alias("y")
    )
    features = materialize(_features(spark, data_dir).select("feature_no", "postcode", "polygons"), "boundaries")
    located = points_in_polygons(requests, features, "x", "y")
    # Copies of a request, and requests in two polygons of one boundary, count once.
    once = located.groupBy("feature_no", "postcode", "unique_key").agg(F.min("stated").alias("stated"))
    counts = once.groupBy("feature_no").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("stated") == F.col("postcode")).alias("n_same_postcode"),
        F.count_if(F.col("stated").isNull()).alias("n_without_postcode"),
    )
    return features.select("feature_no", "postcode").join(counts, "feature_no", "left").fillna(0, counts.columns[1:])
