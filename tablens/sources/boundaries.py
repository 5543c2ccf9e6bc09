"""Postcode boundary features given as GeoJSON ``Feature`` texts, one per row.

A feature is valid when its text is JSON with a ``Polygon`` or
``MultiPolygon`` geometry.  Its id is the postcode, written as a JSON number or
as a string of digits.  Geometries are normalised to a list of polygons, each a
list of rings of ``[longitude, latitude]`` points, in written order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLYGONS = "array<array<array<array<double>>>>"
#: Texts with single quotes or NaN aren't JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FEATURE = (
    "type: string, id: string, properties: struct<borough: string>, "
    "geometry: struct<type: string, coordinates: string>"
)


def parse_features(features: DataFrame) -> DataFrame:
    """``feature_no, postcode, geometry_type, borough, polygons`` for every row; ``polygons`` is
    NULL when the text is not JSON or lacks a supported geometry."""
    # As the only element of a list, the text must be one JSON value and nothing more.
    listed = F.from_json(F.concat(F.lit("["), "feature", F.lit("]")), f"array<struct<{_FEATURE}>>", STRICT)
    parsed = features.select("feature_no", F.when(F.size(listed) == 1, listed[0]).alias("f"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    polygons = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, "array<array<array<double>>>", STRICT)))
        .when(gtype == "MultiPolygon", F.from_json(coords, POLYGONS, STRICT))
    )
    ident = F.col("f.id")
    return parsed.select(
        "feature_no",
        F.when(ident.rlike(r"^[0-9]+\z"), ident.try_cast("int")).alias("postcode"),
        gtype.alias("geometry_type"),
        F.col("f.properties.borough").alias("borough"),
        F.when(polygons.isNotNull() & (F.size(F.array_compact(polygons)) == F.size(polygons)), polygons).alias("polygons"),
    )


def scan_boundaries(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid features, and the rows set aside (``feature_no, feature``)."""
    parsed = parse_features(features)
    valid = parsed.where(F.col("polygons").isNotNull())
    rejected = features.join(valid.select("feature_no"), "feature_no", "left_anti")
    return valid, rejected


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """``feature_no, feature`` from a GeoJSON ``FeatureCollection`` file, one row per feature in
    written order, each feature kept as JSON text for :func:`parse_features`.

    The collection is one JSON document, so it is parsed by one task.  For shapes too many for that,
    write one feature per line and use :func:`read_feature_lines`.
    """
    doc = spark.read.text(path, wholetext=True)
    features = F.from_json(F.col("value"), "struct<features: array<string>>", STRICT)
    return doc.select(F.posexplode(features["features"]).alias("pos", "feature")).select(
        F.col("pos").cast("bigint").alias("feature_no"), "feature"
    )


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """``feature_no, feature`` from files with one GeoJSON feature per line, read in parallel.

    ``feature_no`` grows in written order, with gaps between the parts that tasks read.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("feature_no"), F.col("value").alias("feature"))
