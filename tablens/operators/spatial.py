"""Points in polygons: a join on grid cells, then an exact test.

Each polygon is cut into square cells of a size that suits it, a power of two of which its bounding box takes at most ten
in each direction.  A point is looked up once for each cell size that occurs, so large and small shapes can be mixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.workspace import materialize


def ring_edges(ring: Column) -> Column:
    """The edges of a ring of ``[x, y]`` points as structs ``x1, y1, x2, y2``, the last one back to the start."""
    ends = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(ring, ends, lambda p, q: F.struct(p[0].alias("x1"), p[1].alias("y1"), q[0].alias("x2"), q[1].alias("y2")))


def _side(e: Column, x: Column, y: Column) -> Column:
    """Zero if the point is in line with the edge; else the sign tells on which side it is."""
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])


def on_ring(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point lies on one of the edges or corners."""

    def on(e: Column) -> Column:
        return (_side(e, x, y) == 0) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])) & y.between(
            F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
        )

    return F.exists(edges, on)


def inside_ring(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point that isn't on the ring lies within it: a line to its right crosses an odd number of edges."""

    def crossed(e: Column) -> Column:
        return ((e["y1"] > y) != (e["y2"] > y)) & ((_side(e, x, y) > 0) == (e["y2"] > e["y1"]))

    return F.size(F.filter(edges, crossed)) % 2 == 1


def in_polygon(rings: Column, x: Column, y: Column) -> Column:
    """Whether a point lies in a polygon (a list of rings' edges): within the first ring and not within another, or on a ring."""
    holes = F.slice(rings, 2, F.size(rings))
    within = inside_ring(rings[0], x, y) & ~F.exists(holes, lambda hole: inside_ring(hole, x, y))
    return F.exists(rings, lambda ring: on_ring(ring, x, y)) | within


def points_in_polygons(points: DataFrame, shapes: DataFrame, x: str, y: str, polygons: str = "polygons") -> DataFrame:
    """Each point with each shape that holds it, all columns of both; more than once if several of its polygons do.

    ``shapes`` has a list of polygons, each a list of rings of ``[x, y]`` points.  Points without coordinates and polygons
    without corners are in nothing.  Shapes may overlap.
    """
    others = [c for c in shapes.columns if c != polygons]
    single = shapes.select(*others, F.explode(polygons).alias("polygon")).where(F.size("polygon") > 0)
    outer = F.col("polygon")[0]
    xs, ys = F.transform(outer, lambda p: p[0]), F.transform(outer, lambda p: p[1])
    boxed = single.select(
        *others,
        F.transform("polygon", ring_edges).alias("rings"),
        F.array_min(xs).alias("x0"),
        F.array_max(xs).alias("x1"),
        F.array_min(ys).alias("y0"),
        F.array_max(ys).alias("y1"),
    )
    span = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(2.0**-40))
    sized = boxed.withColumn("cell", F.pow(F.lit(2.0), F.ceil(F.log2(span)) - 3))

    def reached(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / F.col("cell")), F.floor(F.col(high) / F.col("cell"))))

    cells = sized.select("*", reached("x0", "x1").alias("column")).select("*", reached("y0", "y1").alias("row"))
    cells = materialize(cells.drop("x0", "x1", "y0", "y1"), "shape_cells")
    # Sizes are powers of two, so there are few.
    sizes = sorted(row["cell"] for row in cells.select("cell").distinct().collect()) or [1.0]
    placed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("cell", F.explode(F.array(*map(F.lit, sizes))))
    keyed = placed.withColumn("column", F.floor(F.col(x) / F.col("cell"))).withColumn("row", F.floor(F.col(y) / F.col("cell")))
    near = keyed.join(cells, ["cell", "column", "row"])
    return near.where(in_polygon(F.col("rings"), F.col(x), F.col(y))).select(*points.columns, *others)
