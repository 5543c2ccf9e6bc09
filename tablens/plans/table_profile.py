"""Generic profiling of one wide table: every column read as text and profiled.

The default table is ``service_requests`` (every column but the load time
``loaded_at``, with ``unique_key`` as decimal text).  Each job returns one part
of the profile; :func:`profile_table` returns all of it in one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablens.operators.cells import COLUMN_KEYS, column_list, table_cells
from tablens.operators.copies import without_copies
from tablens.operators.profile import data_type_blocks, profile_cells
from tablens.operators.stats import approx_distinct_counts, cell_statistics, fill_counts
from tablens.operators.topk import distinct_counts, frequent_values as ranked_frequent
from tablens.operators.topk import length_extremes, text_extremes, value_counts
from tablens.sources.tables import read_table

REQUESTS = "service_requests"
REQUESTS_EXCLUDED = ("loaded_at",)


def _table(spark: SparkSession, data_dir: str, table: str, exclude: Sequence[str]):
    df = read_table(spark, data_dir, table)
    columns = [c for c in df.columns if c not in exclude]
    return df, columns


def _cells(spark, data_dir, table=REQUESTS, exclude=REQUESTS_EXCLUDED):
    df, columns = _table(spark, data_dir, table, exclude)
    return table_cells(df, columns), column_list(spark, columns)


def _per_column(columns: DataFrame, result: DataFrame, fill_zero: Sequence[str] = ()) -> DataFrame:
    """Every listed column once, with its result (zeros for counts where the table is empty)."""
    out = columns.join(result, COLUMN_KEYS, "left")
    for c in fill_zero:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty and empty cells of every column; the two add up to the row count."""
    cells, columns = _cells(spark, data_dir)
    out = _per_column(columns, fill_counts(cells, COLUMN_KEYS), ["number_non_empty_cells", "number_empty_cells"])
    return out.select("column_name", "number_non_empty_cells", "number_empty_cells")


def distinct_values_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of different non-NULL cell texts per column (case and spaces significant)."""
    cells, columns = _cells(spark, data_dir)
    counts = distinct_counts(value_counts(cells, COLUMN_KEYS), COLUMN_KEYS)
    out = _per_column(columns, counts, ["number_distinct_values"])
    return out.select("column_name", "number_distinct_values")


def distinct_values_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct count per column at relative standard error ``rsd``: one
    map-side combined aggregate, no shuffle of the values themselves.  The default 2 %
    (4,096 registers, about 3 KB per column) keeps three standard errors under 6 %."""
    cells, columns = _cells(spark, data_dir)
    out = _per_column(columns, approx_distinct_counts(cells, COLUMN_KEYS, rsd), ["approx_distinct"])
    return out.select("column_name", "approx_distinct")


def _stats(spark, data_dir):
    cells, columns = _cells(spark, data_dir)
    return _per_column(columns, cell_statistics(cells, COLUMN_KEYS))


def integer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and sample stddev of the cells that read as 64-bit integers."""
    return _stats(spark, data_dir).select(
        "column_name", "integer_count", "integer_min", "integer_max", "integer_mean", "integer_stddev"
    )


def real_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and sample stddev of the cells that read as finite reals."""
    return _stats(spark, data_dir).select(
        "column_name", "real_count", "real_min", "real_max", "real_mean", "real_stddev"
    )


def date_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, earliest and latest of the cells that read as ``M/d/yyyy`` dates."""
    return _stats(spark, data_dir).select("column_name", "date_count", "date_min", "date_max")


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean length of non-NULL cells, unless the column is empty or wholly real."""
    return _stats(spark, data_dir).select("column_name", "text_count", "text_average_length")


def column_data_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type blocks (INTEGER (LONG), REAL, DATE/TIME, TEXT) of each column with their cell counts."""
    cells, _ = _cells(spark, data_dir)
    blocks = data_type_blocks(cell_statistics(cells, COLUMN_KEYS), COLUMN_KEYS)
    return blocks.select("column_name", "type", "type_order", "cell_count")


def frequent_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values of every column, ranked."""
    cells, _ = _cells(spark, data_dir)
    ranked = ranked_frequent(value_counts(cells, COLUMN_KEYS), COLUMN_KEYS, k)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "value_count")


def shortest_longest_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` shortest and longest distinct values of each text column (not empty, not wholly real)."""
    cells, _ = _cells(spark, data_dir)
    stats = cell_statistics(cells, COLUMN_KEYS).where(F.col("text_count").isNotNull()).select(*COLUMN_KEYS)
    extremes = length_extremes(value_counts(cells, COLUMN_KEYS), COLUMN_KEYS, k)
    return extremes.join(stats, COLUMN_KEYS, "left_semi").select(
        "column_name",
        "kind",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("value_length").cast("int").alias("value_length"),
    )


def profile_dataframe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    k: int = 5,
    exact_distinct: bool = True,
    truncate_integers: bool = False,
    date_patterns: Sequence[str] | None = None,
) -> DataFrame:
    """Generic profile of a DataFrame: one row per column with every statistic and list."""
    columns = list(columns if columns is not None else df.columns)
    spark = df.sparkSession
    cells = table_cells(df, columns).select("column_position", "value")
    prof = profile_cells(
        cells,
        ["column_position"],
        column_list(spark, columns),
        k=k,
        exact_distinct=exact_distinct,
        truncate_integers=truncate_integers,
        date_patterns=date_patterns,
    )
    return prof.orderBy("column_position")


def profile_table(spark: SparkSession, data_dir: str, table: str = REQUESTS, k: int = 5) -> DataFrame:
    """Generic profile of every column of a wide table (by default service requests without load time)."""
    df, columns = _table(spark, data_dir, table, REQUESTS_EXCLUDED if table == REQUESTS else ())
    return profile_dataframe(df, columns, k=k)


def profile_lineitem(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Generic profile of the ``lineitem`` table with every column read as its standard text."""
    df, columns = _table(spark, data_dir, "lineitem", ())
    return profile_dataframe(df, columns, k=k)


def longest_values_documents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` shortest and longest distinct document texts with the mean text length.

    Only texts whose length can place them among the extremes are shuffled
    (see :func:`tablens.operators.topk.text_extremes`); the mean length is a
    map-side combined average over every non-NULL row, repeats included.
    """
    docs = read_table(spark, data_dir, "documents").select("text")
    extremes = text_extremes(docs, "text", k)
    avg_length = docs.agg(F.avg(F.length("text"))).first()[0]
    return extremes.select(
        "kind",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("value_length").cast("int").alias("value_length"),
        F.lit(avg_length).cast("double").alias("avg_length"),
    )


def profile_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each column of the requests loaded in a month is, and how many of its values are new since earlier months."""
    df, columns = _table(spark, data_dir, REQUESTS, REQUESTS_EXCLUDED)
    return value_drift(without_copies(df, ["unique_key"]), F.trunc("loaded_at", "month"), columns)


def value_drift(rows: DataFrame, month: Column, columns: Sequence[str]) -> DataFrame:
    """Cells, distinct values and values not seen before, for each month and column of ``rows``."""
    cells = table_cells(rows.select(month.alias("month"), *[F.col(f"`{c}`") for c in columns]), columns, ["month"])
    counts = cells.groupBy("month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A value has one row for each month, so no window is large.
    first = F.min("month").over(Window.partitionBy("column_name", "value"))
    filled = F.col("value").isNotNull()
    new = filled & (F.col("month") == F.col("first"))
    return counts.withColumn("first", first).groupBy("month", "column_name").agg(
        F.sum("n").alias("n_cells"),
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("non_empty_cells"),
        F.count_if(filled).alias("distinct_values"),
        F.count_if(new).alias("new_values"),
        F.coalesce(F.sum(F.when(new, F.col("n"))), F.lit(0)).alias("new_value_cells"),
    )
