"""The long table of cells that both profilers work on.

A wide table becomes ``(column_position, column_name, value)`` rows through
``unpivot``, which Spark plans as one ``Expand`` over a single scan.  Columns
become data, so the aggregates downstream are the same for 5 columns or 500,
and for one table or a corpus of datasets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COLUMN_KEYS = ["column_position", "column_name"]

_TEXT_FORMS = {
    T.TimestampType: "yyyy-MM-dd HH:mm:ss",
    T.TimestampNTZType: "yyyy-MM-dd HH:mm:ss",
}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def as_text(df: DataFrame, name: str) -> F.Column:
    """The standard text of a column: integers as digits, timestamps as ``yyyy-MM-dd HH:mm:ss``,
    nested values as JSON, everything else through a cast to string."""
    field = df.schema[name]
    c = F.col(_quoted(name))
    for t, pattern in _TEXT_FORMS.items():
        if isinstance(field.dataType, t):
            return F.date_format(c, pattern)
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def column_list(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """A small table ``(column_position, column_name)`` of the given names, 1-based."""
    rows = [(i + 1, c) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "column_position int, column_name string")


def table_cells(df: DataFrame, columns: Sequence[str] | None = None, ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``df`` into ``(column_position, column_name, value)``; NULL cells are kept.

    ``columns`` picks and orders the profiled columns (default: all of them);
    positions are 1-based in that order.  Names may hold dots or spaces.  Columns ``ids`` are kept in front.
    """
    columns = list(columns if columns is not None else df.columns)
    labels = [f"c{i}" for i in range(len(columns))]
    wide = df.select(
        *ids,
        *[
            F.struct(
                F.lit(i + 1).alias("column_position"),
                F.lit(c).alias("column_name"),
                as_text(df, c).alias("value"),
            ).alias(label)
            for i, (c, label) in enumerate(zip(columns, labels))
        ]
    )
    long = wide.unpivot(list(ids), labels, "label", "cell")
    return long.select(*ids, "cell.column_position", "cell.column_name", "cell.value")
