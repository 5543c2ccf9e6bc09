"""Writers with explicit save modes: JSON Lines for profiles, headerless CSV for results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line; NULL fields are left out.  ``overwrite`` makes reruns replace."""
    df.write.mode(mode).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV; NULL is an empty field."""
    df.write.mode(mode).option("header", False).option("nullValue", "").option("emptyValue", '""').csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A parquet table, e.g. quarantined rows set aside for review."""
    df.write.mode(mode).parquet(path)
