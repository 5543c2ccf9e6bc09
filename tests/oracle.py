"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return _norm(float(v), digits)
    except ImportError:
        pass
    return v


def _same(x, y, digits: int) -> bool:
    """Equal, but that a number halfway between two roundings may be rounded either way.

    Sums of floating-point numbers depend on their order in the last bits, which decide such a tie.
    """
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(v, w, digits) for v, w in zip(x, y, strict=True))
    if isinstance(x, float) and isinstance(y, float):
        return x == y or abs(x - y) < 1.5 * 10**-digits * max(1, abs(x) / 1e6)
    return x == y


def rows_of(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same(spark_rows, duck_rows, digits: int = 6) -> None:
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=repr)
    if a != b and not (len(a) == len(b) and all(_same(x, y, digits) for x, y in zip(a, b, strict=True))):
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only: {only_a}; duckdb only: {only_b}")


def check(df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    assert_same(rows_of(df), expected, digits)
