"""Safe readings of a text cell as an integer, a real number or a date.

Each reading is a built-in ``Column`` expression that yields NULL when the
cell does not have that form, so it stays inside whole-stage code generation
and never raises under ANSI mode.  All readings trim spaces first.

- integer: optional sign and ASCII digits, within the signed 64-bit range
  (``007`` is 7; ``3.7``, ``1e3`` and ``1,204`` are not integers)
- real: decimal or exponent notation that is finite as a double, integers
  included (``NaN``, ``Infinity``, ``12F``, ``0x1F`` and ``1,204`` are not reals)
- date: the text before the first inner space read as ``M/d/yyyy`` with a
  four-digit year and a real calendar day (``02/30/2019`` and ``01/02/19`` are not dates)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell forms.  ``\z`` anchors at the very end, so a trailing newline never matches.
INTEGER_FORM = r"^[+-]?[0-9]+\z"
REAL_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_FORM = r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4}\z"
DATE_PATTERN = "M/d/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


DECIMAL_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def integer_reading(value: Column | str, truncate: bool = False) -> Column:
    """The cell as a 64-bit integer, or NULL.

    With ``truncate``, decimals without exponent also read as integers, cut
    toward zero (``3.7`` is 3, ``-0.5`` is 0).
    """
    t = F.trim(_col(value))
    if not truncate:
        return F.when(t.rlike(INTEGER_FORM), t.try_cast("bigint"))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    digits = F.when(whole.rlike(r"[0-9]"), whole).otherwise(F.lit("0"))
    return F.when(t.rlike(DECIMAL_FORM), digits.try_cast("bigint"))


def real_reading(value: Column | str) -> Column:
    """The cell as a finite double, or NULL."""
    t = F.trim(_col(value))
    d = F.when(t.rlike(REAL_FORM), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def date_reading(value: Column | str, patterns: Sequence[str] | None = None) -> Column:
    """The part before the first inner space as a ``M/d/yyyy`` date, or NULL.

    ``patterns`` replaces the default by a list of Spark datetime patterns,
    tried in order; impossible dates read as NULL under every pattern.
    """
    head = F.substring_index(F.trim(_col(value)), " ", 1)
    if patterns is None:
        return F.when(head.rlike(DATE_FORM), F.try_to_date(head, DATE_PATTERN))
    return F.coalesce(*[F.try_to_date(head, p) for p in patterns])


def measure_reading(value: Column | str) -> Column:
    """A numeric measure written as decimal or exponent notation, as a double; NULL otherwise.

    Used for counts that arrive as text: suppressed cells such as ``s`` and
    thousands separators such as ``1,204`` read as NULL.
    """
    return real_reading(value)
