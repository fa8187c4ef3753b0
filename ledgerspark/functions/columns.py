"""Scalar column helpers.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ledger writes 1753-01-01 00:00:00 into a datetime column to mean "not set".
SENTINEL_DATE = _dt.date(1753, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(c: Column | str) -> Column:
    """Date part of a timestamp (or a date unchanged)."""
    return F.to_date(_col(c))


def company_key(c: Column | str) -> Column:
    """Unify the two spellings of a company code ('11_01-X' and '11.01-X')."""
    return F.replace(_col(c), F.lit("_"), F.lit("."))


def company_spellings(company: str) -> list[str]:
    """Every way to write a company code that :func:`company_key` unifies to ``company``; a filter on them reaches the scan."""
    return ["".join(letters) for letters in product(*("._" if c == "." else c for c in company))]


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as a double; 0 for a zero divisor, NULL when either side is NULL."""
    a, b = _col(a), _col(b)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.lit(0.0))
        .otherwise(F.try_divide(a.cast("double"), b.cast("double")))
    )


def code_before(c: Column | str, sep: str = " - ") -> Column:
    """Trimmed text before the first separator; the whole trimmed text if absent."""
    return F.trim(F.substring_index(_col(c), sep, 1))


def month_index(c: Column | str, origin: _dt.date) -> Column:
    """Whole months from the month of ``origin`` to the month of a date."""
    d = as_date(c)
    return (F.year(d) - F.lit(origin.year)) * 12 + (F.month(d) - F.lit(origin.month))
