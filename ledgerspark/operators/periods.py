"""Month-end periods and the interval join that expands rows over them.

Rather than cross-joining every row with every period and filtering (a
nested-loop join whose cost is rows x periods), each row generates just the
month indices its validity interval touches.  The expansion is a narrow
``explode`` with no shuffle and no broadcast, so it keeps the input's
partitioning and its cost follows the output size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.columns import as_date, month_index


def _first_of_month(d: _dt.date) -> _dt.date:
    return d.replace(day=1)


def _months_between(a: _dt.date, b: _dt.date) -> int:
    return (b.year - a.year) * 12 + (b.month - a.month)


def period_end_for(idx: Column, start: _dt.date, last_period: _dt.date) -> Column:
    """Period end of month number ``idx`` (0 = month of ``start``).

    It is the month's last day, except in the month of ``last_period`` where
    the period ends at ``last_period`` itself (a partial month).
    """
    month_first = F.add_months(F.lit(_first_of_month(start)), idx)
    return F.least(F.last_day(month_first), F.lit(last_period))


def month_end_periods(spark: SparkSession, start: _dt.date, last_period: _dt.date) -> DataFrame:
    """One row per month from ``start`` to ``last_period``: ``period_end``.

    Each period ends on the month's last day, the final one on ``last_period``.
    The row count is the number of months, independent of the data.
    """
    n = _months_between(start, last_period)
    if n < 0:
        return spark.range(0).select(F.lit(None).cast("date").alias("period_end"))
    return (
        spark.range(0, n + 1, numPartitions=1)
        .select(period_end_for(F.col("id").cast("int"), start, last_period).alias("period_end"))
        .where(F.col("period_end") >= F.lit(start))
    )


def expand_month_ends(
    df: DataFrame,
    valid_from: Column,
    valid_to: Column | None,
    *,
    start: _dt.date,
    last_period: _dt.date,
    open_ended: Column | None = None,
    end_inclusive: bool = True,
    out: str = "period_end",
    extra: tuple[Column, _dt.date] | None = None,
) -> DataFrame:
    """Pair each row with every period end inside its validity interval.

    A row is kept at period end ``pe`` when ``valid_from <= pe`` and either
    ``open_ended`` is true or ``pe <= valid_to`` (``pe < valid_to`` when
    ``end_inclusive`` is false).  A NULL ``valid_from`` matches nothing, as
    does a NULL ``valid_to`` on a row that is not open-ended.

    Periods are the month ends from ``start`` to ``last_period`` as in
    :func:`month_end_periods`.  Candidate months come from the interval's
    bounds, clamped to the period range, and the exact date test is applied
    after the explode, since the last month may be partial.

    ``extra=(condition, date)`` also pairs every row where ``condition``
    holds with ``date`` itself, in the same pass, and keeps interval periods
    equal to ``date`` out (the extra rule replaces the interval rule there).
    """
    last_idx = _months_between(start, last_period)
    if last_idx < 0:
        return df.withColumn(out, F.lit(None).cast("date")).where(F.lit(False))
    lo_date = as_date(valid_from)
    # greatest and least skip NULLs, so a missing bound has to stay missing here
    lo = F.when(lo_date.isNotNull(), F.greatest(month_index(lo_date, start), F.lit(0)))
    if valid_to is None:
        hi = F.lit(last_idx)
        bounded_ok = F.lit(True)
    else:
        hi_date = as_date(valid_to)
        hi_bound = F.when(hi_date.isNotNull(), F.least(month_index(hi_date, start), F.lit(last_idx)))
        if open_ended is not None:
            hi = F.when(open_ended, F.lit(last_idx)).otherwise(hi_bound)
        else:
            hi = hi_bound
    months = F.when(
        lo.isNotNull() & hi.isNotNull() & (lo <= hi), F.sequence(lo, hi)
    )
    if extra is not None:
        # Index -1 stands for the extra date.
        months = F.concat(F.coalesce(months, F.array().cast("array<int>")),
                          F.when(F.coalesce(extra[0], F.lit(False)), F.array(F.lit(-1))).otherwise(
                              F.array().cast("array<int>")))
    idx_col = f"__{out}_idx"
    expanded = df.withColumn(idx_col, F.explode(months))
    pe = period_end_for(F.col(idx_col), start, last_period)
    if extra is not None:
        pe = F.when(F.col(idx_col) == -1, F.lit(extra[1])).otherwise(pe)
    expanded = expanded.withColumn(out, pe)
    pe_col = F.col(out)
    keep = lo_date <= pe_col
    if valid_to is not None:
        upper = (pe_col <= as_date(valid_to)) if end_inclusive else (pe_col < as_date(valid_to))
        if open_ended is not None:
            upper = F.coalesce(open_ended, F.lit(False)) | upper
        keep = keep & upper
    keep = keep & (pe_col >= F.lit(start))
    if extra is not None:
        keep = (F.col(idx_col) == -1) | (keep & (pe_col != F.lit(extra[1])))
    return expanded.where(keep).drop(idx_col)
