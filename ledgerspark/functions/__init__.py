"""Column expressions shared by the jobs."""

from ledgerspark.functions.columns import (
    SENTINEL_DATE,
    as_date,
    code_before,
    company_key,
    month_index,
    safe_ratio,
)

__all__ = [
    "SENTINEL_DATE",
    "as_date",
    "code_before",
    "company_key",
    "month_index",
    "safe_ratio",
]
