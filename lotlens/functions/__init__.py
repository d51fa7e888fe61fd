"""Column expressions shared by the operators."""

from lotlens.functions.numeric import (
    is_missing,
    nan_to_null_col,
    pct_hundredths,
    hundredths_to_double,
    pct,
    mean_hundredths,
    r4,
)
from lotlens.functions.keys import arrival_order, padded_code, month_label, calendar_date

__all__ = [
    "arrival_order",
    "is_missing",
    "nan_to_null_col",
    "pct_hundredths",
    "hundredths_to_double",
    "pct",
    "mean_hundredths",
    "r4",
    "padded_code",
    "month_label",
    "calendar_date",
]
