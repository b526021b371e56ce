"""Column expressions shared by the jobs."""

from steadyload.functions.columns import (
    amount,
    blank,
    dated_key,
    greatest_row,
    normalized_upper,
    product_key,
    real_date,
)

__all__ = [
    "amount",
    "blank",
    "dated_key",
    "greatest_row",
    "normalized_upper",
    "product_key",
    "real_date",
]
