"""Column expressions shared by the operators; all are native Spark expressions."""

from chainpulse.functions.columns import (
    epoch_to_timestamp,
    exact_avg,
    exact_sum,
    log_return,
    pct_change,
    rounded,
    safe_divide,
    split_symbol,
    to_number,
)

__all__ = [
    "epoch_to_timestamp", "exact_avg", "exact_sum", "log_return",
    "pct_change", "rounded", "safe_divide", "split_symbol", "to_number",
]
