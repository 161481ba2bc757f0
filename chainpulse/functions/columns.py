"""Column expressions used across operators.

Everything here is a native expression, so it stays inside whole-stage code
generation. Divisions use ``try_divide`` and casts ``try_cast`` so a zero divisor
or a bad number gives NULL under ANSI mode as well as without it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as decimals so that sums do not depend on the order in
# which partitions are combined; 18 places keep every double amount exact
# enough, and 20 integer digits hold any sum of BTC.
EXACT_TYPE = "decimal(38,18)"

# Quote currencies recognised in a pair symbol, tried in this order.
QUOTE_SUFFIXES = ("USDT", "BTC", "ETH")

# Plain decimal literal: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[0-9]+$"

# Epoch values above this are microseconds, otherwise milliseconds.
MICROS_FLOOR = 10 ** 13


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_sum(col) -> Column:
    """Order-independent sum of a double column, returned as double."""
    return F.sum(_c(col).cast(EXACT_TYPE))


def exact_avg(col) -> Column:
    """Order-independent mean of a double column (NULLs skipped)."""
    return F.avg(_c(col).cast(EXACT_TYPE))


def rounded(col, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(_c(col), places).cast("double")


def safe_divide(num, den) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct_change(value, previous) -> Column:
    """(value - previous) / previous * 100, NULL when previous is NULL or 0."""
    v, p = _c(value), _c(previous)
    return F.when(p != 0, (v - p) / p * 100)


def log_return(now, before) -> Column:
    """ln(now / before), NULL unless both prices are positive."""
    n, b = _c(now), _c(before)
    return F.when((n > 0) & (b > 0), F.log(n / b))


def to_number(text) -> Column:
    """Parse a plain decimal literal as double; anything else becomes NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def epoch_to_timestamp(text) -> Column:
    """Epoch text in ms or µs (16 digits) to a timestamp truncated to seconds."""
    t = F.trim(_c(text))
    v = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))
    seconds = F.when(v > MICROS_FLOOR, F.floor(v / 1_000_000)).otherwise(F.floor(v / 1000))
    return F.timestamp_seconds(seconds)


def split_symbol(symbol) -> Column:
    """Split a pair symbol into ``struct(base, quote, category)``.

    The first known quote suffix that the symbol ends with gives
    (prefix, suffix, 'other'); a symbol with no known suffix gives
    (symbol, 'UNKNOWN', 'unknown').
    """
    s = _c(symbol)
    branch = None
    for suffix in QUOTE_SUFFIXES:
        parts = F.struct(
            s.substr(F.lit(1), F.length(s) - F.lit(len(suffix))).alias("base"),
            F.lit(suffix).alias("quote"),
            F.lit("other").alias("category"),
        )
        cond = s.endswith(suffix)
        branch = F.when(cond, parts) if branch is None else branch.when(cond, parts)
    fallback = F.struct(s.alias("base"), F.lit("UNKNOWN").alias("quote"),
                        F.lit("unknown").alias("category"))
    return branch.otherwise(fallback)
