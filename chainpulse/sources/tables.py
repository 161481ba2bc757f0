"""Named Parquet tables in a folder, with the few type fixes every job needs.

A table folder holds one ``NAME.parquet`` per table. Stored tick and metric-log
times are zone-less; they are read as UTC instants here so that every operator
works on one timestamp type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder; the session zone is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def as_instant(df: DataFrame, *cols: str) -> DataFrame:
    """Read zone-less timestamp columns as UTC instants."""
    out = {}
    for c in cols:
        if isinstance(df.schema[c].dataType, T.TimestampNTZType):
            out[c] = F.col(c).cast(T.TimestampType())
    return df.withColumns(out) if out else df


def ticks_table(spark: SparkSession, root: str, name: str = "price_ticks") -> DataFrame:
    """The stored tick table with UTC ``window_start`` and ``window_end``."""
    return as_instant(read_table(spark, root, name), "window_start", "window_end")


def metric_log_table(spark: SparkSession, root: str, name: str = "metric_log") -> DataFrame:
    """The metric log with a UTC ``summary_time``."""
    return as_instant(read_table(spark, root, name), "summary_time")
