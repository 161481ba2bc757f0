"""Serving tables: truncate-and-reload and append-only metric logs.

A target is either a JDBC table, given as ``jdbc:...`` URL plus table name, or
a Parquet folder. JDBC reloads truncate instead of dropping, so the table keeps
its definition, indexes and grants.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _like_stored(df: DataFrame, stored: T.StructType, target: str) -> DataFrame:
    """``df`` with the columns in the table's order; refused if they are others."""
    names = {f.name: f.dataType for f in stored}
    if {f.name: f.dataType for f in df.schema} != names:
        raise ValueError(f"{target} holds {stored.simpleString()}, but the new rows are {df.schema.simpleString()}")
    return df.select([F.col(f"`{name}`") for name in names])


def _replace_folder(df: DataFrame, target: str) -> None:
    spark = df.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(target.rstrip("/"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    exists = files.exists(path)
    if exists:
        df = _like_stored(df, spark.read.parquet(target).schema, target)
    run = uuid.uuid4().hex[:12]
    new, old = (hadoop.Path(path.getParent(), f".{path.getName()}-{kind}-{run}") for kind in ("new", "replaced"))
    df.write.parquet(new.toString())
    if exists and not files.rename(path, old):
        raise OSError(f"{target} could not be moved aside; it keeps its rows")
    if not files.rename(new, path):
        if exists:
            files.rename(old, path)
        raise OSError(f"the new rows of {target} could not be moved into place; it keeps its old ones")
    spark.catalog.refreshByPath(target)


def replace_table(df: DataFrame, target: str, table: str | None = None,
                  properties: dict[str, str] | None = None) -> None:
    """Replace the contents of a serving table, which keeps its definition.

    ``target`` starting with ``jdbc:`` truncates ``table`` and reloads it over
    JDBC. Any other ``target`` is a Parquet folder. Its new rows are written
    beside it and take its place by renaming once they are complete, so a failed
    write leaves the old rows, and ``df`` may read the table it replaces. Rows with
    other columns or types than the stored ones are refused. The old folder stays
    beside the new one, under a name that starts with a dot, for its owner to
    remove.
    """
    if target.startswith("jdbc:"):
        if not table:
            raise ValueError("a JDBC target needs a table name")
        (df.write.format("jdbc")
         .option("url", target)
         .option("dbtable", table)
         .option("truncate", "true")
         .options(**(properties or {}))
         .mode("overwrite")
         .save())
    else:
        _replace_folder(df, target)


def append_metrics(df: DataFrame, target: str, table: str | None = None,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Append a snapshot of long-form metric rows to a metric log.

    ``created_at`` is stamped at write time unless the rows already carry it.
    Returns the rows as written.
    """
    rows = df if "created_at" in df.columns else df.withColumn("created_at",
                                                               F.current_timestamp())
    if target.startswith("jdbc:"):
        if not table:
            raise ValueError("a JDBC target needs a table name")
        (rows.write.format("jdbc").option("url", target).option("dbtable", table)
         .options(**(properties or {})).mode("append").save())
    else:
        rows.write.mode("append").parquet(target)
    return rows
