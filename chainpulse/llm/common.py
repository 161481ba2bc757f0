"""What the text operators share: reading the tables and storing a stage."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.session import run_folder
from chainpulse.sinks.files import write_stage
from chainpulse.sources.tables import read_table

# Spark removes a query's shuffle files as soon as the query has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a stage to the shared folder and read it back.

    A lost executor then costs its own tasks again, not the stage's inputs. The
    stage's shuffle files go when it is written, so that a job of many stages
    needs the disk of its largest one, not of all together.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, None)
    conf.set(CLEAN_UP, "true")
    try:
        return write_stage(df, run_folder(df.sparkSession, job))
    finally:
        if before is None:
            conf.unset(CLEAN_UP)
        else:
            conf.set(CLEAN_UP, before)


def with_row(held: DataFrame, fields: str) -> T.StructType:
    """The schema of ``held``'s column ``row`` and of further ``fields``. As a type, not
    as text, which could not name columns with blanks in their names."""
    return T.StructType([held.schema["row"], *T.StructType.fromDDL(fields)])


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def hex_sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of text: what a
    task builds from a slice then stays small, however long the texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
