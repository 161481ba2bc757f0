"""Inputs shared by the jobs: each reads a named table from a folder and adds
nothing but type fixes, so a job's work grows with the tables it is given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.schemas import BLOCK_SCHEMA, conform
from chainpulse.session import run_folder
from chainpulse.sources.tables import metric_log_table, read_table, ticks_table


def transactions(spark: SparkSession, root: str, start: str | None = None,
                 days: int | None = None) -> DataFrame:
    """Landed transactions, optionally only the landing days ``[start, start + days)``
    or, without ``days``, all from ``start`` on.

    The landing column holds ISO dates as text and is compared as such, so
    Parquet statistics (or the directories of a partitioned copy) skip the
    other days.
    """
    tx = read_table(spark, root, "btc_tx")
    if days is not None and start is None:
        raise ValueError("days needs a start")
    if start is not None:
        first = dt.date.fromisoformat(str(start))
        tx = tx.where(F.col("date") >= first.isoformat())
        if days is not None:
            tx = tx.where(F.col("date") < (first + dt.timedelta(days=days)).isoformat())
    return tx


def blocks(spark: SparkSession, root: str) -> DataFrame:
    """The block file with its declared column types."""
    return conform(read_table(spark, root, "btc_blocks"), BLOCK_SCHEMA)


def kline_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kline_rows")


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return ticks_table(spark, root)


def metric_log(spark: SparkSession, root: str) -> DataFrame:
    return metric_log_table(spark, root)


def frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_frames")


def crypto_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crypto_pairs")


def stock_sectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_sectors")


def stage_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the session's checkpoint root for this run's stages."""
    return run_folder(spark, job)
