"""File sinks: stage Parquet, partitioned layouts and header CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_stage(df: DataFrame, path: str, read_back: bool = True) -> DataFrame:
    """Replace a stage's Parquet output and return it read back.

    Reading back cuts the lineage: later steps start from the stored files
    instead of recomputing the whole plan, and an executor lost later does
    not send the job back to the raw scan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path) if read_back else df


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                     spread_by: Sequence[str] = ()) -> None:
    """Write partitioned by ``partition_by`` and replace only the partitions
    present in ``df``; other partitions already under ``path`` stay as they are.

    ``spread_by`` range-partitions the rows on the partition columns plus
    these columns first: each task then writes a contiguous run of
    partitions (few files per partition), and a partition holding a large
    share of the rows is still split across tasks by the extra columns.
    """
    if spread_by:
        df = df.repartitionByRange(*partition_by, *spread_by)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = (),
               single_file: bool = True) -> None:
    """Header CSV of a small result (a model summary or a dashboard series).

    ``single_file`` gathers the rows into one task, which is only meant for
    summaries whose size is fixed by the number of models or days.
    """
    out = df
    if single_file:
        out = out.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    out.write.mode("overwrite").option("header", True).csv(path)
