"""Readers for landed files: date-partitioned transactions, stage outputs, the
block CSV, kline CSVs, monthly kline archives and REST kline pages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.schemas import BLOCK_SCHEMA, KLINE_FIELDS, KLINE_TEXT_SCHEMA, conform, require_columns
from chainpulse.session import use_utc


def date_paths(base: str, start: str | dt.date, days: int, column: str = "date") -> list[str]:
    """The ``{column}=YYYY-MM-DD`` directories of ``[start, start + days)``."""
    first = dt.date.fromisoformat(str(start)) if not isinstance(start, dt.date) else start
    return [f"{base.rstrip('/')}/{column}={(first + dt.timedelta(days=i)).isoformat()}"
            for i in range(days)]


def read_date_range(spark: SparkSession, base: str, start: str | dt.date, days: int,
                    column: str = "date") -> DataFrame:
    """Read only the day directories of a range, from any Hadoop path (S3 too).

    Naming the directories avoids listing the whole bucket; ``basePath`` keeps
    the partition column. Missing days are an error, not a silent gap.
    """
    use_utc(spark)
    return (spark.read.option("basePath", base)
            .parquet(*date_paths(base, start, days, column)))


def read_chain(spark: SparkSession, root: str, chain: str = "btc") -> DataFrame:
    """One chain of a ``chain=/s3_date=`` tree; both partition columns are kept
    and the chain filter prunes the other chains' directories."""
    use_utc(spark)
    return spark.read.parquet(root).where(F.col("chain") == chain)


def read_stage(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """An earlier stage's Parquet; rejected if it lacks a required column."""
    use_utc(spark)
    return require_columns(spark.read.parquet(path), required, f"stage {path}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def stored_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """An earlier run's Parquet, or None before the first run. A partitioned
    folder needs its ``schema`` where it may hold no rows."""
    use_utc(spark)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path) if path_exists(spark, path) else None


def read_blocks_csv(spark: SparkSession, path: str) -> DataFrame:
    """The block CSV with declared column types; its header says which column is which."""
    use_utc(spark)
    return conform(spark.read.option("header", True).csv(path), BLOCK_SCHEMA)


def read_kline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless kline CSVs as 12 text columns, plus the file each line came from."""
    return (spark.read.schema(KLINE_TEXT_SCHEMA).csv(path)
            .withColumn("source_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)))


def archive_names(symbol: str, interval: str, start_month: str, end_month: str) -> list[str]:
    """``SYMBOL-INTERVAL-YYYY-MM`` for every month of an inclusive range."""
    y, m = map(int, start_month.split("-"))
    ey, em = map(int, end_month.split("-"))
    names = []
    while (y, m) <= (ey, em):
        names.append(f"{symbol}-{interval}-{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return names


def _unzip_first_csv(batches):
    import io
    import zipfile

    import pandas as pd

    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [n for n in archive.namelist() if n.lower().endswith(".csv")]
            if not members:
                continue
            member = members[0]
            text = archive.read(member).decode("utf-8", errors="replace")
            for line in text.splitlines():
                if not line.strip():
                    continue
                fields = line.split(",")
                fields = (fields + [None] * len(KLINE_FIELDS))[:len(KLINE_FIELDS)]
                rows.append([member.rsplit("/", 1)[-1]] + fields)
        yield pd.DataFrame(rows, columns=["source_file"] + KLINE_FIELDS)


def read_kline_archives(spark: SparkSession, root: str, symbol: str, interval: str,
                        start_month: str, end_month: str) -> DataFrame:
    """Landed monthly ZIP archives ``{symbol}/{interval}/{symbol}-{interval}-{YYYY-MM}.zip``.

    The archives are listed by name, so absent months are skipped. Each
    archive is opened on an executor and its first CSV member is split into
    the 12 text columns; archives without a CSV give no rows, and a damaged
    archive fails the job.
    """
    base = f"{root.rstrip('/')}/{symbol}/{interval}"
    wanted = {f"{n}.zip" for n in archive_names(symbol, interval, start_month, end_month)}
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(base)
             .withColumn("name", F.regexp_extract("path", r"([^/]+)$", 1))
             .where(F.col("name").isin(sorted(wanted)))
             .select("path", "content"))
    schema = T.StructType([T.StructField("source_file", T.StringType())]
                          + list(KLINE_TEXT_SCHEMA.fields))
    return (files.mapInPandas(_unzip_first_csv, schema)
            .withColumn("symbol", F.lit(symbol)))


KLINE_PAGE_SCHEMA = T.ArrayType(T.ArrayType(T.StringType()))


def kline_page_rows(pages: DataFrame) -> DataFrame:
    """Explode REST kline pages into rows of the 12 positions as text.

    A body that is not a JSON array of arrays (for example a page cut off in
    transfer) gives no rows.
    """
    arr = F.from_json("body", KLINE_PAGE_SCHEMA)
    exploded = pages.select("page_id", "symbol", "fetched_at",
                            F.explode(arr).alias("k"))
    return exploded.select("page_id", "symbol", "fetched_at",
                           *[F.col("k")[i].alias(name) for i, name in enumerate(KLINE_FIELDS)])


def read_kline_pages(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Landed pages of one symbol, one JSON body per line of text files.

    The file's modification time stands for the fetch time. ``page_id`` grows from
    line to line, so of overlapping pages in one file the later one wins. Files are
    read whole; each holds the pages of one download.
    """
    lines = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_modification_time").alias("fetched_at"), "value")
             .select("file", "fetched_at", F.posexplode(F.split("value", "\r?\n")).alias("line", "body")))
    page = F.shiftleft(F.hash("file").cast("long"), 32) + F.col("line")
    return lines.where("body <> ''").select(page.alias("page_id"), F.lit(symbol).alias("symbol"), "fetched_at", "body")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """A database table; with a partition column and bounds it is read by
    ``num_partitions`` parallel range queries instead of one connection."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.options(**(properties or {}))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
