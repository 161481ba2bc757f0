"""The tick store: unique on (symbol, type, window_start), first write wins.

The store is a read-only base table (for example the landed history) plus an
append-only folder partitioned by ``tick_date``. An insert never rewrites a
file: it de-duplicates the batch, drops keys the store already holds and
appends the rest. The key check reads only the store days the batch touches,
so its cost follows the batch, not the store. One writer per store is assumed,
as with any append-only log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.schemas import TICK_KEY, TICK_SCHEMA

PARTITION = "tick_date"
STORED_SCHEMA = T.StructType(TICK_SCHEMA.fields + [T.StructField(PARTITION, T.DateType())])


def first_per_key(batch: DataFrame, order: Sequence[str], key: Sequence[str] = TICK_KEY,
                  payload: Sequence[str] = ("avg_price", "window_end")) -> DataFrame:
    """One row per key: the one that sorts first by ``order`` (arrival order).

    A ``min`` over a struct is an ordinary aggregate, so it is combined inside
    each task before the shuffle and a key repeated a million times moves one
    row per task.
    """
    cols = [c for c in payload if c in batch.columns]
    first = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                           *[F.col(c).alias(f"_p_{c}") for c in cols])).alias("_f")
    return (batch.groupBy(*key).agg(first)
            .select(*key, *[F.col(f"_f._p_{c}").alias(c) for c in cols]))


def new_keys_only(batch: DataFrame, store: DataFrame, key: Sequence[str] = TICK_KEY) -> DataFrame:
    """Rows of ``batch`` whose key the store does not hold."""
    return batch.join(store.select(*key), list(key), "left_anti")


def _as_ticks(df: DataFrame) -> DataFrame:
    out = df
    if "window_end" not in out.columns:
        out = out.withColumn("window_end", F.lit(None).cast("timestamp"))
    return out.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TICK_SCHEMA.fields])


def _on_days(ts, days: list[dt.date]):
    """``ts`` falls on one of ``days`` (UTC): one range, which Parquet can use,
    for each unbroken run of days."""
    day, cond = dt.timedelta(days=1), F.lit(False)
    held = set(days)
    ends = (d + day for d in sorted(held) if d + day not in held)
    for start, end in zip((d for d in sorted(held) if d - day not in held), ends):
        lo, hi = (dt.datetime.combine(d, dt.time()) for d in (start, end))
        cond = cond | (ts >= F.lit(lo)) & (ts < F.lit(hi))
    return cond


class TickStore:
    """A duplicate-free tick table: read-only ``base`` plus appended rows at ``path``."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = _as_ticks(base) if base is not None else None

    def _appended(self) -> DataFrame | None:
        try:
            df = self.spark.read.schema(STORED_SCHEMA).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return df

    def read(self) -> DataFrame:
        """The whole store."""
        appended = self._appended()
        parts = [p for p in (self.base, appended.drop(PARTITION) if appended is not None
                             else None) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], TICK_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _rows_on(self, days: list[dt.date]) -> DataFrame:
        """Store rows on the given UTC days; prunes appended partitions and lets
        the base scan skip row groups by ``window_start`` statistics. Each day
        is its own range, so a batch holding a few very late ticks does not
        widen the scan to every day in between."""
        parts = []
        if self.base is not None:
            parts.append(self.base.where(_on_days(F.col("window_start"), days)))
        appended = self._appended()
        if appended is not None:
            parts.append(appended.where(F.col(PARTITION).isin(days)).drop(PARTITION))
        if not parts:
            return self.spark.createDataFrame([], TICK_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def unseen(self, ticks: DataFrame) -> DataFrame:
        """The rows whose key the store does not hold; reads only the days they fall on."""
        days = [r[0] for r in ticks.select(F.to_date("window_start")).distinct().collect() if r[0] is not None]
        return new_keys_only(ticks, self._rows_on(days))

    def insert_new(self, batch: DataFrame, order: Sequence[str] = ()) -> None:
        """Append the batch's unseen keys.

        ``order`` names arrival-order columns; within the batch the first row
        per key wins. Without it, rows of one key are ordered by their values.
        """
        ordered = list(order) or ["avg_price", "window_end"]
        deduped = first_per_key(batch, ordered,
                                payload=[c for c in ("avg_price", "window_end")
                                         if c in batch.columns])
        deduped = _as_ticks(deduped).withColumn(PARTITION, F.to_date("window_start"))
        deduped = deduped.persist()
        try:
            fresh = self.unseen(deduped.where(F.col(PARTITION).isNotNull()))
            # Range-partitioning by day (then key) gives each task a contiguous
            # run of days, so a batch spanning many days writes few files per
            # day, and a day with a large share of the batch is still split.
            fresh = fresh.repartitionByRange(PARTITION, "symbol", "window_start")
            fresh.write.mode("append").partitionBy(PARTITION).parquet(self.path)
        finally:
            deduped.unpersist()

