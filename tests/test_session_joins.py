"""Session helpers, and joins with tables of symbols."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from chainpulse.operators.ticks import enrich_stocks
from chainpulse.session import checkpoint_root, run_folder


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_small_tables_are_broadcast_and_large_ones_shuffled(spark, tmp_path):
    spark.range(1000).select(F.concat(F.lit("S"), "id").alias("symbol"), F.lit("tech").alias("sector")).write.parquet(f"{tmp_path}/s")
    sectors = spark.read.parquet(f"{tmp_path}/s")
    ticks = spark.range(50).select(F.concat(F.lit("S"), "id").alias("symbol"), F.lit(1.0).alias("avg_price"))
    assert "BroadcastHashJoin" in _plan(enrich_stocks(ticks, sectors))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "BroadcastHashJoin" not in _plan(enrich_stocks(ticks, sectors))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
