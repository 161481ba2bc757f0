"""Serving tables in folders: complete new rows or the old ones, never other columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainpulse.sinks import replace_table


@pytest.fixture
def table(spark, tmp_path):
    path = f"{tmp_path}/serving/prices"
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string"), path)
    return path


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_rows_are_replaced_in_the_tables_column_order(spark, table):
    replace_table(spark.createDataFrame([("c", 3)], "name string, id long"), table)
    assert _rows(spark, table) == [(3, "c")] and spark.read.parquet(table).columns == ["id", "name"]
    replace_table(spark.read.parquet(table).limit(0), table)
    assert _rows(spark, table) == []


@pytest.mark.parametrize("schema,row", [("id long", (1,)), ("id long, name string, more int", (1, "x", 1)),
                                        ("id string, name string", ("1", "x")), ("id long, other string", (1, "x"))])
def test_other_columns_are_refused(spark, table, schema, row):
    with pytest.raises(ValueError, match="new rows are"):
        replace_table(spark.createDataFrame([row], schema), table)
    assert _rows(spark, table) == [(1, "a"), (2, "b")]


def test_a_failed_write_leaves_the_old_rows(spark, table):
    broken = spark.range(3).select("id", F.raise_error(F.lit("made-up failure")).cast("string").alias("name"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(broken, table)
    assert _rows(spark, table) == [(1, "a"), (2, "b")]


def test_a_table_may_be_rewritten_from_itself(spark, table):
    replace_table(spark.read.parquet(table).withColumn("id", F.col("id") + 10), table)
    assert _rows(spark, table) == [(11, "a"), (12, "b")]
    assert [n for n in os.listdir(os.path.dirname(table)) if not n.startswith(".")] == ["prices"]
