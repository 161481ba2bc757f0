"""Fee rates, the clean store and market studies, against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainpulse.operators.timeseries import correlation, grouped_quantiles
from chainpulse.plans.chain import store_jobs
from chainpulse.plans.chain.jobs import hourly_chain_features
from chainpulse.plans.hourly.dataset_jobs import symbol_hourly_returns
from helpers import close, data_root


def test_cleaning_a_clean_store_changes_nothing(spark, tmp_path):
    first = store_jobs.clean_transaction_store(spark, data_root("odd"), str(tmp_path / "btc_tx.parquet"))
    again = store_jobs.clean_transaction_store(spark, str(tmp_path))
    assert first.count() == again.count() == first.select("hash").distinct().count()
    assert first.exceptAll(again.select(*[F.col(c).cast(first.schema[c].dataType) for c in first.columns])).isEmpty()


def test_quantiles_of_groups_match_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(g, float(v), int(w)) for g in range(4) for v, w in zip(
        [5.0] * 40 if g == 3 else draw.normal(0, 10 ** g, 200).round(1), draw.integers(1, 9, 200))]
    found = {r.g: r for r in grouped_quantiles(spark.createDataFrame(rows, "g int, v double, w long"),
                                               ["g"], "v", "w", [1, 50, 99, 100]).collect()}
    for g in range(4):
        values = sorted((v, w) for k, v, w in rows if k == g)
        upto, total = np.cumsum([w for _, w in values]), sum(w for _, w in values)
        for p in (1, 50, 99, 100):
            assert found[g][f"p{p}"] == values[int(np.argmax(100 * upto >= p * total))][0]


def test_constant_series_have_no_correlation(spark):
    rows = [(0.1 + 0.2, 1.0), (0.3, 2.0), (0.3, 4.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert df.agg(correlation(F.col("a"), F.col("b"))).first()[0] is None
    assert close(df.where("b < 5").agg(correlation(F.col("b"), -F.col("b"))).first()[0], -1.0)
