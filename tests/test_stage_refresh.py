"""The hourly feature stage, brought up to date day by day, equals a full build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainpulse.plans import reference_sql
from chainpulse.plans.chain.jobs import hourly_features
from chainpulse.plans.chain.stage_refresh import hourly_feature_stage_refresh, refresh_hourly_features
from helpers import assert_same_rows, data_root, duckdb_result


@pytest.mark.parametrize("root,cut", [("sf0.01", "2024-03-01"), ("sf0.001", "2024-01-01"), ("sf0.001", "2024-02-10"),
                                      ("sf0.001", "2030-01-01"), ("odd", "2024-02-01")])
def test_any_cut_gives_the_full_build(spark, root, cut):
    got = hourly_feature_stage_refresh(spark, data_root(root), cut=cut)
    expected = duckdb_result(reference_sql()["hourly_chain_features"], data_root(root))
    assert_same_rows(got, expected, ["hour_bucket"], rel=1e-9, abs_tol=1.1e-8)


TX = "date string, block_timestamp timestamp, size long, fee double, input_value double, output_value double"


def _tx(spark, hours, date=None, fee=0.1):
    start = dt.datetime(2024, 1, 1)
    rows = [(date or str((start + dt.timedelta(hours=h)).date()), start + dt.timedelta(hours=h, minutes=5), 200 + h,
             fee * (h % 7), None if h % 5 == 0 else 1.0 * h, 2.0 * h) for h in hours]
    return spark.createDataFrame(rows, TX)


def test_late_rows_correct_their_hour_and_the_rows_after_it(spark, tmp_path):
    path = f"{tmp_path}/stage"
    first = _tx(spark, range(96))
    before = {r.hour_bucket: r for r in refresh_hourly_features(first, path).collect()}
    late = _tx(spark, [30, 30, 31], date="2024-01-05", fee=50.0)
    after = refresh_hourly_features(late, path)
    assert_same_rows(after, hourly_features(first.union(late)).toPandas(), ["hour_bucket"])
    changed = {t for t, r in {r.hour_bucket: r for r in after.collect()}.items() if r != before[t]}
    hour = dt.datetime(2024, 1, 2, 6)
    assert changed == {hour + dt.timedelta(hours=k) for k in range(25)}


def test_nothing_new_leaves_the_files_alone_and_grown_days_are_counted_again(spark, tmp_path):
    path = f"{tmp_path}/stage"
    tx = _tx(spark, range(40))
    files = sorted(refresh_hourly_features(tx, path).inputFiles())
    assert sorted(refresh_hourly_features(tx, path).inputFiles()) == files
    grown = tx.union(_tx(spark, [39, 39]))
    assert_same_rows(refresh_hourly_features(grown, path), hourly_features(grown).toPandas(), ["hour_bucket"])


def test_a_run_that_stopped_before_the_sums_is_made_good(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/stage"
    tx = _tx(spark, range(60))
    refresh_hourly_features(tx.where(F.col("date") < "2024-01-02"), path)

    def lost(*args, **kwargs):
        raise OSError("made-up loss of the disk")
    with monkeypatch.context() as patched:
        patched.setattr("chainpulse.plans.chain.stage_refresh.write_partitions", lost)
        with pytest.raises(OSError, match="made-up"):
            refresh_hourly_features(tx, path)
    assert_same_rows(refresh_hourly_features(tx, path), hourly_features(tx).toPandas(), ["hour_bucket"])


def test_no_transactions_give_an_empty_stage_that_can_grow(spark, tmp_path):
    path = f"{tmp_path}/stage"
    tx = _tx(spark, range(5))
    assert refresh_hourly_features(tx.limit(0), path).count() == 0
    assert refresh_hourly_features(tx, path).count() == 5
