"""Chain rollups and daily/hourly features against their reference SQL."""

from __future__ import annotations

import pytest

from chainpulse.plans import reference_sql
from chainpulse.plans.chain import jobs
from helpers import assert_same_rows, data_root, duckdb_result

CASES = [
    ("daily_chain_summary", ["date"]),
    ("daily_chain_summary_by_partition", ["date"]),
    ("daily_chain_summary_coarse", ["date"]),
    ("date_hour_chain_summary", ["date", "hour"]),
    ("daily_block_summary", ["day"]),
    ("hourly_chain_features", ["hour_bucket"]),
    ("daily_chain_features_basic", ["date"]),
    ("daily_chain_features", ["date"]),
    ("daily_chain_features_multi", ["date"]),
    ("chain_metrics_publish", ["time_bucket"]),
    ("calendar_features", ["date"]),
    ("lag_changes", ["date"]),
    ("rolling_means", ["date"]),
    ("transaction_mirror", ["hash", "block_number", "size", "fee"]),
]


def test_odd_rows(spark):
    root = data_root("odd")
    for name in ("daily_chain_summary", "hourly_chain_features", "daily_chain_features"):
        got = getattr(jobs, name)(spark, root)
        expected = duckdb_result(reference_sql()[name], root)
        assert_same_rows(got, expected, None, rel=1e-9, abs_tol=1.1e-8)
