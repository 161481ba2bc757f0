"""Chain jobs that read a second source, against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

import pytest

from chainpulse.plans import reference_sql
from chainpulse.plans.chain import audit_jobs as jobs
from chainpulse.plans.common import transactions
from chainpulse.plans.hourly.dataset_jobs import candles
from helpers import assert_same_rows, close, data_root, duckdb_result


@pytest.mark.parametrize("name,key", [("chain_completeness_audit", ["day"]), ("daily_address_activity", ["date"])])
def test_matches_reference_sql(spark, name, key):
    root = data_root("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, root), duckdb_result(reference_sql()[name], root), key)


def test_dollar_values_use_the_last_known_price(spark):
    root = data_root("sf0.01")
    hours = sorted((r.hour_bucket + dt.timedelta(hours=1), r.close) for r in candles(spark, root).collect()
                   if r.symbol == "BTCUSDT" and (r.close or 0) > 0)
    expected: dict[dt.date, list] = {}
    for r in transactions(spark, root).select("block_timestamp", "output_value", "fee").collect():
        at = bisect_right([h for h, _ in hours], r.block_timestamp)
        day = expected.setdefault(r.block_timestamp.date(), [0, 0, [], []])
        day[0] += 1
        if at:
            day[2].append(r.output_value * hours[at - 1][1])
            day[3] += [] if r.fee is None else [r.fee * hours[at - 1][1]]
        else:
            day[1] += 1
    found = {r.date: r for r in jobs.daily_onchain_usd_volume(spark, root).collect()}
    assert found.keys() == expected.keys()
    for date, (count, unpriced, outputs, fees) in expected.items():
        r = found[date]
        assert (r.tx_count, r.unpriced_tx) == (count, unpriced)
        assert close(r.output_usd, sum(outputs) if outputs else None) and close(r.fee_usd, sum(fees) if fees else None)
        assert close(r.max_output_usd, max(outputs, default=None))
