"""Physical plans: filters and columns reach the Parquet scan, dimensions are
broadcast, and no Python runs inside the batch jobs' plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from chainpulse.plans.chain import jobs as chain
from chainpulse.plans.market import jobs as market
from helpers import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_rollup_reads_only_used_columns(spark):
    plan = plan_of(chain.daily_chain_summary(spark, data_root("sf0.01")))
    assert "ReadSchema: struct<block_timestamp:timestamp,size:bigint,input_value:double," \
           "fee:double>" in plan
    shuffles = [line for line in plan.splitlines() if re.match(r"\(\d+\) Exchange", line)]
    assert len(shuffles) == 1


def test_snapshot_window_is_pushed_to_the_scan(spark):
    plan = plan_of(market.symbol_price_metrics(spark, data_root("sf0.01")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(type,crypto)" in pushed and "GreaterThanOrEqual(window_start" in pushed


def test_dimensions_are_broadcast(spark):
    plan = plan_of(market.enrich_crypto_ticks(spark, data_root("sf0.01")))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [chain.hourly_chain_features, chain.daily_chain_features_multi,
                                 market.crypto_group_metrics, market.quote_message_decode,
                                 market.mini_ticker_parse, market.crypto_daily_prices])
def test_no_python_in_batch_plans(spark, job):
    plan = plan_of(job(spark, data_root("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
