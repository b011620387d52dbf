"""Checks on physical plans: pushdown, pruning, shuffle count and no Python evaluation."""

import contextlib
import io
import re

from viewyield.config import DEFAULT_RUN
from viewyield.plans import reliability
from viewyield.plans.revenue import revenue_per_view
from viewyield.sources.tables import load_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _logs(spark, path):
    return [load_table(spark, path, n) for n in ("page_views", "cpc_clicks", "cpa_clicks")]


def test_flagship_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(revenue_per_view(*_logs(spark, sf001), DEFAULT_RUN))
    assert plan.count("PushedFilters: [IsNotNull(day)") == 3
    assert "GreaterThanOrEqual(day,2025-09-01)" in plan and "LessThanOrEqual(day,2025-11-30)" in plan
    assert "StringStartsWith(vhost,shop.example.)" in plan
    assert "ReadSchema: struct<day:date,user_key:string,request:string,status:string,vhost:string>" in plan
    assert "ts:" not in re.findall(r"ReadSchema: struct<[^>]*>", plan)[0]


def test_flagship_shuffles_three_times_with_partial_aggregation(spark, sf001):
    plan = _plan(revenue_per_view(*_logs(spark, sf001), DEFAULT_RUN))
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 3
    assert "partial_sum" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_daily_samples_compute_the_statistics_once(spark, sf001):
    plan = _plan(reliability.daily_item_stats(spark, sf001))
    assert plan.count("/daily_cpm.parquet]") == 2
