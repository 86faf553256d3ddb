"""Physical plans: the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from trailmark.functions.timeparse import routable
from trailmark.operators import products, sessions, traffic
from trailmark.operators.events import routed_events
from trailmark.schema import EVENT_FIELDS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _landed(spark, odd):
    return spark.read.parquet(f"{odd}/landed_events.parquet")


def test_routing_is_one_scan_without_shuffle(spark, odd):
    routed = _landed(spark, odd).where(routable("type")).select(*EVENT_FIELDS)
    plan = _plan(routed)
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_reports_prune_columns_and_push_filters(spark, odd):
    plan = _plan(products.product_ctr(routed_events(_landed(spark, odd))))
    assert "ReadSchema: struct<action:string,type:string,productId:string>" in plan
    assert "PushedFilters: [IsNotNull(type), Not(EqualTo(type,))" in plan


def test_search_text_is_folded_once_and_top_k_is_limited_early(spark, odd):
    df = traffic.top_search_queries(_landed(spark, odd))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("WindowGroupLimit") == 2


def test_session_work_is_keyed_by_slot_first(spark, odd):
    plan = _plan(sessions.session_windows(routed_events(_landed(spark, odd))))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    first = keys[-1]  # the deepest exchange runs first
    assert first.startswith("sid#") and first.count(",") == 2  # session id, slot, partition count


def test_co_occurrence_broadcasts_only_the_bounded_heavy_list(spark, odd):
    df = products.product_co_occurrence(routed_events(_landed(spark, odd)))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
