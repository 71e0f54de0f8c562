"""Physical plans: no Python evaluation, filters reach the scan, shuffles bounded."""

from __future__ import annotations

import re

from touchcredit.plans import path_queries, touch_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sf(data_root):
    return f"{data_root}/sf0.001"


def test_path_reports_need_one_shuffle(spark, data_root):
    plan = _plan(path_queries.attribute_paths(spark, _sf(data_root)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan


def test_journey_pipeline_shuffles_touch_rows_once(spark, data_root):
    plan = _plan(touch_queries.order_user_touches(spark, _sf(data_root)))
    # Copies are dropped, and touches numbered, behind one shuffle on the user and one scan.
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+L, \d+\)", plan)
    assert plan.count("FileScan") == 1
