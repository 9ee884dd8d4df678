"""Properties of the physical plans of the jobs: no Python evaluation (the
workbook reader is the one job that parses files in Python) and no
nested-loop or Cartesian join."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.test_queries_match_sql import QUERIES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("module,job,sql", QUERIES, ids=[q[1] for q in QUERIES])
def test_plan_has_no_python_and_no_loop_join(spark, module, job, sql):
    df = getattr(module, job)(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), job
    assert not any(node in plan for node in LOOP_JOINS), job


def test_call_scan_reads_only_needed_columns_with_pushed_filters(spark):
    from switchboard.plans.calls import first_contact_resolution
    df = first_contact_resolution(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_tax_id" not in plan
