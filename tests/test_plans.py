"""Plan properties: no Python UDFs in batch plans, every window partitioned, filters pushed to scans."""

import re

import pytest

from plie.operators import listings, reports
from plie.plans import jobs
from plie.sources.snapshot import Tables

BATCH_JOBS = ["instructor_stats", "student_dashboard", "visible_classes", "user_profiles", "group_details",
              "integrity_audit", "counter_drift", "payroll_run", "instructor_clock_requests", "account_deletions",
              "announcement_feed", "email_availability", "monthly_payroll"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_unpartitioned_window(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), "window without a partition key"


def test_month_filter_reaches_the_scan(spark, sf001):
    plan = _plan(listings.monthly_class_log(Tables(spark, sf001), "2025-03"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(class_date,2025-03-01\)", plan)


def test_request_kind_filter_and_pruning_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from plie.sources.requests import distinct_requests
    t = Tables(spark, sf001)
    plan = _plan(distinct_requests(t, ["signup"], [F.col("form.email").alias("email")]))
    assert "EqualTo(kind,signup)" in plan
    assert "ReadSchema: struct<request_id:bigint,ts:timestamp,kind:string,form:struct<email:string>>" in plan
    scan = _plan(reports.instructor_stats(t))
    assert "ReadSchema: struct<id:bigint,instructor_id:bigint>" in scan
