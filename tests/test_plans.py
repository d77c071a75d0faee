"""Physical plans: no Python in the hot path, broadcast dimensions, pruned scans."""

import os
import uuid

from mortalis.operators import reports
from mortalis.plans.warehouse import warehouse
from tests.queries import query


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_queries(spark, sf001):
    for name in ("daily_summary", "cohort_count", "trend_alerts", "typed_register", "delay_nowcast"):
        plan = _plan(query(name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_dimensions_are_broadcast(spark, sf001):
    plan = _plan(reports.daily_summary(warehouse(spark, sf001)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_cohort_filter_sits_on_the_scan(spark, sf001):
    df = query("cohort_count")(spark, sf001)
    plan = _plan(df)
    assert "Exchange" in plan and "RLIKE" in plan.upper()


def test_size_check_falls_back_to_shuffle_join(spark):
    from mortalis.operators.lookup import bounded
    big = spark.range(100).withColumnRenamed("id", "k")
    lookup = spark.range(50).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        small_plan = _plan(big.join(bounded(lookup, max_rows=60), "k"))
        large_plan = _plan(big.join(bounded(lookup, max_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastHashJoin" not in large_plan and "SortMergeJoin" in large_plan
