"""Physical plans: no cartesian products or nested-loop joins, no
row-at-a-time Python, and filters and column pruning reach the scan."""

import inspect

import pytest

from cratedig.plans import  history_jobs

SKIP = {"run_quality_gate", "run_promotion"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_conforming_types_each_value_once(spark, sf001):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = _plan(history_jobs.conform_snapshot_records(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert 0 < plan.lower().replace("_", "").count("schemaofvariant(") < 20
