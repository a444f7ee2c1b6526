"""Physical plans: no Python in the hot path, pushed-down scans, no extra company shuffles."""

from __future__ import annotations

import re

import pytest

from valuepanel.config import BuildConfig
from valuepanel.plans import jobs


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def build(spark, data_dir):
    return jobs._build(spark, str(data_dir / "sf0.001"), BuildConfig())


def test_no_python_udfs(build):
    for df in (build.usd, build.returns, build.values, build.panel):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_quote_scans_push_filters_and_prune_columns(build):
    plan = _plan(build.usd)
    pushed = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]\nPushedFilters: \[([^\n]*)\]", plan)
    filters = dict(pushed)
    assert "EqualTo(primiss,P)" in filters["na_security"]
    assert "GreaterThan(cshom,0.0)" in filters["na_security"]
    assert "EqualTo(monthend,1)" in filters["global_security"]
    assert "EqualTo(qunit,1.0)" in filters["global_security"]
    # The rate scan reads three columns only.
    assert "ReadSchema: struct<tocurd:string,datadate:date,exratd:double>" in plan


def _exchange_keys(plan: str) -> list[list[str]]:
    return [[k.split("#")[0].strip() for k in e.split(",")[:-1]]
            for e in re.findall(r"hashpartitioning\(([^)]*)\)", plan)]


def test_quotes_shuffle_once_after_combining(build):
    keys = _exchange_keys(_plan(build.company_months()))
    # One shuffle of quote rows, combined per feed, company and month; then
    # company-months by company (the masters aggregate by company too).
    assert keys.count(["feed", "gvkey", "month"]) == 1
    assert all(k in (["feed", "gvkey", "month"], ["gvkey"]) for k in keys), keys


def test_returns_are_computed_once(build):
    plan = _plan(build.panel)
    # Market and values read the stored returns: no lag and no scan runs again, and
    # company-months are summed within each task before their only shuffle.
    assert "Scan parquet" not in plan and "Scan ExistingRDD" in plan
    assert "prev" not in plan and "lag(" not in plan
    assert _exchange_keys(plan) == [["gvkey", "year"]]
    assert plan.index("partial_sum(liva") < plan.index("Arguments: hashpartitioning(gvkey")


def test_windows_over_company_rows_are_partitioned(build):
    plan = _plan(build.panel)
    for window in re.findall(r"Window \[[^\n]*", plan):
        assert "gvkey" in window or "month" in window, window


def test_rates_and_month_tables_are_broadcast(build):
    assert "BroadcastHashJoin" in _plan(build.rated)
    plan = _plan(build.values)
    assert plan.count("BroadcastExchange") >= 2
