"""Plan properties: no Python in decoding or rollups, pruned scans, pushed filters."""

from __future__ import annotations

import re

import pytest
from marketlake.plans import  quotes


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = optimized(quotes.top_movers_daily(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
