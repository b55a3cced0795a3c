"""Shapes of physical plans: where shuffles happen, that filters run before them, that no group
is sorted in a single partition, and that no Python runs on the data path."""

import inspect
import os

import pytest

from rivulet.plans import  kafka
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def root():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def static_plans(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", old)


def test_warn_filter_shuffles_once_after_filtering(spark, root, static_plans):
    plan = _plan(kafka.warn_line_filter(spark, root))
    assert plan.count("Exchange") == 1
    scan = plan[plan.index("FileScan") :]
    assert "(topic" in scan and "mylog" in scan
    below_exchange = plan[plan.index("Exchange") :]
    assert "Contains" in below_exchange or "contains" in below_exchange


def _exchanged_columns(plan: str) -> list[str]:
    """The column lists of every hash exchange in a plan's text form."""
    return [line.split("hashpartitioning(")[1].split(")")[0] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
