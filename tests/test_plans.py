"""Physical plans: pushed-down filters, the shuffles we expect, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from mise.operators.scan import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_CONF
from mise.plans import analytics as a


@pytest.fixture(autouse=True)
def plain_scans(spark):
    """The plans below are those of the plain scan, used when no video is large."""
    spark.conf.set(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().split("== Initial Plan ==")[0]


def _shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_ingredient_stats_pushes_filters_and_broadcasts_the_stop_list(spark, small_dir):
    plan = _plan(a.ingredient_stats(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "(action#" in plan and "= add)" in plan and "DataFilters" in plan
    assert "ReadSchema: struct<video_id:string,action:string,ingredient:string>" in plan


def test_per_ingredient_top_recipes_limit_before_the_shuffle(spark, small_dir):
    plan = _plan(a.top_recipes_per_ingredient(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_analytics_run_without_python(spark, small_dir):
    for query in (a.overlap_count, a.recipe_active_times, a.recipe_covered_time, a.kpi_report,
                  a.action_log_quality_summary, a.ingredient_pair_counts):
        assert "EvalPython" not in _plan(query(spark, small_dir))
