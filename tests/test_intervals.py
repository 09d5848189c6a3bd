"""Interval measures on hand-made recipes, on both scan plans."""

from __future__ import annotations

import pytest

from mise.operators import intervals as iv
from mise.operators.scan import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_CONF
from mise.schema import ACTION_SCHEMA

RECIPES = {
    "gap": [(0, 10), (20, 30)], "overlap": [(0, 10), (5, 15)], "touch": [(0, 10), (10, 20)],
    "same": [(0, 10), (0, 10)], "nested": [(0, 100), (10, 20), (30, 40)], "single": [(0, 500)],
    "noend": [(0, None), (20, 30)], "nostart": [(None, 10), (20, 30)], "reversed": [(10, 5), (20, 30)],
}
SPAN = {"gap": 30, "overlap": 15, "touch": 20, "same": 10, "nested": 100, "single": 500,
        "noend": 30, "nostart": 10, "reversed": 20}
ACTIVE = {"gap": 20, "overlap": 15, "touch": 20, "same": 10, "nested": 90, "single": None,
          "noend": None, "nostart": 0, "reversed": 5}
OVERLAPS = {"touch": 1, "same": 1, "nested": 1, "overlap": 1}


@pytest.fixture(params=[False, True], ids=["window", "split"])
def log(request, spark):
    spark.conf.set(MAX_GROUP_ROWS_CONF, "1" if request.param else str(DEFAULT_MAX_GROUP_ROWS))
    rows = [(v, s, e, "add", None) for v, spans in RECIPES.items() for s, e in spans]
    yield spark.createDataFrame(rows, ACTION_SCHEMA)
    spark.conf.set(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))


def test_spans_and_active_times(log):
    assert {r.video_id: r.duration for r in iv.recipe_spans(log).collect()} == SPAN
    assert {r.video_id: r.duration for r in iv.recipe_active_times(log).collect()} == ACTIVE
    assert iv.longest_by_span(log).first().video_id == "single"
    assert iv.longest_by_active_time(log).first().video_id == "nested"


def test_overlaps_count_rows_against_the_direct_predecessor(log):
    assert iv.overlap_count(log).first().overlap_count == 4
    counts = {r.video_id: r.overlap_rows for r in iv.recipe_overlap_counts(log).collect()}
    assert {v: n for v, n in counts.items() if n} == OVERLAPS


def test_one_row_video_has_no_active_time(spark, log):
    single = log.where("video_id = 'single'")
    assert iv.longest_by_active_time(single).count() == 0


def test_union_measures(log):
    covered = {r.video_id: (r.span, r.covered_time, r.idle_time)
               for r in iv.recipe_covered_time(log).collect()}
    assert covered["nested"] == (100, 100, 0) and covered["gap"] == (30, 20, 10)
    assert covered["touch"] == (20, 20, 0) and "reversed" in covered
    breaks = [(r.video_id, r.break_no, r.break_start, r.break_end) for r in iv.recipe_breaks(log).collect()]
    # Invalid rows (a NULL or reversed time) take no part, so only "gap" has a break.
    assert breaks == [("gap", 1, 10, 20)]
    peaks = {r.video_id: (r.peak, r.peak_at) for r in iv.recipe_peak_concurrency(log).collect()}
    assert peaks["touch"] == (2, 10) and peaks["same"] == (2, 0) and peaks["gap"] == (1, 0)
    pairs = {r.video_id: (r.rows, r.pairs) for r in iv.overlap_pair_counts(log).collect()}
    assert pairs["nested"] == (3, 2) and pairs["touch"] == (2, 1) and pairs["gap"] == (2, 0)


def test_sorted_listing_compares_rows_once(spark):
    rows = [("v", 0, 5, "add", "salt"), ("v", 3, 4, "stir", None), ("u", 0, 2, "cut", None), ("u", 1, 2, "mix", None)]
    listing = iv.overlapping_actions(spark.createDataFrame(rows, ACTION_SCHEMA), ordered=True)
    assert [tuple(r) for r in listing.collect()] == [("u", 1, 2, "mix", None, 0, 2), ("v", 3, 4, "stir", None, 0, 5)]
    # Sorting reads its input twice, so the comparison must lie before it.
    assert "Window" not in listing._jdf.queryExecution().executedPlan().toString()
