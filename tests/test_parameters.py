"""Query parameters beyond their defaults, on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from mise.operators import ingredients, intervals
from mise.schema import ACTION_SCHEMA


def _log(spark, rows):
    return spark.createDataFrame(rows, ACTION_SCHEMA)


def test_verbs_choose_the_counted_actions(spark):
    log = _log(spark, [("a", 0, 1, "add", "salt"), ("a", 1, 2, "Add", "salt"), ("b", 0, 1, "mix", "salt")])
    stops = spark.createDataFrame([], "ingredient string")
    default = {r.ingredient: r.use_count for r in ingredients.ingredient_stats(log, stops).collect()}
    both = {r.ingredient: r.use_count for r in ingredients.ingredient_stats(log, stops, ("add", "Add")).collect()}
    assert default == {"salt": 1} and both == {"salt": 2}


def test_pause_sets_where_segments_split(spark):
    log = _log(spark, [("v", 0, 10, "add", None), ("v", 25, 30, "add", None), ("v", 100, 110, "add", None)])
    def segments(pause):
        return sorted((r.segment_no, r.segment_start, r.segment_end, r.rows)
                      for r in intervals.recipe_segments(log, pause).collect())
    assert segments(30000) == [(1, 0, 110, 3)]
    assert segments(10) == [(1, 0, 10, 1), (2, 25, 30, 1), (3, 100, 110, 1)]
    assert segments(20) == [(1, 0, 30, 2), (2, 100, 110, 1)]


def test_k_ranks_more_recipes(spark):
    log = _log(spark, [(v, 0, d, "add", None) for v, d in (("a", 5), ("b", 9), ("c", 9), ("d", 1))])
    got = [(r.rank, r.video_id) for r in intervals.longest_by_span(log, 3).collect()]
    assert got == [(1, "b"), (2, "c"), (3, "a")]
    assert intervals.longest_by_span(log, 10).count() == 4
