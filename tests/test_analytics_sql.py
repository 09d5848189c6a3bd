"""Every analytics query agrees with its equivalent SQL, run on DuckDB.

Both the regular tables and the odd copy (NULLs, repeats, repeated keys) are
checked. Ranked results are also compared in order.
"""

from __future__ import annotations

import pytest

from mise.operators.scan import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_CONF
from mise.plans import analytics as a
from tests.helpers import assert_same_rows, duck, spark_rows, sql_rows

CASES = [
    (a.overlapping_actions, a.OVERLAPPING_ACTIONS_SQL),
    (a.overlap_count, a.OVERLAP_COUNT_SQL),
    (a.recipe_overlap_counts, a.RECIPE_OVERLAP_COUNTS_SQL),
    (a.recipe_spans, a.RECIPE_SPANS_SQL),
    (a.longest_by_span, a.LONGEST_BY_SPAN_SQL),
    (a.action_gaps, a.ACTION_GAPS_SQL),
    (a.recipe_active_times, a.RECIPE_ACTIVE_TIMES_SQL),
    (a.longest_by_active_time, a.LONGEST_BY_ACTIVE_TIME_SQL),
    (a.ingredient_stats, a.INGREDIENT_STATS_SQL),
    (a.most_used_ingredients, a.MOST_USED_INGREDIENTS_SQL),
    (a.most_widespread_ingredients, a.MOST_WIDESPREAD_INGREDIENTS_SQL),
    (a.stop_word_hits, a.STOP_WORD_HITS_SQL),
    (a.ingredient_action_counts, a.INGREDIENT_ACTION_COUNTS_SQL),
    (a.ingredient_pair_counts, a.INGREDIENT_PAIR_COUNTS_SQL),
    (a.top_recipes_per_ingredient, a.TOP_RECIPES_PER_INGREDIENT_SQL),
    (a.recipe_profiles, a.RECIPE_PROFILES_SQL),
    (a.recipe_ingredient_order, a.RECIPE_INGREDIENT_ORDER_SQL),
    (a.action_verb_stats, a.ACTION_VERB_STATS_SQL),
    (a.action_transitions, a.ACTION_TRANSITIONS_SQL),
    (a.dedupe_actions, a.DEDUPE_ACTIONS_SQL),
    (a.action_log_quality_summary, a.ACTION_LOG_QUALITY_SUMMARY_SQL),
    (a.recipe_length_histogram, a.RECIPE_LENGTH_HISTOGRAM_SQL),
    (a.recipe_covered_time, a.RECIPE_COVERED_TIME_SQL),
    (a.recipe_breaks, a.RECIPE_BREAKS_SQL),
    (a.recipe_peak_concurrency, a.RECIPE_PEAK_CONCURRENCY_SQL),
    (a.overlap_pair_counts, a.OVERLAP_PAIR_COUNTS_SQL),
    (a.recipe_segments, a.RECIPE_SEGMENTS_SQL),
]

RANKED = {a.longest_by_span, a.longest_by_active_time, a.most_used_ingredients,
          a.most_widespread_ingredients}


@pytest.mark.parametrize("split", [False, True], ids=["window", "split"])
@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_equivalent_sql(spark, small_dir, odd_dir, which, split, query, sql):
    tables_dir = small_dir if which == "small" else odd_dir
    # A low group limit forces the range-split plan for every video.
    spark.conf.set(MAX_GROUP_ROWS_CONF, "50" if split else str(DEFAULT_MAX_GROUP_ROWS))
    try:
        actual = spark_rows(query(spark, tables_dir))
    finally:
        spark.conf.set(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    expected = sql_rows(duck(tables_dir), sql)
    assert_same_rows(actual, expected)
    if query in RANKED:
        assert actual == expected
