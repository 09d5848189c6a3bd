"""Action-log analytics over a folder of tables.

Every function takes a session and the folder holding the Parquet tables
(``recipe_actions``, ``stop_words``, ...) and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over those tables
registered as views under their names; the test suite runs them on DuckDB as
an independent check. Where a measure has a natural set-based statement the
SQL uses it rather than the sweep the Spark plan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mise.operators import approx as ap
from mise.operators import graph as gr
from mise.operators import ingredients as ing
from mise.operators import intervals as iv
from mise.operators import models as ml
from mise.operators import recipes as rc
from mise.operators import rules as ru
from mise.operators import similarity as sim
from mise.operators.report import kpi_report as _kpi_report
from mise.sources.tables import read_actions, read_stop_words

# Previous row in each video by start, end, action, ingredient, NULLs first.
_WITH_PREVIOUS = """
  SELECT *, lag(start_time) OVER w AS prev_start_time, lag(end_time) OVER w AS prev_end_time
  FROM recipe_actions
  WINDOW w AS (PARTITION BY video_id ORDER BY start_time NULLS FIRST, end_time NULLS FIRST,
                                              action NULLS FIRST, ingredient NULLS FIRST)
"""

OVERLAPPING_ACTIONS_SQL = f"""
SELECT video_id, start_time, end_time, action, ingredient, prev_start_time, prev_end_time
FROM ({_WITH_PREVIOUS}) t
WHERE start_time BETWEEN prev_start_time AND prev_end_time
"""

OVERLAP_COUNT_SQL = f"""
SELECT count(*) AS overlap_count FROM ({OVERLAPPING_ACTIONS_SQL}) o
"""

RECIPE_OVERLAP_COUNTS_SQL = f"""
SELECT video_id, count(*) AS "rows",
       count(*) FILTER (WHERE start_time BETWEEN prev_start_time AND prev_end_time) AS overlap_rows
FROM ({_WITH_PREVIOUS}) t
GROUP BY video_id
"""

RECIPE_SPANS_SQL = """
SELECT video_id, min(start_time) AS min_start_time, max(end_time) AS max_end_time,
       max(end_time) - min(start_time) AS duration
FROM recipe_actions GROUP BY video_id
"""

LONGEST_BY_SPAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY duration DESC, video_id NULLS FIRST) AS INTEGER) AS rank,
       video_id, min_start_time, max_end_time, duration
FROM ({RECIPE_SPANS_SQL}) s WHERE duration IS NOT NULL
ORDER BY duration DESC, video_id NULLS FIRST LIMIT 1
"""

ACTION_GAPS_SQL = """
SELECT video_id, start_time, end_time,
       start_time - lag(end_time) OVER (PARTITION BY video_id
                                        ORDER BY start_time NULLS FIRST, end_time NULLS FIRST) AS gap
FROM recipe_actions
"""

RECIPE_ACTIVE_TIMES_SQL = f"""
SELECT video_id, min(start_time) AS min_start_time, max(end_time) AS max_end_time,
       max(end_time) - min(start_time)
         - CAST(sum(CASE WHEN gap < 0 THEN 0 ELSE gap END) AS BIGINT) AS duration
FROM ({ACTION_GAPS_SQL}) g GROUP BY video_id
"""

LONGEST_BY_ACTIVE_TIME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY duration DESC, video_id NULLS FIRST) AS INTEGER) AS rank,
       video_id, min_start_time, max_end_time, duration
FROM ({RECIPE_ACTIVE_TIMES_SQL}) s WHERE duration IS NOT NULL
ORDER BY duration DESC, video_id NULLS FIRST LIMIT 1
"""

INGREDIENT_STATS_SQL = """
SELECT ingredient, count(*) AS use_count, count(DISTINCT video_id) AS distinct_recipe_count
FROM recipe_actions a
WHERE ingredient IS NOT NULL AND action = 'add'
  AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.ingredient = a.ingredient)
GROUP BY ingredient
"""

MOST_USED_INGREDIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY use_count DESC, ingredient) AS INTEGER) AS rank, *
FROM ({INGREDIENT_STATS_SQL}) s ORDER BY use_count DESC, ingredient LIMIT 10
"""

MOST_WIDESPREAD_INGREDIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distinct_recipe_count DESC, ingredient) AS INTEGER) AS rank, *
FROM ({INGREDIENT_STATS_SQL}) s ORDER BY distinct_recipe_count DESC, ingredient LIMIT 10
"""

STOP_WORD_HITS_SQL = """
SELECT s.ingredient, count(a.ingredient) AS removed_rows,
       count(DISTINCT a.video_id) AS removed_recipes
FROM (SELECT DISTINCT ingredient FROM stop_words WHERE ingredient IS NOT NULL) s
LEFT JOIN recipe_actions a ON a.ingredient = s.ingredient AND a.action = 'add'
GROUP BY s.ingredient
"""

INGREDIENT_ACTION_COUNTS_SQL = """
SELECT action, ingredient, count(*) AS "rows", count(DISTINCT video_id) AS recipes
FROM recipe_actions WHERE ingredient IS NOT NULL GROUP BY action, ingredient
"""

INGREDIENT_PAIR_COUNTS_SQL = """
WITH sets AS (
  SELECT DISTINCT video_id, ingredient FROM recipe_actions a
  WHERE ingredient IS NOT NULL AND action = 'add' AND video_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.ingredient = a.ingredient))
SELECT x.ingredient AS ingredient_a, y.ingredient AS ingredient_b, count(*) AS recipe_count
FROM sets x JOIN sets y ON x.video_id = y.video_id AND x.ingredient < y.ingredient
GROUP BY 1, 2 HAVING count(*) >= 2
"""

TOP_RECIPES_PER_INGREDIENT_SQL = """
WITH uses AS (
  SELECT ingredient, video_id, count(*) AS uses FROM recipe_actions a
  WHERE ingredient IS NOT NULL AND action = 'add' AND video_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.ingredient = a.ingredient)
  GROUP BY ingredient, video_id)
SELECT ingredient, CAST(rank AS INTEGER) AS rank, video_id, uses FROM (
  SELECT *, row_number() OVER (PARTITION BY ingredient ORDER BY uses DESC, video_id) AS rank
  FROM uses) r
WHERE rank <= 3
"""

RECIPE_PROFILES_SQL = """
SELECT video_id, list_sort(list_distinct(list(action))) AS actions,
       list_sort(list_distinct(list(ingredient))) AS ingredients
FROM recipe_actions GROUP BY video_id
"""

RECIPE_INGREDIENT_ORDER_SQL = """
SELECT video_id, ingredient, first_start_time,
       CAST(row_number() OVER (PARTITION BY video_id ORDER BY first_start_time, ingredient) AS INTEGER)
         AS position
FROM (SELECT video_id, ingredient, min(start_time) AS first_start_time FROM recipe_actions
      WHERE video_id IS NOT NULL AND ingredient IS NOT NULL AND start_time IS NOT NULL
      GROUP BY video_id, ingredient) f
"""

ACTION_VERB_STATS_SQL = """
SELECT action, count(*) AS "rows", count(DISTINCT video_id) AS recipes,
       count(*) FILTER (WHERE end_time >= start_time) AS timed_rows,
       CAST(sum(end_time - start_time) FILTER (WHERE end_time >= start_time) AS BIGINT) AS total_length,
       max(end_time - start_time) FILTER (WHERE end_time >= start_time) AS max_length,
       avg(end_time - start_time) FILTER (WHERE end_time >= start_time) AS mean_length
FROM recipe_actions GROUP BY action
"""

ACTION_TRANSITIONS_SQL = """
SELECT action, next_action, count(*) AS transitions FROM (
  SELECT action, lead(action) OVER w AS next_action, lead(1) OVER w AS has_next
  FROM recipe_actions WHERE video_id IS NOT NULL
  WINDOW w AS (PARTITION BY video_id ORDER BY start_time NULLS FIRST, end_time NULLS FIRST,
                                              action NULLS FIRST, ingredient NULLS FIRST)) t
WHERE has_next IS NOT NULL
GROUP BY action, next_action
"""

DEDUPE_ACTIONS_SQL = """
SELECT DISTINCT video_id, start_time, end_time, action, ingredient FROM recipe_actions
"""

ACTION_LOG_QUALITY_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows,
       count(DISTINCT video_id) AS videos,
       count(*) FILTER (WHERE video_id IS NULL) AS null_video_rows,
       count(*) FILTER (WHERE start_time IS NULL) AS null_start_rows,
       count(*) FILTER (WHERE end_time IS NULL) AS null_end_rows,
       count(*) FILTER (WHERE action IS NULL) AS null_action_rows,
       count(*) FILTER (WHERE ingredient IS NULL) AS null_ingredient_rows,
       count(*) FILTER (WHERE end_time < start_time) AS reversed_rows,
       count(*) FILTER (WHERE start_time < 0) AS negative_start_rows,
       count(*) - (SELECT count(*) FROM ({DEDUPE_ACTIONS_SQL}) d) AS repeated_rows,
       (SELECT count(*) FROM (SELECT video_id FROM recipe_actions WHERE video_id IS NOT NULL
                              GROUP BY video_id HAVING count(*) = 1) s) AS single_row_videos,
       (SELECT overlap_count FROM ({OVERLAP_COUNT_SQL}) o) AS overlap_rows
FROM recipe_actions
"""

APPROX_HEAVY_INGREDIENTS_SQL = f"""
SELECT ingredient, use_count AS approx_use_count FROM ({INGREDIENT_STATS_SQL}) s
WHERE use_count >= 0.01 * (SELECT sum(use_count) FROM ({INGREDIENT_STATS_SQL}) t)
"""

RECIPE_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(floor(duration / 60000) AS BIGINT) AS bucket_minute, count(*) AS recipes
FROM ({RECIPE_SPANS_SQL}) s WHERE duration >= 0 GROUP BY 1
"""

_VALID = """
  SELECT video_id, start_time, end_time FROM recipe_actions
  WHERE video_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
    AND start_time <= end_time
"""

# Distinct valid intervals with their number of copies, so window orders are total.
_VALID_DISTINCT = f"""
  SELECT video_id, start_time, end_time, count(*) AS copies FROM ({_VALID}) v
  GROUP BY video_id, start_time, end_time
"""

# Maximal covered stretches ("islands") of each video's closed intervals.
_STRETCHES = f"""
  SELECT video_id, min(start_time) AS s, max(end_time) AS e FROM (
    SELECT *, sum(opens) OVER (PARTITION BY video_id ORDER BY start_time, end_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
    FROM (SELECT *, CASE WHEN start_time <= max(end_time) OVER (
                       PARTITION BY video_id ORDER BY start_time, end_time
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
          FROM ({_VALID_DISTINCT}) v) f) g
  GROUP BY video_id, stretch
"""

RECIPE_COVERED_TIME_SQL = f"""
SELECT video_id, max(e) - min(s) AS span, CAST(sum(e - s) AS BIGINT) AS covered_time,
       max(e) - min(s) - CAST(sum(e - s) AS BIGINT) AS idle_time
FROM ({_STRETCHES}) t GROUP BY video_id
"""

RECIPE_BREAKS_SQL = f"""
SELECT video_id, CAST(break_no AS INTEGER) AS break_no, break_start, break_end,
       break_end - break_start AS length FROM (
  SELECT video_id, lag(e) OVER (PARTITION BY video_id ORDER BY s) AS break_start, s AS break_end,
         row_number() OVER (PARTITION BY video_id ORDER BY s) - 1 AS break_no
  FROM ({_STRETCHES}) t) b
WHERE break_start IS NOT NULL
"""

# Concurrency peaks at some start instant; count the intervals holding each one.
RECIPE_PEAK_CONCURRENCY_SQL = f"""
WITH v AS ({_VALID}),
c AS (SELECT p.video_id, p.start_time AS t, count(*) AS concurrency
      FROM (SELECT DISTINCT video_id, start_time FROM v) p
      JOIN v q ON q.video_id = p.video_id AND q.start_time <= p.start_time AND p.start_time <= q.end_time
      GROUP BY p.video_id, p.start_time)
SELECT c.video_id, c.concurrency AS peak, min(c.t) AS peak_at
FROM c JOIN (SELECT video_id, max(concurrency) AS m FROM c GROUP BY video_id) mx
  ON c.video_id = mx.video_id AND c.concurrency = mx.m
GROUP BY c.video_id, c.concurrency
"""

OVERLAP_PAIR_COUNTS_SQL = f"""
WITH v AS (SELECT *, row_number() OVER () AS id FROM ({_VALID}) x)
SELECT a.video_id, count(*) FILTER (WHERE a.id = b.id) AS "rows",
       count(*) FILTER (WHERE a.id < b.id AND a.start_time <= b.end_time
                        AND b.start_time <= a.end_time) AS pairs
FROM v a JOIN v b ON a.video_id = b.video_id AND a.id <= b.id
GROUP BY a.video_id
"""

RECIPE_SEGMENTS_SQL = f"""
SELECT video_id, CAST(segment_no AS INTEGER) AS segment_no, min(start_time) AS segment_start,
       max(end_time) AS segment_end, CAST(sum(copies) AS BIGINT) AS "rows" FROM (
  SELECT *, sum(opens) OVER (PARTITION BY video_id ORDER BY start_time, end_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_no
  FROM (SELECT *, CASE WHEN start_time - max(end_time) OVER (
                     PARTITION BY video_id ORDER BY start_time, end_time
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 30000 THEN 0 ELSE 1 END AS opens
        FROM ({_VALID_DISTINCT}) v) f) g
GROUP BY video_id, segment_no
"""


def overlapping_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows whose start lies within the interval of the row just before them."""
    return iv.overlapping_actions(read_actions(spark, tables_dir))


def sorted_overlap_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overlapping action rows sorted by video, start and end, for reading."""
    return iv.overlapping_actions(read_actions(spark, tables_dir), ordered=True)


def overlap_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The import warning figure: how many rows overlap their predecessor."""
    return iv.overlap_count(read_actions(spark, tables_dir))


def recipe_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, rows and overlap rows, to find the messiest logs."""
    return iv.recipe_overlap_counts(read_actions(spark, tables_dir))


def recipe_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe: first start, last end, span with breaks."""
    return iv.recipe_spans(read_actions(spark, tables_dir))


def longest_by_span(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The recipe with the greatest span (the report's longestRecipeWithoutBreaks)."""
    return iv.longest_by_span(read_actions(spark, tables_dir), k)


def action_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per action row, the gap from the previous row's end to its start."""
    return iv.action_gaps(read_actions(spark, tables_dir))


def recipe_active_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, span less the breaks between consecutive actions."""
    return iv.recipe_active_times(read_actions(spark, tables_dir))


def longest_by_active_time(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The recipe with the greatest active time (the report's longestRecipeWithBreaks)."""
    return iv.longest_by_active_time(read_actions(spark, tables_dir), k)


def recipe_covered_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, the time covered by the union of its intervals and the idle rest."""
    return iv.recipe_covered_time(read_actions(spark, tables_dir))


def recipe_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of a recipe's time that no action covers."""
    return iv.recipe_breaks(read_actions(spark, tables_dir))


def recipe_peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, the most simultaneous actions and when that first happens."""
    return iv.recipe_peak_concurrency(read_actions(spark, tables_dir))


def overlap_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, how many pairs of actions overlap in time."""
    return iv.overlap_pair_counts(read_actions(spark, tables_dir))


def recipe_segments(spark: SparkSession, tables_dir: str, pause: int = 30000) -> DataFrame:
    """Recipes split into stretches of activity at pauses longer than ``pause`` ms."""
    return iv.recipe_segments(read_actions(spark, tables_dir), pause)


def recipe_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes per whole minute of span."""
    return iv.recipe_length_histogram(read_actions(spark, tables_dir))


def ingredient_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses and distinct recipes of every added ingredient outside the stop list."""
    return ing.ingredient_stats(read_actions(spark, tables_dir), read_stop_words(spark, tables_dir))


def most_used_ingredients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten ingredients added most often."""
    return ing.most_used_ingredients(ingredient_stats(spark, tables_dir), k)


def most_widespread_ingredients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten ingredients added in the most distinct recipes."""
    return ing.most_widespread_ingredients(ingredient_stats(spark, tables_dir), k)


def stop_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many added rows each stop word removes."""
    return ing.stop_word_hits(read_actions(spark, tables_dir), read_stop_words(spark, tables_dir))


def ingredient_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each action is applied to each ingredient."""
    return ing.ingredient_action_counts(read_actions(spark, tables_dir))


def ingredient_pair_counts(spark: SparkSession, tables_dir: str, min_recipes: int = 2) -> DataFrame:
    """Pairs of added ingredients and the recipes that use both."""
    return ing.ingredient_pair_counts(
        read_actions(spark, tables_dir), read_stop_words(spark, tables_dir), min_recipes
    )


def top_recipes_per_ingredient(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every added ingredient, the recipes that add it most often."""
    return ing.top_recipes_per_ingredient(
        read_actions(spark, tables_dir), read_stop_words(spark, tables_dir), k
    )


def ingredient_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient texts that differ only in case, white space or Unicode form."""
    return ing.ingredient_spelling_variants(read_actions(spark, tables_dir))


def recipe_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, the sorted sets of its actions and ingredients."""
    return ing.recipe_profiles(read_actions(spark, tables_dir))


def recipe_ingredient_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, the order in which its ingredients first appear."""
    return rc.recipe_ingredient_order(read_actions(spark, tables_dir))


def action_verb_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per action verb: occurrences, recipes and duration."""
    return ing.action_verb_stats(read_actions(spark, tables_dir))


def action_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one action directly follows another."""
    return rc.action_transitions(read_actions(spark, tables_dir))


def action_log_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kinds of dirt in the action log, counted in one row."""
    return rc.action_log_quality_summary(read_actions(spark, tables_dir))


def dedupe_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action log with exact repeats removed."""
    return rc.dedupe_actions(read_actions(spark, tables_dir))


def sample_whole_recipes(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """A reproducible random sample of whole recipes."""
    return rc.sample_whole_recipes(read_actions(spark, tables_dir), fraction, seed)


def kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline report as one row holding one JSON document."""
    return _kpi_report(read_actions(spark, tables_dir), read_stop_words(spark, tables_dir))


def approx_distinct_recipes_per_ingredient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient statistics with distinct recipes estimated by HyperLogLog++."""
    return ap.approx_distinct_recipes_per_ingredient(
        read_actions(spark, tables_dir), read_stop_words(spark, tables_dir)
    )


def approx_action_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile action length per verb."""
    return ap.approx_action_length_quantiles(read_actions(spark, tables_dir))


def approx_heavy_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredients making up at least one percent of added uses."""
    return ap.approx_heavy_ingredients(read_actions(spark, tables_dir), read_stop_words(spark, tables_dir))


def approx_recipe_span_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quartiles and 95th percentile of recipe spans."""
    return ap.approx_recipe_span_percentiles(read_actions(spark, tables_dir))


def recipe_length_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of recipe span on rows and distinct ingredients."""
    return ap.recipe_length_regression(read_actions(spark, tables_dir))


def ingredient_communities(spark: SparkSession, tables_dir: str, min_recipes: int = 3) -> DataFrame:
    """Connected communities of ingredients often added together."""
    return gr.ingredient_communities(
        read_actions(spark, tables_dir), read_stop_words(spark, tables_dir), min_recipes
    )


def ingredient_pagerank(spark: SparkSession, tables_dir: str, min_recipes: int = 2) -> DataFrame:
    """Weighted PageRank of ingredients in the co-use graph."""
    return gr.ingredient_pagerank(
        read_actions(spark, tables_dir), read_stop_words(spark, tables_dir), min_recipes
    )


def approx_similar_recipe_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of recipes with highly similar ingredient sets, by banded MinHash."""
    return sim.approx_similar_recipe_pairs(read_actions(spark, tables_dir))


def recipe_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of recipes with a similar mix of actions and ingredients."""
    return ml.recipe_clusters(read_actions(spark, tables_dir))


def next_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted next action at every point of each recipe, and after its end."""
    return ml.next_actions(read_actions(spark, tables_dir))


def next_action_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-action classifier's accuracy on training and held-out recipes."""
    return ml.next_action_model(read_actions(spark, tables_dir))


def ingredient_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned vector per ingredient from ingredient order in recipes."""
    return ml.ingredient_embeddings(read_actions(spark, tables_dir))


def ingredient_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five ingredients per recipe that it lacks and similar recipes use."""
    return ml.ingredient_recommendations(read_actions(spark, tables_dir), read_stop_words(spark, tables_dir))


def ingredient_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ingredients tend to complete a set of others."""
    return ru.ingredient_rules(read_actions(spark, tables_dir), read_stop_words(spark, tables_dir))
