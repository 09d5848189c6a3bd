"""Ingredient rankings and statistics.

The headline rankings count *added* ingredients: rows whose action is exactly
one of the given verbs (``add`` by default), whose ingredient is not NULL and
is not on the stop list. Texts compare exactly -- case, spaces and Unicode form
all matter -- because that is how the log records them;
:func:`ingredient_spelling_variants` reports where they differ only in form.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.operators.ranking import top_k, top_k_per_group
from mise.schema import ACTION, ADD_VERB, INGREDIENT, START_TIME, VIDEO_ID
from mise.sources.stash import stash

#: Ingredients of one recipe that one task pairs with the rest of the recipe, about.
PAIR_SLICE = 200


def stop_list(stop_words: DataFrame) -> DataFrame:
    """The distinct non-NULL stop words, matched exactly."""
    return stop_words.where(F.col(INGREDIENT).isNotNull()).select(INGREDIENT).distinct()


def counted_rows(
    actions: DataFrame, stop_words: DataFrame, verbs: Sequence[str] = (ADD_VERB,)
) -> DataFrame:
    """Rows the ingredient rankings count: an exact verb, an ingredient, not a stop word.

    The stop list is a small dimension table; Spark broadcasts it when its size
    is under the broadcast threshold (checked from statistics, and again at run
    time by adaptive execution) and falls back to a shuffled anti join
    otherwise. Either way the filter runs before any aggregation.
    """
    kept = actions.where(F.col(ACTION).isin(*verbs) & F.col(INGREDIENT).isNotNull())
    return kept.join(stop_list(stop_words), INGREDIENT, "left_anti")


def ingredient_stats(
    actions: DataFrame, stop_words: DataFrame, verbs: Sequence[str] = (ADD_VERB,)
) -> DataFrame:
    """Per counted ingredient: its uses and its distinct non-NULL recipes."""
    return counted_rows(actions, stop_words, verbs).groupBy(INGREDIENT).agg(
        F.count(F.lit(1)).alias("use_count"),
        F.count_distinct(VIDEO_ID).alias("distinct_recipe_count"),
    )


def most_used_ingredients(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ingredients with the most uses; ties by ingredient text."""
    return top_k(stats, [F.col("use_count").desc(), F.col(INGREDIENT).asc()], k)


def most_widespread_ingredients(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ingredients used in the most distinct recipes; ties by ingredient text."""
    return top_k(stats, [F.col("distinct_recipe_count").desc(), F.col(INGREDIENT).asc()], k)


def stop_word_hits(actions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per stop word: how many added rows and recipes it removes (0 when none)."""
    added = actions.where((F.col(ACTION) == ADD_VERB) & F.col(INGREDIENT).isNotNull())
    hits = added.join(stop_list(stop_words), INGREDIENT, "left_semi").groupBy(INGREDIENT).agg(
        F.count(F.lit(1)).alias("removed_rows"),
        F.count_distinct(VIDEO_ID).alias("removed_recipes"),
    )
    return stop_list(stop_words).join(hits, INGREDIENT, "left").select(
        INGREDIENT,
        F.coalesce("removed_rows", F.lit(0)).alias("removed_rows"),
        F.coalesce("removed_recipes", F.lit(0)).alias("removed_recipes"),
    )


def ingredient_action_counts(actions: DataFrame) -> DataFrame:
    """How often each action is applied to each ingredient, over all actions."""
    return actions.where(F.col(INGREDIENT).isNotNull()).groupBy(ACTION, INGREDIENT).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(VIDEO_ID).alias("recipes")
    )


def recipe_ingredient_sets(counted: DataFrame) -> DataFrame:
    """Distinct (video, ingredient) pairs of counted rows with a video id."""
    return counted.where(F.col(VIDEO_ID).isNotNull()).select(VIDEO_ID, INGREDIENT).distinct()


def ingredient_pair_counts(
    actions: DataFrame, stop_words: DataFrame, min_recipes: int = 2
) -> DataFrame:
    """For pairs of added ingredients a < b: the recipes that use both.

    Co-occurrence is counted from each recipe's distinct ingredient set, so a
    pair costs one row per recipe that holds it; the pair counts are then
    combined map-side before they shuffle.
    """
    # Both sides of the self-join read one written copy of the (recipe, ingredient) pairs.
    sets = stash(recipe_ingredient_sets(counted_rows(actions, stop_words)), "recipe-ingredients")
    return (
        recipe_ingredient_pairs(sets).groupBy("ingredient_a", "ingredient_b")
        .agg(F.count(F.lit(1)).alias("recipe_count"))
        .where(F.col("recipe_count") >= min_recipes)
    )


def recipe_ingredient_pairs(sets: DataFrame, slice_size: int = PAIR_SLICE) -> DataFrame:
    """Every pair of ingredients a < b of every recipe, from distinct (video, ingredient) rows.

    A recipe with d ingredients has d(d-1)/2 pairs. Its first ingredients are
    dealt to slices of about ``slice_size``, and each slice meets the whole
    recipe, so the pairs of a very wide recipe are made in several tasks.
    """
    widths = sets.groupBy(VIDEO_ID).agg(F.ceil(F.count(F.lit(1)) / slice_size).alias("slices"))
    sized = sets.join(widths, VIDEO_ID)
    left = sized.select(
        VIDEO_ID, F.pmod(F.xxhash64(INGREDIENT), "slices").alias("slice"), F.col(INGREDIENT).alias("ingredient_a")
    )
    right = sized.select(
        VIDEO_ID,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"),
        F.col(INGREDIENT).alias("ingredient_b"),
    )
    return left.join(right, [VIDEO_ID, "slice"]).where(F.col("ingredient_a") < F.col("ingredient_b"))


def top_recipes_per_ingredient(
    actions: DataFrame, stop_words: DataFrame, k: int = 3
) -> DataFrame:
    """For every counted ingredient, the ``k`` recipes that add it most often."""
    uses = (
        counted_rows(actions, stop_words)
        .where(F.col(VIDEO_ID).isNotNull())
        .groupBy(INGREDIENT, VIDEO_ID)
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    ranked = top_k_per_group(uses, [INGREDIENT], [F.col("uses").desc(), F.col(VIDEO_ID).asc()], k)
    return ranked.select(INGREDIENT, "rank", VIDEO_ID, "uses")


def normal_form(text: Column) -> Column:
    """A text in Unicode NFKC, case-folded, trimmed and with single spaces; NULL stays NULL.

    The normaliser is a pandas UDF, built here so it ships to workers by
    value: only the standard library and pandas are needed there, not this
    package. Each distinct text of a batch is normalised once.
    """
    def normal_forms(texts: pd.Series) -> pd.Series:
        @cache
        def one(text):
            if text is None:
                return None
            return " ".join(unicodedata.normalize("NFKC", text).split()).casefold()

        return texts.map(one)

    return F.pandas_udf(normal_forms, T.StringType())(text)


def ingredient_spelling_variants(actions: DataFrame) -> DataFrame:
    """Ingredient texts that differ only in case, white space or Unicode form.

    Rows are first reduced to distinct raw texts with their row counts, so the
    Python normaliser (Spark has no built-in NFKC or full case folding) runs
    once per distinct text in Arrow batches, not once per row.
    """
    texts = actions.where(F.col(INGREDIENT).isNotNull()).groupBy(INGREDIENT).agg(
        F.count(F.lit(1)).alias("rows")
    )
    normal = texts.withColumn("normal_form", normal_form(F.col(INGREDIENT)))
    return (
        normal.groupBy("normal_form")
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.sum("rows").alias("row_count"),
            F.sort_array(F.collect_list(INGREDIENT)).alias("variants"),
        )
        .where(F.col("variant_count") >= 2)
    )


def recipe_profiles(actions: DataFrame) -> DataFrame:
    """Per video: the sorted sets of its distinct actions and distinct ingredients."""
    return actions.groupBy(VIDEO_ID).agg(
        F.sort_array(F.collect_set(ACTION)).alias("actions"),
        F.sort_array(F.collect_set(INGREDIENT)).alias("ingredients"),
    )


def action_verb_stats(actions: DataFrame) -> DataFrame:
    """Per action text: rows, distinct recipes, and the length of its timed rows."""
    timed = (
        F.col(START_TIME).isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col(START_TIME))
    )
    length = F.when(timed, F.col("end_time") - F.col(START_TIME))
    return actions.groupBy(ACTION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(VIDEO_ID).alias("recipes"),
        F.count(length).alias("timed_rows"),
        F.sum(length).alias("total_length"),
        F.max(length).alias("max_length"),
    ).withColumn(
        "mean_length",
        F.when(F.col("timed_rows") > 0, F.col("total_length") / F.col("timed_rows")),
    )
