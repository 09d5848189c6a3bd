"""Per-recipe sequences, log hygiene and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.operators.intervals import with_previous, overlap_flags, overlap_rows
from mise.operators.scan import ordered_scan
from mise.schema import ACTION, ACTION_COLUMNS, END_TIME, INGREDIENT, START_TIME, VIDEO_ID


def recipe_ingredient_order(actions: DataFrame) -> DataFrame:
    """Per video, its ingredients in the order they first appear.

    ``position`` numbers a video's ingredients from 1 by first start time,
    ties by ingredient text. The numbering is a running count over a range
    split, so a video with a very long ingredient list is not one task.
    """
    firsts = (
        actions.where(
            F.col(VIDEO_ID).isNotNull() & F.col(INGREDIENT).isNotNull() & F.col(START_TIME).isNotNull()
        )
        .groupBy(VIDEO_ID, INGREDIENT)
        .agg(F.min(START_TIME).alias("first_start_time"))
        .withColumn("one", F.lit(1))
    )
    numbered = ordered_scan(firsts, [VIDEO_ID], ("first_start_time", INGREDIENT), sum_through=("one",))
    return numbered.select(
        VIDEO_ID,
        INGREDIENT,
        "first_start_time",
        F.col("one_sum_through").cast("int").alias("position"),
    )


def action_transitions(actions: DataFrame) -> DataFrame:
    """How often one action directly follows another within a recipe.

    Rows of each non-NULL video are taken by start, end, action, ingredient;
    every row with a successor gives one (action, next_action) pair. A row
    repeated m times follows itself m - 1 times.
    """
    scanned = with_previous(actions.where(F.col(VIDEO_ID).isNotNull()), (ACTION,))
    steps = F.array(
        F.struct(
            F.col(f"prev_{ACTION}").alias("action"),
            F.col(ACTION).alias("next_action"),
            F.when(F.col("has_prev"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n"),
        ),
        F.struct(
            F.col(ACTION).alias("action"),
            F.col(ACTION).alias("next_action"),
            (F.col("copies") - 1).alias("n"),
        ),
    )
    return (
        scanned.select(F.explode(steps).alias("step"))
        .where(F.col("step.n") > 0)
        .groupBy(F.col("step.action").alias("action"), F.col("step.next_action").alias("next_action"))
        .agg(F.sum("step.n").alias("transitions"))
    )


def action_log_quality_summary(actions: DataFrame) -> DataFrame:
    """One row counting the kinds of dirt in the action log.

    The overlap and repeat flags are added to the rows in one ordered scan,
    everything is counted per video and the videos are summed into the single
    row. Empty input gives zeros.
    """
    flags = overlap_flags(actions, count_repeats=True)
    copies = F.col("copies")

    def rows_where(cond):
        return F.sum(F.when(cond, copies).otherwise(F.lit(0)))

    per_video = flags.groupBy(VIDEO_ID).agg(
        F.sum(copies).alias("rows"),
        F.sum("repeat_rows").alias("repeat_rows"),
        rows_where(F.col(START_TIME).isNull()).alias("null_start_rows"),
        rows_where(F.col(END_TIME).isNull()).alias("null_end_rows"),
        rows_where(F.col(ACTION).isNull()).alias("null_action_rows"),
        rows_where(F.col(INGREDIENT).isNull()).alias("null_ingredient_rows"),
        rows_where(F.col(END_TIME) < F.col(START_TIME)).alias("reversed_rows"),
        rows_where(F.col(START_TIME) < 0).alias("negative_start_rows"),
        F.sum(overlap_rows(flags)).alias("overlap_rows"),
    )
    named = F.col(VIDEO_ID).isNotNull()

    def total(name):
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")

    return per_video.agg(
        total("rows").alias("total_rows"),
        F.count(F.when(named, F.lit(1))).alias("videos"),
        F.coalesce(F.sum(F.when(~named, F.col("rows"))), F.lit(0)).cast("bigint").alias("null_video_rows"),
        total("null_start_rows").alias("null_start_rows"),
        total("null_end_rows").alias("null_end_rows"),
        total("null_action_rows").alias("null_action_rows"),
        total("null_ingredient_rows").alias("null_ingredient_rows"),
        total("reversed_rows").alias("reversed_rows"),
        total("negative_start_rows").alias("negative_start_rows"),
        total("repeat_rows").alias("repeated_rows"),
        F.count(F.when(named & (F.col("rows") == 1), F.lit(1))).alias("single_row_videos"),
        total("overlap_rows").alias("overlap_rows"),
    )


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """Each distinct action row once; NULLs are equal, texts compare exactly."""
    return actions.select(*ACTION_COLUMNS).distinct()


def sample_whole_recipes(actions: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible sample of whole recipes.

    Each non-NULL video is kept with probability ``fraction`` by a seeded hash
    of its id, so the decision needs no shuffle, a kept video keeps all of its
    rows wherever they are, and the same seed gives the same sample.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(VIDEO_ID)), F.lit(1 << 53)) / float(1 << 53)
    return actions.where(F.col(VIDEO_ID).isNotNull() & (unit < fraction)).select(*ACTION_COLUMNS)
