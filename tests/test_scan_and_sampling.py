"""The ordered scan against a plain window on generated groups; whole-recipe sampling."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from mise.operators.recipes import sample_whole_recipes
from mise.operators.scan import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_CONF, hot_groups, ordered_scan
from mise.schema import ACTION_SCHEMA
from tests.helpers import assert_same_rows, spark_rows

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 30), st.integers(-5, 5)),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, split=st.booleans())
def test_scan_equals_window(spark, rows, split):
    df = spark.createDataFrame(rows, "g string, t int, x int").repartition(7)
    got = ordered_scan(df, ["g"], ["t"], lag=["x"], max_before=["x"], sum_through=["x"], or_before=["x"], split=split)
    w = Window.partitionBy("g").orderBy("t")
    want = df.select(
        "*",
        F.lag(F.lit(1)).over(w).isNotNull().alias("has_prev"),
        F.lag("x").over(w).alias("prev_x"),
        F.max("x").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("x_max_before"),
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("x_sum_through"),
        F.bit_or("x").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("x_or_before"),
    )
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_only_groups_over_the_limit_are_split(spark):
    rows = [("big", t, t) for t in range(40)] + [(None, t, -t) for t in range(30)] + [("small", t, 2 * t) for t in range(10)]
    df = spark.createDataFrame(rows, "g string, t int, x int")
    spark.conf.set(MAX_GROUP_ROWS_CONF, "20")
    try:
        assert {r.g for r in hot_groups(df, ["g"]).collect()} == {"big", None}
        got = ordered_scan(df, ["g"], ["t"], lag=["x"], sum_through=["x"])
        written = {f.rsplit("/", 1)[0] for f in got.inputFiles() if "scan-chunks" in f}
        assert {r.g for r in spark.read.parquet(*written).select("g").distinct().collect()} == {"big", None}
    finally:
        spark.conf.set(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    assert_same_rows(spark_rows(got), spark_rows(ordered_scan(df, ["g"], ["t"], lag=["x"], sum_through=["x"], split=False)))


def test_sample_keeps_whole_recipes(spark, small_dir):
    actions = spark.read.parquet(f"{small_dir}/recipe_actions.parquet")
    videos = actions.where(F.col("video_id").isNotNull()).select("video_id").distinct().count()
    for fraction, seed in ((0.1, 1), (0.5, 2)):
        sample = sample_whole_recipes(actions, fraction, seed)
        kept = sample.select("video_id").distinct()
        n = kept.count()
        spread = 4 * math.sqrt(videos * fraction * (1 - fraction)) + 1
        assert abs(n - fraction * videos) <= spread
        whole = actions.join(kept, "video_id", "left_semi")
        assert_same_rows(spark_rows(sample), spark_rows(whole))
        assert sample.where(F.col("video_id").isNull()).count() == 0
        assert_same_rows(spark_rows(sample), spark_rows(sample_whole_recipes(actions, fraction, seed)))


def test_sample_of_odd_rows(spark):
    rows = [("v1", 0, 1, "add", None), ("v1", 0, 1, "add", None), (None, 0, 1, "add", "x")]
    sample = sample_whole_recipes(spark.createDataFrame(rows, ACTION_SCHEMA), 1.0, 0)
    assert sample.count() == 2
