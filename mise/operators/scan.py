"""Ordered scans within groups that stay balanced when one group is huge.

Many action-log measures look at rows in time order inside one video: the row
just before, the latest end so far, a running count. The textbook plan,
``Window.partitionBy(video)``, sends each video to one task. That is right for
ordinary videos, but a single live-stream video can hold a large share of all
rows, and its task would then carry the whole video.

:func:`ordered_scan` therefore first checks group sizes with a cheap
map-side-combined count. Groups of at most ``mise.scan.maxGroupRows`` rows (a
session setting, default two million) go through the plain window. Only the
rows of larger groups are split, so a few of them don't make all rows travel
more than once:

1. ``repartitionByRange`` on (group, order) cuts the rows into contiguous
   ranges from a sample, so a hot group spreads over many tasks. Each task's
   slice of a group is a *chunk*. The rows are written to the session's
   checkpoint folder with their chunk, which fixes the range boundaries: every
   later step reads the same files, and a lost executor cannot re-sample them.
2. A window partitioned by (group, chunk) computes lag, running max and
   running sum locally.
3. One summary row per chunk (last row, chunk max, chunk sum) goes through a
   small window over the chunks of each group, which yields what every chunk
   inherits from the chunks before it.
4. A join on (group, chunk) folds that carry into each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.sources.stash import stash

MAX_GROUP_ROWS_CONF = "mise.scan.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 2_000_000

_GROUP = "_scan_group"
_CHUNK = "_scan_chunk"
_FIRST = "_scan_first_in_chunk"


def _asc(names: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in names]


def max_group_rows(df: DataFrame) -> int:
    """The largest group the plain window may handle, from the session setting."""
    return int(df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def hot_groups(df: DataFrame, group: Sequence[str]) -> DataFrame | None:
    """The groups too large for one task, or None if there are none (counts combine map-side).

    They are few: each holds more rows than the session's group limit.
    """
    limit = max_group_rows(df)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.where(F.col("_rows") > limit).select(*group)
    found = hot.collect()
    return df.sparkSession.createDataFrame(found, hot.schema) if found else None


def rows_of_groups(df: DataFrame, groups: DataFrame, inside: bool = True) -> DataFrame:
    """The rows of ``df`` in the few given ``groups`` (NULLs match), or those outside of them."""
    keys = groups.select(*[F.col(c).alias(f"_hot_{c}") for c in groups.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_hot_{c}")) for c in groups.columns]
    return df.join(F.broadcast(keys), same, "left_semi" if inside else "left_anti")


def ordered_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    lag: Sequence[str] = (),
    max_before: Sequence[str] = (),
    sum_through: Sequence[str] = (),
    or_before: Sequence[str] = (),
    split: DataFrame | bool | None = None,
) -> DataFrame:
    """Adds per-row results of a scan over each group in ascending order.

    ``group`` columns define the groups (NULL is a value of its own); rows are
    taken in ascending ``order``, NULLs first. For rows that tie on every
    ``order`` column the sequence is arbitrary, so callers that care make the
    order total first (for example by collapsing exact repeats).

    Added columns:

    * ``has_prev``: whether an earlier row exists in the group.
    * ``prev_<c>`` for each ``c`` in ``lag``: ``c`` on the row just before.
    * ``<c>_max_before`` for each ``c`` in ``max_before``: greatest ``c``
      over all earlier rows of the group (NULL if none or all NULL).
    * ``<c>_sum_through`` for each ``c`` in ``sum_through``: sum of ``c``
      over the rows up to and including this one (NULL values skipped).
    * ``<c>_or_before`` for each ``c`` in ``or_before``: the bits that ``c``
      has set on any earlier row of the group (NULL if none or all NULL).

    ``split`` names the groups to split over tasks: a table of them, True for
    all or False for none. By default they are the :func:`hot_groups` of ``df``.
    """
    group, order = list(group), list(order)
    measures = (group, order, lag, max_before, sum_through, or_before)
    if split is None:
        split = hot_groups(df, group) or False
    if split is False:
        return _window_scan(df, *measures)
    if split is True:
        return _split_scan(df, *measures)
    return _window_scan(rows_of_groups(df, split, inside=False), *measures).unionByName(
        _split_scan(rows_of_groups(df, split), *measures))


def _window_scan(df, group, order, lag, max_before, sum_through, or_before) -> DataFrame:
    """The plain plan: one window partition per group."""
    w = Window.partitionBy(*group).orderBy(*_asc(order))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    through = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "*",
        F.lag(F.lit(1)).over(w).isNotNull().alias("has_prev"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in lag],
        *[F.max(c).over(before).alias(f"{c}_max_before") for c in max_before],
        *[F.sum(c).over(through).alias(f"{c}_sum_through") for c in sum_through],
        *[F.bit_or(c).over(before).alias(f"{c}_or_before") for c in or_before],
    )


def _split_scan(df, group, order, lag, max_before, sum_through, or_before) -> DataFrame:
    """The plan for hot groups: range chunks, local windows, carried summaries."""
    keyed = df.withColumn(_GROUP, F.struct(*[F.col(g) for g in group]))
    ranged = keyed.repartitionByRange(*_asc(group + order))
    chunked = stash(ranged.withColumn(_CHUNK, F.spark_partition_id()), "scan-chunks")

    w = Window.partitionBy(_GROUP, _CHUNK).orderBy(*_asc(order))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    through = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.select(
        "*",
        F.lag(F.lit(1)).over(w).isNull().alias(_FIRST),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in lag],
        *[F.max(c).over(before).alias(f"_max_{c}") for c in max_before],
        *[F.sum(c).over(through).alias(f"_sum_{c}") for c in sum_through],
        *[F.bit_or(c).over(before).alias(f"_or_{c}") for c in or_before],
    )

    summary_aggs = [F.lit(1).alias("_one")]
    if lag:
        summary_aggs.append(
            F.max_by(F.struct(*[F.col(c) for c in lag]), F.struct(*[F.col(c) for c in order]))
            .alias("_last")
        )
    summary_aggs += [F.max(c).alias(f"_cmax_{c}") for c in max_before]
    summary_aggs += [F.sum(c).alias(f"_csum_{c}") for c in sum_through]
    summary_aggs += [F.bit_or(c).alias(f"_cor_{c}") for c in or_before]
    summaries = chunked.groupBy(_GROUP, _CHUNK).agg(*summary_aggs)

    ws = Window.partitionBy(_GROUP).orderBy(_CHUNK)
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    carries = summaries.select(
        _GROUP,
        _CHUNK,
        F.lag("_one").over(ws).isNotNull().alias("_carry_exists"),
        *([F.lag("_last").over(ws).alias("_carry_last")] if lag else []),
        *[F.max(f"_cmax_{c}").over(earlier).alias(f"_carry_max_{c}") for c in max_before],
        *[F.sum(f"_csum_{c}").over(earlier).alias(f"_carry_sum_{c}") for c in sum_through],
        *[F.bit_or(f"_cor_{c}").over(earlier).alias(f"_carry_or_{c}") for c in or_before],
    )

    joined = local.join(carries, [_GROUP, _CHUNK], "inner")
    first = F.col(_FIRST)
    out = [F.col(c) for c in df.columns]
    out.append((~first | F.col("_carry_exists")).alias("has_prev"))
    for c in lag:
        out.append(
            F.when(first, F.col("_carry_last")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        )
    for c in max_before:
        out.append(F.greatest(f"_max_{c}", f"_carry_max_{c}").alias(f"{c}_max_before"))
    for c in sum_through:
        local_sum, carry_sum = F.col(f"_sum_{c}"), F.col(f"_carry_sum_{c}")
        out.append(
            F.when(local_sum.isNull() & carry_sum.isNull(), F.lit(None))
            .otherwise(F.coalesce(local_sum, F.lit(0)) + F.coalesce(carry_sum, F.lit(0)))
            .alias(f"{c}_sum_through")
        )
    for c in or_before:
        local_bits, carry_bits = F.col(f"_or_{c}"), F.col(f"_carry_or_{c}")
        both = local_bits.bitwiseOR(carry_bits)
        out.append(F.coalesce(both, local_bits, carry_bits).alias(f"{c}_or_before"))
    return joined.select(*out)
