"""Time-interval measures of recipes: overlaps, spans, gaps, active time,
covered time, breaks, concurrency and segments.

Two families live here.

*Neighbour measures* (overlaps, gaps, active time) compare each row with the
row just before it in its video, ordered by start, end, action, ingredient,
NULLs first. They first collapse exact repeats into one row with a ``copies``
count -- a map-side combine, so a heavily repeated row costs nothing -- and
then run :func:`~mise.operators.scan.ordered_scan`, which splits long videos
over many tasks. A repeat's predecessor is its own earlier copy, so its effect
follows from its own interval.

*Union measures* (covered time, breaks, concurrency, overlapping pairs,
segments) look at *valid* rows only -- non-NULL video id and times, start not
after end -- and sweep them in time order with running maxima and sums rather
than comparing rows pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.operators.ranking import top_k
from mise.operators.scan import hot_groups, ordered_scan, rows_of_groups
from mise.schema import ACTION, ACTION_COLUMNS, END_TIME, INGREDIENT, START_TIME, VIDEO_ID
from mise.sources.stash import stash

# The order of rows inside a video for neighbour measures.
ROW_ORDER = (START_TIME, END_TIME, ACTION, INGREDIENT)



def _start() -> Column:
    return F.col(START_TIME)


def _end() -> Column:
    return F.col(END_TIME)


def collapse_repeats(actions: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Distinct action rows with ``copies``, the number of exact repeats.

    ``within`` names extra columns that keep rows apart, such as a source file.
    """
    return actions.groupBy(*within, *ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _times(start: Column, end: Column) -> Column:
    return F.struct(start.alias("s"), end.alias("e"))


def with_previous(
    actions: DataFrame, lag: tuple[str, ...], within: tuple[str, ...] = (), bounded: bool = False
) -> DataFrame:
    """Rows with the previous row's ``lag`` columns, and ``copies`` per row.

    In videos too large for one task, exact repeats are first collapsed
    (map-side) so the range split can cut between any two rows; a repeat's
    predecessor is then its own earlier copy. Elsewhere every row is its own
    entry with ``copies`` 1: repeats sit next to each other in the window
    order, which gives the same results without the extra aggregation.
    With ``bounded`` every group is known to fit in one task, so none is counted.
    """
    group = [*within, VIDEO_ID]
    hot = None if bounded else hot_groups(actions, group)
    usual = actions if hot is None else rows_of_groups(actions, hot, inside=False)
    scanned = ordered_scan(
        usual.select(*within, *ACTION_COLUMNS, F.lit(1).cast("bigint").alias("copies")),
        group, ROW_ORDER, lag=lag, split=False)
    if hot is None:
        return scanned
    collapsed = collapse_repeats(rows_of_groups(actions, hot), within)
    return scanned.unionByName(ordered_scan(collapsed, group, ROW_ORDER, lag=lag, split=True))


def overlap_flags(
    actions: DataFrame, within: tuple[str, ...] = (), count_repeats: bool = False, bounded: bool = False
) -> DataFrame:
    """Distinct rows with how many of their copies are overlap rows.

    The first copy overlaps when its start lies within the previous row's
    closed interval. Every later copy overlaps the copy just before it exactly
    when its own start is not after its end. ``within`` names extra columns
    that separate videos, such as the file the rows came from.

    With ``count_repeats``, ``repeat_rows`` counts the entry's rows that
    exactly repeat an earlier row: exact repeats are neighbours in the scan
    order, so a row repeats when it equals its predecessor in every column.
    """
    lag = ROW_ORDER if count_repeats else (START_TIME, END_TIME)
    scanned = with_previous(actions, lag, within, bounded)
    if count_repeats:
        same = F.col("has_prev")
        for c in ROW_ORDER:
            same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        scanned = scanned.withColumn(
            "repeat_rows", F.col("copies") - 1 + F.when(same, 1).otherwise(0)
        )
    first = F.coalesce(
        F.col("has_prev") & _start().between(F.col("prev_start_time"), F.col("prev_end_time")),
        F.lit(False),
    )
    repeats = F.when(_start() <= _end(), F.col("copies") - 1).otherwise(F.lit(0))
    return scanned.withColumn("first_overlaps", first).withColumn("repeat_overlaps", repeats)


def overlap_rows(flags: DataFrame) -> Column:
    return F.col("first_overlaps").cast("bigint") + F.col("repeat_overlaps")


def overlapping_actions(actions: DataFrame, ordered: bool = False) -> DataFrame:
    """Rows whose start lies within the interval of the row just before them.

    Touching and identical intervals count; a row is compared with its direct
    predecessor only. One output row per overlap row, repeats included, with
    the predecessor's times as ``prev_start_time`` and ``prev_end_time``.
    With ``ordered`` the listing is sorted by video, start and end (a global
    sort, for reading the listing; counts never need it).
    """
    flags = overlap_flags(actions)
    previous = _times(F.col("prev_start_time"), F.col("prev_end_time"))
    own = _times(_start(), _end())
    emitted = F.concat(
        F.array_repeat(previous, F.col("first_overlaps").cast("int")),
        F.array_repeat(own, F.col("repeat_overlaps").cast("int")),
    )
    listing = flags.select(*ACTION_COLUMNS, F.explode(emitted).alias("prev")).select(
        *ACTION_COLUMNS,
        F.col("prev.s").alias("prev_start_time"),
        F.col("prev.e").alias("prev_end_time"),
    )
    # Written before it is sorted: a global sort reads its input twice, to sample it and to sort it.
    return stash(listing, "overlap-listing").orderBy(VIDEO_ID, START_TIME, END_TIME) if ordered else listing


def overlap_count(actions: DataFrame) -> DataFrame:
    """One row: how many rows overlap the row before them (0 for no input)."""
    flags = overlap_flags(actions)
    return flags.agg(F.coalesce(F.sum(overlap_rows(flags)), F.lit(0)).alias("overlap_count"))


def recipe_overlap_counts(actions: DataFrame) -> DataFrame:
    """Per video: its rows and how many of them overlap their predecessor."""
    flags = overlap_flags(actions)
    return flags.groupBy(VIDEO_ID).agg(
        F.sum("copies").alias("rows"), F.sum(overlap_rows(flags)).alias("overlap_rows")
    )


def recipe_spans(actions: DataFrame) -> DataFrame:
    """Per video: first start, last end, and the span between, breaks included."""
    return actions.groupBy(VIDEO_ID).agg(
        F.min(START_TIME).alias("min_start_time"),
        F.max(END_TIME).alias("max_end_time"),
    ).withColumn("duration", F.col("max_end_time") - F.col("min_start_time"))


def longest_of(per_video: DataFrame, k: int) -> DataFrame:
    """The ``k`` per-video rows with the greatest non-NULL ``duration``, ties by video id."""
    ranked = per_video.where(F.col("duration").isNotNull())
    order = [F.col("duration").desc(), F.col(VIDEO_ID).asc_nulls_first()]
    return top_k(ranked, order, k)


def longest_by_span(actions: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` recipes with the greatest span, longest first."""
    return longest_of(recipe_spans(actions), k)


def _gap_parts(actions: DataFrame) -> DataFrame:
    """Distinct rows with the gap of their first copy and of their later copies."""
    scanned = with_previous(actions, (END_TIME,))
    return scanned.select(
        *ACTION_COLUMNS,
        "copies",
        (_start() - F.col("prev_end_time")).alias("first_gap"),
        (_start() - _end()).alias("repeat_gap"),
    )


def action_gaps(actions: DataFrame) -> DataFrame:
    """Per row: its start minus the end of the row before it in its video.

    Positive is a break, negative an overlap, NULL for a video's first row or
    when a time is missing. One row per input row, repeats included.
    """
    parts = _gap_parts(actions)
    gaps = F.concat(
        F.array(F.col("first_gap")),
        F.array_repeat(F.col("repeat_gap"), (F.col("copies") - 1).cast("int")),
    )
    return parts.select(VIDEO_ID, START_TIME, END_TIME, F.explode(gaps).alias("gap"))


def _clamped(gap: Column) -> Column:
    """A negative gap is an overlap, not a break: it counts as 0. NULL stays NULL."""
    return F.when(gap < 0, F.lit(0)).otherwise(gap)


def recipe_active_times(actions: DataFrame) -> DataFrame:
    """Per video: span minus the breaks between consecutive rows.

    Only the direct predecessor is seen, so in [0,100] [10,20] [30,40] the gap
    of 10 counts. NULL gaps are skipped; a video whose gaps are all NULL (one
    row, say) has a NULL active time.
    """
    parts = _gap_parts(actions)
    first = _clamped(F.col("first_gap"))
    repeats = F.when(F.col("copies") > 1, (F.col("copies") - 1) * _clamped(F.col("repeat_gap")))
    breaks = F.when(first.isNull() & repeats.isNull(), F.lit(None)).otherwise(
        F.coalesce(first, F.lit(0)) + F.coalesce(repeats, F.lit(0))
    )
    return parts.groupBy(VIDEO_ID).agg(
        F.min(START_TIME).alias("min_start_time"),
        F.max(END_TIME).alias("max_end_time"),
        F.sum(breaks).alias("breaks"),
    ).select(
        VIDEO_ID,
        "min_start_time",
        "max_end_time",
        (F.col("max_end_time") - F.col("min_start_time") - F.col("breaks")).alias("duration"),
    )


def longest_by_active_time(actions: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` recipes with the greatest active time; one-row videos never rank."""
    return longest_of(recipe_active_times(actions), k)


def valid_intervals(actions: DataFrame) -> DataFrame:
    """Rows with a video id and both times, start not after end."""
    return actions.where(
        F.col(VIDEO_ID).isNotNull() & _start().isNotNull() & _end().isNotNull() & (_start() <= _end())
    )


def _distinct_intervals(actions: DataFrame) -> DataFrame:
    return (
        valid_intervals(actions)
        .groupBy(VIDEO_ID, START_TIME, END_TIME)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def _valid_split(actions: DataFrame) -> DataFrame | bool:
    """The videos with too many valid rows for one window partition; False if there are none.

    Checked on the raw rows (a cheap count over the video id column), so the
    aggregations that follow are not computed twice.
    """
    return hot_groups(valid_intervals(actions), [VIDEO_ID]) or False


def _swept(actions: DataFrame, split: DataFrame | bool) -> DataFrame:
    """Distinct valid intervals with the greatest end of all earlier ones."""
    return ordered_scan(
        _distinct_intervals(actions), [VIDEO_ID], (START_TIME, END_TIME),
        max_before=(END_TIME,), split=split,
    )


def recipe_covered_time(actions: DataFrame) -> DataFrame:
    """Per video: span, time covered by the union of its intervals, and idle rest.

    Sweeping intervals by start, each adds the part of itself beyond the
    greatest end seen so far, so the sum is the length of the union.
    """
    new_cover = F.greatest(
        F.lit(0), _end() - F.greatest(_start(), F.col(f"{END_TIME}_max_before"))
    )
    per_video = _swept(actions, _valid_split(actions)).groupBy(VIDEO_ID).agg(
        (F.max(END_TIME) - F.min(START_TIME)).alias("span"),
        F.sum(new_cover).alias("covered_time"),
    )
    return per_video.withColumn("idle_time", F.col("span") - F.col("covered_time"))


def recipe_breaks(actions: DataFrame) -> DataFrame:
    """Every stretch of a video's time that no valid interval covers.

    A break opens where an interval starts after the greatest end so far;
    touching intervals leave no break. ``break_no`` counts a video's breaks
    from 1 in time order.
    """
    covered_until = F.col(f"{END_TIME}_max_before")
    split = _valid_split(actions)
    breaks = (
        _swept(actions, split)
        .where(_start() > covered_until)
        .select(
            VIDEO_ID,
            covered_until.alias("break_start"),
            _start().alias("break_end"),
            F.lit(1).alias("one"),
        )
    )
    numbered = ordered_scan(
        breaks, [VIDEO_ID], ("break_start",), sum_through=("one",), split=split
    )
    return numbered.select(
        VIDEO_ID,
        F.col("one_sum_through").cast("int").alias("break_no"),
        "break_start",
        "break_end",
        (F.col("break_end") - F.col("break_start")).alias("length"),
    )


def _time_events(intervals: DataFrame) -> DataFrame:
    """One start (``kind`` 0) and one end event (1) per interval, with ``n`` 1."""
    events = F.array(
        F.struct(_start().alias("t"), F.lit(0).alias("kind")),
        F.struct(_end().alias("t"), F.lit(1).alias("kind")),
    )
    return intervals.select(VIDEO_ID, F.explode(events).alias("ev")).select(
        VIDEO_ID, "ev.t", "ev.kind", F.lit(1).cast("bigint").alias("n")
    )


def _swept_events(actions: DataFrame, name: str, measure: Column) -> DataFrame:
    """Start and end events of valid intervals with the running sum of ``measure``, in time order.

    Starts come before ends at the same instant. Intervals travel once, to their
    video's task, and become events there. Only videos too large for one task
    have their events counted per instant first, so that they can be split.
    """
    split = _valid_split(actions)
    valid = valid_intervals(actions).select(VIDEO_ID, START_TIME, END_TIME)
    usual = valid if split is False else rows_of_groups(valid, split, inside=False)

    def sweep(events: DataFrame, split: bool) -> DataFrame:
        return ordered_scan(
            events.withColumn(name, measure), [VIDEO_ID], ("t", "kind"), sum_through=(name,), split=split)

    swept = sweep(_time_events(usual.repartition(VIDEO_ID)), split=False)
    if split is False:
        return swept
    counted = _time_events(rows_of_groups(valid, split)).groupBy(VIDEO_ID, "t", "kind").agg(F.sum("n").alias("n"))
    return swept.unionByName(sweep(counted, split=True))


def recipe_peak_concurrency(actions: DataFrame) -> DataFrame:
    """Per video: the most valid intervals holding one instant, and the first such instant.

    Events are swept in time order with starts before ends at the same
    instant, because closed intervals that touch share that instant; the
    running balance after an instant's starts is its concurrency.
    """
    swept = _swept_events(actions, "delta", F.when(F.col("kind") == 0, F.col("n")).otherwise(-F.col("n")))
    at_starts = swept.where(F.col("kind") == 0).select(
        VIDEO_ID, "t", F.col("delta_sum_through").alias("running")
    )
    return at_starts.groupBy(VIDEO_ID).agg(
        F.max("running").alias("peak"),
        F.min_by("t", F.struct(-F.col("running"), F.col("t"))).alias("peak_at"),
    )


def overlap_pair_counts(actions: DataFrame) -> DataFrame:
    """Per video: how many unordered pairs of valid rows intersect in time.

    All pairs minus the disjoint ones; a pair is disjoint exactly when one
    interval ends before the other starts, so sweeping starts and ends in time
    order (starts first at equal instants) counts, at each start, the
    intervals that already ended. No pair is ever materialised.
    """
    swept = _swept_events(actions, "ends", F.when(F.col("kind") == 1, F.col("n")).otherwise(F.lit(0)))
    starts = swept.where(F.col("kind") == 0)
    per_video = starts.groupBy(VIDEO_ID).agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n").cast("decimal(19,0)") * F.col("ends_sum_through")).alias("disjoint"),
    )
    return per_video.select(
        VIDEO_ID,
        "rows",
        # The product passes a long's range before the number of pairs does.
        F.expr("cast(rows as decimal(19,0)) * (rows - 1) div 2 - cast(disjoint as bigint)"),
    ).toDF(VIDEO_ID, "rows", "pairs")


def recipe_segments(actions: DataFrame, pause: int = 30000) -> DataFrame:
    """Splits each video at pauses longer than ``pause`` milliseconds.

    A valid row opens a new segment when its start is more than ``pause``
    after the greatest end of all earlier rows. One row per segment with its
    first start, last end and number of rows, repeats included.
    """
    covered_until = F.col(f"{END_TIME}_max_before")
    opens = F.when(~F.col("has_prev") | (_start() - covered_until > pause), 1).otherwise(0)
    split = _valid_split(actions)
    flagged = _swept(actions, split).withColumn("opens", opens)
    numbered = ordered_scan(
        flagged.drop("has_prev", f"{END_TIME}_max_before"),
        [VIDEO_ID],
        (START_TIME, END_TIME),
        sum_through=("opens",),
        split=split,
    )
    return numbered.groupBy(
        VIDEO_ID, F.col("opens_sum_through").cast("int").alias("segment_no")
    ).agg(
        F.min(START_TIME).alias("segment_start"),
        F.max(END_TIME).alias("segment_end"),
        F.sum("copies").alias("rows"),
    )


def recipe_length_histogram(actions: DataFrame) -> DataFrame:
    """How many recipes have a span in each whole minute (NULL ids are one recipe)."""
    spans = recipe_spans(actions).where(F.col("duration") >= 0)
    return spans.groupBy(F.floor(F.col("duration") / 60000).cast("bigint").alias("bucket_minute")).agg(
        F.count(F.lit(1)).alias("recipes")
    )
