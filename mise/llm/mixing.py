"""Mixing sources to target weights.

Every document gets a hash-random place between 0 and 1. Within its source,
documents are taken in order of place until the source's budget of words is
spent: whole passes over the source first, then a cut at the exact word. The
cut comes from distributed prefix sums over slices of the places, so no task
holds a source, and the choice is the same in every run.
"""

from __future__ import annotations

import re
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mise.llm.common import WORD_PATTERN, saved, word_count

#: Documents of one source that one slice of places holds, about.
SLICE_DOCUMENTS = 20_000


def place(doc_id: str, seed: int) -> Column:
    """A document's hash-random place in its source, from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) / F.lit(float(1 << 53))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """Adds each source's ``target``: its share of all words by weight.

    ``sources`` has a row per source: source, source_size, and any more. In code
    point order, NULL last, sources weigh ``weights``, repeating. A target
    stops at ``max_passes`` times the source's size, and the others share the
    excess by weight. With sources in order of cap over weight, the level they
    fill up to is the greatest of (words left) / (weight left); a source gets
    its weight times that level, or its cap if that is less.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    return (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * max_passes)
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "cap", "level")
    )


def source_cuts(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """Per source, where its budget ends.

    ``sized`` has source, size and place. Returns source, source_size, target,
    passes (whole passes over the source), cut_place (documents placed below
    it are taken once more), cut_words of the cut_size words placed exactly
    there.
    """
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / SLICE_DOCUMENTS).alias("slices"))
    sources = saved(
        source_targets(sources, weights, max_passes)
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("budget") - F.col("passes") * F.col("source_size")),
        "mix-sources",
    )
    sliced = sized.where(F.col("size") > 0).join(
        sources.select(F.col("source").alias("s"), "slices", "rest"), F.col("source").eqNullSafe(F.col("s"))
    ).withColumn("slice", F.floor(F.col("place") * F.col("slices")))
    up_to = Window.partitionBy("source").orderBy("slice")
    crossing = (
        sliced.groupBy("source", "slice", "rest").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(F.col("source").alias("c"), F.col("slice").alias("cut_slice"), "before")
    )
    # Only the slice that the cut falls in is sorted document by document.
    in_order = Window.partitionBy("source").orderBy("place")
    cuts = (
        sliced.join(crossing, F.col("source").eqNullSafe(F.col("c")) & (F.col("slice") == F.col("cut_slice")))
        .groupBy("source", "place", "rest", "before").agg(F.sum("size").alias("cut_size"))
        .withColumn("start", F.col("before") + F.sum("cut_size").over(in_order) - F.col("cut_size"))
        .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("cut_size")))
        .select(F.col("source").alias("c"), F.col("place").alias("cut_place"),
                (F.col("rest") - F.col("start")).alias("cut_words"), "cut_size")
    )
    # Written, so that Spark knows its size and joins it without a shuffle of the documents.
    return saved(sources.join(cuts, F.col("source").eqNullSafe(F.col("c")), "left").select(
        "source", "source_size", "target", "passes", "cut_place", "cut_words", "cut_size"), "mix-cuts")


def with_taken(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds source_size, target and taken: the words that the mix takes of each row.

    Rows placed exactly at the cut (one document, but for repeated rows) share
    its words in proportion to their sizes.
    """
    cuts = cuts.withColumnRenamed("source", "cut_source")
    joined = sized.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    once_more = (
        F.when(F.col("place") < F.col("cut_place"), F.col("size"))
        .when(F.col("place") == F.col("cut_place"),
              F.floor(F.col("size") * F.col("cut_words") / F.greatest("cut_size", F.lit(1))))
        .otherwise(0)
    )
    return joined.withColumn("taken", (F.col("passes") * F.col("size") + once_more).cast("long")).drop(
        "cut_source", "passes", "cut_place", "cut_words", "cut_size")


def mix_plan(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3, seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of every document.

    Returns doc_id, size, source_size, target and taken. A NULL or empty text
    has size 0 and nothing is taken of it; documents without a source form one
    of their own; an empty table gives an empty result. Repeated rows each
    count.
    """
    sized = saved(
        docs.select("doc_id", "source", word_count("text").alias("size"), place("doc_id", seed).alias("place")),
        "mix-sizes",
    )
    return with_taken(sized, source_cuts(sized, weights, max_passes)).select(
        "doc_id", "size", "source_size", "target", "taken")


@F.udf(StringType(), useArrow=False)
def _first_words(text: str, count: int) -> str:
    """The text up to the end of its ``count``-th word."""
    return text[: next(islice(re.finditer(WORD_PATTERN, text), count - 1, None)).end()]


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3, seed: int = 0,
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as often as the mix takes them.

    Columns stay as they are. The document at a source's cut ends after the
    last word that the budget allows; its n_chars, if it has one, follows.
    Rows without a word are left out, since the mix takes no word of them.
    """
    sized = docs.select(
        F.struct("*").alias("row"), "source", word_count("text").alias("size"), place("doc_id", seed).alias("place"))
    cuts = source_cuts(saved(sized.drop("row"), "mix-sizes"), weights, max_passes)
    taken = with_taken(sized, cuts).where(F.col("taken") > 0)
    copies = F.floor(F.col("taken") / F.col("size")).cast("int")
    whole = taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))).select("row")
    # At most one document per source is cut; only those texts go through Python.
    part = taken.withColumn("words", F.col("taken") % F.col("size")).where(F.col("words") > 0)
    text = _first_words(F.col("row.text"), F.col("words"))
    part = part.select(F.col("row").withField("text", text).alias("row"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        part = part.select(F.col("row").withField("n_chars", F.char_length("row.text").cast(kind)).alias("row"))
    return whole.union(part).select("row.*")
