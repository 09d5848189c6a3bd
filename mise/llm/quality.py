"""Quality rules: counts of junk, and perplexity bands per language."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.llm.common import WordIds, repeated_words, saved, text_bytes
from mise.llm.perplexity import TextModel, count_symbols, plain_counts, word_classes

#: Distinct words that a task remembers; beyond that it starts anew.
KNOWN_WORDS = 1_000_000

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
}


def text_measures(text: bytes, words: list[bytes], numbers: np.ndarray) -> tuple[int, ...]:
    """The counts named in ``MEASURES``."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        count_symbols(text),
        len(lines) - len(set(lines)),
        repeated_words(numbers),
    )


def document_measures(docs: DataFrame, model: TextModel) -> DataFrame:
    """Per row: doc_id, lang, the ``MEASURES``, and the text's cost in nats over its scored units."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, WordIds] = {}
        # Per language and word number: the word's cost, its scored units and its class.
        costs: dict[str | None, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            if sum(map(len, known.values())) > KNOWN_WORDS:
                known, costs = {}, {}
            rows, numbers = [], []
            langs = batch["lang"].to_pylist()
            for lang, text in zip(langs, batch["text"]):
                text = text.as_py()
                words = text.split()
                numbers.append(known.setdefault(lang, WordIds()).of(words))
                rows.append(text_measures(text, words, numbers[-1]))
            model = shared.value
            for lang, ids in known.items():
                before = costs.get(lang, (np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)))
                new = list(islice(ids, len(before[0]), None))
                costs[lang] = tuple(map(np.append, before, (*model.word_costs(lang, new), word_classes(new))))
            nats = [
                model.text_cost(lang, ids, costs[lang][0][ids], costs[lang][2][ids], plain_counts(n_words, n_symbols, n_repeated))
                for lang, ids, (n_words, _, n_symbols, _, n_repeated) in zip(langs, numbers, rows)
            ]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "lang": batch["lang"],
                **{name: pa.array(column, pa.int64()) for name, column in zip(MEASURES, zip(*rows))},
                "nats": nats,
                "units": [int(costs[lang][1][ids].sum()) for lang, ids in zip(langs, numbers)],
            })

    measures = ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", text_bytes("text").alias("text")).mapInArrow(
        measure, f"doc_id {id_type}, lang string, {measures}, nats double, units long")


def perplexity_bands(measures: DataFrame, lower: float, upper: float) -> DataFrame:
    """Per language, the least and greatest cost per unit that the bands allow (lang, low, high).

    The middle of a language is the median over its plain texts, to three
    decimals, so that it comes from small counts and not from sorting rows.
    ``lower`` and ``upper`` are the allowed perplexities over the median's.
    """
    plain = measures.where((F.col("units") > 0) & (10 * F.col("n_symbols") <= F.col("n_words")))
    in_order = Window.partitionBy("lang").orderBy("cost")
    return (
        plain.groupBy("lang", F.round(F.col("nats") / F.col("units"), 3).alias("cost")).agg(F.count("*").alias("n"))
        .withColumn("up_to", F.sum("n").over(in_order))
        .withColumn("total", F.sum("n").over(Window.partitionBy("lang")))
        .where(2 * F.col("up_to") >= F.col("total"))
        .groupBy(F.col("lang").alias("band_lang")).agg(F.min("cost").alias("median"))
        .select("band_lang", (F.col("median") + math.log(lower)).alias("low"), (F.col("median") + math.log(upper)).alias("high"))
    )


def quality_verdicts(
    docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30,
    lower: float = 0.7, upper: float = math.e,
) -> DataFrame:
    """Per document the ``MEASURES``, base_failed and kept.

    A document fails the base rules with fewer than ``min_words`` words, or
    with more than ``max_repeated_percent`` of its words in repeated passages.
    Of the others, those are kept whose perplexity per character lies between
    ``lower`` and ``upper`` times the median of their language. The model
    learns from all plain texts of ``docs``. NULL texts count as empty, NULL
    languages as one of their own; a language without plain texts has no bands.
    """
    measures = saved(document_measures(docs, TextModel.train(docs)), "quality")
    bands = perplexity_bands(measures, lower, upper)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    cost = F.col("nats") / F.greatest("units", F.lit(1))
    return (
        measures.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(cost.between(F.col("low"), F.col("high")), F.lit(True)))
        .select("doc_id", *MEASURES, "base_failed", "kept")
    )
