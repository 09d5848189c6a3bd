"""A modified Kneser-Ney model over the characters of words, counted by Spark.

Text is scored word by word. A word is framed by a start and an end mark and
cut into UTF-16 code units; four units fit one 64-bit integer, so an n-gram of
up to four units is a number: its context is the number shifted right, its
suffix the lower bits. Every language has counts of its own.

The word before it changes a word's probability in two ways. Words are dealt to
classes, and pairs of neighbouring classes are counted over all texts: that
tells prose from the same words in another order. And a word is the likelier
the more often it followed the same word earlier in its text: that makes
repetition cheap, so that it falls below the usual perplexity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.llm.common import SYMBOLS, WordIds, mixed_bits, repeated_words, saved, text_bytes

ORDER = 4
UNIT_BITS = 16
START, END = "\x02", "\x03"
#: N-grams share this many hash slots, which bounds the model that tasks hold to 2^24 pairs of
#: 4 bytes each; n-grams that meet in a slot get the likelier one's probability.
SLOT_BITS = 24
#: Classes of words. Their pairs fill a table of 4 MiB for each language, however long the texts are.
CLASSES = 1024
#: The weight of what followed the word before earlier in the same text.
RECALL = 0.1


def plain_counts(n_words: int, n_symbols: int, n_repeated: int) -> bool:
    """Whether a text may teach the model: at most one symbol in ten words, and few repeated passages."""
    return 10 * n_symbols <= n_words and 100 * n_repeated <= 30 * n_words


def count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each unit of each word after its start mark, and each word's number of them."""
    text = "".join([START + w.decode(errors="replace") + END for w in words])
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.uint64)
    starts = np.flatnonzero(units == ord(START))
    # White space splits words, but the marks themselves may occur in a text: only framing ones count.
    if len(starts) != len(words):
        lengths = np.array([len(w.decode(errors="replace").encode("utf-16-le")) // 2 + 2 for w in words])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    sizes = np.diff(np.append(starts, len(units)))
    age = np.arange(len(units)) - np.repeat(starts, sizes)
    grams = units.copy()
    for k in range(1, ORDER):
        earlier = np.concatenate([np.zeros(k, np.uint64), units[:-k]]) if k < len(units) else np.zeros_like(units)
        grams |= np.where(age >= k, earlier, np.uint64(0)) << np.uint64(UNIT_BITS * k)
    return grams[age > 0].astype(np.int64), sizes - 1


def word_classes(words: list[bytes]) -> np.ndarray:
    """Each word's class, by hash: a frequent word leads its class, and rare ones add little to it."""
    return np.fromiter(map(crc32, words), np.int64, len(words)) % CLASSES


def earlier(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs before its place."""
    order = np.argsort(keys, kind="stable")
    places = np.arange(len(keys))
    first = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    counts = np.empty(len(keys), np.int64)
    counts[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return counts


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str | None, WordIds] = {}
        plain: dict[str | None, list[np.ndarray]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = text.as_py()
            ids = known.setdefault(lang, WordIds()).of(text.split())
            if len(ids) and plain_counts(len(ids), count_symbols(text), repeated_words(ids)):
                plain.setdefault(lang, []).append(ids)
        for lang, texts in plain.items():
            words = list(known[lang])
            grams, sizes = word_grams(words)
            uses = np.bincount(np.concatenate(texts), minlength=len(words))
            yield _summed(lang, False, grams, np.repeat(uses, sizes))
            classes = word_classes(words)
            pairs = np.concatenate([classes[ids[:-1]] * CLASSES + classes[ids[1:]] for ids in texts])
            yield _summed(lang, True, pairs, np.ones(len(pairs)))


def _summed(lang: str | None, of_words: bool, grams: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row for each distinct value of ``grams`` whose ``n`` add up to something."""
    distinct, where = np.unique(grams, return_inverse=True)
    totals = np.bincount(where, n, len(distinct)).astype(np.int64)
    distinct, totals = distinct[totals > 0], totals[totals > 0]
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(distinct), pa.string()), "of_words": pa.array(np.full(len(distinct), of_words)),
        "gram": distinct, "n": totals})


def _units(gram: Column) -> Column:
    """How many units an n-gram has; no unit is 0 but for the padding on the left."""
    return sum((F.shiftrightunsigned(gram, UNIT_BITS * k) != 0).cast("int") for k in range(ORDER))


def _discounted(grams: DataFrame) -> DataFrame:
    """Adds own (the discounted share of an n-gram in its context) and backoff (the context's freed share)."""
    seen = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
    rates = grams.groupBy("lang").agg(*[s.cast("double").alias(f"n{k}") for k, s in enumerate(seen, 1)])
    scale = F.coalesce(F.try_divide("n1", F.col("n1") + 2 * F.col("n2")), F.lit(0.0))
    rate = [
        # Without n-grams seen k times there is nothing to estimate a discount from.
        F.when((F.col(f"n{k}") > 0) & (F.col(f"n{k + 1}") > 0),
               F.greatest(k - (k + 1) * scale * F.col(f"n{k + 1}") / F.col(f"n{k}"), F.lit(0.1))).otherwise(0.5 * k)
        for k in (1, 2, 3)
    ]
    rates = rates.select(F.col("lang").alias("l"), *[r.alias(f"d{k}") for k, r in enumerate(rate, 1)])
    context = Window.partitionBy("lang", "context")
    discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    return (
        grams.withColumn("context", F.shiftrightunsigned("gram", UNIT_BITS))
        .join(F.broadcast(rates), F.col("lang").eqNullSafe(F.col("l")))
        .withColumn("total", F.sum("n").over(context))
        .withColumn("own", (F.col("n") - discount) / F.col("total"))
        .withColumn("backoff", F.sum(discount).over(context) / F.col("total"))
        .select("lang", "gram", "context", "own", "backoff")
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """How often plain texts have each n-gram of characters and, where of_words, each pair of word classes."""
    return saved(docs.select("lang", text_bytes("text").alias("text")).mapInArrow(
        _text_counts, "lang string, of_words boolean, gram long, n long"
    ).groupBy("lang", "of_words", "gram").agg(F.sum("n").alias("n")), "text-counts")


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney probabilities (lang, gram, p) of n-grams with counts (lang, gram, n).

    N-grams of full length, and those at the start of a word, count their
    occurrences; shorter ones count the different units seen before them.
    """
    counts = counts.withColumn("units", _units(F.col("gram")))
    # Distinct n-grams of characters are few beside the text, so each order is one small table.
    levels = {ORDER: counts.where(F.col("units") == ORDER).drop("units")}
    for order in range(ORDER - 1, 0, -1):
        longer = levels[order + 1]
        suffix = F.col("gram").bitwiseAND(F.lit((1 << UNIT_BITS * order) - 1))
        # A start mark inside a word opens no word.
        inner = F.shiftrightunsigned("gram", UNIT_BITS * (order - 1)) != ord(START)
        levels[order] = longer.groupBy("lang", suffix.alias("gram")).agg(F.count("*").alias("n")).where(
            inner).unionByName(counts.where(F.col("units") == order).drop("units"))
    known = None
    found = []
    for order in range(1, ORDER + 1):
        level = _discounted(levels[order])
        if known is None:
            level = level.withColumn("p", F.col("own") + F.col("backoff") / (1 << UNIT_BITS))
        else:
            shorter = known.select(F.col("lang").alias("l"), F.col("gram").alias("suffix"), F.col("p").alias("q"))
            suffix = F.col("gram").bitwiseAND(F.lit((1 << UNIT_BITS * (order - 1)) - 1))
            level = level.join(
                shorter, F.col("lang").eqNullSafe(F.col("l")) & (suffix == F.col("suffix"))
            ).withColumn("p", F.col("own") + F.col("backoff") * F.col("q"))
        known = saved(level.select("lang", "gram", "p"), "gram-probabilities")
        found.append(known)
    return reduce(DataFrame.unionByName, found)


def _slots(lang: str | None, grams: np.ndarray) -> np.ndarray:
    salt = mixed_bits(np.array([0 if lang is None else crc32(lang.encode()) + 1], np.uint64))
    return (mixed_bits(grams.astype(np.uint64) ^ salt) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _slotted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        slots = np.zeros(len(batch), np.int32)
        which = langs.indices.to_numpy(zero_copy_only=False)
        which = np.where(np.isnan(which), -1, which) if which.dtype.kind == "f" else which
        grams = batch["gram"].to_numpy()
        for k in np.unique(which):
            rows = which == k
            slots[rows] = _slots(None if k < 0 else langs.dictionary[int(k)].as_py(), grams[rows])
        yield pa.RecordBatch.from_pydict({"slot": slots, "p": batch["p"]})


class TextModel:
    """Log probabilities of n-grams in arrays sorted by hash slot, and counts of class pairs, for use inside tasks."""

    def __init__(self, slots: np.ndarray, log_p: np.ndarray, pairs: dict[str | None, np.ndarray]):
        self.slots, self.log_p, self.pairs = slots, log_p, pairs
        tables = {lang: table.reshape(CLASSES, CLASSES) for lang, table in pairs.items()}
        self.before = {lang: table.sum(1, dtype=np.float64) for lang, table in tables.items()}
        self.after = {lang: table.sum(0, dtype=np.float64) for lang, table in tables.items()}

    @classmethod
    def train(cls, docs: DataFrame) -> TextModel:
        """Fits the model to all of ``docs`` (lang, text).

        At most 2^24 slots, and 2^20 pairs of classes for each language, reach the driver.
        """
        counts = text_counts(docs)
        table = kneser_ney(counts.where(~F.col("of_words")).drop("of_words")).mapInArrow(
            _slotted, "slot int, p double").groupBy("slot").agg(F.log(F.max("p")).cast("float").alias("log_p")).toArrow()
        slots = table["slot"].to_numpy()
        order = np.argsort(slots)
        pairs: dict[str | None, np.ndarray] = {}
        of_words = counts.where("of_words").select("lang", F.col("gram").cast("int").alias("pair"), F.col("n").cast("float"))
        for batch in of_words.groupBy("lang").agg(F.collect_list("pair").alias("pair"), F.collect_list("n").alias("n")).toArrow().to_batches():
            for lang, pair, n in zip(batch["lang"].to_pylist(), batch["pair"], batch["n"]):
                pairs[lang] = np.zeros(CLASSES * CLASSES, np.float32)
                pairs[lang][pair.values.to_numpy()] = n.values.to_numpy()
        return cls(slots[order], table["log_p"].to_numpy()[order], pairs)

    def order_gains(self, lang: str | None, classes: np.ndarray, learned: bool) -> np.ndarray:
        """By how many nats the class before makes each word but the first likelier.

        What a text that the model ``learned`` from added to the counts is taken
        off again, so that no text vouches for itself.
        """
        if lang not in self.pairs or len(classes) < 2:
            return np.zeros(max(len(classes) - 1, 0))
        first, second = classes[:-1], classes[1:]
        pair = first * CLASSES + second
        together, before, after = self.pairs[lang][pair].astype(np.float64), self.before[lang], self.after[lang]
        if learned:
            _, which, times = np.unique(pair, return_inverse=True, return_counts=True)
            together -= times[which]
            before = before - np.bincount(first, minlength=CLASSES)
            after = after - np.bincount(second, minlength=CLASSES)
        share = (after + 1) / (after.sum() + CLASSES)
        # Before anything is counted, a class is as likely after one class as after any other.
        return np.log((together / share[second] + CLASSES) / (before[first] + CLASSES))

    def text_cost(self, lang: str | None, ids: np.ndarray, costs: np.ndarray, classes: np.ndarray, learned: bool) -> float:
        """A text's negative log probability, from its words' numbers, costs by spelling, and classes."""
        if len(ids) < 2:
            return float(costs.sum())
        by_order = self.order_gains(lang, classes, learned) - costs[1:]
        followed = earlier((ids[:-1] << 32) + ids[1:])
        again = np.flatnonzero(followed)
        log_p = by_order + np.log(1 - RECALL)
        log_p[again] = np.logaddexp(log_p[again], np.log(RECALL * followed[again] / earlier(ids[:-1])[again]))
        return float(costs[0] - log_p.sum())

    def word_costs(self, lang: str | None, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's negative log probability and its number of scored units."""
        if not words:
            return np.empty(0), np.empty(0, np.int64)
        grams, sizes = word_grams(words)
        if not len(self.slots):
            return np.zeros(len(words)), sizes
        wanted = _slots(lang, grams)
        at = np.minimum(np.searchsorted(self.slots, wanted), len(self.slots) - 1)
        # An n-gram that the model was not fitted to costs as much as one unit out of all.
        costs = np.where(self.slots[at] == wanted, -self.log_p[at], UNIT_BITS * np.log(2))
        return np.add.reduceat(costs, np.cumsum(sizes) - sizes), sizes
