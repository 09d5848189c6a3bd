"""Toxicity scores by a factorization machine over hashed terms.

A text counts as the set of its terms: words and the beginnings of words, which
inflected forms share. Beside a weight per term, the machine learns a short
vector per term; the product of two vectors is the weight of the pair, so that
words harmless alone can count together. It learns from all terms of its
examples, as sparse rows, so no term has to tell anything on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.common import saved, text_bytes, text_slices

#: Hashed terms share this many slots.
SLOTS = 1 << 18
#: Lengths of word beginnings that are terms, in characters.
BEGINNINGS = (4, 5)
FACTORS = 8
#: Labelled documents that the machine is fitted to at most, chosen by hash.
MAX_EXAMPLES = 20_000
#: Terms of all these documents together, at most; each takes four bytes on the driver.
MAX_TERMS = 8_000_000
PUNCTUATION = b".,;:!?\"'()[]{}"
KNOWN_WORDS = 1_000_000


class TermSlots(dict):
    """The hash slots of a word's terms, by word."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        plain = word.strip(PUNCTUATION).decode(errors="replace").lower()
        terms = [plain, *[f"{plain[:n]}*" for n in BEGINNINGS if len(plain) >= n]]
        self[word] = slots = tuple(crc32(term.encode()) % SLOTS for term in terms)
        return slots

    def of(self, text: bytes) -> np.ndarray:
        """The distinct slots of a whole text's terms."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        return np.array(sorted(set().union(*map(self.__getitem__, set(text.split())))), np.int32)


class Rows(NamedTuple):
    """Sets of features: those of row i are ``features[edges[i]:edges[i + 1]]``."""

    features: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> Rows:
        return cls(np.concatenate([np.empty(0, np.int32), *sets]), np.cumsum([0, *map(len, sets)]))

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.edges)[rows]
        edges = np.append(0, np.cumsum(sizes))
        return Rows(self.features[np.repeat(self.edges[rows] - edges[:-1], sizes) + np.arange(edges[-1])], edges)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Adds up values, one for each feature of each row along the last axis."""
        found = np.zeros((*values.shape[:-1], len(self.edges) - 1), values.dtype)
        held = np.diff(self.edges) > 0
        if held.any():
            found[..., held] = np.add.reduceat(values, self.edges[:-1][held], axis=-1)
        return found


def _probabilities(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class FactorizationMachine:
    """Logistic regression on features and on pairs of features, whose weights are products of short vectors.

    ``sizes`` are the values that features have where they are present. They
    are scaled for each row to a length of 1, so that long texts get no extreme scores.
    """

    def __init__(self, sizes: np.ndarray, factors: int = FACTORS, seed: int = 0):
        self.bias, self.sizes = 0.0, sizes.astype(np.float32)
        #: A column per feature: its own weight, then its vector.
        self.weights = np.random.default_rng(seed).normal(0, 0.05, (1 + factors, len(sizes))).astype(np.float32)
        self.weights[0] = 0

    def _forward(self, x: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        values = self.sizes[x.features]
        values /= np.repeat(np.sqrt(x.sums(values**2)), np.diff(x.edges))
        held = self.weights[:, x.features] * values
        totals = x.sums(held)
        pairs = ((totals[1:] ** 2).sum(0) - x.sums((held[1:] ** 2).sum(0))) / 2
        return self.bias + totals[0] + pairs, values, held, totals

    def probabilities(self, x: Rows) -> np.ndarray:
        return _probabilities(self._forward(x)[0].astype(float))

    def fit(self, x: Rows, y: np.ndarray, steps: int = 800, batch: int = 64, rate: float = 0.02,
            decay: float = 1e-4, seed: int = 0) -> FactorizationMachine:
        """Minimises the logistic loss by Adam steps on shuffled batches, starting from the share of label 1."""
        random = np.random.default_rng(seed)
        self.bias = float(np.log(y.mean() / (1 - y.mean())))
        means, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        step = 0
        while step < steps:
            order = random.permutation(len(y))
            for start in range(0, len(y), batch):
                chosen = order[start : start + batch]
                part = x.take(chosen)
                logits, values, held, totals = self._forward(part)
                error = (_probabilities(logits) - y[chosen]) / len(chosen)
                slopes = np.repeat(error, np.diff(part.edges)) * values
                others = np.repeat(totals, np.diff(part.edges), axis=1) - held
                others[0] = 1
                for weights, mean, square, other in zip(self.weights, means, squares, others):
                    slope = np.bincount(part.features, slopes * other, len(weights)).astype(np.float32) + decay * weights
                    mean += np.float32(0.1) * (slope - mean)
                    square += np.float32(0.01) * (slope**2 - square)
                    weights -= np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-7))
                self.bias -= 5 * rate * float(error.sum())
                step += 1
        return self


def telling(x: Rows, y: np.ndarray, features: int) -> np.ndarray:
    """The size of each feature: 1, and more the further its rows' labels are from the average, in standard deviations."""
    there = np.bincount(x.features, minlength=features)
    ones = np.bincount(x.features, y[np.repeat(np.arange(len(y)), np.diff(x.edges))], features)
    apart = np.abs(ones - there * y.mean()) / np.sqrt(1 + there * y.mean() * (1 - y.mean()))
    return 1 + np.where(there > 1, apart, 0)


class ToxicityModel:
    """A factorization machine over all hash slots that several of its examples have."""

    def __init__(self, slots: np.ndarray, machine: FactorizationMachine):
        #: The feature of each slot, or -1.
        self.numbers = np.full(SLOTS, -1, np.int32)
        self.numbers[slots] = np.arange(len(slots))
        self.machine = machine

    @classmethod
    def fit(cls, texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
        """Fits to texts given as their slots. Without both labels, every score is the share of label 1."""
        share = float(labels.mean()) if len(labels) else 0.0
        if not 0 < share < 1:
            machine = FactorizationMachine(np.empty(0))
            machine.bias = 30.0 if share == 1 else -30.0
            return cls(np.empty(0, np.int64), machine)
        # What a single example has says nothing about others.
        shared = np.bincount(np.concatenate(texts), minlength=SLOTS) > 1
        rows, labels = Rows.of([slots[shared[slots]] for slots in texts]), labels.astype(np.float32)
        slots, features = np.unique(rows.features, return_inverse=True)
        rows = Rows(features, rows.edges)
        return cls(slots, FactorizationMachine(telling(rows, labels, len(slots))).fit(rows, labels))

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for texts given as their slots."""
        known = [self.numbers[slots] for slots in texts]
        return self.machine.probabilities(Rows.of([features[features >= 0] for features in known]))


def _term_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = TermSlots()
    for batch in batches:
        for rows in text_slices(batch, "text"):
            slots = [known.of(text.as_py()).tobytes() for text in rows["text"]]
            yield pa.RecordBatch.from_pydict({"place": rows["place"], "label": rows["label"], "slots": pa.array(slots, pa.binary())})


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fits the model to labelled documents for which ``may_learn``, a condition on doc_id, holds.

    ``labels`` has doc_id and toxic; rows without a label are left out. The
    documents with the least hashes reach the driver, as sets of slots:
    ``max_examples`` at most, and no more than hold ``MAX_TERMS`` terms in all.
    """
    place = F.xxhash64("doc_id")
    sample = labels.where(may_learn & F.col("toxic").isNotNull()).select(
        "doc_id", place.alias("place"), F.col("toxic").cast("int").alias("label")).orderBy("place", "doc_id", "label").limit(max_examples)
    rows = saved(docs.select("doc_id", text_bytes("text").alias("text")).join(F.broadcast(sample), "doc_id").select(
        "place", "text", "label").mapInArrow(_term_slots, "place long, label int, slots binary"), "labelled-texts")
    sizes = rows.select("place", F.length("slots").alias("size")).orderBy("place").limit(max_examples).toPandas()
    fitting = sizes["place"][sizes["size"].cumsum() <= 4 * MAX_TERMS]
    chosen = rows.where(F.col("place") <= int(fitting.iloc[-1])) if len(fitting) else rows.limit(0)
    table = chosen.toArrow().sort_by([("place", "ascending"), ("slots", "ascending"), ("label", "ascending")])
    return ToxicityModel.fit([np.frombuffer(s, np.int32) for s in table["slots"].to_pylist()], table["label"].to_numpy())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The score of every whole text: doc_id and score, from 0 to 1.

    NULL texts count as empty, which get a score too. Repeated rows each give a row; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TermSlots()
        for batch in batches:
            for rows in text_slices(batch, "text"):
                scores = shared.value.scores([known.of(text.as_py()) for text in rows["text"]])
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "score": scores})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes("text").alias("text")).mapInArrow(score, f"doc_id {id_type}, score double")
