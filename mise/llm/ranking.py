"""Ranked search, term at a time with a limited set of accumulators.

Each task inverts a slice of the documents and answers every query on it.
A query's terms are worked through from the rarest to the most common. Each
document with a term gets an accumulator for its score, until all terms that
are left could not lift a new document among the best ones. From then on only
the accumulators that can still get there are updated, exactly. The best
scores found so far in a task raise the bar for its later slices.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.llm.common import saved, terms, text_bytes, text_slices

#: Characters of query text whose terms are sent to the tasks at once; more queries are answered in several passes.
BLOCK_CHARS = 16_000_000
#: Scores are whole numbers: a term's share of a document's score before it is weighted, at most.
SCALE = 1_000_000_000


class Slice(NamedTuple):
    """Inverted documents: ``edges`` cut ``docs`` and ``shares`` into one ascending run per term."""

    n_docs: int
    edges: np.ndarray
    docs: np.ndarray
    shares: np.ndarray
    highest: np.ndarray  # share of each term


def invert(n_docs: int, n_terms: int, owners: np.ndarray, found: np.ndarray, shares: np.ndarray) -> Slice:
    """Sorts postings, given as document, term and share, by term."""
    order = np.argsort(found, kind="stable")
    highest = np.zeros(n_terms, np.int64)
    np.maximum.at(highest, found, shares)
    return Slice(n_docs, np.searchsorted(found[order], np.arange(n_terms + 1)), owners[order], shares[order], highest)


def best_documents(part: Slice, query: np.ndarray, weights: np.ndarray, k: int, bar: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a slice, and their scores, that may be among the ``k`` best; all with less than ``bar`` may be left out.

    ``query`` holds distinct terms from the rarest to the most common, ``weights`` one weight for each term there is.
    """
    scores = np.zeros(part.n_docs, np.int64)
    rest = np.append(np.cumsum((weights[query] * part.highest[query])[::-1])[::-1], 0)
    alive = None
    for place, term in enumerate(query.tolist()):
        start, end = part.edges[term], part.edges[term + 1]
        if alive is None:
            if rest[place] < (bar := max(bar, _kth(scores, k))):
                alive = np.flatnonzero(scores + rest[place] >= bar)
                alive = alive[scores[alive] > 0]
        docs, gained = part.docs[start:end], weights[term] * part.shares[start:end]
        if alive is None:
            scores[docs] += gained
        elif len(docs) and len(alive):
            at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
            held = docs[at] == alive
            scores[alive[held]] += gained[at[held]]
    if alive is None:
        alive = np.flatnonzero(scores)
    alive = alive[scores[alive] >= max(bar, _kth(scores[alive], k), 1)]
    return alive, scores[alive]


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _postings(numbers):
    """Of every document its number of terms, and the query terms it holds with their frequencies."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sizes, found, times = [], [], []
                for text in rows["text"]:
                    words = terms(text.as_py())
                    sizes.append(len(words))
                    counts = Counter(map(known.get, words))
                    counts.pop(None, None)
                    found.append(list(counts))
                    times.append(list(counts.values()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "n_terms": pa.array(sizes, pa.int64()),
                    "found": pa.array(found, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int32()))})

    return read


def _answers(queries, weights: np.ndarray, n_docs: int, total: int, k: int, schema: pa.Schema):
    """The ``k`` best documents of each query among a task's documents."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = defaultdict(list)  # per query, as (-score, doc_id)
        for batch in batches:
            sizes = batch["n_terms"].to_numpy()
            owners = np.repeat(np.arange(len(batch)), np.diff(batch["found"].offsets.to_numpy()))
            times = batch["times"].flatten().to_numpy().astype(np.int64)
            length = 10 + 90 * sizes * n_docs // total
            part = invert(len(batch), len(weights), owners, batch["found"].flatten().to_numpy(),
                          SCALE * times // (1000 * times + 8 * length[owners]))
            for number, (_, query) in enumerate(queries.value):
                held = best[number]
                docs, scores = best_documents(part, query, weights, k, -held[-1][0] if len(held) == k else 0)
                if len(docs):
                    found = zip((-scores).tolist(), batch["doc_id"].take(pa.array(docs)).to_pylist())
                    best[number] = sorted([*held, *found])[:k]
        rows = [(queries.value[number][0], doc, -score) for number, held in best.items() for score, doc in held]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                         [pa.array([], f.type) for f in schema], schema=schema)

    return answer


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item's text best: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns play
    no part. Rare terms weigh more, repeats of a term add less and less, and
    long documents count for less. Equal scores rank by doc_id. Documents that
    share no term with an item, and items without terms (NULL and empty texts),
    have no rows. Each repeated row of ``docs`` is a document of its own; rows of
    ``items`` with one item_id form one query with the terms of all.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        ranked = _rank_block(docs, part.select("item_id", text_bytes("text").alias("text")), k)
        found = ranked if found is None else found.unionByName(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    texts: dict[object, set[bytes]] = defaultdict(set)
    for row in items.collect():  # at most about BLOCK_CHARS of text
        texts[row.item_id].update(terms(bytes(row.text)))
    numbers = {term: number for number, term in enumerate(sorted(set().union(*texts.values())))}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    postings = saved(docs.select("doc_id", text_bytes("text").alias("text")).mapInArrow(
        _postings(context.broadcast(numbers)), f"doc_id {id_type}, n_terms long, found array<int>, times array<int>"), "postings")
    n_docs, total = postings.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, count in postings.select(F.explode("found").alias("term")).groupBy("term").count().collect():  # query terms only
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    queries = [(item, np.array(sorted((numbers[t] for t in held), key=lambda n: (holding[n], n)), np.int64))
               for item, held in texts.items() if held]
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item_type}, doc_id {id_type}, score long"
    arrow = pa.schema([("item_id", _ARROW[item_type]), ("doc_id", _ARROW[id_type]), ("score", pa.int64())])
    return postings.where(F.size("found") > 0).mapInArrow(
        _answers(context.broadcast(queries), weights, n_docs, total, k, arrow), schema)


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
