"""Test passages in training texts, found by winnowing.

Both sides hash their runs of five words and keep the least hash of every six
neighbouring runs. Ten words in a row hold six such runs, so texts that share
ten words also share a kept hash. Where kept hashes meet, the words around
them are compared, which extends a hit to all that both texts share there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.common import mixed_bits, saved, terms, text_bytes, text_slices, window_hashes
from mise.llm.minhash import KNOWN_WORDS, WordHashes

#: Words that a document must share with an item, in a row.
WINDOW = 10
#: Slots of the filter that keeps hashes no item has away from the join.
FILTER_BITS = 22


class Marks(NamedTuple):
    """Kept hashes: the text and word where each one's run starts, and the hashes of all words in reach of it."""

    owner: np.ndarray
    place: np.ndarray
    mark: np.ndarray
    around: np.ndarray


def run_length(window: int) -> int:
    """Words in a hashed run. Windows shorter than usual are whole items, hashed as one run."""
    return WINDOW // 2 if window == WINDOW else window


def winnow(words: np.ndarray, sizes: np.ndarray, window: int, wanted: np.ndarray | None = None, outside: int = 0) -> Marks:
    """The marks of texts whose word hashes lie in ``words`` one after the other.

    Of every ``window`` words the run with the least hash is kept, the last one
    of equals. ``wanted`` says for each slot of the filter whether to keep hashes
    in it. ``outside`` stands for words in reach that lie beyond the text.
    """
    run = run_length(window)
    reach = window - run
    ends = np.cumsum(sizes)
    starts = ends - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    hashes = mixed_bits(window_hashes(words, run) + np.uint64(window))
    hashes[owner[: len(hashes)] != owner[run - 1 :]] = np.uint64(2**64 - 1)  # runs that reach into the next text
    if len(hashes) <= reach:
        place = np.empty(0, np.int64)
    else:
        least, at = hashes[reach:].copy(), np.arange(reach, len(hashes))
        for back in range(1, reach + 1):
            other = hashes[reach - back : len(hashes) - back]
            lower = other < least
            least[lower] = other[lower]
            at[lower] = np.flatnonzero(lower) + reach - back
        place = np.unique(at)
        # Only runs inside a text that has a whole window.
        inside = (place + run <= ends[owner[place]]) & (sizes[owner[place]] >= window)
        place = place[inside]
    if wanted is not None:
        place = place[wanted[hashes[place] >> np.uint64(64 - FILTER_BITS)]]
    near = place[:, None] + np.arange(-reach, run + reach)
    kept = owner[place]
    beyond = (near < starts[kept][:, None]) | (near >= ends[kept][:, None])
    around = np.where(beyond, np.uint64(outside), words[np.clip(near, 0, max(len(words) - 1, 0))])
    return Marks(kept, place - starts[kept], hashes[place], around)


_MARK = pa.struct([("width", pa.int32()), ("place", pa.int64()), ("mark", pa.int64()), ("around", pa.binary())])
_MARK_TYPE = "array<struct<width: int, place: bigint, mark: bigint, around: binary>>"


def _marked(windows: list[int], wanted, whole_items: bool):
    """Adds n_words and marks to texts. An item shorter than a window is one window of its own length."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for rows in text_slices(batch, "text"):
                if len(known) > KNOWN_WORDS:
                    known.clear()
                texts = [terms(text.as_py()) for text in rows["text"]]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                words = np.fromiter((known[w] for text in texts for w in text), np.uint64, int(sizes.sum()))
                columns, owners = [], []
                for window in windows:
                    found = winnow(words, sizes, window, wanted and wanted.value, int(whole_items))
                    if whole_items and window < WINDOW:
                        found = Marks(*(part[sizes[found.owner] == window] for part in found))
                    around = np.ascontiguousarray(found.around)
                    owners.append(found.owner)
                    columns.append(pa.StructArray.from_arrays([
                        pa.array(np.full(len(found.mark), window, np.int32)), pa.array(found.place),
                        pa.array(found.mark.view(np.int64)), pa.array([line.tobytes() for line in around], pa.binary())],
                        fields=list(_MARK)))
                owner = np.concatenate(owners)
                order = np.argsort(owner, kind="stable")
                offsets = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
                marks = pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(columns).take(pa.array(order)))
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(sizes), marks], ["id", "n_words", "marks"])

    return mark


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that both texts share around equal marks, as runs of words of the document."""
    for batch in batches:
        widths = batch["width"].to_numpy()
        for window in np.unique(widths).tolist():
            rows = batch.filter(pa.array(widths == window))
            reach = window - run_length(window)
            ours, theirs = (np.frombuffer(b"".join(rows[side].to_pylist()), np.uint64).reshape(len(rows), -1)
                            for side in ("around", "item_around"))
            same = ours == theirs
            for shift in range(reach + 1):
                hit = same[:, shift : shift + window].all(axis=1)
                start = rows["place"].to_numpy()[hit] - reach + shift
                yield pa.RecordBatch.from_pydict({
                    "row": rows["row"].filter(pa.array(hit)), "item_id": rows["item_id"].filter(pa.array(hit)),
                    "start": pa.array(start), "end": pa.array(start + window)})


#: Words covered by sorted runs that may overlap.
_COVERED = """aggregate(array_sort(spans), named_struct('n', 0L, 'upto', 0L),
    (seen, s) -> named_struct('n', seen.n + greatest(0L, s.end - greatest(s.start, seen.upto)), 'upto', greatest(seen.upto, s.end)),
    seen -> seen.n)"""


def find_test_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of every document that lie in ten words in a row which a test item has too.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns play
    no part. Returns one row per row of ``docs``: doc_id, n_words, n_hit (words in
    shared windows, each once) and items (ids of the items concerned, sorted).
    An item of fewer than ten words counts as a whole; NULL and wordless texts
    share nothing. Repeated items count once.
    """
    context = docs.sparkSession.sparkContext
    item_type = items.schema["item_id"].dataType.simpleString()
    tests = items.select(F.col("item_id").alias("id"), text_bytes("text").alias("text"))
    tests = saved(tests.mapInArrow(_marked(list(range(1, WINDOW + 1)), None, True),
                                   f"id {item_type}, n_words long, marks {_MARK_TYPE}")
                  .select(F.col("id").alias("item_id"), F.explode("marks").alias("m"))
                  .select("item_id", "m.width", "m.mark", F.col("m.around").alias("item_around")).distinct(), "item-marks")
    windows = sorted(row.width for row in tests.select("width").distinct().collect())  # ten at most
    wanted = np.zeros(2**FILTER_BITS, bool)
    slots = tests.select(F.shiftrightunsigned("mark", 64 - FILTER_BITS).alias("slot")).distinct()
    wanted[[row.slot for row in slots.toLocalIterator()]] = True

    rows = docs.select(F.monotonically_increasing_id().alias("id"), "doc_id", text_bytes("text").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = saved(rows.select(F.struct("id", "doc_id").alias("id"), "text").mapInArrow(
        _marked(windows or [WINDOW], context.broadcast(wanted), False),
        f"id struct<id: bigint, doc_id: {id_type}>, n_words long, marks {_MARK_TYPE}"), "document-marks")
    marks = marked.where(F.size("marks") > 0).select(F.col("id.id").alias("row"), F.explode("marks").alias("m")).select("row", "m.*")
    hits = marks.join(tests, ["width", "mark"]).select("row", "width", "place", "around", "item_id", "item_around").mapInArrow(
        _extended, f"row long, item_id {item_type}, start long, end long")
    hits = hits.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item_id").alias("found"))
    found = hits.select("row", F.expr(_COVERED).alias("n_hit"), "found")
    return marked.join(found, F.col("id.id") == F.col("row"), "left").select(
        "id.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.array_sort("found"), F.array().cast(f"array<{item_type}>")).alias("items"))
