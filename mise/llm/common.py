"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.operators.graph import connected_components

#: A word is a run of characters other than the six ASCII white-space characters.
#: ``bytes.split()`` finds exactly these words in UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Characters that prose seldom has and junk often does.
SYMBOLS = b"#*$%&|<>"
#: Bytes of text that a task splits into words at once, about.
SLICE_BYTES = 4_000_000
#: Words that a repeated passage has at least.
REPEAT_WORDS = 8
#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_count(text: str | Column) -> Column:
    """Words in a text, as a long; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_bytes(text: str | Column) -> Column:
    """A text as UTF-8 bytes; NULL counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text, F.lit("")).cast("binary")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The session's ``spark.checkpoint.dir`` names that folder. A local session
    that has none, as in tests, gets a temporary one.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="mise-llm-"))
    path = f"{context.getCheckpointDir().rstrip('/')}/llm/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``limit`` bytes of text each, so that a task's lists stay small."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = np.cumsum(sizes) // limit
    edges = np.flatnonzero(np.diff(parts, prepend=-1, append=parts[-1] + 1 if len(parts) else 0))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield batch.slice(start, end - start)


def terms(text: bytes | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters in UTF-8 text, with A-Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


class WordIds(dict):
    """Numbers words in order of first sight; ``ids[word]`` never fails."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def mixed_bits(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers over the whole range (the splitmix64 finaliser); one to one."""
    z = values.astype(np.uint64, copy=True)
    z += np.uint64(0x9E3779B97F4A7C15)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def window_hashes(values: np.ndarray, width: int, apart: int = 1) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` values that lie ``apart`` places from each other."""
    n = len(values) - (width - 1) * apart
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= np.uint64(0x100000001B3D4E5)
        total += values[k * apart : k * apart + n]
    return mixed_bits(total)


def repeated_words(words: np.ndarray, width: int = REPEAT_WORDS) -> int:
    """Words inside a run of ``width`` words that occurs at least twice, the first time included."""
    hashes = window_hashes(mixed_bits(words), width)
    if len(hashes) < 2:
        return 0
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(hashes, twice))
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroups sorted batches so that rows with equal ``keys`` stay together.

    Each table holds the groups that end in one batch, so it is as large as a
    batch and one group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = [batch[key][len(batch) - 1] for key in keys]
        same = np.ones(len(batch), bool)
        for key, value in zip(keys, last):
            same &= pc.equal(batch[key], value).to_numpy(zero_copy_only=False)
        cut = int(len(batch) - np.argmin(same[::-1])) if not same.all() else 0
        if held and (cut or [held[-1][key][len(held[-1]) - 1] for key in keys] != last):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def component_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least vertex of each vertex's component, for ``n`` vertices and edges a-b."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, before[a], low)
        np.minimum.at(labels, before[b], low)
        labels = labels[labels]
        if np.array_equal(labels, before):
            return labels


def components(vertices: DataFrame, edges: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Labels every vertex (v) with the least one of its component, from edges (src, dst) in one direction.

    The columns ``keep`` of ``vertices`` stay.
    """
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    found = connected_components(saved(both, "links")).withColumnRenamed("v", "linked")
    return vertices.join(found, F.col("v") == F.col("linked"), "left").select(
        "v", *keep, F.coalesce("label", "v").alias("component"))
