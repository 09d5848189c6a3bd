"""Best-fit packing of token sequences into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.common import saved

#: Permitted sequence lengths in tokens.
CAPACITIES = (1024, 2048, 4096, 8192)
#: Fixed work per sequence, in tokens' worth.
SEQUENCE_COST = 64
#: The length at which attention, which grows with the square, costs as much as all other work.
ATTENTION_LENGTH = 32_768
#: Documents that are packed together, about. A group ends with a few bins that are not full.
GROUP_DOCUMENTS = 50_000


def sequence_cost(capacity: int) -> float:
    """What training on one sequence costs, in tokens' worth of work."""
    return SEQUENCE_COST + capacity * (1 + capacity / ATTENTION_LENGTH)


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...], cost: Callable[[int], float]) -> tuple[np.ndarray, ...]:
    """Packs sequences no longer than the largest capacity; returns each one's bin and offset, and each bin's capacity.

    Every bin starts with the longest sequence left and takes, again and again,
    the longest one that still fits. This is tried for each permitted size; the
    size opens that costs least for each token it would hold, after shrinking to
    the smallest capacity that holds its contents.
    """
    sizes = sorted(capacities)
    waiting: dict[int, list[int]] = defaultdict(list)
    for item, length in enumerate(lengths.tolist()):
        waiting[length].append(item)
    left = sorted(waiting)  # the lengths that are still to be packed
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened: list[int] = []

    def contents(size: int) -> list[tuple[int, int]]:
        """Lengths in a bin of this size and how many of each."""
        found, room, at = [], size, len(left) - 1
        while at >= 0:
            times = min(room // left[at], len(waiting[left[at]]))
            found.append((left[at], times))
            room -= times * left[at]
            at = min(at, bisect_right(left, room)) - 1 if room < left[at] else at - 1
        return found

    while left:
        trials = []
        for size in sizes[bisect_left(sizes, left[-1]):]:
            held = contents(size)
            filled = sum(length * times for length, times in held)
            shrunk = sizes[bisect_left(sizes, filled)]
            trials.append((cost(shrunk) / filled, shrunk, held))
        _, size, held = min(trials)
        place = 0
        for length, times in held:
            for _ in range(times):
                item = waiting[length].pop()
                bins[item], offsets[item] = len(opened), place
                place += length
            if not waiting[length]:
                left.pop(bisect_left(left, length))
        opened.append(size)
    return bins, offsets, np.array(opened, np.int64)


def pack_documents(
    lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
    cost: Callable[[int], float] = sequence_cost,
) -> DataFrame:
    """Places every token of every document in a training sequence.

    ``lengths`` has doc_id and n_tokens. A document longer than the largest
    capacity fills whole sequences first, and its rest is packed like a
    document. Documents are dealt to groups by a hash and packed group by
    group. Returns doc_id, start (the piece's first token in the document),
    n_tokens, bin_id, bin_offset and bin_capacity. Documents without tokens
    (0 or NULL) take no place; repeated rows are packed one by one.
    """
    longest = max(capacities)
    lengths = saved(lengths.select("doc_id", "n_tokens"), "lengths")
    # The number of documents alone fixes the groups, so that reruns agree.
    groups = max(1, -(-lengths.count() // GROUP_DOCUMENTS))
    id_type = lengths.schema["doc_id"].dataType.simpleString()

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id"], ascending=[False, True], ignore_index=True)
        tokens = rows["n_tokens"].to_numpy()
        whole, rest = tokens // longest, tokens % longest
        full_of = np.repeat(np.arange(len(rows)), whole)
        partial = np.flatnonzero(rest)
        bins, offsets, sizes = best_fit(rest[partial], capacities, cost)
        order = np.concatenate([full_of, partial])
        nth = np.arange(len(full_of)) - np.repeat(np.cumsum(whole) - whole, whole)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].to_numpy()[order],
            "start": np.concatenate([nth * longest, (whole * longest)[partial]]),
            "n_tokens": np.concatenate([np.full(len(full_of), longest), rest[partial]]),
            "bin_id": (key[0] << 40) + np.concatenate([len(sizes) + np.arange(len(full_of)), bins]),
            "bin_offset": np.concatenate([np.zeros(len(full_of), np.int64), offsets]),
            "bin_capacity": np.concatenate([np.full(len(full_of), longest), sizes[bins]]),
        })

    return (
        lengths.where(F.col("n_tokens") > 0)
        .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"))
        .applyInPandas(pack, f"doc_id {id_type}, start long, n_tokens long, bin_id long, bin_offset long, bin_capacity long")
    )
