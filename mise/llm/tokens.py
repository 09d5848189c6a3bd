"""Token counts of a unigram tokenizer, by a Viterbi pass that keeps only score and piece count.

A text splits where white space starts, since no piece spans such a place, so
each distinct chunk is solved once per task and looked up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from mise.llm.common import text_slices

SPACE = "▁"
#: Chunks of text whose counts a task remembers; beyond that it starts anew.
KNOWN_CHUNKS = 1_000_000
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


class PieceMatcher:
    """An Aho-Corasick automaton over a vocabulary, as arrays, so that many texts step through it at once.

    State 0 is the root. ``output`` leads from a state to the nearest one, itself
    included, whose string is a piece, longest first; ``shorter`` from there to the next.
    """

    def __init__(self, pieces: dict[str, float]):
        children: list[dict[str, int]] = [{}]
        depth, score = [0], [None]
        for piece, own in pieces.items():
            state = 0
            for char in piece:
                if char not in children[state]:
                    children[state][char] = len(children)
                    children.append({})
                    depth.append(depth[state] + 1)
                    score.append(None)
                state = children[state][char]
            score[state] = own
        fallback, output, shorter = ([0] * len(children) for _ in range(3))
        queue = [0]
        for state in queue:
            shorter[state] = output[fallback[state]]
            output[state] = state if score[state] is not None else shorter[state]
            for char, child in children[state].items():
                other = fallback[state]
                while other and char not in children[other]:
                    other = fallback[other]
                fallback[child] = children[other].get(char, 0) if state else 0
                queue.append(child)
        steps = sorted((state << 21 | ord(char), child) for state, to in enumerate(children) for char, child in to.items())
        self.keys, self.children = np.array(steps, np.int64).reshape(-1, 2).T.copy()
        self.fallback, self.output, self.shorter, self.depth = map(np.array, (fallback, output, shorter, depth))
        self.score = np.array([0.0 if own is None else own for own in score])

    def step(self, states: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Each state after one more character."""
        after = np.zeros(len(states), np.int64)
        if not len(self.keys):
            return after
        open_ = np.arange(len(states))
        while len(open_):
            wanted = states << 21 | points
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[at] == wanted
            after[open_[found]] = self.children[at[found]]
            again = ~found & (states != 0)
            open_, states, points = open_[again], self.fallback[states[again]], points[again]
        return after


class UnigramCounter:
    """Counts the pieces of texts, remembering the chunks it has solved.

    ``pieces`` maps each piece of the vocabulary to its score. The best
    segmentation has the highest sum of scores; among equal ones, the piece
    that starts earliest wins at each place, as in the tokenizers that use such
    vocabularies. A character that no piece spells costs its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece holds white space after other characters")
        self.matcher, self.known = PieceMatcher(pieces), {}
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text; white space in front of a text is implied."""
        chunks = [_CHUNKS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = list(set().union(*chunks).difference(self.known))
        self.known.update(zip(new, self.solve(new)))
        return [sum(map(self.known.__getitem__, parts)) for parts in chunks]

    def solve(self, chunks: list[str]) -> list[int]:
        """The number of pieces in the best segmentation of each chunk.

        All chunks advance together, character by character. ``best`` and
        ``counts`` hold the score and the pieces of the best way to every place.
        """
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        order = np.argsort(-sizes, kind="stable")  # chunks that have ended are always the last ones
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        nodes = np.cumsum(sizes + 1) - sizes - 1
        best, counts = np.zeros(len(points) + len(chunks)), np.zeros(len(points) + len(chunks), np.int64)
        states = np.zeros(len(chunks), np.int64)
        going = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
        for place, n in enumerate(going.tolist()):
            char = points[first[:n] + place]
            states = self.matcher.step(states[:n], char)
            here = nodes[:n] + place + 1
            top, pieces, spelled = np.full(n, -np.inf), np.zeros(n, np.int64), np.zeros(n, bool)
            ending, which = self.matcher.output[states], np.arange(n)
            while len(which := which[ending > 0]):
                ending = ending[ending > 0]
                before = here[which] - self.matcher.depth[ending]
                total = best[before] + self.matcher.score[ending]
                better = total > top[which]
                top[which[better]], pieces[which[better]] = total[better], counts[before[better]] + 1
                spelled[which] = self.matcher.depth[ending] == 1
                ending = self.matcher.shorter[ending]
            before = here - 1
            unknown = ~spelled & (best[before] + self.unknown > top)
            size = 1 + np.searchsorted([0x80, 0x800, 0x10000], char, "right")
            best[here] = np.where(unknown, best[before] + self.unknown, top)
            counts[here] = np.where(unknown, counts[before] + size, pieces)
        solved = np.empty(len(chunks), np.int64)
        solved[order] = counts[nodes + sizes]
        return solved.tolist()


_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


def vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model file, without control marks and byte pieces.

    The file is read where the query is planned; tasks get its pieces.
    """
    model = SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in plain}


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Tokens of every text: the columns doc_id and n_tokens (long).

    NULL and empty texts have none. Repeated rows are counted one by one.
    """
    counter = docs.sparkSession.sparkContext.broadcast(UnigramCounter(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                counts = counter.value.count(rows["text"].to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "n_tokens": pa.array(counts, pa.int64())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_tokens long")
