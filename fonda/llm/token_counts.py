"""Token counts under a unigram model, shared over a trie of words.

The best split of a word into pieces is found from left to right, and what is
known after some letters depends on these letters only. The distinct words of a
batch are therefore walked in sorted order, which is a walk through their trie:
each word goes on from the prefix that it shares with the one before it. Only
the number of pieces at the end of each word is kept.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from math import log
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fonda.llm.words import text_slices

#: Words whose counts a Python worker remembers.
REMEMBERED = 1 << 20
#: Stands for the white space before a word.
SPACE = "▁"


class UnigramCounter:
    """Counts the pieces in the likeliest split of each word.

    ``scores`` has the log probability of each piece. A character that no piece
    has costs as many tokens as it has bytes, at a score below all pieces.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.known: dict[str, int] = {}

    def count_words(self, words: set[str]) -> dict[str, int]:
        """Pieces of each word, with the space before it."""
        counts, before = {}, ""
        best = [(0.0, 0)]  # score and minus the pieces after each letter of the current path
        for word in sorted(words):
            spelled = SPACE + word
            del best[len(commonprefix((before, spelled))) + 1 :]
            for end in range(len(best), len(spelled) + 1):
                n_bytes = len(spelled[end - 1].encode("utf-8", "replace"))
                score, pieces = best[end - 1]
                found = (score + n_bytes * self.unknown, pieces - n_bytes)
                for start in range(max(0, end - self.longest), end):
                    own = self.scores.get(spelled[start:end])
                    if own is not None:
                        score, pieces = best[start]
                        found = max(found, (score + own, pieces - 1))
                best.append(found)
            counts[word] = -best[-1][1]
            before = spelled
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """Pieces of each text; an empty or null text has none."""
        split = [(t or "").split() for t in texts]
        every = set().union(*split)
        new = {w for w in every if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = every
        self.known.update(self.count_words(new))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def piece_scores(model: str) -> dict[str, float]:
    """The pieces of a sentencepiece file with log probabilities by Zipf's law.

    The file ranks its pieces by how early they were merged, not by a
    probability; the piece of rank r gets a share of 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    normal = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    normal.sort(key=lambda i: (-pieces.get_score(i), i))
    total = log(sum(1 / r for r in range(1, len(normal) + 1)))
    return {pieces.id_to_piece(i): -log(r) - total for r, i in enumerate(normal, 1)}


@functools.cache
def _counter(model: str) -> UnigramCounter:
    return UnigramCounter(piece_scores(model))


def token_count(text: Column, model: str) -> Column:
    """Number of tokens of whole texts; ``model`` is a sentencepiece file on every machine."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pieces = text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), 0)
            counts = [np.array(_counter(model).count(p.column(0).to_pylist()), np.int64) for p in pieces]
            yield pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))

    return count(text)
