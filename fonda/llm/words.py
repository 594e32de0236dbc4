"""Vectorised word and shingle hashes of Arrow text columns, and helpers for
functions that Spark runs over Arrow batches.

A word's hash is a polynomial over its bytes, taken as the difference of two
prefix sums, so a batch of texts costs a few numpy passes over its bytes
instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text worked on at once; bounds the memory of the numpy passes.
SLICE_BYTES = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93

#: ASCII white space separates words; everything else belongs to them.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits separates words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Lower-cases A-Z and leaves the other bytes.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SYMBOL = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n + SLICE_BYTES, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece has about SLICE_BYTES of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def word_hashes(texts: pa.Array, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z lower-cased, and the index of each text's first word."""
    data, offsets = utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = LOWER[data]
    gap = separator[data]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:], closes[:-1] = gap[:-1], gap[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner], closes[inner - 1] = True, True
    begin, last = np.flatnonzero(opens & ~gap), np.flatnonzero(closes & ~gap)
    power, inverse = _power_tables(len(data))
    values = _SYMBOL[data] * power[: len(data)]
    sums = np.cumsum(values)
    hashes = (sums[last] - sums[begin] + values[begin]) * inverse[begin]
    return mix(hashes), np.searchsorted(begin, offsets)


def _fold(words: list[np.ndarray]) -> np.ndarray:
    total = words[0]
    for word in words[1:]:
        total = mix(total * _ODD + word)
    return total


#: Low bits of a hash that a table of wanted hashes is looked up by.
LOW_BITS = np.uint64(0xFFFFF)


def shingle_sets(
    texts: pa.Array, width: int, separator: np.ndarray, wanted: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` words in a row.

    A text with fewer words gives its whole sequence as one shingle, a text
    without words an empty set. ``wanted`` tells for each value of LOW_BITS
    whether to keep such hashes.
    """
    hashes, first = word_hashes(texts, separator)
    whole = max(len(hashes) - width + 1, 0)
    windows = _fold([hashes[j : j + whole] for j in range(width)])
    kept = None if wanted is None else wanted[(windows & LOW_BITS).astype(np.int64)]
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= width:
            own = windows[a : b - width + 1]
            yield np.unique(own if kept is None else own[kept[a : b - width + 1]])
        else:
            yield _fold([hashes[i : i + 1] for i in range(a, b)]) if b > a else hashes[:0]


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key of a stream that is sorted by the keys, one table a key."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        cuts = [0, *change.tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if kept and key != last:
                yield pa.Table.from_batches(kept)
                kept = []
            last = key
            kept.append(batch.slice(a, b - a))
    if kept:
        yield pa.Table.from_batches(kept)


def broadcast_if_small(frame: DataFrame, most: int = 400_000, weight: str = "1") -> DataFrame:
    """Mark a checkpointed table for a broadcast when it is small.

    ``weight`` tells how many values of a few bytes a row has; tables with more
    than ``most`` of them stay as they are and join by a shuffle.
    """
    total = frame.agg(F.sum(F.expr(weight))).first()[0] or 0
    return F.broadcast(frame) if total <= most else frame
