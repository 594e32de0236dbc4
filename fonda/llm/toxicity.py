"""Toxicity classifier: a support vector machine on a gapped subsequence kernel.

Two words are alike when they share letter triples in the same order, each
weighted down by the gaps inside it, so "i.d-i_o t" and "idxiot" still match
"idiot". Characters that are no letters are skipped, and letters standing alone
are read as one word.

The kernel is applied by Nyström's method: a word is described by its kernel
values with a set of landmark words, and a linear support vector machine is
trained on that description. Labels mark whole texts, so training alternates
between picking the word of each toxic text that speaks most for the label and
fitting the machine against the worst words of clean texts.

Landmarks and machine are linear in the triples. The trained model is therefore
one weight per triple, and whole texts are scored in numpy passes over their
letters, whatever the number of landmarks. A text scores as its worst word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fonda.llm.samples import labelled_sample, scored, sigmoid
from fonda.llm.words import WHITE_SPACE, utf8

#: Letters from the first to the last of a triple at most, and the factor for each gap.
SPAN, DECAY = 6, 0.6
_OFFSETS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
#: Letters as 6-bit codes: a-z, then the last bytes of letters beyond ASCII. 0: no letter.
_CODES = np.array(
    [(b | 32) - 96 if chr(b).isalpha() and b < 128 else 27 + (b & 31) if 128 <= b < 192 else 0 for b in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class _Words:
    """Letters of a batch, the first letter of each word, and the first word of each text."""

    letters: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.letters))


def _read(texts: pa.Array) -> _Words:
    data, offsets = utf8(texts)
    codes = _CODES[data]
    at = np.flatnonzero(codes)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[at]
    word = np.cumsum(WHITE_SPACE[data], dtype=np.int32)[at]
    new = np.ones(len(at), bool)
    new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    alone = np.diff(starts, append=len(at)) == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = alone[1:] & alone[:-1] & (text[starts[1:]] == text[starts[:-1]])
    starts = starts[~joined]
    return _Words(codes[at], starts, np.searchsorted(text[starts], np.arange(len(texts) + 1)))


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's kernel vector, taking all its triples as different."""
    square = sum(DECAY ** (2 * (b - 2)) * np.maximum(lengths - b, 0) for _, b in _OFFSETS)
    return np.sqrt(np.maximum(square, 1))


def _word_scores(words: _Words, weights: np.ndarray) -> np.ndarray:
    """Each word's product with a vector of triple weights."""
    letters, n = words.letters, len(words.letters)
    if not len(words.starts):
        return np.zeros(0)
    left = np.repeat(words.starts + words.lengths, words.lengths) - np.arange(n)
    total = np.zeros(n, np.float32)
    for a, b in _OFFSETS:
        if n <= b:
            continue
        triple = letters[: n - b] << 12 | letters[a : n - b + a] << 6 | letters[b:]
        total[: n - b] += weights[triple] * (left[: n - b] > b) * np.float32(DECAY ** (b - 2))
    return np.add.reduceat(total, words.starts) / _norms(words.lengths)


def _triples(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The triples of one word, and their weights in its normalised kernel vector."""
    found = [(word[: len(word) - b] << 12 | word[a : len(word) - b + a] << 6 | word[b:], DECAY ** (b - 2)) for a, b in _OFFSETS if len(word) > b]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0)
    values = np.concatenate([np.full(len(t), w) for t, w in found])
    return np.concatenate([t for t, _ in found]).astype(np.int64), values / _norms(np.array([len(word)]))


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has one number per letter triple; ``slope`` and ``bias`` turn
    the worst word's value into a probability."""

    weights: np.ndarray
    slope: float
    bias: float

    def score(self, text: Column) -> Column:
        """The probability of label 1 for whole texts; a null text counts as empty."""
        return scored(text, lambda texts: sigmoid(self.slope * self.worst(_read(texts)) + self.bias))

    def worst(self, words: _Words) -> np.ndarray:
        """The highest word value of each text; -1 for a text without words."""
        values = np.append(_word_scores(words, self.weights), -1.0)
        highest = np.full(len(words.first) - 1, -1.0)
        some = np.flatnonzero(np.diff(words.first))
        if len(some):
            highest[some] = np.maximum.reduceat(values, words.first[some])
        return np.maximum(highest, -1.0)


def _support_vectors(x: np.ndarray, y: np.ndarray, rounds: int = 400, penalty: float = 1e-3) -> np.ndarray:
    """A linear machine with squared hinge loss, both classes weighted alike."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    step = 0.5 / (np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        slack = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - step * (penalty * ahead - 2 * x.T @ (share * slack * y))
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w


def _calibrate(value: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a weighted logistic regression on one number, by Newton steps."""
    x = np.stack([value, np.ones(len(value))], 1)
    w, weight = np.array([1.0, 0.0]), weight / weight.sum()
    for _ in range(50):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + 1e-4 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        w = w - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0]), float(w[1])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows: int = 1500,
    landmarks: int = 256,
    rounds: int = 4,
) -> ToxicityModel:
    """Learn from at most ``rows`` documents of each label in ``labels``.

    Texts alone are learned from. Without labels of both kinds every text gets
    the one label there is, or 0.5 without any.
    """
    sample = labelled_sample(documents, labels, id, text, label, rows)
    y = sample["label"].to_numpy()
    none = np.zeros(1 << 18, np.float32)
    if len(np.unique(y)) < 2:
        return ToxicityModel(none, 0.0, 0.0 if not len(y) else 50.0 * (2 * y[0] - 1))
    # A few texts at a time, which bounds the memory of the passes over their letters.
    pieces = [_read(pa.array(sample["text"][i : i + 100])) for i in range(0, len(sample), 100)]
    names: dict[bytes, int] = {}
    numbers = (
        names.setdefault(words.letters[a : a + n].tobytes(), len(names)) for words in pieces for a, n in zip(words.starts, words.lengths)
    )
    of_word = np.fromiter(numbers, np.int32)
    length = np.concatenate([np.diff(words.first) for words in pieces])
    of_text = np.repeat(np.arange(len(y)), length)
    spelled = list(names)
    once = np.unique(of_text * len(names) + of_word)
    in_toxic = np.bincount(once % len(names), weights=y[once // len(names)], minlength=len(names))
    in_clean = np.bincount(once % len(names), minlength=len(names)) - in_toxic
    long = np.array([len(s) > 2 * 4 for s in spelled])
    odds = np.log((in_toxic + 0.1) / y.sum()) - np.log((in_clean + 0.1) / (1 - y).sum())
    telling = np.where(long, odds * np.sqrt(in_toxic), -np.inf)

    # Half of the landmarks stand out in toxic texts, the others are common words.
    common = np.argsort(-np.where(long, in_clean, -1), kind="stable")[: landmarks // 2]
    marks = np.unique(np.concatenate([np.argsort(-telling, kind="stable")[: landmarks // 2], common]))
    marks = marks[long[marks]]
    triples = [_triples(np.frombuffer(spelled[m], np.uint32)) for m in marks]
    used, place = np.unique(np.concatenate([t for t, _ in triples]), return_inverse=True)
    basis = np.zeros((len(used) + 1, len(marks)))  # the last row: triples that no landmark has
    np.add.at(basis, (place, np.repeat(np.arange(len(marks)), [len(t) for t, _ in triples])), np.concatenate([v for _, v in triples]))
    values, vectors = np.linalg.eigh(basis.T @ basis)
    kept = values > 1e-6 * values.max()
    basis = basis @ (vectors[:, kept] / np.sqrt(values[kept]))

    def described(chosen: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(chosen), basis.shape[1] + 1))
        rows[:, -1] = 1
        for row, word in zip(rows, chosen):
            triple, value = _triples(np.frombuffer(spelled[word], np.uint32))
            at = np.searchsorted(used, triple)
            at[(at == len(used)) | (used[np.minimum(at, len(used) - 1)] != triple)] = len(used)
            row[:-1] = value @ basis[at]
        return rows

    def worst_words(value: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """The word with the highest value in each of the texts."""
        order = np.lexsort((value[of_word], of_text))
        last = np.searchsorted(of_text[order], texts, side="right") - 1
        return np.unique(of_word[order[last[length[texts] > 0]]])

    value = telling
    toxic, clean = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    negative = np.random.default_rng(1).permutation(np.flatnonzero((in_clean > 0) & long))[:4000]
    model = ToxicityModel(none, 1.0, 0.0)
    for _ in range(rounds):
        positive = worst_words(np.where(odds > 1, value, -np.inf), toxic)
        positive = positive[odds[positive] > 1]
        if not len(positive):
            break
        negative = np.setdiff1d(np.union1d(negative, worst_words(np.where(in_clean > 0, value, -np.inf), clean)), positive)
        x = described(np.concatenate([positive, negative]))
        machine = _support_vectors(x, np.repeat([1.0, -1.0], [len(positive), len(negative)]))
        weights = none.copy()
        weights[used] = basis[:-1] @ machine[:-1]
        model = ToxicityModel(weights, 1.0, 0.0)
        value = np.zeros(len(names))
        value[of_word] = np.concatenate([_word_scores(words, weights) for words in pieces])
    slope, bias = _calibrate(np.concatenate([model.worst(words) for words in pieces]), y, sample["weight"].to_numpy(np.float64))
    return ToxicityModel(model.weights, slope, bias)
