"""Quality classifier on supervised subword embeddings.

Every word, pair of words and character n-gram of a text is hashed to a learned
vector; a document is the average of its vectors, and a softmax layer turns it
into class probabilities. Vectors and layer are trained together by stochastic
gradient descent on a bounded sample of labelled documents.

Averaging and the layer are linear, so the score of a document is the average
of one learned number per n-gram. Scoring looks these up for whole texts in a
few numpy passes inside the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fonda.llm.samples import labelled_sample, scored, sigmoid
from fonda.llm.words import WHITE_SPACE, mix, utf8, word_hashes

#: Hashed vectors, and how many numbers each has.
VECTORS, SIZE = 1 << 16, 8
#: Lengths in bytes of the character n-grams.
CHARACTERS = (2, 4)


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind of n-gram: hashed ids in text order, and where each text starts and ends in them."""
    data, offsets = utf8(texts)
    found = []
    for n in CHARACTERS:
        codes = np.zeros(max(len(data) - n + 1, 0), np.uint32)
        for j in range(n):
            codes = codes * np.uint32(257) + data[j : j + len(codes)]
        ids = (codes + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(16)
        found.append((ids, offsets[:-1], np.maximum(offsets[1:] - n + 1, offsets[:-1])))
    words, first = word_hashes(texts, WHITE_SPACE)
    found.append((words >> np.uint64(48), first[:-1], first[1:]))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(48)
    found.append((pairs, first[:-1], np.maximum(first[1:] - 1, first[:-1])))
    return found


@dataclass(frozen=True)
class QualityModel:
    """``parts`` has the learned number of each hashed n-gram."""

    parts: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """The probability of label 1 for whole texts; a null text counts as empty."""
        return scored(text, self._scores)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for ids, begin, end in _features(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.parts[ids], dtype=np.float64)])
            # A text at the very end can start past the last n-gram.
            begin, end = np.minimum(begin, len(ids)), np.minimum(end, len(ids))
            total += sums[end] - sums[begin]
            count += end - begin
        return sigmoid(total / np.maximum(count, 1) + self.bias)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows: int = 2200,
    epochs: int = 12,
    rate: float = 2.0,
) -> QualityModel:
    """Learn from at most ``rows`` documents of each label in ``labels``.

    Texts alone are learned from. Without labels of both kinds every score is
    the share of label 1 among the labels, or 0.5 without any.
    """
    sample = labelled_sample(documents, labels, id, text, label, rows)
    y, weight = sample["label"].to_numpy(), sample["weight"].to_numpy(np.float64)
    if len(np.unique(y)) < 2:
        return QualityModel(np.zeros(VECTORS), 0.0 if not len(y) else 50.0 * (2 * y[0] - 1))
    examples = []
    for value in sample["text"]:
        kinds = _features(pa.array([value]))
        ids, times = np.unique(np.concatenate([i[: e[0]] for i, _, e in kinds]).astype(np.int64), return_counts=True)
        examples.append((ids.astype(np.int32), (times / max(times.sum(), 1)).astype(np.float32)))
    random = np.random.default_rng(1)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (VECTORS, SIZE)).astype(np.float32)
    layer, bias = random.normal(0, 0.5, (SIZE, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(y)):
            ids, share = examples[i]
            mean = share @ vectors[ids]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[y[i]] -= 1
            back = layer @ error
            layer -= step * 0.1 * np.outer(mean, error)
            bias -= step * 0.1 * error
            # Shares are small; scaling them by their norm keeps steps alike for short and long texts.
            vectors[ids] -= step * np.outer(share / max(share @ share, 1e-6) * 0.1, back)
    # The sample has equal numbers of both labels; the weights bring back their real shares.
    prior = np.log(weight[y == 1][0] / weight[y == 0][0])
    difference = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ difference).astype(np.float64), float(bias[1] - bias[0] + prior))
