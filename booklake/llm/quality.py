"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad; its own measures and those of its neighbours speak
for either, and so does the label of the line before. The probabilities of
the lines, weighted by their length, make up the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booklake.llm.labelled import labelled_texts
from booklake.llm.words import blocks, split_words

#: Labelled documents that a model is fitted on, chosen by a hash of their id.
TRAINING_DOCS = 4000
KEEP_FROM = 0.5

#: Classes of bytes whose share of a line is measured.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!", "|", "#$%&*@^~<>={}[]\\/+_`")
CLASS_OF = np.full(256, len(CLASSES), np.uint8)
for _i, _chars in enumerate(CLASSES):
    CLASS_OF[np.frombuffer(_chars.encode(), np.uint8)] = _i
MEASURES = len(CLASSES) + 5


def line_measures(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line of ``texts``, the lines' lengths, and where each text's lines begin.

    A NULL or empty text is one empty line.
    """
    words = split_words(texts)
    end = np.flatnonzero(words.data == 10)
    start = np.concatenate(([0], end[:-1] + 1))
    size = np.array([len((t or "").encode("utf-8", "replace")) + 1 for t in texts])
    first = np.searchsorted(start, np.concatenate(([0], np.cumsum(size))))
    length = end - start
    line = np.searchsorted(start, words.start, side="right") - 1
    n_words = np.bincount(line, minlength=len(start))
    classes = CLASS_OF[words.data]
    shares = [np.add.reduceat((classes == k).astype(np.int32), start) / np.maximum(length, 1) for k in range(len(CLASSES))]
    # distinct words of each line: equal words of a line stand together once sorted
    order = np.lexsort((words.hash, line))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(line[order]) != 0) | (words.hash[order][1:] != words.hash[order][:-1])
    distinct = np.bincount(line[order][fresh], minlength=len(start))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    total = np.bincount(text, weights=n_words, minlength=len(texts))
    return np.column_stack([
        *shares,
        np.log1p(n_words) / 5,
        np.log1p(distinct) / np.log1p(np.maximum(n_words, 1)),
        np.minimum(length / np.maximum(n_words, 1), 40) / 10,
        np.log1p(total)[text] / 10,
        n_words == 0,
    ]).astype(np.float64), length, first


def with_neighbours(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Measures of a line, of the line before and of the line after within its text, and a constant."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.column_stack([x, before, after, np.ones(len(x))])


def marginals(odds: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``odds`` is each line's score for good over bad, ``step`` the 2 x 2 scores
    of neighbouring labels. Returns the probability of good for every line,
    and the expected number of each pair of neighbouring labels.
    """
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    begin, n = first[:-1][order], n[order]
    alive = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0), side="left")  # texts with a line of that number
    own = np.exp(np.column_stack([-odds, odds]).clip(-60, 60) / 2)
    move = np.exp(step)
    ahead, back = np.empty_like(own), np.ones_like(own)
    for t, k in enumerate(alive):
        i = begin[:k] + t
        a = own[i] * (ahead[i - 1] @ move if t else 1)
        ahead[i] = a / a.sum(1, keepdims=True)
    for t in range(len(alive) - 2, -1, -1):
        i = begin[: alive[t + 1]] + t
        b = (own[i + 1] * back[i + 1]) @ move.T
        back[i] = b / b.sum(1, keepdims=True)
    p = ahead * back
    follows = np.ones(len(odds), bool)
    follows[first[:-1]] = False
    j = np.flatnonzero(follows)
    pair = ahead[j - 1][:, :, None] * move * (own[j] * back[j])[:, None, :]
    return p[:, 1] / p.sum(1), (pair / pair.sum((1, 2), keepdims=True)).sum(0)


class LineField:
    """A conditional random field of two labels, fitted to documents with one label each."""

    def __init__(self, x: np.ndarray, length: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 3, steps: int = 120):
        """``x`` are line measures, ``good`` has a label for each document.

        At first every line has its document's label. In later rounds the lines
        of bad documents that the field holds for good count as good, as bad
        documents often have sound lines too, unless none would stay bad.
        """
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        z = with_neighbours((x - self.mean) / self.scale, first)
        text = np.repeat(np.arange(len(good)), np.diff(first))
        label = good[text].astype(float)
        weight = np.log1p(length) + 0.1
        self.w, self.step = np.zeros(z.shape[1]), np.zeros((2, 2))
        for r in range(rounds):
            if r:
                p = self._lines(z, first)
                worst = np.full(len(good), 1.0)
                np.minimum.at(worst, text, p)
                label = np.where(good[text] | ((p > 0.5) & (p > worst[text])), 1.0, 0.0)
            self._fit(z, first, label, weight / weight.mean(), steps)
        self.fit_scale(self.mean_good(x, length, first), good)

    def _lines(self, z: np.ndarray, first: np.ndarray) -> np.ndarray:
        return marginals(z @ self.w, self.step, first)[0]

    def _fit(self, z, first, label, weight, steps) -> None:
        """Ascend the likelihood of the line labels, with Adam; longer lines count more for the weights."""
        follows = np.ones(len(label), bool)
        follows[first[:-1]] = False
        j = np.flatnonzero(follows)
        seen = np.bincount((2 * label[j - 1] + label[j]).astype(int), minlength=4).reshape(2, 2)
        m = [np.zeros_like(self.w), np.zeros((2, 2))]
        v = [np.zeros_like(self.w), np.zeros((2, 2))]
        for t in range(1, steps + 1):
            p, pairs = marginals(z @ self.w, self.step, first)
            for k, (param, grad) in enumerate(((self.w, z.T @ ((label - p) * weight) / len(label) - 1e-3 * self.w), (self.step, (seen - pairs) / len(label) - 1e-3 * self.step))):
                m[k] = 0.9 * m[k] + 0.1 * grad
                v[k] = 0.99 * v[k] + 0.01 * grad**2
                param += 0.08 * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-8)

    def mean_good(self, x: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Length-weighted mean over each document's lines of the probability that they are good."""
        p = self._lines(with_neighbours((x - self.mean) / self.scale, first), first)
        weight = length + 1.0
        return np.add.reduceat(p * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    def fit_scale(self, mean: np.ndarray, good: np.ndarray) -> None:
        """Fit how the mean turns into the probability of a good document, by Newton's method."""
        z = np.column_stack([mean - 0.5, np.ones(len(mean))])
        self.a = np.zeros(2)
        for _ in range(25):
            p = 1 / (1 + np.exp(-z @ self.a))
            self.a += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(2), z.T @ (good - p) - 1e-2 * self.a)

    def score(self, texts: list) -> np.ndarray:
        """The probability that each text is good."""
        x, length, first = line_measures(texts)
        mean = self.mean_good(x, length, first)
        return 1 / (1 + np.exp(-((mean - 0.5) * self.a[0] + self.a[1])))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LineField | None:
    """Fit a field on at most ``max_docs`` documents of ``labels`` (doc_id, label; 1 is good).

    Lines are measured where the documents lie; only the measures are
    gathered. Without any labelled document there is no field.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in blocks(batch.text.tolist()):
                x, length, first = line_measures(batch.text.tolist()[a:b])
                cut = [x[i:j] for i, j in zip(first[:-1], first[1:])]
                yield pd.DataFrame({
                    "label": batch.label.to_numpy()[a:b],
                    "x": [c.astype(np.float32).tobytes() for c in cut],
                    "length": [length[i:j].astype(np.int32).tobytes() for i, j in zip(first[:-1], first[1:])],
                })

    rows = labelled_texts(docs, labels, max_docs).mapInPandas(measure, "label int, x binary, length binary").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values(["x", "label"])  # the same order however the documents are dealt out
    x = np.frombuffer(b"".join(rows.x), np.float32).reshape(-1, MEASURES).astype(float)
    length = np.frombuffer(b"".join(rows.length), np.int32)
    first = np.concatenate(([0], np.cumsum([len(n) // 4 for n in rows.length])))
    return LineField(x, length, first, rows.label.to_numpy() == 1)


def quality_score(field: LineField | None, text: str = "text") -> Column:
    """The probability that a text is good, empty and NULL ones included; 0.5 without a field."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        if field is None:
            return pd.Series(np.full(len(rows), 0.5))
        return pd.Series(np.concatenate([field.score(rows[a:b]) for a, b in blocks(rows)] or [np.empty(0)]))

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) that are more likely good than not."""
    return docs.where(quality_score(fit_quality(docs, labels)) >= KEEP_FROM)
