"""Toxic texts, learnt from confirmed toxic examples and unlabelled text.

Nothing is known to be harmless: the unlabelled texts hold toxic ones too.
The risk of calling text harmless is therefore corrected by the share of
toxic text that is to be expected, and kept from falling below zero, where a
model would only be fitting its examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booklake.llm.labelled import labelled_texts
from booklake.llm.words import BYTE_VALUES, MULTIPLIER, PLAIN, blocks, mixed, split_words

#: Labelled documents to draw the toxic examples from, and unlabelled documents beside them.
LABELLED_DOCS = 20_000
UNLABELLED_DOCS = 8_000
BUCKET_BITS = 20
BEGINNINGS = (3, 4)
FEATURES = 2_000
TOXIC_FROM = 0.7


def word_buckets(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every distinct word and word beginning of each text.

    Words are in lower case and without punctuation. The first three and
    four bytes of a longer word stand for its inflected forms.
    """
    words = split_words([(t or "").lower() for t in texts], PLAIN)
    text, hashes = words.text_of_word().astype(np.uint64), [words.hash]
    head, length = np.zeros(len(text), np.uint64), words.end - words.start
    for i in range(max(BEGINNINGS)):
        head = head * MULTIPLIER + BYTE_VALUES[words.data[np.minimum(words.start + i, len(words.data) - 1)]]
        if i + 1 in BEGINNINGS:
            hashes.append(np.where(length > i + 1, mixed(head), words.hash))
    key = np.unique(np.concatenate([(text << np.uint64(BUCKET_BITS)) | (h >> np.uint64(64 - BUCKET_BITS)) for h in hashes]))
    return (key >> np.uint64(BUCKET_BITS)).astype(np.int64), (key & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class PositiveUnlabelled:
    """A linear classifier over words, fitted with the non-negative positive-unlabelled risk."""

    def __init__(self, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 500):
        """``toxic`` and ``unlabelled`` hold the word buckets of each text; ``prior`` is the share of toxic texts."""
        size = 1 << BUCKET_BITS
        in_toxic, in_all = (np.bincount(np.concatenate(x), minlength=size) for x in (toxic, unlabelled))
        # words whose share of texts differs most, in standard errors
        p, q = in_toxic / len(toxic), in_all / len(unlabelled)
        both = (in_toxic + in_all) / (len(toxic) + len(unlabelled))
        gap = np.abs(p - q) / np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(unlabelled)) + 1e-12)
        chosen = np.argsort(-np.where(in_toxic + in_all >= 5, gap, 0), kind="stable")[:FEATURES]
        self.column = np.full(size, -1, np.int32)
        self.column[chosen] = np.arange(len(chosen))
        x, u = (self._matrix(rows) for rows in (toxic, unlabelled))
        self.w = np.zeros(len(chosen) + 1)
        m, v = np.zeros_like(self.w), np.zeros_like(self.w)
        for t in range(1, steps + 1):
            px, pu = sigmoid(self._sum(x)), sigmoid(self._sum(u))
            # logistic loss; its slope is p - 1 for a toxic text and p for a harmless one
            harmless = -np.log1p(-pu.clip(0, 1 - 1e-12)).mean() + prior * np.log1p(-px.clip(0, 1 - 1e-12)).mean()
            as_harmless = self._slope(u, pu / len(pu)) - prior * self._slope(x, px / len(px))
            grad = prior * self._slope(x, (px - 1) / len(px)) + as_harmless if harmless >= 0 else -as_harmless
            grad[:-1] += 1e-5 * self.w[:-1]
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
            self.w -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)

    def _matrix(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        row, column = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), self.column[np.concatenate(rows)]
        return row[column >= 0], column[column >= 0], len(rows)

    def _sum(self, x: tuple) -> np.ndarray:
        return np.bincount(x[0], weights=self.w[x[1]], minlength=x[2]) + self.w[-1]

    def _slope(self, x: tuple, per_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(x[1], weights=per_row[x[0]], minlength=len(self.w) - 1), per_row.sum())

    def score(self, texts: list) -> np.ndarray:
        """The probability that each text is toxic."""
        row, bucket = word_buckets(texts)
        column = self.column[bucket]
        return sigmoid(self._sum((row[column >= 0], column[column >= 0], len(texts))))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> PositiveUnlabelled | None:
    """Fit on the toxic ones of up to LABELLED_DOCS documents of ``labels`` (doc_id, label; 1 is toxic).

    Besides, up to UNLABELLED_DOCS documents of all kinds count as unlabelled.
    The labels also give the expected share of toxic text. Without a toxic
    example there is no classifier.
    """

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.text.tolist()
            for a, b in blocks(texts):
                row, bucket = word_buckets(texts[a:b])
                cuts = np.searchsorted(row, np.arange(b - a + 1))
                yield pd.DataFrame({"label": batch.label.to_numpy()[a:b], "buckets": [bucket[i:j].astype(np.int32).tobytes() for i, j in zip(cuts[:-1], cuts[1:])]})

    known = labels.select("doc_id", "label").dropna()
    share = known.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    toxic = labelled_texts(docs, known.where("label = 1"), max(1, round(LABELLED_DOCS * (share or 0))))
    others = labelled_texts(docs, docs.select("doc_id", F.lit(0).alias("label")), UNLABELLED_DOCS)
    rows = toxic.unionByName(others).mapInPandas(buckets, "label int, buckets binary").toPandas().sort_values(["label", "buckets"])
    found = [[np.frombuffer(x, np.int32) for x in rows.buckets[rows.label == k]] for k in (1, 0)]
    return PositiveUnlabelled(*found, share) if all(found) else None


def toxicity_score(model: PositiveUnlabelled | None, text: str = "text") -> Column:
    """The probability that a text is toxic, empty and NULL ones included; 0 without a model."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        if model is None:
            return pd.Series(np.zeros(len(rows)))
        return pd.Series(np.concatenate([model.score(rows[a:b]) for a, b in blocks(rows)] or [np.empty(0)]))

    return score(text)
