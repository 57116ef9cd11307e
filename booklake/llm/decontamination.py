"""Finding benchmark items inside training documents.

Documents are cut into windows as long as an item. A window's SimHash is
looked up among the items' fingerprints through blocks of bits, which finds
every item within a set number of bits, and the items found are compared with
the window by their counted five-word shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.llm.shared import ROW, keep_numbered
from booklake.llm.words import PLAIN, blocks, span_hashes, split_words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 8
#: Items that one pass over the documents looks for; their index travels to every task.
ITEMS_PER_PASS = 5000

FOUND_SCHEMA = "doc_id long, item_id long, start_word int, n_words int, similarity double"


def word_bits(hashes: np.ndarray) -> np.ndarray:
    """A row of 64 bits for each hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def packed(ones: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Fingerprints of spans with ``n`` words, of which ``ones`` have each bit."""
    return np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def counted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, each as often as it occurs."""
    values, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    x = np.bincount(place[: len(a)], minlength=len(values))
    y = np.bincount(place[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


class ItemIndex:
    """Fingerprints and shingles of a bounded set of benchmark items.

    Items of fewer than five words have no shingle; they are too short to
    tell a leak from ordinary language and are never found.
    """

    def __init__(self, ids: list[int], texts: list[str]):
        words = split_words([t.lower() for t in texts], PLAIN)
        n = np.diff(words.first)
        keep = np.flatnonzero(n >= SHINGLE_WORDS)
        self.ids, self.length = np.array(ids, np.int64)[keep], n[keep]
        own = [words.hash[words.first[i] : words.first[i + 1]] for i in keep]
        self.shingles = [span_hashes(w, SHINGLE_WORDS) for w in own]
        # so many of a window's shingles must be the item's for the least similarity, however short the window is
        self.need = np.array([math.ceil(MIN_SIMILARITY * len(s) - 1e-9) for s in self.shingles], np.int64)
        pairs = np.unique(np.array([(int(h), i) for i, s in enumerate(self.shingles) for h in s], np.dtype([("h", np.uint64), ("i", np.int64)])))
        self.known, self.begin = np.unique(pairs["h"], return_index=True)
        self.begin = np.append(self.begin, len(pairs))
        self.item_of = pairs["i"]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.known >> np.uint64(42)] = True
        self.prints = packed(np.array([word_bits(w).sum(0, dtype=np.int64) for w in own]).reshape(-1, 64), self.length)
        # within the radius, at least one block of bits differs in no more than its share of it
        values = np.arange(256, dtype=np.uint8)
        parts = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        self.near = [np.bitwise_count(values[:, None] ^ parts[:, b]) <= RADIUS // BLOCKS for b in range(BLOCKS)]

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs whose fingerprints differ in at most RADIUS bits."""
        parts = prints.view(np.uint8).reshape(-1, BLOCKS)
        window, item = np.nonzero(np.logical_or.reduce([self.near[b][parts[:, b]] for b in range(BLOCKS)]))
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[close], item[close]

    def find(self, texts: list) -> list[tuple[int, int, int, int, float]]:
        """(text, item id, first word, words, similarity) of the best window for each item that a text holds."""
        words = split_words([(t or "").lower() for t in texts], PLAIN)
        shingles = span_hashes(words.hash, SHINGLE_WORDS)
        at = np.flatnonzero(self.seen[shingles >> np.uint64(42)])
        row = np.searchsorted(self.known, shingles[at])
        real = row < len(self.known)
        real[real] = self.known[row[real]] == shingles[at][real]
        at, row = at[real], row[real]
        text = np.searchsorted(words.first, at, side="right") - 1
        inside = at + SHINGLE_WORDS <= words.first[text + 1]
        at, row, text = at[inside], row[inside], text[inside]
        # a window can be similar to an item only where enough of the item's shingles lie close together
        count = self.begin[row + 1] - self.begin[row]
        item = self.item_of[np.repeat(self.begin[row] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())] if len(row) else row
        key = np.repeat(text, count) * len(self.ids) + item
        order = np.argsort(key, kind="stable")
        key, at = key[order], np.repeat(at, count)[order]
        cuts = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key))
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for a, b in zip(cuts[:-1], cuts[1:]):
            t, i = divmod(int(key[a]), len(self.ids))
            if b - a >= self.need[i]:
                self._compare(words, t, int(self.length[i]), int(self.need[i]), at[a:b], best)
        return [(t, int(self.ids[i]), start, n, s) for (t, i), (s, start, n) in sorted(best.items())]

    def _compare(self, words, t: int, length: int, need: int, at: np.ndarray, best: dict) -> None:
        """Look up the windows of one text that begin at one item's shingles, and keep the best for each item."""
        lo, hi = int(words.first[t]), int(words.first[t + 1])
        begin = np.unique(np.clip(at, lo, max(lo, hi - length)))
        end = np.minimum(begin + length, hi)
        full = np.searchsorted(at, end - SHINGLE_WORDS, side="right") - np.searchsorted(at, begin) >= need
        for k in range(0, int(full.sum()), 4096):
            b, e = begin[full][k : k + 4096], end[full][k : k + 4096]
            sums = np.zeros((e[-1] - b[0] + 1, 64), np.int32)
            np.cumsum(word_bits(words.hash[b[0] : e[-1]]), axis=0, out=sums[1:])
            for w, i in zip(*self.within_radius(packed(sums[e - b[0]] - sums[b - b[0]], e - b))):
                if self.length[i] == length:
                    s = counted_similarity(span_hashes(words.hash[b[w] : e[w]], SHINGLE_WORDS), self.shingles[i])
                    if s >= MIN_SIMILARITY and s > best.get((t, i), (0,))[0]:
                        best[t, i] = (s, int(b[w]) - lo, int(e[w] - b[w]))


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): items that documents hold, each with its best window.

    ``docs`` has doc_id and text, ``items`` item_id and text; more columns are
    ignored. Words are compared in lower case without ASCII punctuation. NULL
    and empty texts hold and match nothing, repeated items count once, and
    repeated documents give repeated rows; documents without a doc_id are left
    out. The items are taken in passes of
    bounded size, each over all documents.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows])

        def run(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts, ids = batch.text.tolist(), batch.doc_id.to_numpy()
                for a, b in blocks(texts) if len(index.ids) else ():
                    hits = pd.DataFrame(index.find(texts[a:b]), columns=["doc_id", "item_id", "start_word", "n_words", "similarity"])
                    hits["doc_id"] = ids[a:b][hits.doc_id.to_numpy(np.int64)]
                    yield hits

        part = docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(run, FOUND_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold none of the benchmark items, whether they have a doc_id or not."""
    rows = keep_numbered(docs, "numbered-documents")
    leaks = benchmark_matches(rows.select(F.col(ROW).alias("doc_id"), "text"), items).select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(leaks, ROW, "left_anti").select(docs.columns)
