"""Removing long passages that occur more than once, anywhere in a corpus.

Every window of a given number of words is judged: if its word sequence also
starts at another place, all its words go. Comparing all windows would
shuffle a row per word, so windows are gathered under anchors first. A few
rounds of recompression (equal neighbours become one run symbol, then
neighbouring symbols of opposite kind become one pair symbol) name parts of
the text by their content alone. A window's anchor is one of the symbols whose
naming depended on words inside the window only, so equal windows have equal
anchors, and only windows under an anchor that occurs again are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booklake.llm.words import MULTIPLIER, blocks, mixed, powers, span_hashes, split_words

WINDOW_WORDS = 35
ROUNDS = 3
BLOCK_CHARS = 2_000_000
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
NONE = np.uint64(2**64 - 1)

UNITS = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("known", pa.int32()), ("windows", pa.list_(pa.int64()))])
UNITS_DDL = "anchor long, doc long, start int, known int, windows array<long>"


def recompress(names: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds over the words of several texts: (name, lo, hi) of each.

    ``first`` holds where each text's words begin, and their number at the
    end. ``lo`` and ``hi`` bound the words on which the symbol's name and
    extent depend; they reach beyond a text's words where its edge mattered.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    lo = np.arange(len(names), dtype=np.int64)
    hi = lo + 1
    edge_lo, edge_hi = first[:-1] - 1, first[1:] + 1

    def merged(group_start: np.ndarray, name: np.ndarray, need_left: np.ndarray, need_right: np.ndarray):
        """Join symbols into groups; a group depends on its neighbours where asked."""
        begin = np.flatnonzero(group_start)
        end = np.concatenate((begin[1:], [len(text)])) - 1
        same_left = np.concatenate(([False], text[1:] == text[:-1]))
        same_right = np.concatenate((text[1:] == text[:-1], [False]))
        left = np.where(same_left[begin], lo[begin - 1], edge_lo[text[begin]])
        right = np.where(same_right[end], hi[np.minimum(end + 1, len(hi) - 1)], edge_hi[text[end]])
        return name, text[begin], np.where(need_left, np.minimum(left, lo[begin]), lo[begin]), np.where(need_right, np.maximum(right, hi[end]), hi[end])

    for level in range(rounds):
        if not len(names):
            break
        # runs: equal neighbours become one symbol named by the word and its count
        fresh = np.concatenate(([True], (names[1:] != names[:-1]) | (text[1:] != text[:-1])))
        begin = np.flatnonzero(fresh)
        count = np.diff(np.concatenate((begin, [len(names)]))).astype(np.uint64)
        name = np.where(count > 1, mixed(names[begin] + count * np.uint64(0xA24BAED4963EE407)), names[begin])
        every = np.ones(len(begin), bool)
        names, text, lo, hi = merged(fresh, name, every, every)
        # pairs: a symbol of the first kind takes a following one of the second kind
        kind = (mixed(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        joins = np.concatenate((~kind[:-1] & kind[1:] & (text[1:] == text[:-1]), [False]))
        taken = np.concatenate(([False], joins[:-1]))
        begin = np.flatnonzero(~taken)
        after = np.minimum(begin + 1, len(names) - 1)
        pair = joins[begin]
        name = np.where(pair, mixed(names[begin] * np.uint64(0x9FB21C651E98DF25) + names[after]), names[begin])
        names, text, lo, hi = merged(~taken, name, ~pair & kind[begin], ~pair & ~kind[begin])
    return names, lo, hi


def anchors(names: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window that starts at each word: its anchor's name, and the word where the anchor begins.

    A symbol can be an anchor if its name and extent depend on about half a
    window or less; it is then known by all the words it depends on. Of the
    anchors in a window the one with the lowest name counts, the leftmost on
    a tie. A window without any has the highest name and its own first word.
    """
    reach = window // 2 + 1
    _, lo, hi = recompress(names, first)
    text = np.searchsorted(first, np.clip(lo, 0, None), side="right") - 1
    good = (hi - lo <= reach) & (lo >= first[text]) & (hi <= first[np.minimum(text + 1, len(first) - 1)])
    lo, hi = lo[good], hi[good]
    back = np.full(len(names) + 1, INVERSE)
    back[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(names * powers(len(names)), dtype=np.uint64)))
    name = np.full(len(names), NONE)
    np.minimum.at(name, lo, mixed((sums[hi] - sums[lo]) * np.cumprod(back, dtype=np.uint64)[lo] + (hi - lo).astype(np.uint64)))
    where = np.arange(len(names))
    span, width = 1, window - reach + 1  # an anchor may begin at any of the first words of its window
    while span < width:
        step = min(span, width - span)
        later, there = np.full(len(name), NONE), where.copy()
        later[:-step], there[:-step] = name[step:], where[step:]
        lower = later < name
        name, where = np.where(lower, later, name), np.where(lower, there, where)
        span += step
    return name, where


def window_units(texts: list, docs: np.ndarray, window: int = WINDOW_WORDS) -> pa.RecordBatch:
    """Stretches of windows with one anchor, for the comparison with other texts.

    Of windows that these texts hold several times, only the first is listed,
    with ``known`` 1. All their places are reported at once, as stretches
    without an anchor whose ``known`` is the number of windows.
    """
    words = split_words(texts)
    n = max(len(words.hash) - window + 1, 0)
    text = words.text_of_word()
    whole = np.flatnonzero(text[:n] == text[window - 1 :]) if n else np.empty(0, np.int64)
    if not len(whole):
        return pa.RecordBatch.from_pylist([], UNITS)
    windows = span_hashes(words.hash, window)
    name, where = (x[:n] for x in anchors(words.hash, words.first, window))
    name = np.where(name == NONE, windows, name)
    _, kept, inverse, count = np.unique(windows[whole], return_index=True, return_inverse=True, return_counts=True)
    twice = np.zeros(n, bool)
    twice[whole] = count[inverse] > 1
    listed = np.sort(whole[kept])
    several = np.flatnonzero(twice)

    def stretches(at: np.ndarray, *same: np.ndarray) -> np.ndarray:
        """Positions in ``at`` where a stretch of consecutive windows begins, and their number at the end."""
        cut = np.diff(at) != 1
        for x in (text, *same):
            cut |= x[at[1:]] != x[at[:-1]]
        return np.concatenate(([0], np.flatnonzero(cut) + 1, [len(at)])) if len(at) else np.zeros(1, np.int64)

    a, b = stretches(listed, name, where, twice), stretches(several)
    begin = np.concatenate((listed[a[:-1]], several[b[:-1]]))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate((a, np.full(len(b) - 1, a[-1]))), pa.int32()), pa.array(windows[listed].view(np.int64)))
    return pa.RecordBatch.from_arrays([
        pa.array(name[begin].view(np.int64), mask=np.arange(len(begin)) >= len(a) - 1),
        pa.array(docs[text[begin]]),
        pa.array((begin - words.first[text[begin]]).astype(np.int32)),
        pa.array(np.concatenate((twice[listed[a[:-1]]], np.diff(b))).astype(np.int32)),
        lists,
    ], schema=UNITS)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where windows of ``docs`` (doc, text) begin whose words also begin elsewhere.

    Returns (doc, masks, runs). Bit i of a mask below its 20th stands for the
    window that starts i words after the number above; a run packs its first
    window and its number of windows into one integer of two 32-bit halves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc").to_numpy()
            for a, b in blocks(texts, BLOCK_CHARS):
                yield window_units(texts[a:b], ids[a:b], window)

    units = docs.select("doc", "text").mapInArrow(run, UNITS_DDL)
    # stretches without an anchor are complete; they are spread by their place
    place = F.coalesce("anchor", F.xxhash64("doc", "start"))
    company = F.count("*").over(Window.partitionBy("place"))
    shared = units.withColumn("place", place).withColumn("company", company).where("anchor is null or company > 1")
    single = shared.select("place", "doc", "start", "anchor", "known", F.posexplode_outer("windows").alias("i", "w"))
    times = F.count("*").over(Window.partitionBy("place", "w")) + F.max("known").over(Window.partitionBy("place", "w"))
    marks = (
        single.withColumn("times", times)
        .where("anchor is null or (known = 0 and times > 1)")
        .groupBy("doc", "start", F.when(F.col("anchor").isNull(), F.col("known")).alias("n"))
        .agg(F.expr("bit_or(shiftleft(1L, i))").alias("mask"))
    )
    return marks.groupBy("doc").agg(
        F.collect_list(F.expr("CASE WHEN n IS NULL THEN shiftleft(CAST(start AS BIGINT), 20) | mask END")).alias("masks"),
        F.collect_list(F.expr("shiftleft(CAST(start AS BIGINT), 32) | n")).alias("runs"),
    )


def covered(n_words: int, masks: np.ndarray, runs: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """Which of a text's words lie in one of its marked windows."""
    change = np.zeros(n_words + 1, np.int64)
    row, bit = np.nonzero((masks[:, None] >> np.arange(20)) & 1)
    begin = (masks[row] >> 20) + bit
    np.add.at(change, begin, 1)
    np.add.at(change, begin + window, -1)
    begin, n = runs >> 32, runs & 0xFFFFFFFF
    np.add.at(change, begin, 1)
    np.add.at(change, begin + n - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id, text; more columns are ignored).

    Words are runs of characters other than ASCII white space, unchanged. All
    words of a ``window`` whose word sequence starts anywhere else too, in the
    same text or another, are removed; windows are judged on the input. The
    text that stays has single spaces. A NULL or empty text has no words.
    Repeated rows are copies of each other like any texts, and rows may share
    a doc_id or have none. An empty table gives an empty result. ``window``
    is at most 38 words, so that the windows of one anchor fit a mask.
    """
    marked = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts travel compressed to where their marks are."""
        small = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [small.compress((t.as_py() or "").encode("utf-8", "replace")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc"), pa.array(packed, pa.binary())], ["doc_id", "doc", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = zstandard.ZstdDecompressor()
        for batch in batches:
            size = max(1, min(batch.num_rows, batch.num_rows * BLOCK_CHARS // max(4 * batch.nbytes, 1)))
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                out: tuple[list, list, list] = ([], [], [])
                empty = np.empty(0, np.int64)
                for packed, masks, runs in zip(part.column("packed"), part.column("masks"), part.column("runs")):
                    words = whole.decompress(packed.as_py()).split()
                    gone = 0
                    if masks.is_valid:
                        lost = covered(len(words), *(x.values.to_numpy() if len(x) else empty for x in (masks, runs)), window)
                        gone = int(lost.sum())
                    out[0].append(len(words))
                    out[1].append(gone)
                    out[2].append(b" ".join(compress(words, ~lost) if gone else words).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    texts = marked.mapInArrow(pack, "doc_id long, doc long, packed binary")
    joined = texts.join(repeated_windows(marked, window), "doc", "left").select("doc_id", "packed", "masks", "runs")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
