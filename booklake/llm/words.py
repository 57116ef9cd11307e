"""Words of many texts at once, as numpy arrays over one byte buffer.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Each word gets a 64-bit polynomial hash of its bytes, so that
spans of words can be hashed and compared without building strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Lower-case ASCII letters, and a space for every ASCII character that is no letter or digit.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() or c == 10 else 32 for c in range(256))


@dataclass
class Words:
    """Words of a block of texts: ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray  # bytes of the texts, each followed by a line feed
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(texts: list, size: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``size`` characters; a longer text is a range of its own."""
    begin = total = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > begin and total + n > size:
            yield begin, i
            begin, total = i, 0
        total += n
    if begin < len(texts):
        yield begin, len(texts)


def powers(n: int) -> np.ndarray:
    """The multiplier to the powers 0 to n - 1, modulo 2^64."""
    out = np.full(max(n, 1), MULTIPLIER, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def split_words(texts: list, translate: bytes | None = None) -> Words:
    """Words of ``texts`` (NULL counts as empty), after an optional byte-for-byte translation."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    raw = b"\n".join(parts) + b"\n"
    data = np.frombuffer(raw.translate(translate) if translate else raw, np.uint8)
    black = ~IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([False], black, [False])).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    limits = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
    first = np.searchsorted(start, limits)
    if not len(start):
        return Words(data, start, end, np.empty(0, np.uint64), first)
    length = end - start
    begin = np.concatenate(([0], np.cumsum(length)[:-1]))
    inside = np.arange(int(length.sum()), dtype=np.int64) - np.repeat(begin, length)
    value = BYTE_VALUES[data[black]] * powers(int(length.max()))[inside]
    return Words(data, start, end, mixed(np.add.reduceat(value, begin)), first)


def span_hashes(word_hash: np.ndarray, n: int) -> np.ndarray:
    """Hash of every span of ``n`` consecutive words; spans may cross texts, callers leave those out."""
    if len(word_hash) < n:
        return np.empty(0, np.uint64)
    power = powers(n + 1)
    out = np.zeros(len(word_hash) - n + 1, np.uint64)
    for i in range(n):
        out += word_hash[i : len(word_hash) - n + 1 + i] * power[i + 1]
    return mixed(out)
