"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes without gaps, so a token is a byte range.
All ranges are sorted by where they start, and the furthest end so far is
carried along: where a range starts at that end, both tokenizers have a cut,
and a new group begins. Tokens of one group are linked with each other, and
links are counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.llm.shared import ROW, keep
from booklake.llm.tokens import SPACE, default_model, read_model
from booklake.llm.words import blocks

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most links whose counts are sent to the tasks; counts of all others are joined.
SENT_LINKS = 1 << 21
#: Different links that a task gathers before it passes their counts on.
GATHERED_LINKS = 1 << 21
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def default_byte_model() -> str:
    """The 50,000-entry byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Byte-level BPE (A) and SentencePiece (B), with the bytes of every entry."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        read, letters = json.loads(byte_model), byte_letters()
        special = {t["id"] for t in read["added_tokens"]}
        # entries are numbered in the order of their merges, so a number is also a rank
        ranks = {bytes(letters[c] for c in entry): i for entry, i in read["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.bytes_a[i] = entry
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.length_a, self.length_b = (np.array([len(x) for x in found]) for found in (self.bytes_a, self.bytes_b))
        # how an entry is written in a list of groups: followed by a comma, or by the end of its side of the group
        self.written = np.array([f"{i}{mark}" for size, end in ((len(self.bytes_a), "|"), (len(self.bytes_b), ";")) for mark in (",", end) for i in range(size)], object)

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Tokens of a space and each text; none if either tokenizer's tokens don't give exactly these bytes."""
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            a = self.a.encode_ordinary(" " + text) if text else []
            raw = (" " + text).encode() if text else b""
            same = b"".join(map(self.bytes_a.__getitem__, a)) == raw == b"".join(map(self.bytes_b.__getitem__, b))
            yield (a, b) if same else ([], [])


@lru_cache(maxsize=1)
def _tokenizers(byte_model: bytes, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_model, piece_model)


class Groups:
    """Groups of a block of texts, given the tokens and their number for every text."""

    def __init__(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, length_a: np.ndarray, length_b: np.ndarray):
        self.a, self.b = a, b
        ends = np.cumsum(length_a[a]), np.cumsum(length_b[b])
        end = np.concatenate(ends)
        start = np.concatenate([e - size for e, size in zip(ends, (length_a[a], length_b[b]))])
        order = np.lexsort((end, start))
        furthest = np.maximum.accumulate(end[order])
        opens = np.ones(len(order), bool)
        opens[1:] = start[order][1:] >= furthest[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens) - 1
        self.group_a, self.group_b = group[: len(a)], group[len(a) :]
        self.n = int(opens.sum())
        self.size_a, self.size_b = np.bincount(self.group_a, minlength=self.n), np.bincount(self.group_b, minlength=self.n)
        # texts end where both tokenizers have a cut, so every group lies in one text
        self.text = np.repeat(np.arange(len(n_a)), n_a)[np.cumsum(self.size_a) - 1] if self.n else np.empty(0, np.int64)

    def written(self, entries: np.ndarray, vocabulary_a: int, vocabulary_b: int) -> np.ndarray:
        """Every token as text with the mark that follows it, in the order of groups, A before B."""
        before_a, before_b = np.cumsum(self.size_a), np.cumsum(self.size_b)
        out = np.empty(len(self.a) + len(self.b), np.int64)
        at_a, at_b = np.arange(len(self.a)), np.arange(len(self.b))
        last_a, last_b = at_a == before_a[self.group_a] - 1, at_b == before_b[self.group_b] - 1
        out[at_a + (before_b - self.size_b)[self.group_a]] = self.a + vocabulary_a * last_a
        out[at_b + before_a[self.group_b]] = self.b + 2 * vocabulary_a + vocabulary_b * last_b
        return entries[out]

    def links(self, vocabulary_b: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, link, how often) for the links of some groups at a time; a link is a * vocabulary_b + b.

        Repeated tokens of a group are counted before they are paired.
        """
        sides = []
        for ids, group in ((self.a, self.group_a), (self.b, self.group_b)):
            code, times = np.unique(group << 32 | ids, return_counts=True)
            sides.append((code & 0xFFFFFFFF, times, np.searchsorted(code >> 32, np.arange(self.n + 1))))
        (a, times_a, first_a), (b, times_b, first_b) = sides
        wide = np.diff(first_b)[np.repeat(np.arange(self.n), np.diff(first_a))]  # partners of each token of A
        total = np.cumsum(wide)
        low = 0
        while low < len(a):
            high = max(int(np.searchsorted(total, (total[low - 1] if low else 0) + 4_000_000, "right")), low + 1)
            group = np.searchsorted(first_a, np.arange(low, high), "right") - 1
            i = np.repeat(np.arange(high - low), wide[low:high])
            j = np.arange(len(i)) - np.repeat(np.cumsum(wide[low:high]) - wide[low:high], wide[low:high]) + first_b[group[i]]
            yield self.text[group[i]], a[low + i] * vocabulary_b + b[j], times_a[low + i] * times_b[j]
            low = high


def per_text(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, link, how often) with each link of a text once."""
    text, link, times = (np.concatenate(c) for c in zip(*found, (np.empty(0, np.int64),) * 3))
    order = np.lexsort((link, text))
    text, link, times = text[order], link[order], times[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(text) != 0) | (np.diff(link) != 0)))[: len(text)])
    return text[first], link[first], np.add.reduceat(times, first) if len(first) else times


def align_tokens(docs: DataFrame, byte_model: bytes, piece_model: bytes, sent_links: int = SENT_LINKS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), how the tokens of both models align.

    n_a, n_b and n_groups count tokens and groups; ``groups_sha256`` digests the
    groups' ids, written ``a,a|b;a|b,b``. n_links counts the A-B pairs of tokens
    that share a group. A link's count is the number of rows that have it:
    count_sum adds it up over a row's links, and n_best counts the links that
    no other link of the same A entry exceeds.

    NULL and empty texts, and texts that a tokenizer does not give back byte
    for byte, have no tokens, zeros and an empty digest. Repeated rows count
    and are returned as often as they occur; more columns are ignored.
    """
    own = _tokenizers(byte_model, piece_model)
    size_a, size_b = len(own.bytes_a), len(own.bytes_b)
    kinds = [np.min_scalar_type(size - 1) for size in (size_a, size_b)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizers(byte_model, piece_model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in blocks(texts):
                ids = [[np.array(x, kind).tobytes() for x, kind in zip(pair, kinds)] for pair in own.encode(texts[low:high])]
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([part.column(ROW), part.column("doc_id"), *(pa.array(c, pa.binary()) for c in zip(*ids))], [ROW, "doc_id", "a", "b"])

    def grouped(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, Groups]]:
        own = _tokenizers(byte_model, piece_model)
        for batch in batches:
            size = np.cumsum(batch.a.str.len().to_numpy())
            for part in np.split(np.arange(len(batch)), np.unique(np.searchsorted(size, np.arange(1_000_000, size[-1] if len(size) else 0, 1_000_000)))):
                rows = batch.iloc[part]
                a, b = (np.frombuffer(b"".join(rows[c]), kind).astype(np.int64) for c, kind in zip("ab", kinds))
                n_a, n_b = (rows[c].str.len().to_numpy(np.int64) // kind.itemsize for c, kind in zip("ab", kinds))
                yield rows, n_a, n_b, Groups(a, b, n_a, own.length_a, own.length_b)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, rows = np.empty(0, np.int64), np.empty(0, np.int64)
        for _, _, _, groups in grouped(batches):
            new, times = np.unique(per_text(groups.links(size_b))[1], return_counts=True)
            links, where = np.unique(np.concatenate((links, new)), return_inverse=True)
            rows = np.bincount(where, np.concatenate((rows, times)), len(links)).astype(np.int64)
            if len(links) > GATHERED_LINKS:
                yield pd.DataFrame({"link": links, "n": rows})
                links, rows = links[:0], rows[:0]
        yield pd.DataFrame({"link": links, "n": rows})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries, (known, known_n), best = _tokenizers(byte_model, piece_model).written, sent.value, highest.value
        for rows, n_a, n_b, groups in grouped(batches):
            written = groups.written(entries, size_a, size_b)
            stops = np.cumsum(n_a + n_b)
            text, link, times = per_text(groups.links(size_b))
            at = np.minimum(np.searchsorted(known, link), len(known) - 1)
            n = np.where(known[at] == link, known_n[at], 0)
            first = np.searchsorted(text, np.arange(len(rows) + 1))
            add = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[first])
            yield pd.DataFrame({
                ROW: rows[ROW],
                "doc_id": rows.doc_id,
                "link": -1 - rows[ROW],  # matches no link
                "times": 0,
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": np.bincount(groups.text, minlength=len(rows)),
                "n_links": add(times),
                "n_best": add(times * (n == best[link // size_b]) * (n > 0)),
                "count_sum": add(times * n),
                "groups_sha256": [hashlib.sha256("".join(written[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(stops - n_a - n_b, stops)],
            })
            rest = n == 0
            more = rows[[ROW, "doc_id"]].iloc[text[rest]]
            yield more.assign(link=link[rest], times=times[rest], **dict.fromkeys(MEASURES, 0), groups_sha256="")

    numbered = docs.select("doc_id", "text").withColumn(ROW, F.monotonically_increasing_id())
    encoded = keep(numbered.mapInArrow(encode, f"{ROW} long, doc_id long, a binary, b binary"), "token-ids", "zstd")
    counts = keep(encoded.mapInPandas(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")), "link-counts")
    spark = docs.sparkSession
    entry = F.floor(F.col("link") / size_b).cast("int")
    top = counts.groupBy(entry.alias("a")).agg(F.max("n").alias("best"))
    listed = top.toPandas()  # one row per entry of A at most
    best = np.zeros(size_a, np.int64)
    best[listed.a] = listed.best
    highest = spark.sparkContext.broadcast(best)
    # at most sent_links links can each have so large a share of the sum
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * sent_links >= total
    head = counts.where(frequent).orderBy("link").toPandas()
    sent = spark.sparkContext.broadcast((np.append(head.link.to_numpy(), -1), np.append(head.n.to_numpy(), 0)) if len(head) else (np.array([-1]), np.array([0])))
    found = encoded.mapInPandas(measure, f"{ROW} long, doc_id long, link long, times long, {' long, '.join(MEASURES)} long, groups_sha256 string")
    rare = counts.where(~frequent).join(top, entry == F.col("a"))
    rare = rare.select("link", "n", (F.col("n") == F.col("best")).cast("long").alias("is_best"))
    joined = found.join(rare, "link", "left").groupBy(ROW)
    extra = {"n_best": F.sum(F.col("times") * F.col("is_best")), "count_sum": F.sum(F.col("times") * F.col("n"))}
    return joined.agg(
        F.max("doc_id").alias("doc_id"),
        *[(F.max(m) + F.coalesce(extra[m], F.lit(0)) if m in extra else F.max(m)).alias(m) for m in MEASURES],
        F.max("groups_sha256").alias("groups_sha256"),
    ).drop(ROW)


def align_with_files(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """``align_tokens`` with the models in two files, by default those in the folder that TOKENIZER_DIR names."""
    return align_tokens(docs, read_model(byte_path or default_byte_model()), read_model(piece_path or default_model()))
