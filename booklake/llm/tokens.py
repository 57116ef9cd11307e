"""Encoding texts with a SentencePiece BPE model, and decoding them again.

Ordinary texts are encoded whole. A giant text is cut into chunks that are
encoded in parallel and still give exactly the pieces of the whole text. A
sequence of BPE pieces is the encoding of its text exactly if every two
neighbouring pieces are the encoding of theirs, so a chunk only has to agree
with its neighbours on the piece at each cut. Every piece that could lie
across a cut is a state. Each chunk says which state at its left cut can lead
to which at its right cut, as a max-plus matrix of 0 and minus infinity; the
product of all matrices singles out one path, and each chunk is then encoded
between its two states. A cut before a space needs no states, since no piece
goes from a letter on to a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booklake.llm.shared import keep
from booklake.llm.words import blocks

CHUNK_CHARS = 1 << 16
SPACE = "▁"
TOKENS_DDL = "doc_id long, part int, text string, ids array<int>"
CHUNKS = pa.schema([("doc_id", pa.int64()), ("text_no", pa.int64()), ("part", pa.int32()), ("chunk", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("open_left", pa.bool_()), ("open_right", pa.bool_())])
CHUNKS_DDL = "doc_id long, text_no long, part int, chunk string, start int, stop int, open_left boolean, open_right boolean"


def default_model() -> str:
    """The 32,000-piece BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; they travel with the tasks, so executors need no copy of the file."""
    with open(path or default_model(), "rb") as file:
        return file.read()


class Pieces:
    """A model, and what is needed to encode parts of a text with it."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.known = {p for i, p in enumerate(pieces) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.longest = max(map(len, self.known))
        self.cut_at_spaces = not any(SPACE in p.lstrip(SPACE) for p in self.known)
        self.lead = self.model.encode("\n")  # a line feed is no piece; nothing joins with it

    def encode(self, part: str) -> list[int]:
        """Pieces of a part of a text in which spaces are already marked; none is put before it."""
        return self.model.encode("\n" + part)[len(self.lead) :] if part else []

    def decode(self, ids: list[list[int]]) -> list[str]:
        """Text of each list of pieces, with all its spaces."""
        return [t[1:] for t in self.model.decode([self.lead + list(i) for i in ids])]

    def chunks(self, text: str, size: int) -> Iterator[tuple[str, int, int, bool, bool]]:
        """(chunk with some text around it, where the chunk starts and stops in it, whether either cut is open)."""
        cuts = [(0, False)]
        while len(text) - cuts[-1][0] > size:
            at = low = cuts[-1][0] + size
            low -= size // 2
            while self.cut_at_spaces and at > low and not (text[at] == SPACE != text[at - 1]):
                at = text.rfind(SPACE, low, at)
            cuts.append((at, False) if self.cut_at_spaces and at > low else (cuts[-1][0] + size, True))
        cuts.append((len(text), False))
        for (a, left), (b, right) in zip(cuts[:-1], cuts[1:]):
            begin = max(a - self.longest, 0) if left else a
            yield text[begin : b + self.longest if right else b], a - begin, b - begin, left, right

    def states(self, text: str, cut: int, is_open: bool) -> list[tuple[int, int]]:
        """Every piece that begins before a cut and ends at or after it; a closed cut has one empty state."""
        if not is_open:
            return [(cut, cut)]
        return [(a, b) for a in range(max(cut - self.longest, 0), cut) for b in range(cut, min(a + self.longest, len(text)) + 1) if text[a:b] in self.known or b - a == 1]

    def transfer(self, text: str, start: int, stop: int, left: bool, right: bool) -> np.ndarray:
        """0 where the left cut's state can lead to the right cut's, minus infinity elsewhere."""
        rows, columns = self.states(text, start, left), self.states(text, stop, right)
        out = np.full((len(rows), len(columns)), -np.inf, np.float32)
        if not (left or right):
            out[:] = 0
            return out
        one = {s: self.encode(text[s[0] : s[1]]) for s in {*rows, *columns}}
        for i, u in enumerate(rows):
            for j, v in enumerate(columns):
                ids = self.encode(text[u[0] : v[1]])
                if ids[: len(one[u])] == one[u] and ids[len(ids) - len(one[v]) :] == one[v]:
                    out[i, j] = 0
        return out


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two matrices in which sums are maxima and products are sums."""
    return (a[:, :, None] + b[None]).max(1)


def best_path(matrices: list[np.ndarray]) -> list[int]:
    """The state at each cut, first and last included, on the best path through all chunks."""
    ahead = [np.zeros((1, matrices[0].shape[0]), np.float32)]
    for m in matrices:
        ahead.append(max_plus(ahead[-1], m))
    path = [int(ahead[-1][0].argmax())]
    for m, scores in zip(matrices[::-1], ahead[-2::-1]):
        path.append(int((scores[0] + m[:, path[-1]]).argmax()))
    return path[::-1]


def _lists(ids: list[list[int]]) -> pa.ListArray:
    """An Arrow column of integer lists."""
    ends = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
    flat = np.fromiter((x for i in ids for x in i), np.int32, int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def encode_texts(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(doc_id, part, text, ids): the pieces of every whole text of ``docs`` (doc_id, text).

    A text of up to ``chunk_chars`` characters is part 0; a longer one has
    several parts whose pieces, joined in order, are those of the whole text.
    NULL and empty texts have no pieces. Repeated rows give repeated rows.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _pieces(model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts):
                ids = own.model.encode([t or "" for t in texts[a:b]], num_threads=1)
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.zeros(b - a, np.int32)), part.column("text"), _lists(ids)], ["doc_id", "part", "text", "ids"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _pieces(model)
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                chunks = pd.DataFrame(own.chunks(SPACE + text.as_py().replace(" ", SPACE), chunk_chars), columns=["chunk", "start", "stop", "open_left", "open_right"])
                ids = [batch.column(c).take(pa.array([row] * len(chunks))) for c in ("doc_id", "text_no")]
                table = pa.table([*ids, np.arange(len(chunks), dtype=np.int32), *(chunks[c] for c in chunks)], ["doc_id", "text_no", "part", *chunks])
                yield from table.cast(CHUNKS).to_batches()

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _pieces(model)
        for batch in batches:
            found = [own.transfer(*row) for row in zip(batch.chunk, batch.start, batch.stop, batch.open_left, batch.open_right)]
            yield pd.DataFrame({"text_no": batch.text_no, "part": batch.part, "states": [len(m) for m in found], "matrix": [m.tobytes() for m in found]})

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        path = best_path([np.frombuffer(m, np.float32).reshape(n, -1) for m, n in zip(rows.matrix, rows.states)])
        return pd.DataFrame({"text_no": rows.text_no, "part": rows.part, "from_state": path[:-1], "to_state": path[1:]})

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _pieces(model)
        for batch in batches:
            texts, ids = [], []
            for r in batch.drop_columns(["doc_id"]).to_pandas().itertuples():
                u = own.states(r.chunk, r.start, r.open_left)[r.from_state]
                v = own.states(r.chunk, r.stop, r.open_right)[r.to_state]
                ids.append(own.encode(r.chunk[u[0] : v[1]])[len(own.encode(r.chunk[u[0] : u[1]])) :])
                texts.append(r.chunk[u[1] : v[1]].replace(SPACE, " ")[r.part == 0 :])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(texts, pa.string()), _lists(ids)], ["doc_id", "part", "text", "ids"])

    docs = docs.select("doc_id", "text")
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.where(~giant).mapInArrow(whole, TOKENS_DDL)
    # texts get numbers of their own, as a doc_id may be NULL or repeated; storing the chunks fixes the numbers
    numbered = docs.where(giant).withColumn("text_no", F.monotonically_increasing_id())
    chunks = keep(numbered.mapInArrow(split, CHUNKS_DDL).repartition("text_no", "part"), "text-chunks")
    links = chunks.drop("doc_id").mapInPandas(matrices, "text_no long, part int, states int, matrix binary")
    paths = links.groupBy("text_no").applyInPandas(choose, "text_no long, part int, from_state int, to_state int")
    return short.unionByName(chunks.join(paths, ["text_no", "part"]).mapInArrow(between, TOKENS_DDL))


def decoded(model: bytes, part: str = "part", ids: str = "ids") -> Column:
    """The text of encoded parts, exactly as ``encode_texts`` gave it for texts without the piece for a space."""

    @F.pandas_udf("string")
    def decode(parts: pd.Series, rows: pd.Series) -> pd.Series:
        own, out = _pieces(model), []
        for at in range(0, len(rows), 500):
            texts = own.decode(rows[at : at + 500])
            out += [t[1:] if p == 0 else t for t, p in zip(texts, parts[at : at + 500])]
        return pd.Series(out, dtype=object)

    return decode(part, ids)
