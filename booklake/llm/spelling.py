"""Spelling variants: words one letter apart, and the common form that a rare one stands for.

One edit moves a word's letter counts by a squared distance of at most two,
so blocks of words are compared by the product of their count matrices, and
only the pairs that this leaves are compared letter by letter. Blocks hold
words whose counts agree in a few sums over groups of letters; an edit moves
these sums by one step at most, so a block only meets the blocks one step away.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.llm.shared import keep

MIN_LETTERS = 7
MIN_OCCURRENCES = 2
#: A form must be this many times as frequent as the word that it replaces.
MORE_FREQUENT = 10
#: Letters of one block's words; a fuller cell has several blocks.
BLOCK_LETTERS = 1 << 14
#: Letters are counted in this many places; letters that share one only bring the counts nearer.
PLACES = 32
#: A letter's place belongs to one of as many groups as there are steps; a cell's number is the sum of its letters' steps.
STEPS = np.random.default_rng(5).integers(1 << 30, 1 << 36, 5)


def words_of(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, word): every run of at least ``min_letters`` Latin letters in every whole text, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def letters(words: list[str], width: int) -> np.ndarray:
    """Code points of each word as a row, followed by zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How many letters of each word fall on each place."""
    row, at = np.nonzero(codes)
    return np.bincount(row * PLACES + codes[row, at] % PLACES, minlength=len(codes) * PLACES).reshape(-1, PLACES)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one letter is replaced, or added in ``b``, for rows of code points that end in a zero."""
    differ = a != b
    longer = (b != 0).sum(1) > (a != 0).sum(1)
    first = differ.argmax(1)
    moved = a[:, :-1] != b[:, 1:]
    last = np.where(moved.any(1), moved.shape[1] - 1 - moved[:, ::-1].argmax(1), -1)
    return np.where(longer, last < first, differ.sum(1) == 1)


def near_words(a: list[str], b: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of words one edit apart; words of ``b`` are as long as those of ``a`` or one letter longer.

    With ``same`` both are one block, and each pair is found once.
    """
    width = max(map(len, b)) + 1
    x, y = letters(a, width), letters(b, width)
    # 32-bit floats hold squared counts of words of up to 4,000 letters exactly
    p, q = (letter_counts(codes).astype(np.float32 if width < 4000 else np.float64) for codes in (x, y))
    # |p - q|^2 = |p|^2 + |q|^2 - 2 pq, all in one product
    length = lambda m: (m * m).sum(1, keepdims=True)
    distance = np.hstack((length(p), np.ones_like(p[:, :1]), -2 * p)) @ np.hstack((np.ones_like(q[:, :1]), length(q), q)).T
    i, j = np.nonzero(np.triu(distance <= 2, 1) if same else distance <= 2)
    step = max(4_000_000 // width, 1)
    kept = [one_edit_apart(x[i[k : k + step]], y[j[k : k + step]]) for k in range(0, len(i), step)]
    kept = np.concatenate(kept) if kept else np.empty(0, bool)
    return i[kept], j[kept]


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word with its cell."""
    for batch in batches:
        steps = [sum(int(STEPS[ord(c) % PLACES % len(STEPS)]) for c in word) for word in batch.word]
        yield batch.assign(cell=np.array(steps, np.int64))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of each pair of blocks, in both directions."""
    for batch in batches:
        found = []
        for a, b, n_a, n_b, same in zip(batch.a, batch.b, batch.n_a, batch.n_b, batch.same):
            i, j = near_words(list(a), list(b), same)
            found += [(a[i], b[j], n_b[j]), (b[j], a[i], n_a[i])]
        yield pd.DataFrame(dict(zip(("word", "near", "near_n"), map(np.concatenate, zip(*found)))))


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words of ``vocabulary`` (word, n) that are one edit apart, in both directions."""
    words = keep(vocabulary.select("word", "n").mapInPandas(_cells, "word string, n long, cell long"), "word-cells")
    size = words.groupBy("cell").agg(F.ceil(F.sum(F.length("word")) / BLOCK_LETTERS).alias("blocks"))
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).alias("block")
    gathered = words.join(size, "cell").groupBy("cell", block).agg(F.collect_list(F.struct("word", "n")).alias("w"))
    blocks = keep(gathered.select("cell", "block", F.col("w.word").alias("b"), F.col("w.n").alias("n_b")), "word-blocks")
    # a letter added, or one replaced by a letter of another group; the opposite steps are taken from the other cell
    steps = [0, *map(int, STEPS), *(int(p - q) for p, q in combinations(STEPS, 2))]
    home = blocks.select(F.col("cell").alias("home"), F.col("block").alias("home_block"), F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.explode(F.array(*map(F.lit, steps))).alias("step"))
    pairs = home.join(blocks, F.col("home") + F.col("step") == F.col("cell")).where("step != 0 or home_block <= block")
    parts = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    pairs = pairs.select("a", "b", "n_a", "n_b", F.expr("step = 0 and home_block = block").alias("same")).repartition(4 * parts)
    return pairs.mapInPandas(_compare, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """Every word of ``words`` (word; one row per occurrence) with the common word that it is a variant of.

    Returns word, ``form`` (its most frequent near word, the first in
    code-point order among equals, if that is at least ten times as frequent),
    ``root`` (where following forms ends; the word itself if it has no form),
    n, n_near (how many words are one edit away) and form_n. Words with fewer
    letters or occurrences than asked for take no part; NULL is no word.
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = keep(counted.where(F.col("n") >= min_occurrences), "vocabulary")
    nearest = near_pairs(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    found = vocabulary.join(nearest, "word", "left").withColumn("form_n", F.when(-F.col("top.less") >= MORE_FREQUENT * F.col("n"), -F.col("top.less")))
    forms = keep(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form_n").isNotNull(), F.col("top.near")).alias("form"), "form_n"), "spelling-forms")
    # every step at least multiplies the frequency by ten, and every pass doubles the steps taken, so few passes are needed
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = keep(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
