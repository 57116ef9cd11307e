"""Documents that share most of their word shingles, found by comparing parity sketches.

A sketch has a number of cells; every shingle of a document is dealt to one
cell and flips the bits of its hash there. Two sketches differ in no more
cells than there are shingles that only one of the documents has, and similar
documents have few of those. So enough cells must agree, and a join on single
cells finds every similar pair. Sketches of similar size are compared with
each other only. What the join finds is then verified on the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booklake.llm.components import connected_components
from booklake.llm.shared import keep
from booklake.llm.words import blocks, mixed, powers, span_hashes, split_words

SHINGLE_WORDS = 5
#: Documents are linked from this many hundredths of common shingles on. The sketches are laid out for this value.
MIN_PERCENT = 80
#: Documents that agree in a cell are paired up to this number, and compared by their bits in blocks beyond it.
CROWD = 20
BLOCK_ROWS = 1000
#: How many of its crowded keys a document lists, to tell under which key a pair has been met before.
FIRST_KEYS = 16
LOWER = bytes(range(256)).lower()


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted hashes of the different shingles of each text; one shingle if it has fewer words, none without words."""
    for low, high in blocks(texts):
        words = split_words(texts[low:high], LOWER)
        spans = span_hashes(words.hash, SHINGLE_WORDS)
        for first, last in zip(words.first[:-1], words.first[1:]):
            n = last - first
            yield np.unique(spans[first : last - SHINGLE_WORDS + 1] if n >= SHINGLE_WORDS else span_hashes(words.hash[first:last], n) if n else spans[:0])


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets have in common."""
    return int(mixed(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)[None] + np.uint64(len(shingles))).view(np.int64)[0])


def cells(n: int) -> int:
    """Cells of the sketch of a document with ``n`` shingles: a power of two, for up to three shingles in each."""
    return 1 << max(-(-n // 3) - 1, 0).bit_length()


def sketch_keys(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """(keys, least number of them that a similar document shares) of a set of shingles.

    Similar documents of n shingles differ in at most n // 4 shingles, so with
    n // 4 + 1 filled cells one agrees; some more cells are taken, so that
    documents with a few common cells by chance can be told apart. As the
    partner may have a larger sketch, that of a document near the limit is
    also made. A document that fills too few cells names single shingles as
    well: of all shingles in a fixed order, similar documents share one of the
    first fifth.
    """
    n = len(shingles)
    enough, at_least, keys = n // 4 + 1 + n // 16, n // 20 + 1, []
    spread = mixed(shingles)
    for size in {cells(n), cells(n * 5 // 4)}:
        cell = spread & np.uint64(size - 1)
        order = np.argsort(cell, kind="stable")
        first = np.flatnonzero(np.diff(cell[order], prepend=np.uint64(size)))
        parity = np.bitwise_xor.reduceat(shingles[order], first)
        keys.append(mixed(parity + powers(2)[1] * (cell[order][first] * np.uint64(2) + np.uint64(1)) * np.uint64(size))[:enough])
        if len(first) < enough:
            at_least = 1
    if at_least == 1:
        keys.append(mixed(shingles[: n - -(-MIN_PERCENT * n // 100) + 1] + np.uint64(1)))
    return np.concatenate(keys), at_least


def sketch_bits(shingles: np.ndarray) -> bytes:
    """Bits that shingles flip, each at a place that its hash chooses; at least four times as many as shingles."""
    size = 4 << max(len(shingles) - 1, 15).bit_length()
    odd = np.bincount((mixed(shingles) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """Rows of bits brought to a smaller number of bytes; parities of places that fall together add up."""
    while bits.shape[1] > size:
        bits = bits[:, : bits.shape[1] // 2] ^ bits[:, bits.shape[1] // 2 :]
    return bits


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(len(s), set_name(s)) for s in shingle_sets(batch.text.tolist())]
        n, name = np.array(found, np.int64).reshape(-1, 2).T
        yield pd.DataFrame({"doc_id": batch.doc_id, "n": n, "node": name})


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys of every different set that a task meets."""
    seen = set()
    for batch in batches:
        for low, high in blocks(batch.text.tolist()):
            keys, rows = [np.empty(0, np.uint64)], [(0, 0, 0)]
            for shingles in shingle_sets(batch.text[low:high].tolist()):
                if len(shingles) and (name := set_name(shingles)) not in seen:
                    seen.add(name)
                    found, at_least = sketch_keys(shingles)
                    keys.append(found)
                    rows.append((name, at_least, len(found)))
            name, at_least, times = np.array(rows, np.int64).T
            yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "node": np.repeat(name, times), "at_least": np.repeat(at_least, times)})


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts of wanted sets with their bits."""
    for batch in batches:
        found = list(shingle_sets(batch.text.tolist()))
        rows = pd.DataFrame({"node": batch.node, "n": [len(s) for s in found], "bits": [sketch_bits(s) for s in found], "text": batch.text})
        yield rows[[set_name(s) == name for s, name in zip(found, batch.node)]]


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose texts share enough shingles."""
    for batch in batches:
        similar = []
        for x, y in zip(shingle_sets(batch.text_a.tolist()), shingle_sets(batch.text_b.tolist())):
            common = len(np.intersect1d(x, y, assume_unique=True))
            similar.append(100 * common >= MIN_PERCENT * (len(x) + len(y) - common))
        yield batch.loc[similar, ["a", "b"]]


def _near_bits(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one block whose bits differ in no more places than similar documents' shingles.

    A pair that meets under several keys is given under the first of them
    only, as far as the lists of first keys tell.
    """
    own, guests = rows[~rows.guest], rows[rows.guest]
    key, none, found = rows.key.iloc[0], np.iinfo(np.int64).max, [np.empty((2, 0), np.int64)]
    for size, part in own.groupby(own.bits.str.len()):
        bits = np.frombuffer(b"".join(part.bits), np.uint8).reshape(len(part), size)
        n, label, node, main = (part[c].to_numpy() for c in ("n", "label", "node", "main"))
        first = np.array([np.pad(f, (0, FIRST_KEYS - len(f)), constant_values=none) for f in part["first"]])
        for g in guests.itertuples():
            # of two guests, one meets the other
            meets = np.flatnonzero((label != g.label) & ((label == main) | (node < g.node)))
            other = np.frombuffer(g.bits, np.uint8)[None]
            least = min(size, other.shape[1])
            differ = np.bitwise_count(folded(bits[meets], least) ^ folded(other, least)).sum(1, dtype=np.int64)
            near = meets[9 * differ <= n[meets] + g.n]
            common = np.where(np.isin(first[near], g.first), first[near], none).min(1, initial=none)
            near = near[(common == key) | (common == none)]
            found.append(np.stack((node[near], np.full(len(near), g.node))))
    return pd.DataFrame(np.concatenate(found, 1).T, columns=["a", "b"])


def verified(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that are similar enough."""
    a = sketches.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = sketches.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").mapInPandas(_verify, "a long, b long")


def promising(rows: DataFrame) -> DataFrame:
    """Rows of nodes that share as many keys with others as a similar pair would."""
    return rows.join(rows.groupBy("node").agg(F.count("*").alias("shared"), F.max("at_least").alias("least")).where("shared >= least").select("node"), "node", "left_semi")


def unlinked_pairs(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """(a, b) candidates among ``rows`` (key, node, at_least, label) that share a key but not a label."""
    group = Window.partitionBy("key")
    unlinked = lambda r: r.withColumns({"main": F.min("label").over(group), "last": F.max("label").over(group)}).where("main < last")
    rows = keep(unlinked(promising(unlinked(rows))).withColumn("size", F.count("*").over(group)), "unlinked-keys")
    few = rows.where(F.col("size") <= CROWD).select("key", "node", "label", "at_least")
    other = few.select("key", F.col("node").alias("b"), F.col("label").alias("label_b"), F.col("at_least").alias("least_b"))
    pairs = few.join(other, "key").where("node < b and label != label_b").groupBy(F.col("node").alias("a"), "b")
    pairs = pairs.agg(F.count("*").alias("shared"), F.min(F.least("at_least", "least_b")).alias("least")).where("shared >= least").select("a", "b")
    # A crowd is cut into blocks. Its nodes with the main label only meet the others, its guests.
    crowd = rows.where(F.col("size") > CROWD).withColumn("guests", F.count_if(F.col("label") != F.col("main")).over(group))
    listed = crowd.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("key")), 1, FIRST_KEYS).alias("first"))
    crowd = crowd.join(sketches.select("node", "n", "bits").join(listed, "node"), "node")
    parts = lambda c: F.ceil(F.col(c) / BLOCK_ROWS).cast("int")
    place = lambda c: F.pmod(F.xxhash64("node"), parts(c)).cast("int")
    every = lambda c: F.explode(F.sequence(F.lit(0), parts(c) - 1))
    columns = ["key", "node", "n", "bits", "first", "label", "main"]
    own = crowd.select(*columns, F.lit(False).alias("guest"), place("size").alias("i"), every("guests").alias("j"))
    guests = crowd.where("label != main").select(*columns, F.lit(True).alias("guest"), every("size").alias("i"), place("guests").alias("j"))
    near = own.unionByName(guests).groupBy("key", "i", "j").applyInPandas(_near_bits, "a long, b long")
    return pairs.unionByName(near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text; more columns are ignored).

    Two documents are linked if they have at least 80 % of all their different
    five-word shingles in common, with A-Z in lower case; a text of fewer words
    is one shingle. component_id is the smallest doc_id reachable over links,
    the document itself included. Texts that are NULL or have no words are
    linked with nothing, and rows without a doc_id take no part in linking.
    Equal sets count as one, so copies are never paired. Repeated rows give
    repeated rows.
    """
    docs = docs.select("doc_id", "text")
    sets = keep(docs.mapInPandas(_sets, "doc_id long, n long, node long"), "shingle-sets")
    named = docs.where("doc_id is not null")
    group = Window.partitionBy("key")
    keys = named.mapInPandas(_keys, "key long, node long, at_least int")
    shared = keys.withColumns({"low": F.min("node").over(group), "high": F.max("node").over(group)}).where("low < high").drop("low", "high").distinct()
    rows = keep(promising(keep(shared, "shared-keys")), "promising-keys")

    first = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = rows.select("node").distinct().join(first, "node")
    sketches = keep(named.join(wanted, "doc_id").mapInPandas(_sketches, "node long, n long, bits binary, text string").dropDuplicates(["node"]), "sketches")

    # Most similar documents are linked through one of their group: that which agrees with most others.
    central = rows.withColumn("others", F.count("*").over(group)).groupBy("node").agg(F.sum("others").alias("others"))
    hubs = rows.join(central, "node").withColumn("hub", F.max(F.struct("others", "node")).over(group).node)
    hubs = hubs.where("hub != node").groupBy("node", "hub").agg(F.count("*").alias("cells"))
    hubs = hubs.groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("cells", "hub")).alias("b"))
    links = keep(verified(hubs, sketches), "links")
    labels = connected_components(links).select("node", F.col("component").alias("label"))
    labelled = rows.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    more = keep(verified(unlinked_pairs(labelled, sketches), sketches), "more-links")
    classes = connected_components(links.unionByName(more))

    members = first.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = members.join(smallest, "component").select("node", "component_id")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(found, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
