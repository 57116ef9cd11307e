"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are compared in a smaller space: each pair of neighbouring bits
becomes its number of ones. The Manhattan distance of two such count vectors
is never more than the number of differing bits, so a grid join over the
counts finds every pair within the limit, and the few pairs that it finds
are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.llm.components import connected_components
from booklake.llm.shared import ROW, keep, keep_numbered

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_BITS = 2
SEGMENTS = 16  # segments in each half of a fingerprint
PLACES = 3 ** np.arange(SEGMENTS, dtype=np.int64)
#: A grid cell with more fingerprints than this is linked through shared one-bit variants instead of pairs.
CROWDED_CELL = 200


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles of the text with A-Z in lower case.

    A bit is 1 if more than half of the shingles' XXH64 hashes (seed 42) have
    it. Fewer words than a shingle make one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)))] or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), 65536):
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles[i : i + 65536]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text with a doc_id, as a signed 64-bit number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(t, shingle_words) for t in batch.text], np.uint64)
            yield pd.DataFrame({"doc_id": batch.doc_id, "fp": values.view(np.int64)})

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(run, "doc_id long, fp long")


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Grid cells of each fingerprint: for either half its own cell, and those one count higher."""
    for whole in batches:
        for at in range(0, len(whole), 20_000):
            batch = whole.iloc[at : at + 20_000]
            bits = batch.fp.to_numpy().view(np.uint64)
            for half in (0, 1):
                shifts = np.arange(SEGMENTS, dtype=np.uint64) * np.uint64(SEGMENT_BITS) + np.uint64(32 * half)
                counts = np.bitwise_count((bits[:, None] >> shifts) & np.uint64(3)).astype(np.int64)
                own = counts @ PLACES + half * PLACES[-1] * 3
                row, segment = np.nonzero(counts < SEGMENT_BITS)
                rows = np.concatenate((np.arange(len(batch)), row))
                yield pd.DataFrame({
                    "cell": np.concatenate((own, own[row] + PLACES[segment])),
                    "own": np.arange(len(rows)) < len(batch),
                    "fp": batch.fp.to_numpy()[rows],
                    "node": batch.node.to_numpy()[rows],
                })


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint with itself and its 64 one-bit variants."""
    flips = np.concatenate(([0], np.uint64(1) << np.arange(64, dtype=np.uint64))).astype(np.uint64)
    for batch in batches:
        for at in range(0, len(batch), 10_000):
            part = batch.iloc[at : at + 10_000]
            values = part.fp.to_numpy().view(np.uint64)[:, None] ^ flips
            yield pd.DataFrame({"variant": values.ravel().view(np.int64), "node": np.repeat(part.node.to_numpy(), len(flips))})


def links(nodes: DataFrame) -> DataFrame:
    """(a, b) pairs of nodes that connect all of ``nodes`` (fp, node; each fp once) within two bits.

    If two fingerprints differ in at most two bits, the counts of one half
    differ by at most one in total, so one fingerprint's cell in that half is
    the other's, or one step above it. A crowded cell would give all pairs of
    its fingerprints; those are linked through the one-bit variants they
    share instead: two fingerprints have a common variant exactly if they are
    within two bits, and one link per fingerprint and variant joins them all.
    """
    cells = nodes.mapInPandas(_cells, "cell long, own boolean, fp long, node long")
    # two cells one step apart hold each pair once; cells are counted by their own fingerprints
    crowd = cells.groupBy("cell").agg(F.count_if("own").alias("n")).where(F.col("n") > CROWDED_CELL)
    crowd = keep(crowd.select("cell"), "crowded-cells")
    home = cells.where("own").select("cell", F.col("fp").alias("fp2"), F.col("node").alias("b"))
    pairs = (
        cells.join(home.join(crowd, "cell", "left_anti"), "cell")
        .where((F.col("node") != F.col("b")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= MAX_DISTANCE))
        .select(F.col("node").alias("a"), "b")
    )
    dense = cells.join(crowd, "cell", "left_semi").select("fp", "node").distinct()
    shared = dense.mapInPandas(_variants, "variant long, node long")
    hubs = shared.groupBy("variant").agg(F.min("node").alias("b"), F.max("node").alias("top")).where("top > b")
    stars = shared.join(hubs, "variant").select(F.col("node").alias("a"), "b")
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text; more columns are ignored).

    component_id is the smallest doc_id reachable over links of at most two
    differing bits, the document itself included. NULL and empty texts have
    fingerprint 0 and are linked like any other; rows without a doc_id take no
    part. Equal fingerprints count as
    one node, so copies are never paired with each other. Repeated rows give
    repeated rows; an empty table gives an empty result.
    """
    prints = keep(fingerprints(docs, shingle_words), "fingerprints")
    nodes = keep(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    classes = connected_components(links(nodes))
    groups = nodes.join(classes, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest doc_id.

    Rows without a doc_id and repeated rows are grouped like any other; one
    without a doc_id only stays if its whole group has none.
    """
    rows = keep_numbered(docs, "numbered-documents")
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle_words).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{ROW}")
    return rows.join(first, ROW, "left_semi").select(docs.columns)
