"""Approximate nearest neighbours by learned partitions.

A graph of nearest neighbours in a sample is cut into parts of equal size with
few links between them. A small classifier learns which part a vector's
neighbours lie in. It then files every vector under its likeliest part, and
sends each query to its likeliest parts, where exact distances decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booklake.llm.shared import keep

#: Vectors that the partitions are learnt from, drawn by a hash of their id.
SAMPLE = 8000
MAX_PARTS = 64
#: Vectors for each part of a small table.
LEAST_PART = 100
LINKS = 10
#: Share of true neighbours in the sample that the parts searched must hold.
RECALL = 0.97
KEPT_OUT = 0.2
#: Vectors and queries that one task compares at a time; fuller parts are split.
BLOCK = 5000


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row."""
    square = (x**2).sum(1)
    out = np.empty((len(x), k), np.int64)
    for a in range(0, len(x), 1000):
        d = square - 2 * x[a : a + 1000] @ x.T
        d[np.arange(len(d)), np.arange(a, a + len(d))] = np.inf
        out[a : a + 1000] = np.argpartition(d, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each row, all about equally large, so that few links of the graph cross parts.

    Halving along the widest direction gives equal parts to start from. Rows
    then move to where most of their neighbours are, largest gain first, as
    long as no part grows or shrinks by more than a twentieth.
    """
    part = np.zeros(len(x), np.int64)
    work = [(np.arange(len(x)), 0, parts)]
    while work:
        rows, first, n = work.pop()
        part[rows] = first
        if n > 1 and len(rows) > 1:
            centred = x[rows] - x[rows].mean(0)
            side = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = rows[np.argsort(centred @ side, kind="stable")]
            cut = len(rows) * (n // 2) // n
            work += [(order[:cut], first, n // 2), (order[cut:], first + n // 2, n - n // 2)]
    size = np.bincount(part, minlength=parts)
    most, least = int(len(x) / parts * 1.05) + 1, int(len(x) / parts * 0.95)
    both = np.concatenate((graph.ravel(), np.repeat(np.arange(len(x)), graph.shape[1])))
    ends = np.concatenate((np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()))
    for _ in range(rounds):
        near = np.zeros((len(x), parts), np.int32)
        np.add.at(near, (ends, part[both]), 1)
        to = near.argmax(1)
        gain = near.max(1) - near[np.arange(len(x)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if size[to[i]] < most and size[part[i]] > least:
                size[part[i]] -= 1
                size[to[i]] += 1
                part[i] = to[i]
                moved += 1
        if not moved:
            break
    return part


class Router:
    """A network with one hidden layer that says how likely a vector's neighbours lie in each part."""

    def __init__(self, x: np.ndarray, parts: int, hidden: int = 96, epochs: int = 40, seed: int = 0):
        """Learn from the rows of ``x``; a fifth of them is kept out, to tell how many parts a new vector must search."""
        rng = np.random.default_rng(seed)
        x = x.astype(np.float32)
        self.mean, self.scale = x.mean(0), x.std() + 1e-9
        k = min(LINKS, len(x) - 1)
        self.parts = parts if k > 0 else 1
        self.w = [rng.normal(0, s, shape).astype(np.float32) for s, shape in ((x.shape[1] ** -0.5, (x.shape[1], hidden)), (0, hidden), (hidden**-0.5, (hidden, self.parts)), (0, self.parts))]
        self.probes = self.parts
        if self.parts == 1:
            return
        graph = neighbour_graph(x, k)
        part = balanced_parts(x, graph, parts)
        goal = np.zeros((len(x), parts), np.float32)
        np.add.at(goal, (np.arange(len(x))[:, None], part[graph]), 1 / (k + 1))
        goal[np.arange(len(x)), part] += 1 / (k + 1)
        z, t = (x - self.mean) / self.scale, 0
        new = rng.random(len(x)) < KEPT_OUT
        learnt = np.flatnonzero(~new)
        m, v = ([np.zeros_like(w) for w in self.w] for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(learnt)
            for at in range(0, len(order), 256):
                i, t = order[at : at + 256], t + 1
                h, p = self._forward(z[i])
                d = (p - goal[i]) / len(i)
                back = (d @ self.w[2].T) * (h > 0)
                for j, g in enumerate((z[i].T @ back, back.sum(0), h.T @ d, d.sum(0))):
                    m[j], v[j] = 0.9 * m[j] + 0.1 * g, 0.99 * v[j] + 0.01 * g**2
                    self.w[j] -= 0.005 * (1 - epoch / epochs) * (m[j] / (1 - 0.9**t)) / (np.sqrt(v[j] / (1 - 0.99**t)) + 1e-8)
        # so many parts must be searched to hold the neighbours wanted, where each is filed by the classifier
        order = np.argsort(-self.chances(x), axis=1, kind="stable")
        place = np.argsort(order, axis=1)
        # only pairs count of which the classifier has seen neither vector
        found = place[np.arange(len(x))[:, None], order[:, 0][graph]][new[:, None] & new[graph]]
        if not len(found):
            return
        self.probes = int(np.searchsorted(np.cumsum(np.bincount(found, minlength=parts)) / len(found), RECALL)) + 1

    def _forward(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.maximum(z @ self.w[0] + self.w[1], 0)
        s = h @ self.w[2] + self.w[3]
        e = np.exp(s - s.max(1, keepdims=True))
        return h, e / e.sum(1, keepdims=True)

    def chances(self, x: np.ndarray) -> np.ndarray:
        return self._forward((x.astype(np.float32) - self.mean) / self.scale)[1]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors with only finite numbers, not all zero, and of the commonest length.

    Of rows with the same vec_id, the smallest vector is taken.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select("vec_id", "embedding").where("vec_id is not null").where(~bad & F.exists("embedding", lambda x: x != 0))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (length.n if length else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def fit_router(vectors: DataFrame, count: int) -> Router:
    """Learn partitions from at most SAMPLE vectors, equal ones taken once."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    return Router(np.unique(np.stack(sample.embedding), axis=0), int(np.clip(count // LEAST_PART, 1, MAX_PARTS)))


def nearest(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest found of all other vectors.

    ``vectors`` has vec_id and embedding, and ``is_query`` is a condition that
    picks the queries among them. The score is the Euclidean distance in
    double precision; ties go to the smaller vec_id. NULL, zero, non-finite
    and odd-sized vectors take no part, and repeated rows count once. A part that holds many vectors, such
    as copies of one vector, is split over several tasks.
    """
    good = usable(vectors)
    count = good.count()
    if not count:
        return good.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = fit_router(good, count)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(part=router.chances(np.stack(batch.embedding)).argmax(1).astype(np.int32)) if len(batch) else batch.assign(part=0)

    filed = keep(good.withColumn("query", F.coalesce(is_query, F.lit(False))).mapInPandas(file, "vec_id long, embedding array<double>, query boolean, part int"), "filed-vectors")
    held = np.zeros(router.parts, np.int64)
    for r in filed.groupBy("part").count().collect():  # a row for each part
        held[r.part] = r["count"]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-router.chances(np.stack(batch.embedding)), axis=1, kind="stable")
                enough = (np.cumsum(held[order], axis=1) <= k).sum(1) + 1  # more parts where the first hold too few vectors
                n = np.minimum(np.maximum(enough, router.probes), router.parts)
                row = np.repeat(np.arange(len(batch)), n)
                yield pd.DataFrame({"part": np.concatenate([o[:c] for o, c in zip(order, n)]).astype(np.int32), "vec_id": batch.vec_id.to_numpy()[row], "embedding": batch.embedding.to_numpy()[row]})

    routed = filed.where("query").select("vec_id", "embedding").mapInPandas(route, "part int, vec_id long, embedding array<double>")
    asked = {r.part: r["count"] for r in routed.groupBy("part").count().collect()}
    spread = [(p, int(held[p] - 1) // BLOCK + 1, (asked[p] - 1) // BLOCK + 1) for p in sorted(asked) if held[p]]
    blocks = good.sparkSession.createDataFrame(spread, "part int, vector_blocks int, query_blocks int")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its own blocks, once for every block of the other side."""
        rows = rows.join(F.broadcast(blocks), "part")
        cell = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")).withColumn(other, cell).select("part", "vector_blocks", "query_blocks", "vec_id", "embedding")

    def compare(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(own):
            own = own.sort_values("vec_id")
            x, ids = np.stack(own.embedding), own.vec_id.to_numpy()
            for q, v in zip(queries.vec_id, queries.embedding):
                gap = x - v
                d = np.sqrt(np.einsum("ij,ij->i", gap, gap))
                d[ids == q] = np.inf
                near = np.flatnonzero(d <= (np.partition(d, k - 1)[k - 1] if len(d) > k else np.inf))
                near = near[np.argsort(d[near], kind="stable")][:k]
                near = near[ids[near] != q]
                out.append(pd.DataFrame({"query_id": q, "vec_id": ids[near], "score": d[near]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    cell = ["part", "vector_blocks", "query_blocks"]
    pairs = dealt(routed, "query_blocks", "vector_blocks").groupBy(cell).cogroup(dealt(filed.select("part", "vec_id", "embedding"), "vector_blocks", "query_blocks").groupBy(cell))
    found = pairs.applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
