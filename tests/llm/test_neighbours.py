import numpy as np
import pytest
from pyspark.sql import functions as F

from booklake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, every, k=10):
    """Nearest others of each query, by all distances."""
    good = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8]
    out = {}
    for q, v in good:
        if q % every == 0:
            near = sorted((float(np.sqrt(((x - v) ** 2).sum())), i) for i, x in good if i != q)[:k]
            out[q] = near
    return out


@pytest.mark.parametrize("n, sample", [(4, 8000), (3000, 8000), (6000, 1000)])
def test_recall_distances_and_ties(spark, monkeypatch, n, sample):
    monkeypatch.setattr(neighbours, "SAMPLE", sample)
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8)) * 3
    rows = [(i, [float(x) for x in np.float32(centres[i % 20] + rng.normal(size=8))], "x") for i in range(n)]
    rows += [(10_000 + i, [1.0] * 8, "copies") for i in range(n // 3)]
    rows += [(20_000, None, ""), (20_010, [0.0] * 8, ""), (20_020, [1.0, None] * 4, ""), (20_030, [float("nan")] * 8, ""), (20_040, [1.0], ""), (20_050, [], "")]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    want = brute(rows, 10)
    assert set(got) == set(want) and all(len(got[q]) == len(want[q]) for q in want)
    distance = {q: dict((i, d) for d, i in near) for q, near in want.items()}
    shared = [(got_d, distance[q][i]) for q in got for got_d, i in got[q] if i in distance[q]]
    assert len(shared) >= 0.9 * sum(map(len, want.values())) and np.allclose(*zip(*shared), rtol=1e-12)
    copies = [q for q in want if q >= 10_000]
    assert all([i for _, i in got[q]] == [i for _, i in want[q]] for q in copies)


def test_repeated_rows_count_once(spark):
    rows = [(i % 40, [float(i % 40), 1.0], "") for i in range(120)]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: list(range(1, 11)), 20: [19, 21, 18, 22, 17, 23, 16, 24, 15, 25]}


def test_empty_table(spark):
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
