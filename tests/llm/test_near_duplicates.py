import random

import numpy as np
import pytest

from booklake.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, node long, fp string"


def brute_groups(prints):
    """Smallest id reachable over links of at most two bits, by comparing all pairs."""
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= 2:
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def odd_texts():
    rng = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta"]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 300))) for _ in range(40)]
    near = [t + " end" for t in base[:20]] + [t.upper() for t in base[:5]]
    return [None, "", "  \n", "one", "One two", "x " * 70_000, *base, *near, *base[:10]]


def test_groups_equal_brute_force(spark):
    rows = [(i * 7 % 97 + 100 * (i // 97), t, i, "z") for i, t in enumerate(odd_texts())]
    got = {r.doc_id: (r.fp, r.component_id) for r in nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: nd.simhash(t) for i, t, *_ in rows}
    assert {i: fp & (2**64 - 1) for i, (fp, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == brute_groups(prints)


@pytest.mark.parametrize("crowded", [200, 2])
def test_links_find_every_close_pair(spark, monkeypatch, crowded):
    monkeypatch.setattr(nd, "CROWDED_CELL", crowded)
    rng = np.random.default_rng(5)
    fps = set()
    for _ in range(30):
        center = int(rng.integers(0, 2**63)) * 2
        fps |= {center} | {center ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (12, 2))}
    prints = dict(enumerate(sorted(fps)))
    signed = [(int(np.uint64(fp).view(np.int64)), i) for i, fp in prints.items()]
    found = {(r.a, r.b) for r in nd.links(spark.createDataFrame(signed, "fp long, node long")).collect()}
    assert all(bin(prints[a] ^ prints[b]).count("1") <= 2 for a, b in found)
    linked = nd.connected_components(spark.createDataFrame(sorted(found), "a long, b long"))
    want = {i: g for i, g in brute_groups(prints).items()}
    got = {r.node: r.component for r in linked.collect()}
    assert {i: got.get(i, i) for i in prints} == want


def test_empty_table_and_one_document_per_group(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(4, "a b c d", 1, ""), (2, "A b c D", 1, ""), (9, "other words stand here", 1, ""), (None, "a b c d", 1, "")], SCHEMA)
    docs = docs.union(docs).union(spark.createDataFrame([(None, "a text that has no number", 1, "")] * 2, SCHEMA))
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 9, None}
    assert kept.where("doc_id is null").first().text == "a text that has no number"
    assert kept.count() == 3
