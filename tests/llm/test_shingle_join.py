"""Similar documents against a comparison of all pairs of shingle sets."""

import os
import random

import numpy as np
import pytest

from booklake.llm import shingle_join as sj


def plain_set(text):
    words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").replace("\x0b", " ").split(None)]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_components(texts):
    """{doc_id: (number of shingles, smallest id reachable)} by comparing all pairs that share a shingle."""
    sets = {i: plain_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = {}
    for i, s in sets.items():
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    for i in sorted(texts):
        for j in {j for shingle in sets[i] for j in holders[shingle] if j > i}:
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_up_texts():
    """Invented texts: copies, texts with some words changed, added or cut off, a shared passage, and odd ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    texts = [None, "", " \n\t", "one", "One", "one two three four", "one two three four five", "x " * 50_000]
    passage = [word() for _ in range(40)]
    texts += [" ".join([*passage, *(word() for _ in range(rng.randint(5, 60)))]) for _ in range(60)]
    for n in [6, 8, 12, 20, 33, 60, 100, 240, 700]:
        base = [word() for _ in range(n)]
        for _ in range(14):
            changed = list(base)
            for at in rng.choices(range(n), k=rng.randint(0, max(n // 25, 2))):
                changed[at] = word()
            cut = rng.randint(0, n // 6)
            texts.append(" ".join(rng.choice([changed, changed[cut:], changed + [word() for _ in range(cut)]])))
    return texts + texts[-30:] + [t.upper() for t in texts[-5:]]


def found(result):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in result.collect()}


@pytest.mark.parametrize("crowd", [sj.CROWD, 1])
def test_components_equal_the_comparison_of_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(sj, "CROWD", crowd)
    monkeypatch.setattr(sj, "BLOCK_ROWS", 1000 if crowd > 1 else 7)
    texts = dict(enumerate(made_up_texts()))
    rows = spark.createDataFrame([(i * 5 % 1009, t, "z", i) for i, t in texts.items()], "doc_id long, text string, node string, key long")
    assert found(sj.similar_documents(rows)) == plain_components({i * 5 % 1009: t for i, t in texts.items()})


def test_whole_table_equals_the_comparison_of_all_pairs(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    assert found(sj.similar_documents(docs)) == plain_components({r.doc_id: r.text for r in docs.collect()})


def test_similar_sets_share_enough_keys():
    """For sets of every size, the largest partner and the one that differs most share the keys that they must."""
    rng = np.random.default_rng(2)
    for n in [*range(1, 80), 97, 150, 384, 385, 1000, 4000]:
        a = np.unique(rng.integers(0, 2**63, n, np.uint64))
        drop = len(a) // 9
        more = np.unique(np.concatenate((a, rng.integers(0, 2**63, len(a) // 4, np.uint64))))
        other = np.unique(np.concatenate((a[drop:], rng.integers(0, 2**63, drop, np.uint64))))
        for b in (more, other):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                (keys_a, least_a), (keys_b, least_b) = sj.sketch_keys(a), sj.sketch_keys(b)
                assert len(np.intersect1d(keys_a, keys_b)) >= max(least_a, least_b)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d e f"), (None, None), (4, "a b c d e f"), (4, "a b c d e f"), (2, "A b c d e f"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in sj.similar_documents(docs).collect())
    assert got == [(0, 0, 0), (0, 2, 2), (2, 2, 2), (4, 2, 2), (4, 2, 2), (9, 0, 9)]
    assert sj.similar_documents(docs.limit(0)).count() == 0
