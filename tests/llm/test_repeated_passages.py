import random
from collections import Counter

import pytest

from booklake.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, start int"


def brute(rows, window):
    """Words kept of each row, by counting the word sequence of every window."""
    texts = [(t or "").encode().split() for _, t, *_ in rows]
    count = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    out = []
    for (doc, *_), w in zip(rows, texts):
        lost = [False] * len(w)
        for i in range(len(w) - window + 1):
            if count[tuple(w[i : i + window])] > 1:
                lost[i : i + window] = [True] * window
        out.append((doc, len(w), sum(lost), b" ".join(x for x, gone in zip(w, lost) if not gone).decode()))
    return sorted(out, key=str)


def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(40)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [some(n) for n in (20, 34, 35, 36, 80, 200)]
    out = [None, "", " \t\n", "a", "ha " * 300, "x " + "ha " * 60, "left right " * 50, some(35)]
    for _ in range(60):
        out.append("\n".join([some(rng.randint(0, 50)), rng.choice(shared), some(rng.randint(0, 9)), rng.choice(shared), "ha " * rng.randint(0, 40)]))
    return out + out[20:24]


@pytest.mark.parametrize("block", [1, 700, 4_000_000])
@pytest.mark.parametrize("window", [35, 8])
def test_removes_what_brute_force_removes(spark, monkeypatch, block, window):
    monkeypatch.setattr(rp, "BLOCK_CHARS", block)
    rows = [(None if i == 9 else i // 2 if i % 10 == 0 else i, t, 1) for i, t in enumerate(texts())]
    got = rp.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute(rows, window)


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
