import itertools
import random

import numpy as np

from booklake.llm import quality, toxicity

DOCS = "doc_id long, text string, label string, score double"
LABELS = "doc_id long, label int"


def made_up_corpus(n, seed):
    """Texts invented for the test: good ones, noisy ones, and ones with a mild insult."""
    rng = random.Random(seed)
    words = ["river", "stone", "walked", "under", "green", "morning", "they", "found", "and", "the"]
    rows = []
    for i in range(n):
        bad, rude = rng.random() < 0.4, rng.random() < 0.3
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(4, 20))) + "." for _ in range(rng.randint(1, 6))]
        if rude:
            lines[-1] += " you " + rng.choice(["nitwit", "nitwits", "dunce"])
        if bad:
            lines += ["$$$ " + " ### ".join(w.upper() for w in words)] * rng.randint(2, 9)
        rows.append((i, "\n".join(lines), int(not bad), int(rude)))
    return rows


def test_marginals_equal_sums_over_all_labelings():
    rng = np.random.default_rng(1)
    first = np.array([0, 1, 5, 8])
    odds, step = rng.normal(size=8), rng.normal(size=(2, 2))
    got, pairs = quality.marginals(odds, step, first)
    want, moves = np.zeros(8), np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        total, part, seen = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=b - a):
            steps = list(zip(labels[:-1], labels[1:]))
            p = np.exp(np.dot(labels, odds[a:b]) + sum(step[s] for s in steps))
            total += p
            part += p * np.array(labels)
            for s in steps:
                seen[s] += p
        want[a:b], moves = part / total, moves + seen / total
    assert np.allclose(got, want) and np.allclose(pairs, moves)


def test_quality_on_held_out_documents(spark):
    train, other = made_up_corpus(300, 1), made_up_corpus(200, 2)
    docs = lambda rows: spark.createDataFrame([(i, t, "x", 0.0) for i, t, *_ in rows], DOCS)
    field = quality.fit_quality(docs(train), spark.createDataFrame([(i, q) for i, _, q, _ in train] + [(None, 1), (3, None)], LABELS))
    got = {r.doc_id: r.s for r in docs(other).withColumn("s", quality.quality_score(field)).collect()}
    assert np.mean([(got[i] >= 0.5) == q for i, _, q, _ in other]) > 0.95
    odd = spark.createDataFrame([(1, None, "", 0.0), (2, "", "", 0.0), (2, "", "", 0.0), (3, "\n\n", "", 0.0), (4, "stone " * 300_000, "", 0.0)], DOCS)
    assert all(0 <= r.s <= 1 for r in odd.withColumn("s", quality.quality_score(field)).collect())
    assert quality.drop_low_quality(docs(train).limit(0), spark.createDataFrame([], LABELS)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    train, other = made_up_corpus(900, 3), made_up_corpus(300, 4)
    docs = lambda rows: spark.createDataFrame([(i, t, "x", 0.0) for i, t, *_ in rows], DOCS)
    model = toxicity.fit_toxicity(docs(train), spark.createDataFrame([(i, r) for i, _, _, r in train], LABELS))
    got = {r.doc_id: r.s for r in docs(other).withColumn("s", toxicity.toxicity_score(model)).collect()}
    assert np.mean([(got[i] >= 0.7) == r for i, _, _, r in other]) > 0.95
    odd = spark.createDataFrame([(1, None, "", 0.0), (2, "", "", 0.0), (4, "stone " * 300_000, "", 0.0)], DOCS)
    assert all(r.s < 0.7 for r in odd.withColumn("s", toxicity.toxicity_score(model)).collect())
    assert toxicity.fit_toxicity(docs(train), spark.createDataFrame([], LABELS)) is None


def test_forms_of_a_word_share_its_beginnings():
    sizes = np.bincount(toxicity.word_buckets(["insulted", "insulted Insulted!", "insulted insulter", "insulted insulter insulting insults", "", None])[0], minlength=6)
    assert sizes.tolist() == [1 + 2, 1 + 2, 2 + 2, 4 + 2, 0, 0]
