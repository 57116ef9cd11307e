import random
import re
from collections import Counter

from booklake.llm import decontamination as dc

DOCS = "doc_id long, text string, item_id string"


def brute(docs, items):
    """Best similarity of every item over all item-sized windows of every document."""
    plain = lambda t: re.sub(r"[^\w\s]|_", " ", (t or "").lower()).split()
    shingles = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    out = {}
    for doc, text, _ in docs:
        words = plain(text)
        for item, own in items:
            own = plain(own)
            if len(own) < 5:
                continue
            want = shingles(own)
            for i in range(max(1, len(words) - len(own) + 1)):
                have = shingles(words[i : i + len(own)])
                s = sum((want & have).values()) / sum((want | have).values())
                if s >= 0.8:
                    out[doc, item] = max(out.get((doc, item), 0), s)
    return out


def test_finds_what_brute_force_finds(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, some(rng.randint(15, 60))) for i in range(25)] + [(90, "too short here"), (91, "ha " * 30)]
    docs = [(0, None, "x"), (1, "", "x"), (2, "ha " * 500, "x")]
    for i, (_, text) in enumerate(items):
        own = text.split()
        changed = own[: len(own) // 2] + ["new"] + own[len(own) // 2 :]
        for j, middle in enumerate((text, text.upper().replace(" ", ", "), " ".join(changed), " ".join(own[2:]), " ".join(own[: len(own) // 2]))):
            around = (some(rng.randint(0, 80)), some(rng.randint(0, 5)))
            docs.append((10 * i + j + 10, f"{around[0]}\n{middle} {around[1]}", "x"))
    got = dc.benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame([*items, items[0], (None, "a"), (7, None)], "item_id long, text string")).collect()
    want = brute(docs, items)
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == {k: round(v, 9) for k, v in want.items()}
    assert len(got) == len(want) > 50


def test_finds_items_that_lack_their_first_or_last_words(spark):
    items = [(n, " ".join(f"i{n}w{j}" for j in range(n))) for n in (12, 20, 38, 60)]
    docs = []
    for n, text in items:
        own = text.split()
        for cut in range(1, n // 4 + 1):
            docs += [(len(docs), " ".join(own[:-cut]), ""), (len(docs) + 1, " ".join(own[cut:]), "")]
    want = brute(docs, items)
    got = dc.benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == {k: round(v, 9) for k, v in want.items()}
    assert " ".join(items[2][1].split()[:32]) in {docs[d][1] for d, _ in want}


def test_several_passes_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_PER_PASS", 2)
    items = [(i, " ".join(f"i{i}w{j}" for j in range(20))) for i in range(7)]
    docs = spark.createDataFrame([(i, t, "") for i, t in items] + [(50, "clean words only", "")], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in dc.benchmark_matches(docs, bench).collect()) == [(i, i) for i in range(7)]
    assert [r.doc_id for r in dc.drop_contaminated(docs, bench).collect()] == [50]
    unnamed = spark.createDataFrame([(None, items[3][1], ""), (None, "clean words only", ""), (8, items[5][1], ""), (8, "more clean words", "")], DOCS)
    assert sorted(r.text for r in dc.drop_contaminated(unnamed, bench).collect()) == ["clean words only", "more clean words"]
    assert dc.benchmark_matches(docs, bench.limit(0)).count() == 0
    assert dc.benchmark_matches(docs.limit(0), bench).count() == 0
