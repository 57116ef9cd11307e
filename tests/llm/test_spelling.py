"""Spelling variants against a plain comparison of all pairs of words."""

import os
import random
import re
from collections import Counter, defaultdict

from booklake.llm.spelling import spelling_forms, words_of


def one_edit(a, b):
    """Whether one letter is added, dropped or replaced."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_forms(words):
    n = Counter(w for w in words if w and len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


def listed(found):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect())


def made_up_words():
    """Invented words with misspelt ones, accents, anagrams, chains of forms and very long runs."""
    rng = random.Random(1)
    common = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(7, 11))) for _ in range(60)]
    words = [w for w in common for _ in range(rng.randint(2, 60))]
    for w in rng.choices(words, k=300):
        at = rng.randrange(len(w))
        words += [w[:at] + rng.choice(["", "e", "é", "zz", w[at] + "a"]) + w[at + 1 :]] * rng.randint(1, 3)
    words += ["abcdefg"] * 2 + ["abcdefgh"] * 30 + ["abcdefghi"] * 400  # a form that has a form
    words += ["gfedcba"] * 5 + ["ab" * 3000] * 2 + ["ab" * 3000 + "a"] * 40 + ["short"] * 9
    return words


def test_forms_equal_the_comparison_of_all_pairs(spark, monkeypatch):
    words = made_up_words()
    table = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    assert listed(spelling_forms(table)) == plain_forms(words)
    monkeypatch.setattr("booklake.llm.spelling.BLOCK_LETTERS", 40)  # several blocks per cell
    assert listed(spelling_forms(table)) == plain_forms(words)


def test_words_of_a_text(spark):
    texts = ["Straße ÀÉÎÕÜÿ-Garden gardens' GARDENSÉ x1abcdefg\nabcdefgabcdefg", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = [r.lower() if r.isascii() else "".join(c.lower() if c.isascii() else c for c in r) for r in re.findall("[A-Za-zÀ-ÿ]+", texts[0])]
    assert [r.word for r in words_of(docs).collect()] == [r for r in runs if len(r) >= 7]
    assert spelling_forms(words_of(docs.limit(0))).count() == 0


def test_near_words_of_a_whole_table(spark):
    words = words_of(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet"))
    counted = {r.word: r["count"] for r in words.groupBy("word").count().where("count >= 2").collect()}
    # near words agree in what is left when one letter is taken from each, or from the longer one
    shorter = defaultdict(set)
    for w in counted:
        for part in {w, *(w[:i] + w[i + 1 :] for i in range(len(w)))}:
            shorter[part].add(w)
    near = {w: {v for i in range(len(w) + 1) for v in shorter[w[:i] + w[i + 1 :]] if one_edit(w, v)} for w in counted}
    assert {r.word: (r.n, r.n_near) for r in spelling_forms(words).collect()} == {w: (n, len(near[w])) for w, n in counted.items()}
