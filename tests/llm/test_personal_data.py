import hashlib
import random
import re

from booklake.llm import personal_data as pd_
from booklake.llm import queries

SCHEMA = "doc_id long, text string, n_chars long, base string"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    """The four patterns as they are usually written, with their checks."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [(0, *m.span()) for m in EMAIL.finditer(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m[0])) <= 19 and pd_.luhn(digits(m[0]))]
    return out + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]


def made_up_texts(n, seed):
    """Texts with addresses and numbers invented for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    items = [
        lambda: f"{word()}.{rng.randint(1, 99)}@{word()}.example.com",
        lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        lambda: "4111 1111 1111 1111",
        lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
        lambda: f"version {rng.randint(1, 9)}.{rng.randint(0, 9)}",
    ]
    return [" ".join([*(word() for _ in range(rng.randint(1, 30))), rng.choice(items)(), *(word() for _ in range(rng.randint(1, 30)))]) for _ in range(n)]


def test_patterns_equal_their_plain_forms():
    rng = random.Random(5)
    texts = made_up_texts(200, 1) + ["".join(rng.choice("a1.@+ -()25") for _ in range(rng.randint(1, 60))) for _ in range(20_000)]
    for text in texts:
        assert pd_.pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 200_000, "+1 " * 100_000, "@" * 300_000):
        pd_.pattern_spans(text)


def test_tagger_finds_rewritten_data_and_redaction_removes_it(spark):
    rows = [(i, t, len(t), "") for i, t in enumerate(made_up_texts(1500, 2))] + [(None, None, None, None), (7, "", 0, ""), (7, "", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    tagger = pd_.fit_tagger(docs)
    unseen = [t.replace("@", " (at) ") for t in made_up_texts(300, 3) if "@" in t]
    found = pd_.find_spans(tagger, unseen)
    assert sum(any(s[0] == 0 for s in spans) for _, spans in found) > 0.5 * len(unseen)
    clean = pd_.find_spans(tagger, ["only words stand here", "in 2024 we sold 12.5% of 300 shares", None])
    assert all(not spans for _, spans in clean)
    out = pd_.redact_documents(docs).collect()
    assert len(out) == len(rows) and not any(pd_.pattern_spans(r.text or "") for r in out)
    assert all(r.n_chars == (len(r.text) if r.text is not None else None) for r in out)
    assert pd_.redact_documents(docs.limit(0)).count() == 0


def test_rewritten_addresses_with_few_digits_are_found():
    tagger = pd_.CharTagger(len(pd_.KINDS) + 1)
    tagger.fit(*pd_.training_windows(made_up_texts(1500, 2)))
    rng = random.Random(1)
    found = 0
    for _ in range(100):
        address = rng.choice(["[.]", " . ", ". "]).join(str(rng.randint(0, 30)) for _ in range(4))  # made up, at most 8 digits
        text = f"the host {address} was down"
        found += pd_.find_spans(tagger, [text])[0][1] == [(1, 9, 9 + len(address))]
    assert found > 60
    assert pd_.checked("at 10[.]0[.]0[.]1 or 10[.]0[.]0[.]999", [(1, 3, 17), (1, 21, 37)]) == [(1, 3, 17)]


def test_copies_of_a_text_are_gathered_once(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id as doc_id", "'call +1 555 0100 22 today' as text")  # a made-up number
    collect, gathered = type(docs).collect, []

    def counted(df):
        rows = collect(df)
        gathered.append(len(rows))
        return rows

    monkeypatch.setattr(type(docs), "collect", counted)
    assert pd_.fit_tagger(docs) is not None
    assert gathered and max(gathered) == 1


def test_counts_and_digest_of_each_kind(spark, tmp_path):
    texts = [*made_up_texts(40, 4), "a@b.example 10.0.0.1 c@d.example +1 555 0100 22", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert [found[i][f"n_{kind}"] for kind in pd_.KINDS] == [sum(s[0] == k for s in spans) for k in range(4)]
        listed = ",".join(f"{pd_.KINDS[k]}:{a}:{b}" for k, a, b in spans)
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
