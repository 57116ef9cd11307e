"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Well-formed data is found by patterns. A character tagger, trained on that
data and on altered copies of it, adds spans that are written in other ways.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booklake.llm.charnet import CharTagger, encoded

KINDS = ("email", "ip", "card", "phone")
#: Documents with a digit or an at sign that the tagger is trained on, and windows taken from them.
TRAINING_DOCS = 3000
TRAINING_WINDOWS = 4000
WIDTH = 64
#: Least mean probability of the characters of an added span, and least number of digits in an added card or phone number.
SURE = 0.9
MIN_DIGITS = 7

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a run of digits is only tried from its first one, so that long runs take linear time
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
#: An IP address whose dots may have blanks or brackets around them.
LOOSE_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:[ \[({]{0,2}\.[ \])}]{0,2}[0-9]{1,3}){3}(?![0-9])")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
#: What the tagger looks around.
MARK = re.compile(r"[0-9@]|\(at\)")
AT = re.compile(r"@|\(at\)")
DIGIT = re.compile(r"[0-9]")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the longest local part before an at sign, and the longest domain after it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        tail = DOMAIN.match(text, at) if start < at else None
        if tail:
            done = tail.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data by kind, then position. Kinds are searched apart, so their spans may overlap."""
    if not HINT.search(text):
        return []
    spans = [(0, a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def windows(text: str) -> list[int]:
    """Starts of overlapping windows that cover every digit and at sign with some text around it."""
    starts: list[int] = []
    for m in MARK.finditer(text):
        if not starts or m.start() >= starts[-1] + 3 * WIDTH // 4:
            step = starts[-1] + WIDTH // 2 if starts else 0
            near = starts and m.start() < starts[-1] + 5 * WIDTH // 4
            starts.append(step if near else max(m.start() - WIDTH // 4, 0))
    return starts


def altered(text: str, kind: int, rng: random.Random) -> str:
    """The same datum in another way of writing that the patterns don't know."""
    if kind == 0:
        return text.replace("@", rng.choice([" @ ", "@ ", " (at) "]))
    if kind == 1:
        return text.replace(".", rng.choice([" . ", "[.]", ". "]))
    if kind == 2:
        digits = DIGIT.findall(text)
        return rng.choice([".", " / ", "  "]).join("".join(digits[i : i + 4]) for i in range(0, len(digits), 4))
    return rng.choice([re.sub(r"^\+[0-9]+ ?", "", text), text.replace("+", "00"), text[1:].replace(" ", "-")])


def training_windows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and labels of up to TRAINING_WINDOWS windows; some data in them is rewritten."""
    rng = random.Random(seed)
    rows, labels = [], []
    for text in texts:
        spans = pattern_spans(text)
        for start in windows(text):
            start = max(0, start - rng.randrange(WIDTH // 2))
            piece, tags, done = "", [], start
            for kind, a, b in sorted(spans, key=lambda s: s[1]):
                if a >= done and b <= start + WIDTH:
                    own = altered(text[a:b], kind, rng) if rng.random() < 0.4 else text[a:b]
                    piece += text[done:a] + own
                    tags += [0] * (a - done) + [kind + 1] * len(own)
                    done = b
            rest = text[done : start + WIDTH]
            rows.append((piece + rest)[:WIDTH])
            labels.append((tags + [0] * (WIDTH + len(rest)))[:WIDTH])
    chosen = rng.sample(range(len(rows)), min(len(rows), TRAINING_WINDOWS))
    return encoded([rows[i] for i in chosen], WIDTH), np.array([labels[i] for i in chosen], np.int64).reshape(-1, WIDTH)


def fit_tagger(docs: DataFrame) -> CharTagger | None:
    """Train on a bounded sample of ``docs`` (doc_id, text), drawn by a hash; None if no text has data to learn from.

    Only pieces of text around digits and at signs are gathered, cut to a
    few windows for each document; of equal pieces only one is.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch.text:
                starts = windows(text)
                found += [text[max(0, s - WIDTH) : s + 2 * WIDTH] for s in starts[:: max(1, len(starts) // 4)]]
            yield pd.DataFrame({"piece": found}, dtype=object)

    drawn = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("h")).distinct().orderBy("h").limit(TRAINING_DOCS)
    texts = docs.select("text", F.xxhash64("text").alias("h")).join(F.broadcast(drawn), "h", "left_semi").select("text")
    pieces = sorted(r.piece for r in texts.mapInPandas(cut, "piece string").distinct().collect())
    codes, labels = training_windows(pieces)
    if not labels.any():
        return None
    tagger = CharTagger(len(KINDS) + 1)
    tagger.fit(codes, labels)
    return tagger


def tagged_spans(tagger: CharTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Where windows overlap, a character's label is that of the window in which
    it lies farther from an edge; spans are then read from the whole text.
    """
    places = [(i, s) for i, text in enumerate(texts) for s in windows(text)]
    out: list[list[Span]] = [[] for _ in texts]
    edge = np.minimum(np.arange(WIDTH), np.arange(WIDTH)[::-1])
    runs: dict[int, dict[int, tuple]] = {}
    for at in range(0, len(places), 2048):
        some = places[at : at + 2048]
        labels, sure = tagger.decode(encoded([texts[i][s : s + WIDTH] for i, s in some], WIDTH))
        for k in np.flatnonzero(labels.any(1) | np.array([i in runs for i, _ in some])):
            i, s = some[k]
            own = runs.setdefault(i, {})
            for j in range(min(WIDTH, len(texts[i]) - s)):
                if edge[j] > own.get(s + j, (-1,))[0]:
                    own[s + j] = (edge[j], labels[k, j], sure[k, j])
    for i, own in runs.items():
        start = last = None
        for c in [*sorted(own), len(texts[i]) + 1]:
            _, label, _ = own.get(c, (0, 0, 0))
            if start is not None and (c != last + 1 or label != own[start][1]):
                if np.mean([own[x][2] for x in range(start, last + 1)]) >= SURE:
                    out[i].append((int(own[start][1]) - 1, start, last + 1))
                start = None
            if start is None and label:
                start = c
            last = c
    return out


def checked(text: str, spans: list[Span]) -> list[Span]:
    """Those of a text's tagged spans that can be what they are taken for.

    An IP address has four numbers of at most 255, and its span is made to
    cover all four. Anything else needs an at sign or enough digits.
    """
    out = {s for s in spans if s[0] != 1 and (AT.search(text[s[1] : s[2]]) or len(DIGIT.findall(text[s[1] : s[2]])) >= MIN_DIGITS)}
    if any(s[0] == 1 for s in spans):
        for m in LOOSE_IP.finditer(text):
            if all(int(n) <= 255 for n in re.findall("[0-9]+", m[0])) and any(k == 1 and a < m.end() and b > m.start() for k, a, b in spans):
                out.add((1, *m.span()))
    return sorted(out)


def find_spans(tagger: CharTagger | None, texts: list) -> list[tuple[list[Span], list[Span]]]:
    """(spans by patterns, all spans) of each text; added spans never overlap those by patterns."""
    texts = [t or "" for t in texts]
    base = [pattern_spans(t) for t in texts]
    more = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
    out = []
    for text, own, new in zip(texts, base, more):
        free = [s for s in checked(text, new) if all(s[2] <= a or s[1] >= b for _, a, b in own)]
        out.append((own, sorted(own + free)))
    return out


SPANS_TYPE = "struct<base: array<struct<kind: int, start: int, stop: int>>, spans: array<struct<kind: int, start: int, stop: int>>>"


def personal_spans(tagger: CharTagger | None, text: str = "text") -> Column:
    """``base``, the spans by patterns, and ``spans``, all of them, in code points; NULL counts as empty."""

    @F.pandas_udf(SPANS_TYPE)
    def spans(texts: pd.Series) -> pd.DataFrame:
        found = find_spans(tagger, texts.tolist())
        row = lambda s: [dict(zip(("kind", "start", "stop"), x)) for x in s]
        return pd.DataFrame({"base": [row(b) for b, _ in found], "spans": [row(a) for _, a in found]}, dtype=object)

    return spans(text)


def redacted(tagger: CharTagger | None, text: str = "text") -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are replaced together."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for whole, (_, spans) in zip(texts, find_spans(tagger, texts.tolist())):
            parts, done = [], 0
            for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
                if a >= done:
                    parts += [whole[done:a], f"<{KINDS[kind].upper()}>"]
                done = max(done, b)
            out.append("".join([*parts, whole[done:]]) if spans else whole)
        return pd.Series(out, dtype=object)

    return redact(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) with personal data replaced, and its n_chars, if any, brought up to date."""
    clean = docs.withColumn("text", redacted(fit_tagger(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
