"""Token alignment against a plain version that cuts and counts text by text."""

import hashlib
import os
from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from booklake.llm.alignment import align_tokens, align_with_files, byte_letters, default_byte_model
from booklake.llm.tokens import default_model, read_model

# Made-up texts: control strings, other scripts, odd white space, and long runs that the two models cut differently.
TEXTS = [
    "The quick brown fox.",
    "The quick brown fox.",
    "  two  spaces\n\nand\tlines \r\n",
    "<|endoftext|> </s> <unk> are plain text",
    "naïve café Größe 東京 Ελλάδα 🙂🙂",
    "a" * 3000 + " " + "ab" * 700,
    "12345 67.89 don't we'll",
    "▁marked▁ words",
    " ",
    "",
    None,
]


def plain_alignment(texts):
    """Tokens, groups and links of every text by walking both token lists side by side."""
    a_model, b_model = Tokenizer.from_file(default_byte_model()), SentencePieceProcessor(model_file=default_model())
    a_model.encode_special_tokens = True
    letters = byte_letters()

    def piece(i):
        p = b_model.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes, b_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a], [piece(i) for i in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b = [], []
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right, size = [a[i]], [b[j]], len(a_bytes[i]) - len(b_bytes[j])
            i, j = i + 1, j + 1
            while size:
                if size < 0:
                    left.append(a[i])
                    size, i = size + len(a_bytes[i]), i + 1
                else:
                    right.append(b[j])
                    size, j = size - len(b_bytes[j]), j + 1
            groups.append((left, right))
        found.append((a, b, groups, Counter((x, y) for left, right in groups for x in left for y in right)))
    count = Counter(link for *_, links in found for link in links)
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for a, b, groups, links in found:
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (
            len(a), len(b), len(groups), links.total(), sum(n for link, n in links.items() if count[link] == best[link[0]]),
            sum(n * count[link] for link, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if a else "",
        )


def rows(result):
    return sorted(tuple(r) for r in result.collect())


def test_alignment_equals_the_plain_walk(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_a", F.lit("a column of the same name"))
    expected = sorted((i, *row) for i, row in enumerate(plain_alignment(TEXTS)))
    assert rows(align_with_files(docs)) == expected
    # no link's count is sent to the tasks: all are joined
    assert rows(align_tokens(docs, read_model(default_byte_model()), read_model(), sent_links=1)) == expected


def test_whole_table_equals_the_plain_walk(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    listed = docs.select("doc_id", "text").collect()
    assert rows(align_with_files(docs)) == sorted((r.doc_id, *row) for r, row in zip(listed, plain_alignment([r.text for r in listed])))


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a word"), (1, "a word"), (1, "a word")], "doc_id long, text string")
    found = align_with_files(docs).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"]
    assert len({r[1:] for r in found}) == 1
    assert align_with_files(docs.limit(0)).count() == 0
