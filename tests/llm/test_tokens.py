import os
import random

import numpy as np
import pytest
import sentencepiece

from booklake.llm import tokens

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def model():
    return tokens.read_model()


def texts():
    rng = random.Random(4)
    spaced = ["".join(rng.choice(["the ", "ing", "a", "ü", "  ", "\n", "tion", "日本", "🙂", "x", " \t"]) for _ in range(n)) for n in (5, 40, 300, 900)]
    solid = ["".join(rng.choice("abcdeinrst") for _ in range(n)) for n in (70, 400)] + ["=" * 333, "日本語" * 60, "a" * 200, " " * 150]
    return [None, "", " ", "  two spaces", "plain words here", *spaced, *solid, "word " * 200, "word " * 200]


@pytest.mark.parametrize("chunk", [60, 1 << 16])
def test_parts_join_to_the_model_encoding(spark, model, chunk):
    whole = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts())] + [(None, "no id " * 30, "")], SCHEMA)
    found = tokens.encode_texts(docs, model, chunk).withColumn("back", tokens.decoded(model))
    rows = sorted(found.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.part))
    assert all(r.back == (r.text or "") for r in rows)
    for i, text in enumerate([*texts(), "no id " * 30]):
        own = [r for r in rows if r.doc_id == (i if i < len(texts()) else None)]
        assert [x for r in own for x in r.ids] == whole.encode(text or ""), text
        assert "".join(r.text or "" for r in own) == (text or "")
        assert [r.part for r in own] == list(range(len(own)))


def test_matrix_product_is_associative_and_finds_the_best_path():
    rng = np.random.default_rng(0)
    m = [rng.normal(size=s) for s in ((1, 4), (4, 3), (3, 5), (5, 1))]
    left = tokens.max_plus(tokens.max_plus(tokens.max_plus(m[0], m[1]), m[2]), m[3])
    right = tokens.max_plus(m[0], tokens.max_plus(m[1], tokens.max_plus(m[2], m[3])))
    assert np.allclose(left, right)
    path = tokens.best_path(m)
    assert np.isclose(sum(x[a, b] for x, a, b in zip(m, path[:-1], path[1:])), left[0, 0])


def test_empty_table(spark, model):
    assert tokens.encode_texts(spark.createDataFrame([], SCHEMA), model).count() == 0
