import random

from pyspark.sql import functions as F

from booklake.llm import chat

ROWS = "conv_id long, turn long, role string, text string, loss string"


def made_up_conversations():
    """Turns invented for the test, with control strings and escapes in odd places."""
    rng = random.Random(6)
    bits = ["<|im_end|>", "<|im_start|>assistant\n", "<", "|", "\\", "<\\|", "<\\\\|x|>", "hello", "\n", " ", "é", "🙂", "<|line|>"]
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "odd\nrole", "<|im_end|>"])
            rows.append((conv, turn, role, rng.choice([None, "", "".join(rng.choice(bits) for _ in range(rng.randint(1, 12)))]), "z"))
    rows += [(77, i, "user" if i % 2 else "assistant", f"t{i}", "z") for i in range(300)]
    return rows + [(5, 1, "user", "same turn again", "z"), (5, 1, "user", "same turn again", "z"), (6, None, "user", "no turn", "z")]


def test_every_turn_and_answer_is_read_back(spark):
    rows = made_up_conversations()
    found = chat.read_back(chat.format_conversations(spark.createDataFrame(rows + [(None, 0, "user", "x", "")], ROWS))).collect()
    key = lambda r: [(x is not None, x) if x is not None else (False,) for x in r[1:4]]
    assert {r.conv_id for r in found} == {r[0] for r in rows} and len(found) == 42 - 1
    for r in found:
        own = sorted((x for x in rows if x[0] == r.conv_id), key=key)
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert r.learnt == "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert r.text.count(chat.END) == len(own)


def test_best_branches_of_reply_trees(spark):
    rng = random.Random(8)
    rows, parent = [], {}
    for tree in range(15):
        for node in range(rng.randint(1, 40)):
            parent[tree, node] = rng.choice([None, *range(node)]) if node else None
            rows.append((tree, node, parent[tree, node], rng.choice([None, 1.0, 2.0, -1.0]), "x"))
    rows += [(90, 1, 2, 1.0, "circle"), (90, 2, 1, 1.0, "circle"), (91, 5, 77, 1.0, "parent is missing")]
    parent[91, 5] = None
    score = {(t, n): s or 0 for t, n, _, s, _ in rows}

    def path(t, n):
        return [n] if parent[t, n] is None else [*path(t, parent[t, n]), n]

    want = {}
    for tree in {t for t, _ in parent}:
        nodes = [n for t, n in parent if t == tree]
        leaves = [n for n in nodes if n not in {parent[tree, m] for m in nodes}]
        best = sorted(leaves, key=lambda n: (-sum(score[tree, m] for m in path(tree, n)), n))[:3]
        want |= {(tree, b + 1): path(tree, n) for b, n in enumerate(best)}
    got = chat.reply_paths(spark.createDataFrame(rows, "tree long, node long, parent long, score double, branch string"), 3)
    got = got.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(F.struct("position", "node"))).alias("p")).collect()
    assert {(r.tree, r.branch): [x.node for x in r.p] for r in got} == want
    assert all([x.position for x in r.p] == list(range(1, len(r.p) + 1)) for r in got)


def test_empty_table(spark):
    assert chat.format_conversations(spark.createDataFrame([], ROWS)).count() == 0
