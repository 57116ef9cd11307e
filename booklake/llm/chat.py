"""Conversations as training text: reply trees, their best branches, and a template with a loss mask.

All steps are DataFrame operations. Templates mark turns with control
strings; the same strings inside a text are escaped and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booklake.llm.shared import keep

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text without any control string: each ``<|``, with backslashes between or not, gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def restored(text: Column) -> Column:
    """The text as it was before ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def branch_ends(messages: DataFrame, branches: int = 1) -> tuple[DataFrame, list[DataFrame]]:
    """The last messages of each tree's best branches, and the links to follow from them.

    Every message first knows its parent. Each self-join doubles how far up
    all of them see, and adds up the scores on the way, so a tree as deep as
    n messages takes log2(n) joins. Branches rank by their total score, then
    by the smaller last message.
    """
    own = messages.select("tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    there = own.select("tree", F.col("node").alias("parent"), F.lit(True).alias("exists"))
    first = own.join(there, ["tree", "parent"], "left").select("tree", "node", F.when(F.col("exists"), F.col("parent")).alias("up"), "score", F.lit(1).alias("length"))
    state, jumps = keep(first, "reply-links"), []
    limit = state.count()
    while 2 ** len(jumps) <= 2 * limit and state.where("up is not null").limit(1).count():
        jumps.append(state.where("up is not null").select("tree", "node", "up"))
        above = state.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("s"), F.col("length").alias("n"))
        open_, done = state.where("up is not null"), state.where("up is null")
        further = open_.join(above, ["tree", "up"]).select("tree", "node", F.col("next").alias("up"), (F.col("score") + F.col("s")).alias("score"), (F.col("length") + F.col("n")).alias("length"))
        state = keep(further.unionByName(done), "reply-links")
    parents = own.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = state.where("up is null").join(parents, ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "node"))
    return leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("tree", "branch", "node", "length"), jumps


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, branch, position, node): the messages from root to leaf of each tree's best ``branches``.

    ``messages`` has tree, node (unique in its tree), parent and score. A
    message whose parent is NULL or missing is a root; one tree can have
    several. A NULL score counts as 0. Messages that answer each other in a
    circle have no root and are in no path.
    """
    ends, jumps = branch_ends(messages, branches)
    # every distance up the tree is one sum of different jump lengths, so each message is reached once
    path = ends.select("tree", "branch", "node", F.col("length").alias("position"))
    for k in range(len(jumps) - 1, -1, -1):
        higher = path.join(jumps[k], ["tree", "node"]).select("tree", "branch", F.col("up").alias("node"), (F.col("position") - 2**k).alias("position"))
        path = keep(path.unionByName(higher), "reply-paths")
    return path


def format_paths(turns: DataFrame) -> DataFrame:
    """(tree, branch, text, loss): each path as one conversation in template form.

    ``turns`` has tree, branch, position, role and text; NULL counts as
    empty. ``loss`` lists where the answers to learn stand, as first and next
    code point after the last.
    """
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", LINE)
    turns = turns.select(
        "tree", "branch", "position",
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == LEARNT_ROLE, F.lit(False)).alias("learnt"),
    )
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("tree", "branch").orderBy("position")
    stop = F.sum(F.length("piece").cast("long")).over(before) - len(END) - 1
    placed = turns.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("body"))
    row = F.array_sort(F.collect_list(F.struct("position", "piece", "start", "stop", "learnt")))
    return placed.groupBy("tree", "branch").agg(row.alias("t")).select(
        "tree", "branch",
        F.array_join("t.piece", "").alias("text"),
        F.transform(F.filter("t", lambda x: x.learnt), lambda x: F.struct(x.start.alias("start"), x.stop.alias("stop"))).alias("loss"),
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, text, loss) for conversations stored as rows of conv_id, turn, role and text.

    Each row answers the one before it, so a conversation is a tree with one
    branch. Rows go by turn, those of one turn by role and text, NULL first;
    repeated rows are kept. Rows without a conv_id are left out. More columns
    are ignored, and an empty table gives an empty result.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    numbered = rows.where("conv_id is not null").select(F.col("conv_id").alias("tree"), "turn", "role", "text").withColumn("node", F.row_number().over(order))
    stored = keep(numbered.select("tree", "node", "role", "text"), "turns")
    messages = stored.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"))
    turns = reply_paths(messages).join(stored, ["tree", "node"])
    return format_paths(turns).select(F.col("tree").alias("conv_id"), "text", "loss")


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) and ``learnt`` (text under the loss mask), as read from its text."""
    pieces = F.split("text", r"\Q" + END + r"\E\n")
    turn = lambda p: F.struct(
        restored(F.regexp_replace(F.substring_index(p, "\n", 1).substr(F.lit(len(START) + 1), F.length(p)), r"\Q" + LINE + r"\E", "\n")).alias("role"),
        restored(p.substr(F.instr(p, "\n") + 1, F.length(p))).alias("text"),
    )
    masked = F.transform("loss", lambda s: restored(F.col("text").substr((s.start + 1).cast("int"), (s.stop - s.start).cast("int"))))
    return formatted.withColumns({"turns": F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn), "learnt": F.array_join(masked, "")})
