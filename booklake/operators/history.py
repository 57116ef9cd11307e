"""Books at chosen moments, from a stored history of changes.

The history (``replay.book_history``) holds each side's applied events in
parts that start with the book so far. A moment is answered by finding the
last event at or before it and replaying the one part that holds this event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.functions.timecols import utc_date
from booklake.operators.bookfold import SAVED_STATE
from booklake.operators.replay import SEGMENT_KEYS, expand_history
from booklake.operators.scans import blocked_carry
from booklake.session import SESSION_KEYS, materialize

K = list(SESSION_KEYS)
SIDE = [*K, "book_side"]

# Events between two saved books: the most that are replayed for one moment.
HISTORY_EVENTS = 256
# Seconds of a session that one task searches for the last event before a moment.
SEARCH_SECONDS = 600


def last_events(history: DataFrame, moments: DataFrame) -> DataFrame:
    """(symbol, trade_date, book_side, at, i, _seg): each side's last applied event at or before each moment.

    Last means latest in time, then in arrival. A moment only sees events of its own UTC day.
    """
    sides = F.explode(F.array(F.lit("bid"), F.lit("ask"))).alias("book_side")
    asked = moments.select("symbol", "at").dropna().distinct().select("symbol", utc_date(F.col("at")).alias("trade_date"), F.col("at").alias("ts"), F.lit(1).alias("kind"), sides)
    events = history.where(F.col("event_type") != SAVED_STATE).join(asked.select(*K).distinct(), K, "left_semi")
    events = events.select(*SIDE, "ts", F.lit(0).alias("kind"), "i", F.struct("i", "_seg").alias("event"))
    block = F.floor(F.unix_micros("ts") / (SEARCH_SECONDS * 1_000_000))
    order = [F.col("ts"), F.col("kind"), F.col("i")]
    found = blocked_carry(events.unionByName(asked, allowMissingColumns=True), SIDE, block, order, {"last": "event"})
    return found.where("kind = 1 and last is not null").select(*SIDE, F.col("ts").alias("at"), "last.i", "last._seg")


def books_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Both sides' books at each moment (symbol, at); repeated moments count once.

    A side whose first event of the day is later gives no row; an emptied side
    gives an empty array.
    """
    found = materialize(last_events(history, moments))
    # A part meets its moments as it is dealt for the replay, so the history is shuffled once.
    asked = found.groupBy(*SEGMENT_KEYS).agg(F.collect_set("i").alias("_asked"))
    parts = history.join(asked.hint("shuffle_merge"), SEGMENT_KEYS)
    marked = parts.withColumn("wanted", F.array_contains("_asked", F.col("i"))).drop("_asked")
    books = expand_history(marked)
    at = found.select(*SIDE, "at", F.col("i").alias("inc_code"))
    return books.join(at, [*SIDE, "inc_code"]).select("symbol", "at", "book_side", "inc_code", "ts", "msg_seq_num", "event_type", "orders")
