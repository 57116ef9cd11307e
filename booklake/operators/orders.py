"""The life of single orders in the book."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booklake.operators import stays
from booklake.operators.replay import Replay
from booklake.operators.stays import ORDINAL_BLOCK_BITS, order_stays
from booklake.session import materialize
from booklake.sources.schemas import ORDER_BOOK

SIDE_KEY = ["symbol", "trade_date", "book_side"]
STAYS = T.StructType([
    *[ORDER_BOOK[name] for name in SIDE_KEY],
    *[T.StructField(name, T.TimestampType() if name.endswith("_ts") else T.LongType())
      for name in ("order_id", "first_i", "first_ts", "last_i", "left_i", "left_ts", "states", "best_slot")],
])

# Executors receive the work on whole batches by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(stays)


def _in_blocks(order_book: DataFrame) -> DataFrame:
    """Stays in book rows of any order, each block of a side's rows in one task."""
    block = F.shiftright(F.col("inc_code"), ORDINAL_BLOCK_BITS)
    rows = order_book.repartition(*SIDE_KEY, block).sortWithinPartitions(*SIDE_KEY, "inc_code")
    return rows.mapInArrow(lambda batches: map(order_stays, batches), STAYS)


def resting_orders(order_book: DataFrame | Replay) -> DataFrame:
    """How long each order rested in the book, and how near the top it came.

    One row per session, side and order id. ``first_i`` and ``last_i`` are the
    first and last event after which the order was in the book, ``states`` the
    number of book rows that hold it and ``best_slot`` its smallest one-based
    slot, holes counted. ``left_i`` is the side's next event after the last
    one, NULL if the order stayed to the end. An order that leaves and returns
    is still one row; orders without an id are left out.

    An order is in many rows of a book. Those of a batch are summed up before
    anything is shuffled, for a replay where its books are made.
    """
    found = order_book.through(order_stays, STAYS).rows() if isinstance(order_book, Replay) else _in_blocks(order_book)
    found = materialize(found)
    lives = (
        found.where("order_id IS NOT NULL")
        .groupBy(*SIDE_KEY, "order_id")
        .agg(
            F.min("first_i").alias("first_i"),
            F.min_by("first_ts", "first_i").alias("first_ts"),
            F.max("last_i").alias("last_i"),
            F.max_by("left_i", "last_i").alias("left_i"),
            F.max_by("left_ts", "last_i").alias("left_ts"),
            F.sum("states").alias("states"),
            F.min("best_slot").cast("int").alias("best_slot"),
        )
    )
    # After the last row of a run comes the first one of the next: a few per side.
    runs = found.where("order_id IS NULL").groupBy(*SIDE_KEY).agg(F.collect_list(F.struct("first_i", "first_ts")).alias("runs"))
    following = F.when(F.col("left_i").isNull(), F.array_min(F.filter("runs", lambda r: r.first_i > F.col("last_i"))))
    return lives.join(runs, SIDE_KEY).withColumn("_next", following).select(
        *SIDE_KEY, "order_id", "first_i", "first_ts", "last_i",
        F.coalesce("left_i", "_next.first_i").alias("left_i"),
        F.coalesce("left_ts", "_next.first_ts").alias("left_ts"),
        "states", "best_slot",
    )


# No report can lead to this state, and none can follow these.
FIRST_STATE = "NEW"
LAST_STATES = ("FILLED", "CANCELED", "REJECTED")


def order_histories(mirror: DataFrame) -> DataFrame:
    """One row per account order of the mirror: the states it reported, and which steps are impossible.

    ``path`` lists the states by (ts, mirror_id), repeats kept; copies of a
    report count once. ``impossible`` counts the steps that lead back to a new
    order or on from a finished one, and ``first_impossible`` is the report
    that the first of them leads to.
    """
    order = ["order_id", "account_id", "symbol", "side"]
    reports = mirror.groupBy(*order).agg(F.sort_array(F.collect_set(F.struct("ts", "mirror_id", F.col("ord_status").alias("state")))).alias("r"))
    after = F.slice("r", 2, F.greatest(F.size("r") - 1, F.lit(0)))
    wrong = F.filter(after, lambda report, at: (report.state == FIRST_STATE) | F.get("r", at).state.isin(*LAST_STATES))
    return reports.withColumn("wrong", wrong).select(
        *order,
        F.col("r.state").alias("path"),
        F.size("r").cast("long").alias("reports"),
        F.size("wrong").cast("long").alias("impossible"),
        F.get("wrong", F.lit(0)).mirror_id.alias("first_impossible"),
    )
