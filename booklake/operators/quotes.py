"""Quotes and depth at message ends.

Both sides' book rows of a session are merged in (ts, inc_code) order with
the bid first on a tie, each side's values are carried forward, and only the
rows of each message's last applied event are kept. Rows are shuffled once by
session; the message-level window reuses that partitioning. Only sessions too
long for one task are carried block by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booklake.operators.levels import depth_prices, depth_quantities
from booklake.operators.replay import Replay
from booklake.operators.scans import carry, carry_whole
from booklake.session import SESSION_KEYS, materialize

K = list(SESSION_KEYS)

# Quote rows are carried forward in blocks of about a minute of feed time
# (2**26 microseconds), so a very busy session is filled by many tasks.
TIME_BLOCK_BITS = 26


def time_block(ts: Column) -> Column:
    """A block number that never decreases with time."""
    return F.shiftright(F.unix_micros(ts), TIME_BLOCK_BITS)


def side_rank() -> Column:
    """Bid rows sort before ask rows."""
    return F.when(F.col("book_side") == "bid", F.lit(0)).otherwise(F.lit(1))


def quote_order() -> list[Column]:
    """The merge order of both sides: time, event ordinal, bid before ask."""
    return [F.col("ts"), F.col("inc_code"), F.col("_side_rank")]


def carry_forward_to_message_ends(book: DataFrame | Replay, values: dict[str, Column]) -> DataFrame:
    """Forward-fill per-side values over the merged rows, then keep message ends.

    ``values`` maps an output column to an expression evaluated on the rows of
    its own side; on the other side's rows it is NULL and gets carried. A
    replay runs once, and knows which sessions are long. Of a DataFrame the
    sessions are counted first, so it should be cheap to read again.
    """
    filled = {name: f"_{name}" for name in values}

    def narrow(rows: DataFrame) -> DataFrame:
        return rows.select(
            *K, "book_side", "inc_code", "ts", "msg_seq_num", "event_type", side_rank().alias("_side_rank"),
            *[expr.alias(filled[name]) for name, expr in values.items()],
        )

    def by_blocks(rows: DataFrame) -> DataFrame:
        return carry(rows, K, time_block(F.col("ts")), quote_order(), filled)

    if isinstance(book, Replay):
        whole, tasks, long = book.parts()
        rows = carry_whole(narrow(whole).repartition(tasks, *K), K, quote_order(), filled)
        if long is not None:
            rows = rows.unionByName(by_blocks(materialize(narrow(long))))
    else:
        rows = by_blocks(narrow(book))
    last_event = F.max("inc_code").over(Window.partitionBy(*K, "msg_seq_num"))
    rows = rows.withColumn("_msg_end", last_event)
    return rows.where(F.col("inc_code") == F.col("_msg_end"))


def _on_side(side: str, expr: Column) -> Column:
    return F.when(F.col("book_side") == side, expr)


def quotes(level_book: DataFrame | Replay) -> DataFrame:
    """Best bid and ask price and quantity at the end of each message.

    An empty side quotes 0 and 0; a side not seen yet is NULL. A message whose
    last event is sideless gives a bid row then an ask row.
    """
    empty = F.size("levels") == 0
    top_price = F.when(empty, F.lit(0.0)).otherwise(F.get(F.col("levels"), 0)["price"])
    top_qty = F.when(empty, F.lit(0).cast("long")).otherwise(F.get(F.col("levels"), 0)["quantity"])
    ends = carry_forward_to_message_ends(
        level_book,
        {
            "bid_price": _on_side("bid", top_price),
            "bid_quantity": _on_side("bid", top_qty),
            "ask_price": _on_side("ask", top_price),
            "ask_quantity": _on_side("ask", top_qty),
        },
    )
    return ends.select(
        *K,
        "msg_seq_num",
        "inc_code",
        "book_side",
        "ts",
        F.col("event_type").alias("event"),
        "bid_price",
        "bid_quantity",
        "ask_price",
        "ask_quantity",
    )


def level_prices(level_book: DataFrame | Replay, n: int = 10) -> DataFrame:
    """Top-``n`` prices of both sides at every message end, zero-padded."""
    ends = carry_forward_to_message_ends(
        level_book,
        {
            "bid_prices": _on_side("bid", depth_prices("levels", n)),
            "ask_prices": _on_side("ask", depth_prices("levels", n)),
        },
    )
    return ends.select(*K, "msg_seq_num", "inc_code", "book_side", "bid_prices", "ask_prices")


def level_quantities(level_book: DataFrame | Replay, n: int = 10) -> DataFrame:
    """Top-``n`` quantities of both sides at every message end, zero-padded."""
    ends = carry_forward_to_message_ends(
        level_book,
        {
            "bid_quantities": _on_side("bid", depth_quantities("levels", n)),
            "ask_quantities": _on_side("ask", depth_quantities("levels", n)),
        },
    )
    return ends.select(*K, "msg_seq_num", "inc_code", "book_side", "bid_quantities", "ask_quantities")


def level_depth(level_book: DataFrame | Replay, n: int = 10) -> DataFrame:
    """Top-``n`` prices and quantities of both sides at every message end, zero-padded."""
    depth = {
        f"{side}_{name}": _on_side(side, of("levels", n))
        for name, of in (("prices", depth_prices), ("quantities", depth_quantities))
        for side in ("bid", "ask")
    }
    return carry_forward_to_message_ends(level_book, depth).select(*K, "msg_seq_num", "inc_code", "book_side", *depth)


def message_ends(order_book: DataFrame) -> DataFrame:
    """Book rows of the last applied event of each message, on either side."""
    last_event = F.max("inc_code").over(Window.partitionBy(*K, "msg_seq_num"))
    rows = order_book.withColumn("_msg_end", last_event)
    return rows.where(F.col("inc_code") == F.col("_msg_end")).select(*K, "book_side", "inc_code", "msg_seq_num")


def first_quote_per_message(quote_rows: DataFrame) -> DataFrame:
    """Each message's first quote row in quote order, with its lagged predecessor.

    ``prev_bid`` and ``prev_ask`` are the bid and ask prices of the first row
    of the previous message in quote order; NULL for the session's first.
    In a very long session the lag is a block-wise carry over time, so that it
    isn't gathered in one task.
    """
    q = quote_rows.withColumn("_side_rank", side_rank())
    first = Window.partitionBy(*K, "msg_seq_num").orderBy(*quote_order())
    q = q.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    q = q.withColumn("_px", F.struct(F.col("bid_price").alias("b"), F.col("ask_price").alias("a")))
    # The carry reads its input twice; one row per message is stored, so quotes are made once.
    q = materialize(q.select(*K, "msg_seq_num", "ts", "inc_code", "_side_rank", "bid_price", "ask_price", "_px"))
    lagged = carry(q, K, time_block(F.col("ts")), quote_order(), {"_prev": "_px"}, exclusive=True)
    return lagged.select(
        *K,
        "msg_seq_num",
        "ts",
        "inc_code",
        "_side_rank",
        "bid_price",
        "ask_price",
        F.col("_prev.b").alias("prev_bid"),
        F.col("_prev.a").alias("prev_ask"),
    )


def previous_quote(quote_rows: DataFrame) -> DataFrame:
    """One row per quoted message with the previous message's first quote prices."""
    return first_quote_per_message(quote_rows).select(*K, "msg_seq_num", "prev_bid", "prev_ask")


def last_quote_per_message(quote_rows: DataFrame) -> DataFrame:
    """Each message's last quote row in quote order."""
    q = quote_rows.withColumn("_side_rank", side_rank())
    last = Window.partitionBy(*K, "msg_seq_num").orderBy(*[c.desc() for c in quote_order()])
    q = q.withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") == 1)
    return q.select(*K, "msg_seq_num", "bid_price", "ask_price")
