"""Instrument tapes: every applied event with both sides' best levels, forward-filled.

A tape row is one level-book row (one side of one applied event) carrying
the event's own columns and the latest best bid and ask of the session.
Rows are ordered by event ordinal with the ask row before the bid row of a
sideless event. A pair tape interleaves two instruments of one maturity
(for example the full and the mini dollar future) by feed message so each
row shows both instruments' best levels.

The fill is block-wise (``booklake.operators.scans.blocked_carry``) over
event ordinals, or message numbers for pairs, so a very busy session is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.operators.events import nan_to_null
from booklake.operators.scans import blocked_carry, blocked_running
from booklake.operators.trades import MESSAGE_BLOCK_BITS
from booklake.plans.catalog import futures_parts
from booklake.session import materialize

K = ["symbol", "trade_date"]

# Tape rows are filled in blocks of 2**16 consecutive event ordinals.
ORDINAL_BLOCK_BITS = 16

# Event columns carried on a tape and filled forward; text columns keep NULL.
FILLED_EVENT_COLUMNS = ["position", "price", "quantity", "broker", "order_id"]
TOP_COLUMNS = ["bid_price", "bid_quantity", "ask_price", "ask_quantity"]


def _top(side: str, field: str):
    empty = F.size("levels") == 0
    zero = F.lit(0.0) if field == "price" else F.lit(0).cast("long")
    value = F.when(empty, zero).otherwise(F.get(F.col("levels"), 0)[field])
    return F.when(F.col("book_side") == side, value)


def book_tape(level_book: DataFrame, events: DataFrame) -> DataFrame:
    """Tape of every applied event of each session.

    ``events`` are sequenced events (``i``); skipped events have no book row
    and so never appear. Columns: symbol, root (first three characters),
    trade_date, inc_code, book_side, ts, msg_seq_num, event_type, id, side,
    status, the filled event columns and the top of both books. Rows where a
    filled column is still NULL (before both sides were seen) are dropped.
    """
    ev = events.select(
        *K,
        F.col("i").alias("inc_code"),
        "id",
        "side",
        "status",
        "position",
        nan_to_null("price"),
        "quantity",
        "broker",
        "order_id",
    )
    rows = level_book.select(
        *K,
        "inc_code",
        "book_side",
        "ts",
        "msg_seq_num",
        "event_type",
        _top("bid", "price").alias("_bid_price"),
        _top("bid", "quantity").alias("_bid_quantity"),
        _top("ask", "price").alias("_ask_price"),
        _top("ask", "quantity").alias("_ask_quantity"),
    ).join(ev, [*K, "inc_code"], "inner")
    rows = rows.withColumn("_side_rank", F.when(F.col("book_side") == "ask", F.lit(0)).otherwise(F.lit(1)))
    rows = rows.select("*", *[F.col(c).alias(f"_e_{c}") for c in FILLED_EVENT_COLUMNS]).drop(*FILLED_EVENT_COLUMNS)
    # The block-wise fill reads its input twice; a checkpoint keeps the replay from running twice.
    rows = materialize(rows)
    values = {c: f"_{c}" for c in TOP_COLUMNS}
    values.update({c: f"_e_{c}" for c in FILLED_EVENT_COLUMNS})
    order = [F.col("inc_code"), F.col("_side_rank")]
    filled = blocked_carry(rows, K, F.shiftright(F.col("inc_code"), ORDINAL_BLOCK_BITS), order, values)
    out = filled.select(
        "symbol",
        F.substring("symbol", 1, 3).alias("root"),
        "trade_date",
        "inc_code",
        "book_side",
        "ts",
        "msg_seq_num",
        "event_type",
        "id",
        "side",
        "status",
        *FILLED_EVENT_COLUMNS,
        *TOP_COLUMNS,
    )
    return out.na.drop(how="any", subset=[*FILLED_EVENT_COLUMNS, *TOP_COLUMNS])


def pair_tape(tape: DataFrame, roots: Iterable[str] = ("DOL", "WDO")) -> DataFrame:
    """Interleave the tapes of paired futures of one maturity by feed message.

    Rows of both legs of a (maturity, trade_date) are ordered by msg_seq_num,
    then leg in ``roots`` order, then event ordinal and side as in the tape;
    each leg's top of book is filled forward and rows before both legs were
    seen are dropped. Leg columns are prefixed by the lower-case root.
    """
    roots = list(roots)
    parts = futures_parts(F.col("symbol"), roots)
    legs = tape.select("*", parts["maturity"].alias("maturity")).where(F.col("maturity").isNotNull())
    leg_rank = F.lit(None).cast("int")
    for n, r in enumerate(roots):
        leg_rank = F.when(F.col("root") == r, F.lit(n)).otherwise(leg_rank)
    legs = legs.withColumn("_leg", leg_rank)
    for r in roots:
        for c in TOP_COLUMNS:
            legs = legs.withColumn(f"_{r.lower()}_{c}", F.when(F.col("root") == r, F.col(c)))
    legs = legs.withColumn("_side_rank", F.when(F.col("book_side") == "ask", F.lit(0)).otherwise(F.lit(1)))
    leg_cols = [f"{r.lower()}_{c}" for r in roots for c in TOP_COLUMNS]
    keep = ["maturity", "trade_date", "msg_seq_num", "symbol", "root", "inc_code", "book_side", "ts", "event_type", "_leg", "_side_rank"]
    legs = materialize(legs.select(*keep, *[f"_{c}" for c in leg_cols]))
    order = [F.col("msg_seq_num"), F.col("_leg"), F.col("inc_code"), F.col("_side_rank")]
    block = F.shiftright(F.col("msg_seq_num"), MESSAGE_BLOCK_BITS)
    legs = blocked_carry(legs, ["maturity", "trade_date"], block, order, {c: f"_{c}" for c in leg_cols})
    out = legs.select(
        "maturity",
        "trade_date",
        "msg_seq_num",
        "symbol",
        "root",
        "inc_code",
        "book_side",
        "ts",
        "event_type",
        *leg_cols,
    )
    return out.na.drop(how="any", subset=leg_cols)


def pair_dislocations(pairs: DataFrame, roots: Iterable[str] = ("DOL", "WDO")) -> DataFrame:
    """Episodes in which one future of a pair could be sold above the price at which the other could be bought.

    ``pairs`` is a pair tape. An episode is a run of consecutive tape rows of
    one (maturity, trade_date) that are dislocated in one direction:
    'sell_first' sells the first root and buys the second, 'sell_second' the
    other way round. An empty ask (0) cannot be bought. Episodes are numbered
    from 1; ``max_gap`` is the largest bid minus ask in one.
    """
    roots = list(roots)
    first, second = (r.lower() for r in roots)

    def way(name: str, sold: str, bought: str):
        gap = F.when(F.col(f"{bought}_ask_price") != 0, F.col(f"{sold}_bid_price") - F.col(f"{bought}_ask_price"))
        return F.struct(F.lit(name).alias("direction"), gap.alias("gap"))

    rows = materialize(pairs.select(
        "maturity", "trade_date", "msg_seq_num", F.array_position(F.array(*map(F.lit, roots)), F.col("root")).alias("leg"), "inc_code",
        F.when(F.col("book_side") == "ask", 0).otherwise(1).alias("side_rank"), "ts",
        F.inline(F.array(way("sell_first", first, second), way("sell_second", second, first))),
    ))
    key, order = ["maturity", "trade_date", "direction"], ["msg_seq_num", "leg", "inc_code", "side_rank"]
    rows = rows.withColumn("open", F.coalesce(F.col("gap") > 0, F.lit(False)))
    block = F.shiftright(F.col("msg_seq_num"), MESSAGE_BLOCK_BITS)
    rows = blocked_carry(rows, key, block, [F.col(c) for c in order], {"before": "open"}, exclusive=True).where("open")
    begins = (~F.coalesce("before", F.lit(False))).cast("int")
    rows = blocked_running(rows, key, order, {"episode": begins}, block_bits=MESSAGE_BLOCK_BITS)
    return rows.groupBy(*key, "episode").agg(
        F.min("msg_seq_num").alias("first_msg"),
        F.max("msg_seq_num").alias("last_msg"),
        F.min_by("ts", F.struct(*order)).alias("start_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.max("gap").alias("max_gap"),
    )
