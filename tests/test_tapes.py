"""Tapes filled block by block equal the same fill done with one window per session."""

import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from booklake.operators import tapes
from booklake.plans import jobs


def _window_tape(level_book, events):
    ev = events.select(
        "symbol", "trade_date", F.col("i").alias("inc_code"), "id", "side", "status", "position",
        F.when(F.isnan("price"), None).otherwise(F.col("price")).alias("price"), "quantity", "broker", "order_id",
    )

    def top(side, field):
        zero = F.lit(0.0) if field == "price" else F.lit(0).cast("long")
        value = F.when(F.size("levels") == 0, zero).otherwise(F.get(F.col("levels"), 0)[field])
        return F.when(F.col("book_side") == side, value)

    rows = level_book.select(
        "symbol", "trade_date", "inc_code", "book_side", "ts", "msg_seq_num", "event_type",
        *[top(s, f).alias(f"_{s}_{f}") for s in ("bid", "ask") for f in ("price", "quantity")],
    ).join(ev, ["symbol", "trade_date", "inc_code"])
    rank = F.when(F.col("book_side") == "ask", 0).otherwise(1)
    w = Window.partitionBy("symbol", "trade_date").orderBy("inc_code", rank).rowsBetween(Window.unboundedPreceding, 0)
    for c in tapes.TOP_COLUMNS:
        rows = rows.withColumn(c, F.last(f"_{c}", ignorenulls=True).over(w))
    for c in tapes.FILLED_EVENT_COLUMNS:
        rows = rows.withColumn(c, F.last(c, ignorenulls=True).over(w))
    rows = rows.withColumn("root", F.substring("symbol", 1, 3))
    return rows.na.drop(how="any", subset=[*tapes.FILLED_EVENT_COLUMNS, *tapes.TOP_COLUMNS])


def test_book_tape_matches_session_window(spark, data_dir):
    m = jobs.Market(spark, os.path.join(data_dir, "odd"))
    got = tapes.book_tape(m.level_book, m.sequenced)
    want = _window_tape(m.level_book, m.sequenced).select(*got.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    first = got.where("event_type = 'STARTED'").select("book_side").distinct().collect()
    assert first, "tapes carry STARTED rows"


def test_pair_dislocations(spark):
    def row(msg, side, dol, wdo):
        return ("H25", "2025-02-03", msg, "DOL", msg, side, f"2025-02-03 12:00:{msg:02d}", *map(float, (*dol, *wdo)))

    # bid and ask of the first future, then of the second
    rows = [
        row(1, "bid", (10, 11), (10, 11)),
        row(2, "ask", (13, 14), (10, 11)),
        row(2, "bid", (15, 16), (10, 11)),
        row(3, "bid", (15, 16), (10, 0)),
        row(4, "bid", (15, 16), (10, 12)),
        row(70000, "bid", (15, 16), (10, 13)),
        row(70001, "bid", (5, 6), (10, 13)),
    ]
    tape = spark.createDataFrame(rows, "maturity string, trade_date string, msg_seq_num long, root string, inc_code long, book_side string, ts string, "
                                 "dol_bid_price double, dol_ask_price double, wdo_bid_price double, wdo_ask_price double")
    found = tapes.pair_dislocations(tape).select("direction", "episode", "first_msg", "last_msg", "rows", "max_gap").collect()
    assert sorted(map(tuple, found)) == [
        ("sell_first", 1, 2, 2, 2, 4.0),
        ("sell_first", 2, 4, 70000, 2, 3.0),
        ("sell_second", 1, 70001, 70001, 1, 4.0),
    ]
    assert tapes.pair_dislocations(tape.limit(0)).count() == 0
