"""Random feeds full of edge cases: the replay and quotes against the plain-Python walk.

Every row here is made up for the test: random sessions with resets,
one-sided and repeated snapshot positions, NULL and out-of-range positions,
odd side codes, repeated ids and messages shared by many events.
"""

import datetime as dt
import random
from collections import Counter

import pyarrow as pa

from booklake.operators.levels import build_level_book
from booklake.operators.quotes import quotes
from booklake.operators.replay import build_order_book
from booklake.sources.schemas import INCREMENTALS, SNAPSHOTS
from tests import bruteforce as BF

TYPES = ["INSERT"] * 6 + ["DELETE"] * 3 + ["CHANGE"] * 2 + ["DELETE_FROM", "DELETE_THRU", "STATUS", "STARTED", "TRADE_REPORT"]


def _feed(seed: int):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 2, 3, 12, tzinfo=dt.timezone.utc)
    events, snaps = [], []
    next_id = 1
    for s in range(12):
        symbol = f"SYM{s % 4}"
        day = base + dt.timedelta(days=s // 4)
        msg = 100
        t = 0
        for _ in range(rnd.randint(5, 60)):
            if rnd.random() < 0.5:
                msg += 1
                t += rnd.choice([0, 1, 1, 2])
            et = rnd.choice(TYPES)
            ts = day + dt.timedelta(seconds=t)
            side = rnd.choice(["B", "A", None, "b", " ", "X"]) if et not in ("STARTED", "STATUS") else None
            pos = rnd.choice([None, 1, 1, 2, 3, 5, 9]) if et != "DELETE_FROM" else rnd.choice([None, 0, 1, 2, 4])
            price = rnd.choice([None, 10.0, 10.5, 11.0, 9.5, 10.0])
            status = rnd.choice(["OPEN", "open", "PAUSE"]) if et == "STATUS" else None
            row = (next_id, ts, symbol, msg, et, side, pos, price, rnd.choice([None, 5, 10]), rnd.choice([None, 0, 3]), next_id * 7, None, status)
            events.append(row)
            if rnd.random() < 0.05:
                events.append(row)
            next_id += 1
            if et == "STARTED" and rnd.random() < 0.8:
                for snap_side in rnd.choice([["B", "A"], ["B"], ["A"]]):
                    for p in range(1, rnd.randint(1, 5)):
                        snaps.append((ts, symbol, msg, snap_side, p, 10.0 + p * (0.5 if snap_side == "A" else -0.5), 10, p, p))
                        if rnd.random() < 0.2:
                            snaps.append((ts, symbol, msg - 1, snap_side, p, 99.0, 1, p, p))
    return events, snaps


def test_random_feeds_match_walk(spark):
    for seed in range(3):
        events, snaps = _feed(seed)
        inc_df = spark.createDataFrame(events, INCREMENTALS)
        snap_df = spark.createDataFrame(snaps, SNAPSHOTS)
        inc_tbl = pa.Table.from_pylist([dict(zip(INCREMENTALS.fieldNames(), r)) for r in events])
        snap_tbl = pa.Table.from_pylist([dict(zip(SNAPSHOTS.fieldNames(), r)) for r in snaps])
        want_books = BF.replay(inc_tbl, snap_tbl)
        books = build_order_book(inc_df, snap_df)
        got = Counter(
            (r["symbol"], r["trade_date"], r["book_side"], r["inc_code"], r["event_type"],
             repr([None if o is None else (o["price"], o["quantity"], o["broker"], o["order_id"]) for o in r["orders"]]))
            for r in books.collect()
        )
        want = Counter(
            (b["symbol"], b["trade_date"], b["book_side"], b["inc_code"], b["event_type"], repr(b["orders"])) for b in want_books
        )
        assert want and got == want, f"seed {seed}"
        cols = ["symbol", "trade_date", "msg_seq_num", "inc_code", "book_side", "bid_price", "bid_quantity", "ask_price", "ask_quantity"]
        got_q = Counter(tuple(r[c] for c in cols) for r in quotes(build_level_book(books)).collect())
        want_q = Counter(tuple(r[c] for c in cols) for r in BF.quotes(want_books))
        assert got_q == want_q, f"seed {seed}"
