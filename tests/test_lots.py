"""Matched lots against a plain queue of open lots."""

import datetime as dt
import random
from collections import deque

from booklake.operators.lots import fifo_lots

SCHEMA = "exec_id long, timestamp timestamp, symbol string, account_id long, side string, price double, quantity long, exec_type string"


def queue_lots(rows):
    """Walk the executions in order; each closes the oldest open lots of the other side first."""
    out, queues = [], {}
    for exec_id, _, symbol, account, side, price, left, kind in sorted(rows, key=lambda r: (r[1], r[0])):
        if kind != "TRADE" or side not in ("BUY", "SELL") or left <= 0:
            continue
        lots = queues.setdefault((account, symbol), deque())
        while left and lots and lots[0][1] != side:
            lot = lots[0]
            n = min(left, lot[3])
            gain = n * (price - lot[2]) * (1 if lot[1] == "BUY" else -1)
            out.append((account, symbol, lot[0], exec_id, lot[1], n, None if gain != gain else round(gain, 6)))
            left, lot[3] = left - n, lot[3] - n
            if not lot[3]:
                lots.popleft()
        if left:
            lots.append([exec_id, side, price, left])
    return out + [(*key, lot[0], None, lot[1], lot[3], None) for key, lots in queues.items() for lot in lots]


def test_lots_equal_the_queue(spark):
    """Invented executions: a busy account that changes sides often, equal times, odd kinds, and prices that are no number."""
    rng = random.Random(4)
    start = dt.datetime(2025, 3, 3, 12, tzinfo=dt.timezone.utc)
    rows = [
        (i, start + dt.timedelta(seconds=rng.randint(0, 900)), rng.choice(["WDOJ25", "ABCD1"]), rng.choice([7, 7, 7, 8, 9]),
         rng.choice(["BUY", "SELL", "BUY", "SELL", "buy"]), rng.choice([10.0, 10.5, 11.25, float("nan")]), rng.randint(0, 9), rng.choice(["TRADE"] * 9 + ["TRADE_CANCEL"]))
        for i in rng.sample(range(10_000), 700)
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    want = sorted(map(repr, queue_lots(rows)))
    for bits in ((33, 20), (26, 3)):  # also with many small blocks
        got = [(*r[:6], None if r.profit is None else round(r.profit, 6)) for r in fifo_lots(table, *bits).collect()]
        assert sorted(map(repr, got)) == want
    assert fifo_lots(table.limit(0)).count() == 0
