import random

from pyspark.sql import functions as F

from booklake.operators.orders import order_histories, resting_orders
from booklake.operators.replay import Replay, build_order_book
from booklake.operators.stays import order_stays
from booklake.sources.schemas import INCREMENTALS, SNAPSHOTS
from tests.test_random_feeds import _feed


def test_histories_equal_a_state_machine(spark):
    """Invented reports, some of them twice, with equal times and impossible steps."""
    rng = random.Random(3)
    states = ["NEW", "PARTIALLY_FILLED", "REPLACED", "FILLED", "CANCELED", "REJECTED", "filled"]
    reports = [(i, rng.randint(0, 40), "ABCD1", 7, rng.randint(0, 25), "BUY", rng.choice(states)) for i in rng.sample(range(999), 150)]
    want, paths = {}, {}
    for mirror_id, ts, _, _, order, _, state in sorted(reports, key=lambda r: (r[1], r[0])):
        path, wrong = paths.setdefault(order, ([], []))
        if path and (state == "NEW" or path[-1] in ("FILLED", "CANCELED", "REJECTED")):
            wrong.append(mirror_id)
        path.append(state)
    want = {order: (path, len(path), len(wrong), wrong[0] if wrong else None) for order, (path, wrong) in paths.items()}
    table = spark.createDataFrame(reports + reports[:40], "mirror_id long, ts long, symbol string, account_id long, order_id long, side string, ord_status string")
    assert {r.order_id: (r.path, r.reports, r.impossible, r.first_impossible) for r in order_histories(table).collect()} == want


def test_resting_orders_of_whole_cut_and_stored_books(spark):
    """Made-up feeds: a replay in one go, one in short parts and shuffled book rows give what a walk over the books gives."""
    events, snaps = _feed(5)
    feed = spark.createDataFrame(events, INCREMENTALS), spark.createDataFrame(snaps, SNAPSHOTS)
    books = build_order_book(*feed)
    sides, want = {}, {}
    for b in books.orderBy("inc_code").collect():
        sides.setdefault((b.symbol, b.trade_date, b.book_side), []).append(b)
    for key, rows in sides.items():
        for b, after in zip(rows, [*rows[1:], None]):
            for order in {o.order_id for o in b.orders if o and o.order_id is not None}:
                slot = next(n for n, o in enumerate(b.orders, 1) if o and o.order_id == order)
                first, _, _, _, states, best = want.get((*key, order), ((b.inc_code, b.ts), 0, 0, 0, 0, slot))
                left = (after.inc_code, after.ts) if after else (None, None)
                want[(*key, order)] = (first, b.inc_code, *left, states + 1, min(best, slot))
    assert want
    for given in (Replay(*feed), Replay(*feed, long_session=7), books.repartition(3, F.rand(1))):
        rows = resting_orders(given).collect()
        got = {(r.symbol, r.trade_date, r.book_side, r.order_id): ((r.first_i, r.first_ts), r.last_i, r.left_i, r.left_ts, r.states, r.best_slot) for r in rows}
        assert got == want and len(rows) == len(want)


def test_an_order_leaves_a_batch_as_one_row(spark):
    """An invented order that rests for 50 events gives one row, beside the one that starts the side."""
    book = "'A', DATE'2025-02-03', 'bid', id, timestamp_seconds(id), id, 'STATUS', array(struct(1D, 2L, 3, 4L))"
    names = ["symbol", "trade_date", "book_side", "inc_code", "ts", "msg_seq_num", "event_type"]
    rows = spark.range(50).selectExpr(f"inline(array(struct({book})))").toDF(*names, "orders")
    rows = rows.withColumn("orders", F.col("orders").cast("array<struct<price:double,quantity:bigint,broker:int,order_id:bigint>>"))
    (batch,) = rows.orderBy("inc_code").toArrow().combine_chunks().to_batches()
    assert [(r["order_id"], r["states"], r["last_i"], r["left_i"]) for r in order_stays(batch).to_pylist()] == [(4, 50, 49, None), (None, None, None, None)]
