"""A hand-worked session: snapshot, events, books, levels, quotes, sides and split executions.

All rows are made up for the test. One session, DOLG20 on 2020-01-10; t is
seconds after 12:00:00 UTC and id equals the event ordinal.
"""

import datetime as dt

import pytest

from booklake.operators import events as EV
from booklake.operators import levels as LV
from booklake.operators import quotes as QU
from booklake.operators import replay as RP
from booklake.operators import trades as TR
from booklake.sources.schemas import INCREMENTALS, SNAPSHOTS, TRADES

DAY = dt.date(2020, 1, 10)
T0 = dt.datetime(2020, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(t):
    return T0 + dt.timedelta(seconds=t)


SNAPSHOT = [
    (at(0), "DOLG20", 100, "B", 1, 4100.0, 10, 3, 901),
    (at(0), "DOLG20", 100, "B", 2, 4099.5, 5, 8, 902),
    (at(0), "DOLG20", 100, "A", 1, 4101.0, 20, 72, 903),
]

# id, t, message, event_type, side, position, price, quantity, broker, order_id, status
EVENTS = [
    (0, 0, 100, "STARTED", None, None, None, None, None, None, None),
    (1, 0, 100, "INSERT", "B", 1, 4100.0, 10, 3, 901, None),
    (2, 1, 101, "STATUS", None, None, None, None, None, None, "OPEN"),
    (3, 2, 102, "INSERT", "B", 2, 4100.0, 15, 16, 904, None),
    (4, 2, 102, "INSERT", "A", 1, 4100.5, 5, 8, 905, None),
    (5, 4, 104, "DELETE", "A", 1, None, None, None, 905, None),
    (6, 6, 106, "CHANGE", "B", 1, 4100.0, 5, 3, 901, None),
    (7, 8, 108, "DELETE_FROM", "B", 2, None, None, None, None, None),
    (8, 10, 110, "DELETE_THRU", "A", None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def feed(spark):
    inc = spark.createDataFrame(
        [
            (i, at(t), "DOLG20", m, et, side, pos, price, qty, broker, oid, None, status)
            for i, t, m, et, side, pos, price, qty, broker, oid, status in EVENTS
        ],
        INCREMENTALS,
    )
    snaps = spark.createDataFrame(SNAPSHOT, SNAPSHOTS)
    return inc, snaps


def _book(orders):
    return [None if o is None else (o["price"], o["quantity"]) for o in orders]


def test_order_book_rows(feed):
    inc, snaps = feed
    rows = RP.build_order_book(inc, snaps).collect()
    got = {(r["book_side"], r["inc_code"]): _book(r["orders"]) for r in rows}
    assert got == {
        ("bid", 0): [(4100.0, 10), (4099.5, 5)],
        ("ask", 0): [(4101.0, 20)],
        ("bid", 2): [(4100.0, 10), (4099.5, 5)],
        ("ask", 2): [(4101.0, 20)],
        ("bid", 3): [(4100.0, 10), (4100.0, 15), (4099.5, 5)],
        ("ask", 4): [(4100.5, 5), (4101.0, 20)],
        ("ask", 5): [(4101.0, 20)],
        ("bid", 6): [(4100.0, 5), (4100.0, 15), (4099.5, 5)],
        ("bid", 7): [(4099.5, 5)],
        ("ask", 8): [],
    }


def test_skipped_event_is_the_insert_in_the_snapshot_message(feed):
    inc, snaps = feed
    events = EV.prepared_events(inc)
    skipped = RP.skipped_events(events, RP.build_order_book(inc, snaps)).collect()
    assert [(r["i"], r["msg_seq_num"], r["event_type"]) for r in skipped] == [(1, 100, "INSERT")]


def test_levels_merge_adjacent_equal_prices(feed):
    inc, snaps = feed
    levels = LV.build_level_book(RP.build_order_book(inc, snaps))
    row = levels.where("book_side = 'bid' AND inc_code = 3").first()
    assert [tuple(x) for x in row["levels"]] == [(4100.0, 25, 3, 2), (4099.5, 5, 8, 1)]


def test_order_id_codes(feed):
    inc, _ = feed
    rows = EV.encode_order_ids(EV.prepared_events(inc)).orderBy("i").collect()
    assert [r["code"] for r in rows] == [0, 1, 0, 2, 3, 3, 1, 0, 0]


def test_quotes_at_message_ends(feed):
    inc, snaps = feed
    q = QU.quotes(LV.build_level_book(RP.build_order_book(inc, snaps)))
    got = [
        (r["msg_seq_num"], r["inc_code"], r["book_side"], r["bid_price"], r["bid_quantity"], r["ask_price"], r["ask_quantity"])
        for r in q.orderBy("ts", "inc_code", F_side_rank()).collect()
    ]
    assert got == [
        (100, 0, "bid", 4100.0, 10, None, None),
        (100, 0, "ask", 4100.0, 10, 4101.0, 20),
        (101, 2, "bid", 4100.0, 10, 4101.0, 20),
        (101, 2, "ask", 4100.0, 10, 4101.0, 20),
        (102, 4, "ask", 4100.0, 25, 4100.5, 5),
        (104, 5, "ask", 4100.0, 25, 4101.0, 20),
        (106, 6, "bid", 4100.0, 20, 4101.0, 20),
        (108, 7, "bid", 4099.5, 5, 4101.0, 20),
        (110, 8, "ask", 4099.5, 5, 0.0, 0),
    ]


def F_side_rank():
    from pyspark.sql import functions as F

    return F.when(F.col("book_side") == "bid", 0).otherwise(1)


def _trades(spark):
    rows = [
        (1, 101, 4101.0, False),
        (2, 104, 4100.5, False),
        (3, 105, 4100.5, False),
        (4, 106, 4100.0, False),
        (5, 107, 4100.5, True),
        (6, 108, 4100.5, False),
    ]
    return spark.createDataFrame(
        [(at(m - 100), "DOLG20", tid, m, price, 5, 3, 8, crossed, None) for tid, m, price, crossed in rows], TRADES
    )


@pytest.mark.parametrize("strict,expected", [(False, {2: 0, 3: 0, 4: 1, 6: 2}), (True, {1: 0, 2: 0, 3: 2, 4: 1, 6: 2})])
def test_sided_trades(spark, feed, strict, expected):
    inc, snaps = feed
    q = QU.quotes(LV.build_level_book(RP.build_order_book(inc, snaps)))
    sided = TR.sided_trades(_trades(spark), q, strict=strict).collect()
    assert {r["trade_id"]: r["side"] for r in sided} == expected
    assert all(r["deleted"] is False for r in sided)


def test_split_executions_rejoin(spark):
    from pyspark.sql import types as T

    def fills(m, n, t, buyer, seller, first_id):
        return [
            ("DOLG20", DAY, first_id + k, at(t), m, 4100.0 + (0.5 if k == 0 else 0.0), 1, buyer, seller, False, False, 0.0, 0.0, 0)
            for k in range(n)
        ]

    rows = (
        fills(200, 17, 20, 3, 8, 1000)
        + fills(201, 17, 20, 3, 9, 2000)
        + fills(202, 3, 20, 4, 9, 3000)
        + fills(203, 17, 21, 3, 8, 4000)
        + fills(204, 18, 22, 3, 8, 5000)
        + fills(205, 17, 22, 3, 8, 6000)
    )
    schema = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("trade_date", T.DateType()),
            T.StructField("trade_id", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("msg_seq_num", T.LongType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("quantity", T.LongType()),
            T.StructField("buyer", T.IntegerType()),
            T.StructField("seller", T.IntegerType()),
            T.StructField("crossed", T.BooleanType()),
            T.StructField("deleted", T.BooleanType()),
            T.StructField("bid", T.DoubleType()),
            T.StructField("ask", T.DoubleType()),
            T.StructField("side", T.IntegerType()),
        ]
    )
    out = TR.aggregated_trades(spark.createDataFrame(rows, schema)).orderBy("msg_seq_num").collect()
    assert [(r["msg_seq_num"], r["quantity"], r["fills"], r["first_price"]) for r in out] == [
        (202, 37, 37, 4100.5),
        (203, 17, 17, 4100.5),
        (204, 18, 18, 4100.5),
        (205, 17, 17, 4100.5),
    ]
    assert sum(r["quantity"] for r in out) == len(rows)


def test_fold_splits_output_batches_without_changing_rows(feed):
    import pyarrow as pa

    from booklake.operators import bookfold

    inc, snaps = feed
    rows = RP.replay_input(EV.normalize_events(inc), snaps).toArrow()
    batches = rows.to_batches()
    whole = pa.Table.from_batches(list(bookfold.fold_batches(iter(batches))))
    small = list(bookfold.fold_batches(iter(batches), max_slots=2))
    assert len(small) > 1
    assert pa.Table.from_batches(small).to_pylist() == whole.to_pylist()
