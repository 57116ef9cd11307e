"""Wide book files: hand-made files read back, and whole tables against a plain walk."""

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq

from booklake.sources.flat import read_flat_layout, read_wide_files


def _write(folder, book, field, side, columns):
    index = pd.to_datetime(["2025-03-03 12:00:00", "2025-03-03 12:00:01"][: len(next(iter(columns.values())))], utc=True)
    os.makedirs(f"{folder}/{book}/2025-03", exist_ok=True)
    pd.DataFrame(columns, index=index).to_parquet(f"{folder}/{book}/2025-03/ABCD3-{field}-{side}-2025-03-03.parquet", coerce_timestamps="us")


def test_files_are_read_back_whole(spark, scratch):
    orders = {
        "price": {"bid_0": [10.0, 10.0], "bid_1": [0.0, 9.0], "bid_2": [9.5, 0.0]},
        "quantity": {"bid_0": [5.0, 5.0], "bid_1": [0.0, 3.0], "bid_2": [7.0, 0.0]},
        "broker": {"bid_0": [1.0, 1.0], "bid_1": [0.0, 2.0], "bid_2": [3.0, 0.0]},
        "order_id": {"bid_0": [101.0, 101.0], "bid_1": [0.0, 102.0], "bid_2": [103.0, 0.0]},
        "inc_code": {"0": [4.0, 6.0]},
    }
    for field, columns in orders.items():
        _write(scratch, "order_book", field, "bid", columns)
    levels = {
        "price": {"bid_0": [10.0, 10.0], "bid_1": [0.0, 9.0], "bid_2": [9.5, 0.0]},
        "quantity": {"bid_0": [5.0, 5.0], "bid_1": [0.0, 3.0], "bid_2": [7.0, 0.0]},
        "broker": {"bid_0": [1.0, 1.0], "bid_1": [0.0, 2.0], "bid_2": [3.0, 0.0]},
        "level_len": {"bid_0": [1.0, 1.0], "bid_1": [1.0, 1.0], "bid_2": [1.0, 1.0]},
    }
    for field, columns in levels.items():
        _write(scratch, "level_book", field, "bid", columns)
    _write(scratch, "order_book", "price", "ask", {"ask_0": [11.0], "ask_1": [0.0]})

    rows = read_flat_layout(read_wide_files(spark, scratch)).orderBy("book_side", "row").collect()
    ask, first, second = rows
    assert (first.symbol, first.trade_date, first.book_side, first.inc_code, second.inc_code) == ("ABCD3", dt.date(2025, 3, 3), "bid", 4, 6)
    assert [o and tuple(o) for o in first.orders] == [(10.0, 5, 1, 101), None, (9.5, 7, 3, 103)]
    assert [tuple(o) for o in second.orders] == [(10.0, 5, 1, 101), (9.0, 3, 2, 102)]
    assert [tuple(o) for o in first.levels] == [(10.0, 5, 1, 1), (0.0, 0, 0, 0), (9.5, 7, 3, 1)]
    assert [tuple(o) for o in second.levels] == [(10.0, 5, 1, 1), (9.0, 3, 2, 1)]
    assert [tuple(o) for o in ask.orders] == [(11.0, None, None, None)] and ask.levels is None and ask.inc_code is None


def _walk(rows):
    files = defaultdict(dict)
    for r in rows:
        book = r["path"].split("/")[3]
        symbol, field, side, day = os.path.basename(r["path"]).removesuffix(".parquet").split("-", 3)
        files[symbol, dt.date.fromisoformat(day), side, r["row"]][book, field] = r["cells"]
    out = {}
    for key, held in files.items():
        books = []
        for book, fields in (("order_book", ("price", "quantity", "broker", "order_id")), ("level_book", ("price", "quantity", "broker", "level_len"))):
            own = [held.get((book, f)) for f in fields]
            if all(o is None for o in own):
                books.append(None)
                continue
            slots = []
            for k in range(max(len(o) for o in own if o is not None)):
                p, q, b, x = (None if o is None or k >= len(o) else o[k] for o in own)
                filled = p != 0 if p is not None else bool(q or b)
                empty = None if book == "order_book" else (0.0, 0, 0, 0)
                slots.append((p, *(None if v is None else int(v) for v in (q, b, x))) if filled else empty)
            while slots and slots[-1] in (None, (0.0, 0, 0, 0)):
                slots.pop()
            books.append(slots)
        code = held.get(("order_book", "inc_code"))
        out[key] = (None if code is None else int(code[0]), *books)
    return out


def test_whole_tables_equal_a_walk(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_dir, folder, "wide_books.parquet")
        if not os.path.exists(path):
            continue
        want = _walk(pq.read_table(path).to_pylist())
        plain = lambda slots: None if slots is None else [s and tuple(s) for s in slots]
        rows = read_flat_layout(spark.read.parquet(path)).collect()
        got = {(r.symbol, r.trade_date, r.book_side, r.row): (r.inc_code, plain(r.orders), plain(r.levels)) for r in rows}
        assert len(got) == len(rows) and got == want
