"""Plain-Python versions of the market operators, written straight from their rules.

They walk each session row by row with no Spark at all, so agreement with
the Spark jobs on whole test tables is evidence that the distributed plans
(windows, as-of unions, the partitioned fold) compute the same thing.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pandas as pd


def utc_day(ts) -> dt.date:
    return pd.Timestamp(ts).tz_convert("UTC").date() if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts).date()


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def records(table) -> list[dict]:
    """Rows of an Arrow table as dicts with Python values; NaN becomes None."""
    return [{k: _none(v) for k, v in r.items()} for r in table.to_pylist()]


def sequenced_events(inc: pd.DataFrame) -> list[dict]:
    """Events with trade_date and i (rank by id within the session)."""
    rows = records(inc)
    by_session = defaultdict(list)
    for r in rows:
        r["trade_date"] = utc_day(r["ts"])
        by_session[(r["symbol"], r["trade_date"])].append(r)
    out = []
    for key, evs in by_session.items():
        evs.sort(key=lambda r: r["id"])
        for i, r in enumerate(evs):
            r["i"] = i
            out.append(r)
    return out


def open_keys(events: list[dict]) -> set:
    return {(r["symbol"], r["trade_date"]) for r in events if r["status"] == "OPEN"}


def replay(inc: pd.DataFrame, snaps: pd.DataFrame) -> list[dict]:
    """Book rows of every open session, per side, after every applied event."""
    events = sequenced_events(inc)
    opened = open_keys(events)
    snap_rows = records(snaps)
    snap_by = defaultdict(list)
    for s in snap_rows:
        snap_by[(s["symbol"], pd.Timestamp(s["ts"]))].append(s)
    sessions = defaultdict(list)
    for r in events:
        k = (r["symbol"], r["trade_date"])
        if k in opened:
            sessions[k].append(r)
    out = []
    for (symbol, day), evs in sessions.items():
        evs.sort(key=lambda r: r["i"])
        for book_side, code_skip in (("bid", "A"), ("ask", "B")):
            book: list = []
            ignored = None
            for r in evs:
                if r["side"] == code_skip:
                    continue
                et = r["event_type"]
                if et not in ("STARTED", "STATUS") and ignored is not None and r["msg_seq_num"] == ignored:
                    continue
                pos = 1 if r["position"] is None else int(r["position"])
                order = (r["price"], r["quantity"], r["broker"], r["order_id"])
                if et == "STARTED":
                    rows = snap_by.get((symbol, pd.Timestamp(r["ts"])))
                    if rows:
                        code = "B" if book_side == "bid" else "A"
                        mine = sorted([s for s in rows if s["side"] == code], key=lambda s: (s["position"], s["msg_seq_num"]))
                        book = []
                        for s in mine:
                            p = 1 if s["position"] is None else s["position"]
                            assert p >= 1
                            while len(book) < p:
                                book.append(None)
                            book[p - 1] = (s["price"], s["quantity"], s["broker"], s["order_id"])
                        ignored = r["msg_seq_num"]
                elif et == "INSERT":
                    assert pos >= 1
                    if pos - 1 < len(book) and book[pos - 1] is not None:
                        book.insert(pos - 1, order)
                    else:
                        while len(book) < pos:
                            book.append(None)
                        book[pos - 1] = order
                elif et == "DELETE":
                    assert pos >= 1
                    if pos - 1 < len(book):
                        del book[pos - 1]
                elif et == "CHANGE":
                    assert pos >= 1
                    while len(book) < pos:
                        book.append(None)
                    book[pos - 1] = order
                elif et == "DELETE_FROM":
                    if pos > 0:
                        del book[:pos]
                elif et == "DELETE_THRU":
                    book = []
                while book and book[-1] is None:
                    book.pop()
                out.append(
                    {
                        "symbol": symbol,
                        "trade_date": day,
                        "book_side": book_side,
                        "inc_code": r["i"],
                        "ts": r["ts"],
                        "msg_seq_num": r["msg_seq_num"],
                        "event_type": et,
                        "orders": list(book),
                    }
                )
    return out


def levels(orders: list, max_levels: int = 100) -> list[tuple]:
    """(price, quantity, broker, level_len) runs of adjacent equal prices."""
    out = []
    k = 0
    n = len(orders)
    while k < n:
        o = orders[k]
        if o is None:
            j = k
            while j < n and orders[j] is None:
                j += 1
            out.append((0.0, 0, 0, 0))
            k = j
            continue
        if o[0] is None:
            out.append((None, o[1], o[2], 1))
            k += 1
            continue
        j = k
        qty = None
        while j < n and orders[j] is not None and orders[j][0] is not None and orders[j][0] == o[0]:
            if orders[j][1] is not None:
                qty = (qty or 0) + orders[j][1]
            j += 1
        same = sum(1 for x in orders if x is not None and x[0] is not None and x[0] == o[0])
        out.append((o[0], qty, o[2], same))
        k = j
    return out[:max_levels]


def quotes(book_rows: list[dict]) -> list[dict]:
    """Top of book at every message end, both sides carried forward."""
    by_session = defaultdict(list)
    for r in book_rows:
        by_session[(r["symbol"], r["trade_date"])].append(r)
    out = []
    for (symbol, day), rows in by_session.items():
        rows.sort(key=lambda r: (pd.Timestamp(r["ts"]), r["inc_code"], 0 if r["book_side"] == "bid" else 1))
        last_code = defaultdict(lambda: -1)
        for r in rows:
            last_code[r["msg_seq_num"]] = max(last_code[r["msg_seq_num"]], r["inc_code"])
        cur = {"bid_price": None, "bid_quantity": None, "ask_price": None, "ask_quantity": None}
        for r in rows:
            lv = levels(r["orders"])
            price, qty = (0.0, 0) if not lv else (lv[0][0], lv[0][1])
            s = r["book_side"]
            if price is not None:
                cur[f"{s}_price"] = price
            if qty is not None:
                cur[f"{s}_quantity"] = qty
            if r["inc_code"] == last_code[r["msg_seq_num"]]:
                out.append(
                    {
                        "symbol": symbol,
                        "trade_date": day,
                        "msg_seq_num": r["msg_seq_num"],
                        "inc_code": r["inc_code"],
                        "book_side": s,
                        "ts": r["ts"],
                        "event": r["event_type"],
                        **cur,
                    }
                )
    return out


def sided_trades(trades: pd.DataFrame, quote_rows: list[dict], strict: bool = False) -> list[dict]:
    """Aggressor side of eligible trades from the quote prevailing before their message."""
    by_session = defaultdict(list)
    for q in quote_rows:
        by_session[(q["symbol"], q["trade_date"])].append(q)
    lookup = {}
    for key, rows in by_session.items():
        rows.sort(key=lambda r: (pd.Timestamp(r["ts"]), r["inc_code"], 0 if r["book_side"] == "bid" else 1))
        first, last = {}, {}
        order = []
        for r in rows:
            if r["msg_seq_num"] not in first:
                first[r["msg_seq_num"]] = r
                order.append(r["msg_seq_num"])
            last[r["msg_seq_num"]] = r
        lagged = {}
        prev = None
        for m in order:
            lagged[m] = (prev["bid_price"], prev["ask_price"]) if prev is not None else (None, None)
            prev = first[m]
        msgs = sorted(first)
        lookup[key] = (msgs, lagged, last)
    out = []
    for t in records(trades):
        if t["crossed"]:
            continue
        t["deleted"] = False
        if any(t[c] is None for c in ("ts", "symbol", "trade_id", "msg_seq_num", "price", "quantity", "buyer", "seller", "crossed")):
            continue
        day = utc_day(t["ts"])
        found = lookup.get((t["symbol"], day))
        bid = ask = None
        if found:
            msgs, lagged, last = found
            m = t["msg_seq_num"]
            cands = [x for x in msgs if (x < m if strict else x <= m)]
            if cands:
                q = cands[-1]
                if strict:
                    bid, ask = last[q]["bid_price"], last[q]["ask_price"]
                else:
                    bid, ask = lagged[q]
        if bid is None or ask is None:
            continue
        side = 1 if t["price"] <= bid else (0 if t["price"] >= ask else 2)
        out.append({**t, "trade_date": day, "bid": bid, "ask": ask, "side": side})
    return out


def aggregated_trades(sided: list[dict], packet: int = 17) -> list[dict]:
    """Chains of split executions, one row per chain."""
    groups = defaultdict(list)
    for t in sided:
        groups[(t["symbol"], t["trade_date"], t["msg_seq_num"])].append(t)
    per_session = defaultdict(list)
    for (symbol, day, m), fills in groups.items():
        fills.sort(key=lambda t: t["trade_id"])
        per_session[(symbol, day)].append((m, fills))
    out = []
    for (symbol, day), msgs in per_session.items():
        msgs.sort(key=lambda x: x[0])
        chain = []
        for idx, (m, fills) in enumerate(msgs):
            chain.append(fills)
            cont = False
            if idx + 1 < len(msgs):
                nxt = msgs[idx + 1][1][-1]
                last = fills[-1]
                cont = (
                    len(fills) == packet
                    and pd.Timestamp(nxt["ts"]) == pd.Timestamp(last["ts"])
                    and (nxt["buyer"] == last["buyer"] or nxt["seller"] == last["seller"])
                )
            if not cont:
                last = chain[-1][-1]
                out.append(
                    {
                        "symbol": symbol,
                        "trade_date": day,
                        "msg_seq_num": m,
                        "trade_id": last["trade_id"],
                        "price": last["price"],
                        "quantity": sum(f["quantity"] for g in chain for f in g),
                        "buyer": last["buyer"],
                        "seller": last["seller"],
                        "side": last["side"],
                        "first_price": chain[0][0]["price"],
                        "fills": sum(len(g) for g in chain),
                    }
                )
                chain = []
    return out
