"""The Spark market jobs against plain-Python walks of the same whole tables."""

import datetime as dt
import os
from bisect import bisect_right
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from booklake.plans import jobs
from tests import bruteforce as BF


def _day(v):
    return v if not hasattr(v, "date") or type(v).__name__ == "date" else v.date()


def _orders(arr):
    if arr is None:
        return None
    return [None if o is None else (o["price"], o["quantity"], o["broker"], o["order_id"]) for o in arr]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    inc = pq.read_table(os.path.join(root, "incrementals.parquet"))
    snaps = pq.read_table(os.path.join(root, "snapshots.parquet"))
    trades = pq.read_table(os.path.join(root, "trades.parquet"))
    books = BF.replay(inc, snaps)
    q = BF.quotes(books)
    return root, trades, books, q


@pytest.mark.parametrize("long_session", [1 << 17, 40])
def test_order_book_matches_walk(spark, tables, long_session):
    root, _, books, _ = tables
    from booklake.operators.replay import build_order_book
    from booklake.sources.tables import Sources

    s = Sources(spark, root)
    got = Counter(
        (r["symbol"], r["trade_date"], r["book_side"], r["inc_code"], r["msg_seq_num"], r["event_type"], repr(_orders(r["orders"])))
        for r in build_order_book(s.incrementals, s.snapshots, long_session).collect()
    )
    want = Counter(
        (b["symbol"], b["trade_date"], b["book_side"], b["inc_code"], b["msg_seq_num"], b["event_type"], repr(b["orders"]))
        for b in books
    )
    assert got == want


def test_level_book_matches_walk(spark, tables):
    root, _, books, _ = tables
    got = {
        (r["symbol"], r["trade_date"], r["book_side"], r["inc_code"]): [tuple(x) for x in r["levels"]]
        for r in jobs.Market(spark, root).level_book.collect()
    }
    want = {(b["symbol"], b["trade_date"], b["book_side"], b["inc_code"]): BF.levels(b["orders"]) for b in books}
    assert got == want


def test_quotes_match_walk(spark, tables):
    root, _, _, q = tables
    cols = ["symbol", "trade_date", "msg_seq_num", "inc_code", "book_side", "event", "bid_price", "bid_quantity", "ask_price", "ask_quantity"]
    got = Counter(tuple(r[c] for c in cols) for r in jobs.quotes(spark, root).collect())
    want = Counter(tuple(r[c] for c in cols) for r in q)
    assert got == want


def test_quotes_of_chosen_sessions(spark, tables):
    root, _, books, q = tables
    symbol, day = sorted((b["symbol"], b["trade_date"]) for b in books)[len(books) // 2]
    got = Counter((r["symbol"], r["trade_date"], r["inc_code"], r["book_side"], r["bid_price"], r["ask_price"])
                  for r in jobs.quotes(spark, root, symbols=[symbol], start=day, end=day).collect())
    want = Counter((r["symbol"], r["trade_date"], r["inc_code"], r["book_side"], r["bid_price"], r["ask_price"])
                   for r in q if (r["symbol"], r["trade_date"]) == (symbol, day))
    assert got == want


@pytest.mark.parametrize("strict", [False, True])
def test_sided_trades_match_walk(spark, tables, strict):
    root, trades, _, q = tables
    cols = ["symbol", "trade_date", "trade_id", "msg_seq_num", "price", "quantity", "buyer", "seller", "bid", "ask", "side"]
    got = Counter(tuple(r[c] for c in cols) for r in jobs.sided_trades(spark, root, strict=strict).collect())
    want = Counter(tuple(r[c] for c in cols) for r in BF.sided_trades(trades, q, strict=strict))
    assert got == want


def test_aggregated_trades_match_walk(spark, tables):
    root, trades, _, q = tables
    cols = ["symbol", "trade_date", "msg_seq_num", "trade_id", "price", "quantity", "buyer", "seller", "side", "first_price", "fills"]
    got = Counter(tuple(r[c] for c in cols) for r in jobs.aggregated_trades(spark, root).collect())
    want = Counter(tuple(r[c] for c in cols) for r in BF.aggregated_trades(BF.sided_trades(trades, q)))
    assert got == want


def _levels_by_key(books):
    return {(b["symbol"], b["trade_date"], b["book_side"], b["inc_code"]): BF.levels(b["orders"]) for b in books}


def test_integrity_checks_match_walk(spark, tables):
    root, _, books, q = tables
    lv = _levels_by_key(books)
    want_spread = Counter(
        (r["symbol"], r["trade_date"], r["book_side"], r["inc_code"])
        for r in q
        if r["ask_price"] is not None and r["bid_price"] is not None and r["ask_price"] != 0 and r["ask_price"] - r["bid_price"] <= 0
    )
    got_spread = Counter((r["symbol"], r["trade_date"], r["book_side"], r["inc_code"]) for r in jobs.check_spread(spark, root).collect())
    assert got_spread == want_spread

    def misordered(side, levels):
        prices = []
        for p, *_ in levels:
            if p == 0.0:
                break
            if p is not None:
                prices.append(p)
        pairs = zip(prices, prices[1:])
        return any(b > a for a, b in pairs) if side == "bid" else any(b < a for a, b in pairs)

    def holed(levels):
        prices = [p for p, *_ in levels]
        if 0.0 not in prices:
            return False
        return any(p is not None and p != 0.0 for p in prices[prices.index(0.0) + 1 :])

    want_order = {k for k, levels in lv.items() if misordered(k[2], levels)}
    want_holes = {k for k, levels in lv.items() if holed(levels)}
    def key(r):
        return (r["symbol"], r["trade_date"], r["book_side"], r["inc_code"])

    assert {key(r) for r in jobs.check_price_order(spark, root).collect()} == want_order
    assert {key(r) for r in jobs.check_book_holes(spark, root).collect()} == want_holes


def test_message_ends_and_previous_quote_match_walk(spark, tables):
    root, _, books, q = tables
    last = {}
    for b in books:
        k = (b["symbol"], b["trade_date"], b["msg_seq_num"])
        last[k] = max(last.get(k, -1), b["inc_code"])
    want = Counter(
        (b["symbol"], b["trade_date"], b["book_side"], b["inc_code"], b["msg_seq_num"])
        for b in books
        if b["inc_code"] == last[(b["symbol"], b["trade_date"], b["msg_seq_num"])]
    )
    cols = ["symbol", "trade_date", "book_side", "inc_code", "msg_seq_num"]
    assert Counter(tuple(r[c] for c in cols) for r in jobs.message_ends(spark, root).collect()) == want

    sessions = {}
    for r in q:
        sessions.setdefault((r["symbol"], r["trade_date"]), []).append(r)
    want_prev = set()
    for (symbol, day), rows in sessions.items():
        rows.sort(key=lambda r: (r["ts"], r["inc_code"], 0 if r["book_side"] == "bid" else 1))
        seen, prev = set(), None
        for r in rows:
            if r["msg_seq_num"] in seen:
                continue
            seen.add(r["msg_seq_num"])
            want_prev.add((symbol, day, r["msg_seq_num"], prev["bid_price"] if prev else None, prev["ask_price"] if prev else None))
            prev = r
    got_prev = {tuple(r) for r in jobs.previous_quote(spark, root).select("symbol", "trade_date", "msg_seq_num", "prev_bid", "prev_ask").collect()}
    assert got_prev == want_prev


def test_skipped_events_match_walk(spark, tables):
    root, _, books, _ = tables
    emitted = {(b["symbol"], b["trade_date"], b["inc_code"]) for b in books}
    inc = pq.read_table(os.path.join(root, "incrementals.parquet"))
    events = BF.sequenced_events(inc)
    opened = BF.open_keys(events)
    want = Counter(
        (r["symbol"], r["trade_date"], r["i"], r["id"], r["msg_seq_num"], r["event_type"])
        for r in events
        if (r["symbol"], r["trade_date"]) in opened and (r["symbol"], r["trade_date"], r["i"]) not in emitted
    )
    cols = ["symbol", "trade_date", "i", "id", "msg_seq_num", "event_type"]
    assert Counter(tuple(r[c] for c in cols) for r in jobs.skipped_events(spark, root).collect()) == want


def _depth(levels, n, field):
    out = [lv[field] for lv in levels[:n]]
    zero = 0.0 if field == 0 else 0
    return out + [zero] * (n - len(out))


def test_level_prices_and_quantities_match_walk(spark, tables):
    root, _, books, _ = tables
    by_session = {}
    for b in books:
        by_session.setdefault((b["symbol"], b["trade_date"]), []).append(b)
    want_p, want_q = Counter(), Counter()
    for (symbol, day), rows in by_session.items():
        rows.sort(key=lambda r: (r["ts"], r["inc_code"], 0 if r["book_side"] == "bid" else 1))
        last = {}
        for r in rows:
            last[r["msg_seq_num"]] = max(last.get(r["msg_seq_num"], -1), r["inc_code"])
        cur = {"bid_p": None, "ask_p": None, "bid_q": None, "ask_q": None}
        for r in rows:
            lv = BF.levels(r["orders"])
            s = r["book_side"]
            cur[f"{s}_p"] = tuple(_depth(lv, 10, 0))
            cur[f"{s}_q"] = tuple(_depth(lv, 10, 1))
            if r["inc_code"] == last[r["msg_seq_num"]]:
                k = (symbol, day, r["msg_seq_num"], r["inc_code"], s)
                want_p[(*k, cur["bid_p"], cur["ask_p"])] += 1
                want_q[(*k, cur["bid_q"], cur["ask_q"])] += 1

    def key(r, a, b):
        return (r["symbol"], r["trade_date"], r["msg_seq_num"], r["inc_code"], r["book_side"],
                tuple(r[a]) if r[a] is not None else None, tuple(r[b]) if r[b] is not None else None)

    assert Counter(key(r, "bid_prices", "ask_prices") for r in jobs.level_prices(spark, root).collect()) == want_p
    assert Counter(key(r, "bid_quantities", "ask_quantities") for r in jobs.level_quantities(spark, root).collect()) == want_q


def test_volume_summaries_match_walk(spark, tables):
    root, trades, _, q = tables
    sided = BF.sided_trades(trades, q)
    want = {}
    for t in sided:
        k = (t["symbol"], t["trade_date"])
        v = want.setdefault(k, [0, 0, 0, 0])
        v[t["side"]] += t["quantity"]
        v[3] += 1
    got = {(r["symbol"], r["trade_date"]): [r["buy_volume"], r["sell_volume"], r["unknown_volume"], r["trades"]]
           for r in jobs.aggressor_volume(spark, root).collect()}
    assert got == want
    unknown = {k: [sum(1 for t in sided if (t["symbol"], t["trade_date"]) == k and t["side"] == 2), v[3]] for k, v in want.items()}
    got_unknown = {(r["symbol"], r["trade_date"]): [r["unknown"], r["total"]] for r in jobs.unknown_side_count(spark, root).collect()}
    assert got_unknown == unknown


def test_bars_and_broker_flow_match_walk(spark, tables):
    root, trades, _, q = tables
    bars, flow = {}, {}
    for t in BF.sided_trades(trades, q):
        second = int(t["ts"].timestamp())
        bars.setdefault((t["symbol"], second - second % 60), []).append(t)
        for party, column, aggressor in (("buyer", 0, 0), ("seller", 1, 1)):
            own = flow.setdefault((t["symbol"], t["trade_date"], t[party]), [0, 0, 0])
            own[column] += t["quantity"]
            own[2] += t["quantity"] * (t["side"] == aggressor)
    want = {}
    for k, rows in bars.items():
        rows.sort(key=lambda t: (t["ts"], t["trade_id"]))
        prices, sizes = [t["price"] for t in rows], [t["quantity"] for t in rows]
        sides = [sum(t["quantity"] for t in rows if t["side"] == s) for s in (0, 1)]
        mean = sum(p * v for p, v in zip(prices, sizes)) / sum(sizes) if sum(sizes) else None
        want[k] = (prices[0], max(prices), min(prices), prices[-1], pytest.approx(mean), sum(sizes), *sides, len(rows))
    got = {(r["symbol"], int(r["bar_start"].timestamp())): tuple(r)[2:] for r in jobs.trade_bars(spark, root).collect()}
    assert got == want
    got = {tuple(r)[:3]: (r.bought, r.sold, r.net, r.initiated) for r in jobs.broker_flow(spark, root).collect()}
    assert got == {k: (b, s, b - s, i) for k, (b, s, i) in flow.items()}


def test_stored_depth_of_chosen_sessions(spark, tables):
    root, _, books, _ = tables
    symbol, day = sorted((b["symbol"], b["trade_date"]) for b in books)[len(books) // 2]
    keys = ["symbol", "trade_date", "inc_code", "book_side"]
    chosen = jobs.stored_depth(spark, root, 3, [symbol], day, day)
    want = jobs.level_prices(spark, root, 3).join(jobs.level_quantities(spark, root, 3).drop("msg_seq_num"), keys)
    want = want.where((want.symbol == symbol) & (want.trade_date == day)).select(chosen.columns)
    assert Counter(map(repr, chosen.collect())) == Counter(map(repr, want.collect())) != Counter()


def test_session_summary_matches_walk(spark, tables):
    root, trades, books, q = tables
    inc = pq.read_table(os.path.join(root, "incrementals.parquet"))
    events = BF.sequenced_events(inc)
    opened = BF.open_keys(events)
    summary = {}

    def row(k):
        return summary.setdefault(k, {"events": 0, "is_open": k in opened, "skipped": 0, "violations": 0, "trades": 0, "sided_volume": 0})

    for r in events:
        row((r["symbol"], r["trade_date"]))["events"] += 1
    emitted = {(b["symbol"], b["trade_date"], b["inc_code"]) for b in books}
    for r in events:
        k = (r["symbol"], r["trade_date"])
        if k in opened and (*k, r["i"]) not in emitted:
            row(k)["skipped"] += 1
    bad = set()
    for r in q:
        if r["ask_price"] is not None and r["bid_price"] is not None and r["ask_price"] != 0 and r["ask_price"] - r["bid_price"] <= 0:
            bad.add(("spread", r["symbol"], r["trade_date"], r["book_side"], r["inc_code"]))
    for b in books:
        levels = BF.levels(b["orders"])
        prices = [p for p, *_ in levels]
        head = []
        for p in prices:
            if p == 0.0:
                break
            if p is not None:
                head.append(p)
        pairs = list(zip(head, head[1:]))
        if any((y > x) if b["book_side"] == "bid" else (y < x) for x, y in pairs):
            bad.add(("price_order", b["symbol"], b["trade_date"], b["book_side"], b["inc_code"]))
        if 0.0 in prices and any(p is not None and p != 0.0 for p in prices[prices.index(0.0) + 1 :]):
            bad.add(("hole", b["symbol"], b["trade_date"], b["book_side"], b["inc_code"]))
    for _, symbol, day, _, _ in bad:
        row((symbol, day))["violations"] += 1
    for t in BF.records(trades):
        row((t["symbol"], BF.utc_day(t["ts"])))["trades"] += 1
    for t in BF.sided_trades(trades, q):
        row((t["symbol"], t["trade_date"]))["sided_volume"] += t["quantity"]
    got = {(r["symbol"], r["trade_date"]): {c: r[c] for c in ("events", "is_open", "skipped", "violations", "trades", "sided_volume")}
           for r in jobs.session_summary(spark, root).collect()}
    assert got == summary


def test_resting_orders_match_walk(spark, tables):
    root, _, books, _ = tables
    sides = {}
    for b in books:
        sides.setdefault((b["symbol"], b["trade_date"], b["book_side"]), []).append(b)
    want = {}
    for key, rows in sides.items():
        rows.sort(key=lambda b: b["inc_code"])
        for n, b in enumerate(rows):
            after = rows[n + 1]["inc_code"] if n + 1 < len(rows) else None
            slots = {}
            for slot, o in enumerate(b["orders"], 1):
                if o is not None and o[3] is not None:
                    slots.setdefault(o[3], slot)
            for order, slot in slots.items():
                first, _, _, states, best = want.get((*key, order), (b["inc_code"], 0, 0, 0, slot))
                want[(*key, order)] = (first, b["inc_code"], after, states + 1, min(best, slot))
    rows = jobs.resting_orders(spark, root).collect()
    got = {(r.symbol, r.trade_date, r.book_side, r.order_id): (r.first_i, r.last_i, r.left_i, r.states, r.best_slot) for r in rows}
    assert got == want and len(rows) == len(want)


def test_execution_quality_matches_walk(spark, tables):
    root, _, _, quotes = tables
    session = {}
    for q in quotes:
        at = (pd.Timestamp(q["ts"]).tz_localize(None), q["inc_code"], q["book_side"] == "ask")
        session.setdefault((q["symbol"], q["trade_date"]), []).append((at, q["bid_price"], q["ask_price"]))
    for rows in session.values():
        rows.sort(key=lambda x: x[0])
    want = {}
    for e in pq.read_table(os.path.join(root, "dropcopy_trades.parquet")).to_pylist():
        if e["exec_type"] != "TRADE" or e["side"] not in ("BUY", "SELL"):
            continue
        total = want.setdefault((e["account_id"], e["symbol"]), [0, 0, 0, 0, 0.0])
        total[0] += 1
        total[1] += e["quantity"] or 0
        bid = ask = None
        if e["timestamp"] is not None:
            ts = pd.Timestamp(e["timestamp"]).tz_localize(None)
            rows = session.get((e["symbol"], ts.date()), [])
            n = bisect_right(rows, (ts,), key=lambda x: x[0][:1])
            if n:
                _, bid, ask = rows[n - 1]
        if not bid or not ask or e["price"] is None or e["price"] != e["price"]:
            total[2] += 1
        else:
            cost = e["price"] - (bid + ask) / 2
            total[3] += e["quantity"] or 0
            total[4] += (cost if e["side"] == "BUY" else -cost) * (e["quantity"] or 0)
    rows = jobs.execution_quality(spark, root).collect()
    got = {(r.account_id, r.symbol): r for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want)
    for key, (n, quantity, unquoted, weight, cost) in want.items():
        r = got[key]
        assert (r.executions, r.quantity or 0, r.unquoted) == (n, quantity, unquoted)
        assert r.cost == (pytest.approx(cost / weight, abs=1e-6) if weight else None)


def test_books_at_moments_match_walk(spark, tables):
    """Books at executions, at and just before events, and on days without events, from a stored history."""
    root, _, books, _ = tables
    last = {}
    for b in sorted(books, key=lambda b: (b["ts"], b["inc_code"])):
        last.setdefault((b["symbol"], b["trade_date"], b["book_side"]), []).append(b)
    at = {(r.symbol, r.timestamp) for r in spark.read.parquet(f"{root}/dropcopy_trades.parquet").select("symbol", "timestamp").collect()}
    at |= {(b["symbol"], b["ts"] - dt.timedelta(microseconds=k)) for b in books[::37] for k in (0, 1)}
    at = {(symbol, t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)) for symbol, t in at}
    want = {}
    for symbol, t in at:
        for side in ("bid", "ask"):
            rows = last.get((symbol, t.astimezone(dt.timezone.utc).date(), side), [])
            k = bisect_right(rows, t, key=lambda b: b["ts"] if b["ts"].tzinfo else b["ts"].replace(tzinfo=dt.timezone.utc))
            if k:
                want[symbol, int(t.timestamp() * 1e6 + 0.5), side] = (rows[k - 1]["inc_code"], rows[k - 1]["event_type"], repr(rows[k - 1]["orders"]))
    moments = spark.createDataFrame([*at, *list(at)[:50]], "symbol string, at timestamp")
    found = jobs.book_at(spark, root, moments).select("*", F.unix_micros("at").alias("us")).collect()
    got = {(r.symbol, r.us, r.book_side): (r.inc_code, r.event_type, repr(_orders(r.orders))) for r in found}
    assert len(got) == len(found) and got == want
