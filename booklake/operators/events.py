"""Book-event operators: typing, sessions, ordinals, side routing and snapshots.

A session is one symbol on one UTC date of ``ts``. Every window here is
partitioned by the session, so Spark shuffles events once by session and
later steps reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.functions.timecols import to_datetime, utc_date
from booklake.operators.scans import blocked_running
from booklake.session import SESSION_KEYS

K = list(SESSION_KEYS)

EVENT_COLUMNS = [
    "id",
    "ts",
    "symbol",
    "msg_seq_num",
    "event_type",
    "side",
    "position",
    "price",
    "quantity",
    "broker",
    "order_id",
    "order_ts",
    "status",
]


def nan_to_null(col: str) -> F.Column:
    """NaN compares greater than every number in Spark; treat it as missing."""
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col)).alias(col)


def normalize_events(incrementals: DataFrame) -> DataFrame:
    """Declared types, UTC time, NaN price as NULL and the session date.

    Text columns keep NULL as NULL and are neither trimmed nor recased.
    """
    cols = []
    for name in EVENT_COLUMNS:
        if name == "price":
            cols.append(nan_to_null("price"))
        elif name in ("symbol", "event_type", "side", "order_ts", "status"):
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return incrementals.select(*cols, utc_date(F.col("ts")).alias("trade_date"))


def sequence_events(events: DataFrame) -> DataFrame:
    """Zero-based arrival ordinal ``i`` by ``id`` within each session.

    Exact repeated rows share an id and take consecutive ordinals; being
    identical, which copy gets which ordinal does not matter. Sessions are
    numbered block by block (``booklake.operators.scans``), so one very
    large session does not end up in a single task.
    """
    return blocked_running(events, K, ["id"])


def with_session_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn("trade_date", utc_date(F.col(ts)))


def route_sides(events: DataFrame) -> DataFrame:
    """One row per side an event applies to.

    A bid row unless side is exactly 'A', an ask row unless side is exactly
    'B'; NULL, blank, lower case or unknown sides go to both books.
    """
    side = F.col("side")
    sides = (
        F.when(side.isNull(), F.array(F.lit("bid"), F.lit("ask")))
        .when(side == "A", F.array(F.lit("ask")))
        .when(side == "B", F.array(F.lit("bid")))
        .otherwise(F.array(F.lit("bid"), F.lit("ask")))
    )
    return events.withColumn("book_side", F.explode(sides))


def open_sessions(events: DataFrame) -> DataFrame:
    """Sessions with any event whose status is exactly 'OPEN', with their event count."""
    return events.groupBy(*K).agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.when(F.col("status") == "OPEN", F.lit(1)).otherwise(F.lit(0))).alias("_open"),
    ).where(F.col("_open") == 1).drop("_open")


def keep_open_sessions(events: DataFrame) -> DataFrame:
    """Whole sessions that reached the open state (a semi join on the session)."""
    keys = events.where(F.col("status") == "OPEN").select(*K).distinct()
    # One small row per session: sent to every task, it spares a shuffle of the events.
    return events.join(F.broadcast(keys), K, "left_semi")


def snapshot_images(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows grouped into one image per (symbol, ts, book_side).

    An image is a resting-order list, so its size is bounded by book depth
    and not by the data volume. Rows are sorted by position, then message.
    """
    row = F.struct(
        F.col("position").cast("int").alias("position"),
        F.col("price").cast("double").alias("price"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("broker").cast("int").alias("broker"),
        F.col("order_id").cast("long").alias("order_id"),
        F.col("msg_seq_num").cast("long").alias("msg_seq_num"),
    )
    snap = snapshots.select(
        "symbol",
        "ts",
        F.when(F.col("side") == "B", F.lit("bid")).when(F.col("side") == "A", F.lit("ask")).alias("book_side"),
        F.struct(F.col("position"), F.col("msg_seq_num"), row.alias("row")).alias("key"),
    )
    grouped = snap.groupBy("symbol", "ts", "book_side").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    return grouped.select("symbol", "ts", "book_side", F.transform("keys", lambda k: k["row"]).alias("orders"))


def attach_snapshots(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each STARTED event with its snapshot rows for the bid and the ask side.

    One row per STARTED event and side; ``orders`` holds the snapshot rows of
    equal symbol and ts on that side sorted by position then message, or []
    when there are none. Repeated snapshot rows all appear.
    """
    started = events.where(F.col("event_type") == "STARTED").select("id", "symbol", "ts")
    started = started.withColumn("book_side", F.explode(F.array(F.lit("bid"), F.lit("ask"))))
    images = snapshot_images(snapshots).where(F.col("book_side").isNotNull())
    out = started.join(images, ["symbol", "ts", "book_side"], "left")
    empty = F.array().cast(images.schema["orders"].dataType)
    return out.select("id", "symbol", "ts", "book_side", F.coalesce(F.col("orders"), empty).alias("orders"))


def encode_order_ids(events: DataFrame) -> DataFrame:
    """Zero-based codes of order ids in order of first appearance per session.

    NULL ids count as 0. The first appearance of an id is its smallest ``i``;
    an id's code is the number of distinct ids of the session that appear
    first before it. The distinct ids are numbered block by block in order
    of first appearance and the codes joined back by (session, id).
    """
    oid = F.coalesce(F.col("order_id"), F.lit(0).cast("long"))
    df = events.withColumn("_oid", oid)
    firsts = df.groupBy(*K, "_oid").agg(F.min("i").alias("_first"))
    codes = blocked_running(firsts, K, ["_first"], ordinal="code")
    out = df.join(codes.select(*K, "_oid", "code"), [*K, "_oid"], "inner")
    return out.select("symbol", "trade_date", "i", "order_id", F.col("code").cast("long").alias("code"))


def running_depth(events: DataFrame) -> DataFrame:
    """Running count of resting orders per side and a per-side depth bound.

    +1 per INSERT, -1 per DELETE, -position per DELETE_FROM (NULL as 0). The
    bound is the larger of the peak depth and the largest position, plus 10.
    The running sum is taken block by block and the bound is a per-side
    aggregate joined back, so no window spans a whole session.
    """
    routed = route_sides(events)
    step = (
        F.when(F.col("event_type") == "INSERT", F.lit(1))
        .when(F.col("event_type") == "DELETE", F.lit(-1))
        .when(F.col("event_type") == "DELETE_FROM", -F.coalesce(F.col("position"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
    )
    keys = [*K, "book_side"]
    df = blocked_running(routed, keys, ["i"], {"depth": step}, ordinal="_n")
    bounds = df.groupBy(*keys).agg(
        (F.greatest(F.max("depth"), F.max(F.col("position").cast("long"))) + F.lit(10)).cast("long").alias("bound")
    )
    return df.join(bounds, keys, "inner").select("symbol", "trade_date", "book_side", "i", "depth", "bound")


def time_slice(incrementals: DataFrame, symbol: str, start, end=None) -> DataFrame:
    """Rows of one symbol with ``start <= ts < end``; a bare date means midnight UTC.

    ``end`` defaults to ``start`` plus 24 hours. Both bounds are literals, so
    the symbol and time filters reach the Parquet scan.
    """
    import datetime as dt

    lo = to_datetime(start)
    hi = to_datetime(end) if end is not None else lo + dt.timedelta(hours=24)
    return incrementals.where((F.col("symbol") == symbol) & (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))


def prepared_events(incrementals: DataFrame) -> DataFrame:
    """Typed, dated and sequenced events: the input of the replay and the lake."""
    return sequence_events(normalize_events(incrementals))


# --- SQL statements of the results ------------------------------------------
#
# DuckDB statements over the source tables stating what the operators above
# return; tests compare the two on whole tables.

_DAY = "CAST(timezone('UTC', ts) AS DATE)"

NORMALIZE_EVENTS_SQL = f"""
SELECT id, ts, symbol, msg_seq_num, event_type, side, position,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       quantity, broker, order_id, order_ts, status, {_DAY} AS trade_date
FROM incrementals"""

SEQUENCE_EVENTS_SQL = f"""
SELECT id, symbol, {_DAY} AS trade_date,
       row_number() OVER (PARTITION BY symbol, {_DAY} ORDER BY id) - 1 AS i
FROM incrementals"""

OPEN_SESSIONS_SQL = f"""
SELECT symbol, {_DAY} AS trade_date, count(*) AS events FROM incrementals
GROUP BY 1, 2 HAVING bool_or(coalesce(status = 'OPEN', false))"""

ROUTE_SIDES_SQL = f"""
SELECT id, symbol, {_DAY} AS trade_date, 'bid' AS book_side FROM incrementals WHERE side IS DISTINCT FROM 'A'
UNION ALL
SELECT id, symbol, {_DAY}, 'ask' FROM incrementals WHERE side IS DISTINCT FROM 'B'"""

TIME_SLICE_SQL = """
SELECT * FROM incrementals
WHERE symbol = 'WDOJ25' AND ts >= TIMESTAMPTZ '2025-02-03 00:00:00+00' AND ts < TIMESTAMPTZ '2025-04-02 00:00:00+00'"""

ENCODE_ORDER_IDS_SQL = f"""
WITH s AS (SELECT symbol, {_DAY} AS trade_date, order_id, coalesce(order_id, 0) AS oid,
                  row_number() OVER (PARTITION BY symbol, {_DAY} ORDER BY id) - 1 AS i FROM incrementals),
f AS (SELECT symbol, trade_date, oid, min(i) AS first_i FROM s GROUP BY ALL)
SELECT s.symbol, s.trade_date, s.i, s.order_id,
       dense_rank() OVER (PARTITION BY f.symbol, f.trade_date ORDER BY f.first_i) - 1 AS code
FROM s JOIN f USING (symbol, trade_date, oid)"""

RUNNING_DEPTH_SQL = f"""
WITH s AS (SELECT *, {_DAY} AS trade_date,
                  row_number() OVER (PARTITION BY symbol, {_DAY} ORDER BY id) - 1 AS i FROM incrementals),
r AS (SELECT *, 'bid' AS book_side FROM s WHERE side IS DISTINCT FROM 'A'
      UNION ALL SELECT *, 'ask' FROM s WHERE side IS DISTINCT FROM 'B'),
d AS (SELECT symbol, trade_date, book_side, i, position,
             sum(CASE event_type WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1
                 WHEN 'DELETE_FROM' THEN -coalesce(position, 0) ELSE 0 END)
               OVER (PARTITION BY symbol, trade_date, book_side ORDER BY i) AS depth FROM r)
SELECT symbol, trade_date, book_side, i, depth,
       greatest(max(depth) OVER w, max(position) OVER w) + 10 AS bound
FROM d WINDOW w AS (PARTITION BY symbol, trade_date, book_side)"""

ATTACH_SNAPSHOTS_SQL = """
WITH st AS (SELECT id, symbol, ts FROM incrementals WHERE event_type = 'STARTED'),
sides AS (SELECT * FROM (VALUES ('bid', 'B'), ('ask', 'A')) v(book_side, code))
SELECT st.id, st.symbol, st.ts, sides.book_side,
       coalesce((SELECT list({'position': position, 'price': price, 'quantity': quantity, 'broker': broker,
                              'order_id': order_id, 'msg_seq_num': msg_seq_num}
                             ORDER BY position NULLS FIRST, msg_seq_num NULLS FIRST, price NULLS FIRST,
                                      quantity NULLS FIRST, broker NULLS FIRST, order_id NULLS FIRST)
                 FROM snapshots sn WHERE sn.symbol = st.symbol AND sn.ts = st.ts AND sn.side = sides.code), []) AS orders
FROM st, sides"""
