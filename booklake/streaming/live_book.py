"""The current order book of every open session, followed from a stream of events.

The stream's state holds both sides of each session as they stand, so a
micro-batch only applies its own events. The books are written session by
session over their previous version: the table always shows the latest books,
and a batch that is repeated after a failure writes the same ones again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from booklake.operators import bookfold
from booklake.operators.events import normalize_events
from booklake.operators.replay import side_images
from booklake.session import SESSION_KEYS
from booklake.sources import lake
from booklake.sources.schemas import INCREMENTALS, ORDER_BOOK

K = list(SESSION_KEYS)
FIELDS = ["price", "quantity", "broker", "order_id"]
# A book row as text; whole numbers stay exact, which they would not in a pandas column with gaps.
ROW = "inc_code long, us long, msg_seq_num long, event_type string, orders array<struct<price:double,quantity:bigint,broker:int,order_id:bigint>>"


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Apply one session's new events in arrival order; give both sides' last rows if it is open."""
    known = json.loads(state.get[0]) if state.exists else {"i": 0, "open": False, "bid": {}, "ask": {}}
    sides = {name: bookfold.Side(known[name].get("orders", ()), known[name].get("ignored")) for name in ("bid", "ask")}
    last = {name: known[name].get("last") for name in sides}
    i = known["i"]
    for text in pd.concat(list(batches)).sort_values("id").event:
        event = json.loads(text)
        order = tuple(event.get(f) for f in FIELDS)
        snaps = {name: event.get(name) and [(row["position"], [row[f] for f in FIELDS]) for row in event[name]] for name in sides}
        for name, other in (("bid", "A"), ("ask", "B")):
            if event.get("side") != other and sides[name].apply(event["event_type"], event["msg_seq_num"], event.get("position"), order, snaps[name], i):
                last[name] = {"inc_code": i, "us": event["us"], "msg_seq_num": event["msg_seq_num"], "event_type": event["event_type"]}
        known["open"] |= event.get("status") == "OPEN"
        i += 1
    orders = {name: side.slots for name, side in sides.items()}
    kept = {name: {"orders": orders[name], "ignored": side.ignored, "last": last[name]} for name, side in sides.items()}
    state.update((json.dumps({"i": i, "open": known["open"], **kept}),))
    shown = [name for name in sides if known["open"] and last[name]]
    rows = [json.dumps(last[name] | {"orders": [o and dict(zip(FIELDS, o)) for o in orders[name]]}) for name in shown]
    yield pd.DataFrame({"symbol": key[0], "trade_date": key[1], "book_side": shown, "row": rows})


def current_books(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """A stream of book rows: both sides of each open session that has new events, as they stand after them.

    ``events`` is a stream of raw book events. A micro-batch may hold its
    events in any order, but all of them must have arrived (by ``id``) after
    those of earlier batches. ``snapshots`` is a table that already holds the
    snapshots of the resets to come.
    """
    images = side_images(snapshots).withColumnsRenamed({"symbol": "of", "ts": "at"})
    typed = normalize_events(events)
    reset: Column = (F.col("event_type") == "STARTED") & (F.col("symbol") == F.col("of")) & (F.col("ts") == F.col("at"))
    parts = ["event_type", "msg_seq_num", "side", "status", "position", *FIELDS, F.unix_micros("ts").alias("us"), "bid", "ask"]
    text = typed.join(images, reset, "left").select(*K, "id", F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}).alias("event"))
    rows = text.groupBy(*K).applyInPandasWithState(_follow, "symbol string, trade_date date, book_side string, row string", "books string", "update", "NoTimeout")
    row = F.from_json("row", ROW)
    return rows.withColumn("row", row).select(
        *K, "book_side", "row.inc_code", F.timestamp_micros("row.us").alias("ts"), "row.msg_seq_num", "row.event_type", "row.orders"
    )


def live_book(spark: SparkSession, feed: str, snapshots: DataFrame, lake_root: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Follow the event files that arrive in the folder ``feed`` and keep the current books in the lake.

    Takes what is there and stops, or looks again every ``interval`` until it
    is stopped. A later start with the same ``checkpoint`` goes on from there.
    """
    books = current_books(spark.readStream.schema(INCREMENTALS).parquet(feed), snapshots)
    path = lake.dataset_path(lake_root, "live_book")
    store = lambda batch, _: lake.write_partitions(batch, path, lake.SESSION_PARTITIONS, ["book_side"], redistribute=False)
    writer = books.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def read_live_books(spark: SparkSession, lake_root: str) -> DataFrame:
    """The books as they stand: for each open session and side, the row of its last applied event."""
    return lake.read_lake(spark, lake_root, "live_book", ORDER_BOOK).select(*ORDER_BOOK.names)
