"""Declared schemas of the source tables and of the lake datasets.

Sources are read with these schemas so that a file with a missing optional
column (for example ``deleted`` on trades) still loads with the column as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

INCREMENTALS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("msg_seq_num", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("broker", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_ts", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("msg_seq_num", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("broker", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
    ]
)

TRADES = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("msg_seq_num", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("buyer", T.IntegerType()),
        T.StructField("seller", T.IntegerType()),
        T.StructField("crossed", T.BooleanType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

MIRROR = T.StructType(
    [
        T.StructField("mirror_id", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("cl_ord_id", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("filled_quantity", T.LongType()),
        T.StructField("ord_status", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

DROPCOPY_TRADES = T.StructType(
    [
        T.StructField("exec_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("exec_type", T.StringType()),
        T.StructField("contra_broker", T.IntegerType()),
    ]
)

ACCOUNT_POSITIONS = T.StructType(
    [
        T.StructField("position_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("net_quantity", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("realized_pnl", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CATALOG_TITLES = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("catalog", T.StringType()),
    ]
)

LAKE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("directory", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("scan", T.IntegerType()),
    ]
)

SOURCES = {
    "incrementals": INCREMENTALS,
    "snapshots": SNAPSHOTS,
    "trades": TRADES,
    "mirror": MIRROR,
    "dropcopy_trades": DROPCOPY_TRADES,
    "account_positions": ACCOUNT_POSITIONS,
    "catalog_titles": CATALOG_TITLES,
    "lake_files": LAKE_FILES,
}

# One resting order of a book side.
ORDER = T.StructType(
    [
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("broker", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
    ]
)

# One price level of a level book.
LEVEL = T.StructType(
    [
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("broker", T.IntegerType()),
        T.StructField("level_len", T.IntegerType()),
    ]
)

# A snapshot row attached to the STARTED event that loads it.
SNAPSHOT_ORDER = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("broker", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("msg_seq_num", T.LongType()),
    ]
)

ORDER_BOOK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("book_side", T.StringType()),
        T.StructField("inc_code", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("msg_seq_num", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("orders", T.ArrayType(ORDER)),
    ]
)
