"""Trade operators: eligibility, as-of quotes, aggressor sides and stitched executions.

The as-of join of trades to quotes is a tagged union sorted by message within
each session, so trades and quotes are shuffled once by session; grouping by
message and the chain windows then reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.functions.timecols import utc_date
from booklake.operators.quotes import first_quote_per_message, last_quote_per_message
from booklake.operators.scans import carry
from booklake.session import SESSION_KEYS, materialize

K = list(SESSION_KEYS)

TRADE_COLUMNS = ["ts", "symbol", "trade_id", "msg_seq_num", "price", "quantity", "buyer", "seller", "crossed", "deleted"]

SIDED_COLUMNS = [
    "symbol",
    "trade_date",
    "trade_id",
    "ts",
    "msg_seq_num",
    "price",
    "quantity",
    "buyer",
    "seller",
    "crossed",
    "deleted",
    "bid",
    "ask",
    "side",
]

BUY, SELL, UNKNOWN = 0, 1, 2

# Trades and quotes are matched, and messages linked, in blocks of 2**16
# consecutive message numbers, so a very busy session spreads over tasks.
MESSAGE_BLOCK_BITS = 16


def eligible_trades(trades: DataFrame) -> DataFrame:
    """Trades that can be classified: not crossed, ``deleted`` reset to false, no NULLs.

    NaN prices count as NULL. Exact repeated rows stay repeated.
    """
    price = F.when(F.isnan("price"), F.lit(None).cast("double")).otherwise(F.col("price"))
    out = trades.where(F.col("crossed") == F.lit(False)).select(
        *[
            price.alias("price") if c == "price" else (F.lit(False).alias("deleted") if c == "deleted" else F.col(c))
            for c in TRADE_COLUMNS
        ]
    )
    return out.na.drop(how="any")


def trades_asof_quotes(eligible: DataFrame, quote_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Each eligible trade with the quote prevailing before its message.

    Default: the lagged first-row prices of the latest quote message at or
    before the trade's message, so a trade in a quoted message sees the book
    just before it and one in an unquoted message looks two messages back.
    ``strict``: the last quote row of the latest message strictly before.
    Quotes and trades meet in one session-partitioned window; no join.
    """
    trades = eligible.withColumn("trade_date", utc_date(F.col("ts")))
    if strict:
        q = materialize(last_quote_per_message(quote_rows)).select(
            *K, "msg_seq_num", F.struct(F.col("bid_price").alias("b"), F.col("ask_price").alias("a")).alias("_q")
        )
        quote_rank, trade_rank = 1, 0
    else:
        q = first_quote_per_message(quote_rows).select(
            *K, "msg_seq_num", F.struct(F.col("prev_bid").alias("b"), F.col("prev_ask").alias("a")).alias("_q")
        )
        quote_rank, trade_rank = 0, 1
    q = q.withColumn("_kind", F.lit(quote_rank))
    t = trades.withColumn("_kind", F.lit(trade_rank)).withColumn("_q", F.lit(None).cast(q.schema["_q"].dataType))
    both = t.unionByName(q, allowMissingColumns=True)
    order = [F.col("msg_seq_num"), F.col("_kind")]
    both = carry(both, K, F.shiftright(F.col("msg_seq_num"), MESSAGE_BLOCK_BITS), order, {"_asof": "_q"})
    out = both.where(F.col("_kind") == trade_rank)
    return out.select(
        *K,
        "trade_id",
        "ts",
        "msg_seq_num",
        "price",
        "quantity",
        "buyer",
        "seller",
        "crossed",
        "deleted",
        F.col("_asof.b").alias("bid"),
        F.col("_asof.a").alias("ask"),
    )


def sided_trades(trades: DataFrame, quote_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Aggressor side of each eligible trade: 0 buy, 1 sell, 2 unknown.

    1 if price <= bid, else 0 if price >= ask, else 2; sell wins when both
    hold. An empty ask quotes 0, so any trade above the bid is a buy. Trades
    without a prevailing quote are dropped.
    """
    joined = trades_asof_quotes(eligible_trades(trades), quote_rows, strict=strict).na.drop(how="any")
    side = (
        F.when(F.col("price") <= F.col("bid"), F.lit(SELL))
        .when(F.col("price") >= F.col("ask"), F.lit(BUY))
        .otherwise(F.lit(UNKNOWN))
    )
    return joined.withColumn("side", side.cast("int")).select(*SIDED_COLUMNS)


def trades_per_message(sided: DataFrame) -> DataFrame:
    """Per trade message: the last fill's values, total quantity, first price and fill count."""
    last = F.max_by(F.struct("trade_id", "ts", "price", "buyer", "seller", "side"), "trade_id")
    grouped = sided.groupBy(*K, "msg_seq_num").agg(
        last.alias("_last"),
        F.sum("quantity").alias("quantity"),
        F.min_by("price", "trade_id").alias("first_price"),
        F.count(F.lit(1)).alias("fills"),
    )
    return grouped.select(
        *K,
        "msg_seq_num",
        "_last.trade_id",
        "_last.ts",
        "_last.price",
        "quantity",
        "_last.buyer",
        "_last.seller",
        "_last.side",
        "first_price",
        "fills",
    )


def link_fragments(per_message: DataFrame, packet: int = 17) -> DataFrame:
    """Whether each trade message continues in the next, and its chain's final message.

    A message continues when it has exactly ``packet`` fills, the next
    message has the same ts, and the same last buyer or the same last seller;
    the session's last message never continues.
    """
    block = F.shiftright(F.col("msg_seq_num"), MESSAGE_BLOCK_BITS)
    order = [F.col("msg_seq_num")]
    # One row per trade message, read by two block-wise passes: checkpoint it
    # so the classification behind it runs once.
    rows = materialize(per_message).withColumn("_me", F.struct("ts", "buyer", "seller"))
    rows = carry(rows, K, block, order, {"_next": "_me"}, exclusive=True, descending=True)
    same_party = (F.col("buyer") == F.col("_next.buyer")) | (F.col("seller") == F.col("_next.seller"))
    continues = (F.col("fills") == F.lit(packet)) & (F.col("_next.ts") == F.col("ts")) & same_party
    rows = rows.withColumn("continues", F.coalesce(continues, F.lit(False))).drop("_me", "_next")
    rows = rows.withColumn("_end", F.when(~F.col("continues"), F.col("msg_seq_num")))
    rows = carry(rows, K, block, order, {"chain_end": "_end"}, descending=True)
    return rows.drop("_end")


def aggregated_trades(sided: DataFrame, packet: int = 17) -> DataFrame:
    """One row per chain of split executions.

    Columns of the chain's last message's last fill (its message number
    included), quantity summed over the chain, the first message's first
    price, and the chain's fill count.
    """
    linked = link_fragments(trades_per_message(sided), packet)
    chains = linked.groupBy(*K, "chain_end").agg(
        F.max_by(F.struct("trade_id", "ts", "price", "buyer", "seller", "side"), "msg_seq_num").alias("_last"),
        F.sum("quantity").alias("quantity"),
        F.min_by("first_price", "msg_seq_num").alias("first_price"),
        F.sum("fills").alias("fills"),
    )
    return chains.select(
        *K,
        F.col("chain_end").alias("msg_seq_num"),
        "_last.trade_id",
        "_last.ts",
        "_last.price",
        "quantity",
        "_last.buyer",
        "_last.seller",
        "_last.side",
        "first_price",
        F.col("fills").cast("long").alias("fills"),
    )


def aggressor_volume(sided: DataFrame) -> DataFrame:
    """Buy-, sell- and un-classified traded volume per session."""

    def vol(code: int):
        return F.coalesce(F.sum(F.when(F.col("side") == code, F.col("quantity"))), F.lit(0)).cast("long")

    return sided.groupBy(*K).agg(
        vol(BUY).alias("buy_volume"),
        vol(SELL).alias("sell_volume"),
        vol(UNKNOWN).alias("unknown_volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def trade_bars(sided: DataFrame, seconds: int = 60) -> DataFrame:
    """Prices and aggressor volume per symbol and bar of ``seconds``, counted from midnight UTC.

    The first and the last price go by (ts, trade_id). ``vwap`` is NULL if no
    quantity was traded. Bars without a trade are left out.
    """
    second = F.unix_seconds("ts")
    bar = F.timestamp_seconds(second - F.pmod(F.pmod(second, F.lit(86400)), F.lit(int(seconds))))
    moment = F.struct("ts", "trade_id")

    def vol(when=F.lit(True)):
        return F.coalesce(F.sum(F.when(when, F.col("quantity"))), F.lit(0)).cast("long")

    return sided.groupBy("symbol", bar.alias("bar_start")).agg(
        F.min_by("price", moment).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", moment).alias("close"),
        F.try_divide(F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")).alias("vwap"),
        vol().alias("volume"),
        vol(F.col("side") == BUY).alias("buy_volume"),
        vol(F.col("side") == SELL).alias("sell_volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def broker_flow(sided: DataFrame) -> DataFrame:
    """What each broker bought, sold and initiated per session; both sides of a trade count."""
    nothing = F.lit(0).cast("long")

    def leg(broker: str, bought, sold, aggressor: int):
        initiated = F.when(F.col("side") == aggressor, F.col("quantity")).otherwise(nothing)
        return F.struct(F.col(broker).alias("broker"), bought.alias("bought"), sold.alias("sold"), initiated.alias("initiated"))

    legs = F.array(leg("buyer", F.col("quantity"), nothing, BUY), leg("seller", nothing, F.col("quantity"), SELL))
    flow = sided.select(*K, F.inline(legs)).groupBy(*K, "broker").agg(*(F.sum(c).alias(c) for c in ("bought", "sold", "initiated")))
    return flow.select(*K, "broker", "bought", "sold", (F.col("bought") - F.col("sold")).alias("net"), "initiated")


def unknown_side_count(sided: DataFrame) -> DataFrame:
    """Trades whose aggressor could not be determined, per session, with the total."""
    return sided.groupBy(*K).agg(
        F.count(F.when(F.col("side") == UNKNOWN, F.lit(1))).alias("unknown"),
        F.count(F.lit(1)).alias("total"),
    )


# DuckDB statement over the trades table stating what eligible_trades returns.
ELIGIBLE_TRADES_SQL = """
SELECT ts, symbol, trade_id, msg_seq_num, price, quantity, buyer, seller, crossed, false AS deleted
FROM trades
WHERE crossed = false AND ts IS NOT NULL AND symbol IS NOT NULL AND trade_id IS NOT NULL
  AND msg_seq_num IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND quantity IS NOT NULL
  AND buyer IS NOT NULL AND seller IS NOT NULL"""
