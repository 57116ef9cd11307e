"""The accounts' own executions against the market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.functions.timecols import utc_date
from booklake.operators.quotes import side_rank, time_block
from booklake.operators.scans import carry
from booklake.session import SESSION_KEYS, materialize

K = list(SESSION_KEYS)


def execution_quality(executions: DataFrame, quote_rows: DataFrame) -> DataFrame:
    """What each account paid over the middle of the market, per symbol.

    Plain trades that bought or sold count; corrections and cancels do not.
    An execution meets the last quote at or before its time. It is unquoted
    without such a quote, if one side of the quote is missing or empty, or if
    it has no price of its own. ``cost`` is the quantity-weighted mean distance
    from the middle, positive if worse for the account, over quoted executions.
    """
    own = executions.where("exec_type = 'TRADE' AND side IN ('BUY', 'SELL')").select(
        "account_id", "symbol", utc_date(F.col("timestamp")).alias("trade_date"), F.col("timestamp").alias("ts"),
        "side", "price", "quantity", F.lit(1).alias("_kind"),
    )
    quote = F.struct("bid_price", "ask_price")
    market = quote_rows.select(*K, "ts", "inc_code", side_rank().alias("_side_rank"), quote.alias("_q"), F.lit(0).alias("_kind"))
    # Only sessions with an execution need their quotes, which are stored because the carry reads them twice.
    market = materialize(market.join(F.broadcast(own.select(*K).distinct()), K, "left_semi"))
    order = [F.col("ts"), F.col("_kind"), F.col("inc_code"), F.col("_side_rank")]
    placed = own.where("symbol IS NOT NULL AND ts IS NOT NULL").unionByName(market, allowMissingColumns=True)
    met = carry(placed, K, time_block(F.col("ts")), order, {"_quote": "_q"}).where("_kind = 1")
    met = met.select("account_id", "symbol", "side", "price", "quantity", "_quote.bid_price", "_quote.ask_price")
    # executions without a symbol or a time meet no quote
    met = met.unionByName(own.where("symbol IS NULL OR ts IS NULL").drop("trade_date", "ts", "_kind"), allowMissingColumns=True)

    priced = F.col("price").isNotNull() & ~F.isnan("price")
    quoted = F.coalesce((F.col("bid_price") != 0) & (F.col("ask_price") != 0) & priced, F.lit(False))
    middle = (F.col("bid_price") + F.col("ask_price")) / 2
    cost = F.when(F.col("side") == "BUY", F.col("price") - middle).otherwise(middle - F.col("price"))
    weight = F.when(quoted, F.col("quantity"))
    return met.groupBy("account_id", "symbol").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("quantity").alias("quantity"),
        F.count_if(~quoted).alias("unquoted"),
        F.try_divide(F.sum(cost * weight), F.sum(weight)).alias("cost"),
    )
