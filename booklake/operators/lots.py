"""Realised profit of the accounts' executions, first bought first sold.

Purchases and sales of an account are matched in the order in which they were
made, so the n-th unit bought belongs to the n-th unit sold, whichever came
first. Each execution covers a range of units, and the matches are the
overlaps of these ranges. They are found without comparing executions: at every
unit where a range ends, the ranges of both sides that reach it are looked up.
Long accounts are numbered and looked up block by block
(``booklake.operators.scans``), so that a very busy one spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.operators.events import nan_to_null
from booklake.operators.scans import blocked_carry, blocked_running
from booklake.session import materialize

ACCOUNT = ["account_id", "symbol"]
# Blocks of about two hours of executions, and of a million units.
TIME_BLOCK_BITS = 33
UNIT_BLOCK_BITS = 20


def fifo_lots(executions: DataFrame, time_block_bits: int = TIME_BLOCK_BITS, unit_block_bits: int = UNIT_BLOCK_BITS) -> DataFrame:
    """One row per opening and closing execution that are matched, and per lot that stays open.

    ``executions`` are drop-copy rows; only trades of a positive quantity to
    buy or to sell count, by (timestamp, exec_id) over all days. ``side`` is
    that of the opening execution. An open rest has no closing execution and
    no profit; a price that is missing or no number gives no profit either.
    """
    counted = (F.col("exec_type") == "TRADE") & F.col("side").isin("BUY", "SELL") & (F.col("quantity") > 0)
    rows = executions.where(counted).select(*ACCOUNT, "side", "exec_id", F.unix_micros("timestamp").alias("us"), "quantity", nan_to_null("price"))
    ranged = blocked_running(rows, [*ACCOUNT, "side"], ["us", "exec_id"], {"last_unit": F.col("quantity")}, block_bits=time_block_bits)
    execution = F.struct("us", "exec_id", "side", "price", (F.col("last_unit") - F.col("quantity")).alias("before"))
    of = lambda side: F.max(F.when(F.col("side") == side, execution))
    ends = materialize(ranged.groupBy(*ACCOUNT, "last_unit").agg(of("BUY").alias("buy"), of("SELL").alias("sell")))
    reach = blocked_carry(ends, ACCOUNT, F.shiftright("last_unit", unit_block_bits), [F.col("last_unit")], {"bought": "buy", "sold": "sell"}, descending=True)
    total = lambda side: F.coalesce(F.max(F.when(F.col(side).isNotNull(), F.col("last_unit"))), F.lit(0))
    matched = ends.groupBy(*ACCOUNT).agg(F.least(total("buy"), total("sell")).alias("matched"))
    first, second = F.least("bought", "sold").alias("opening"), F.when(F.col("bought").isNotNull() & F.col("sold").isNotNull(), F.greatest("bought", "sold")).alias("closing")
    begin = F.greatest(F.coalesce("bought.before", "matched"), F.coalesce("sold.before", "matched"))
    found = reach.join(matched, ACCOUNT).select(*ACCOUNT, first, second, (F.col("last_unit") - begin).alias("quantity"))
    gain = F.col("quantity") * (F.col("closing.price") - F.col("opening.price"))
    return found.select(
        *ACCOUNT,
        F.col("opening.exec_id").alias("open_exec_id"),
        F.col("closing.exec_id").alias("close_exec_id"),
        "opening.side",
        "quantity",
        F.when(F.col("opening.side") == "SELL", -gain).otherwise(gain).alias("profit"),
    )


# DuckDB statement of the same result: ranges of units compared with each other.
FIFO_LOTS_SQL = """
WITH e AS (
  SELECT *, sum(quantity) OVER (PARTITION BY account_id, symbol, side ORDER BY timestamp, exec_id) AS hi
  FROM dropcopy_trades WHERE exec_type = 'TRADE' AND side IN ('BUY', 'SELL') AND quantity > 0),
m AS (
  SELECT a.account_id, a.symbol, a.exec_id AS open_exec_id, b.exec_id AS close_exec_id, a.side,
         least(a.hi, b.hi) - greatest(a.hi - a.quantity, b.hi - b.quantity) AS quantity, a.price AS opened, b.price AS closed
  FROM e a JOIN e b ON a.account_id = b.account_id AND a.symbol = b.symbol AND a.side <> b.side
   AND (a.timestamp, a.exec_id) < (b.timestamp, b.exec_id)
   AND least(a.hi, b.hi) > greatest(a.hi - a.quantity, b.hi - b.quantity)),
used AS (SELECT exec_id, sum(quantity) AS q FROM (
  SELECT open_exec_id AS exec_id, quantity FROM m UNION ALL SELECT close_exec_id, quantity FROM m) GROUP BY exec_id)
SELECT account_id, symbol, open_exec_id, close_exec_id, side, CAST(quantity AS BIGINT) AS quantity,
       CASE WHEN isnan(opened) OR isnan(closed) THEN NULL
            ELSE (CASE side WHEN 'SELL' THEN -1 ELSE 1 END) * (quantity::BIGINT * (closed - opened)) END AS profit FROM m
UNION ALL
SELECT account_id, symbol, e.exec_id, NULL, side, CAST(quantity - coalesce(q, 0) AS BIGINT), NULL
FROM e LEFT JOIN used USING (exec_id) WHERE quantity > coalesce(q, 0)"""
