"""Per-session health: one row per session seen in the events or the trades.

Each measure is a small per-session aggregate; the measures meet in outer
joins on the session key, whose inputs are already one row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.functions.timecols import utc_date
from booklake.session import SESSION_KEYS

K = list(SESSION_KEYS)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*K).agg(F.count(F.lit(1)).alias(name))


def session_summary(
    events: DataFrame,
    trades: DataFrame,
    skipped: DataFrame,
    violations: DataFrame,
    sided: DataFrame,
) -> DataFrame:
    """Events, open state, skipped events, book violations, trades and sided volume per session.

    ``events`` are typed events with ``trade_date``; ``trades`` the raw
    trades. Counts include exact repeats and are 0 where nothing applies.
    """
    ev = events.groupBy(*K).agg(
        F.count(F.lit(1)).alias("events"),
        F.max((F.col("status") == "OPEN").cast("int")).alias("_open"),
    )
    tr = _count(trades.select("symbol", utc_date(F.col("ts")).alias("trade_date")), "trades")
    vol = sided.groupBy(*K).agg(F.sum("quantity").cast("long").alias("sided_volume"))
    out = (
        ev.join(tr, K, "full_outer")
        .join(_count(skipped, "skipped"), K, "left")
        .join(_count(violations, "violations"), K, "left")
        .join(vol, K, "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        *K,
        F.coalesce("events", zero).alias("events"),
        F.coalesce(F.col("_open") == 1, F.lit(False)).alias("is_open"),
        F.coalesce("skipped", zero).alias("skipped"),
        F.coalesce("violations", zero).alias("violations"),
        F.coalesce("trades", zero).alias("trades"),
        F.coalesce("sided_volume", zero).alias("sided_volume"),
    )
