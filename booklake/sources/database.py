"""Extraction of source tables from the feed database over JDBC.

Each reader asks the database for exactly the rows it needs: one predicate
per session (symbol and a half-open UTC day range) or per day, so Spark
opens one connection and one partition per predicate and the server does
the filtering. Only the list of wanted sessions (a small key table, for
example the gaps found by ``booklake.plans.catalog``) is brought to the
driver to write the predicates; no market data is.

Table names follow the feed database: ``md_incremental``, ``md_snapshot``,
``md_trade``, ``order_mirror``, ``"TRADE"`` and ``"POSITION"``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booklake.functions.timecols import to_date, to_datetime

# Source tables of the feed database, by the lake dataset they feed.
TABLES = {
    "incrementals": "md_incremental",
    "snapshots": "md_snapshot",
    "trades": "md_trade",
    "mirror": "order_mirror",
    "dropcopy_trades": '"TRADE"',
    "account_positions": '"POSITION"',
}


def _quote(text: str) -> str:
    return "'" + str(text).replace("'", "''") + "'"


def _ts(value: dt.datetime) -> str:
    return _quote(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00"))


def day_range(start, end=None) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` in UTC; a bare date is its midnight and ``end`` defaults to a day later."""
    lo = to_datetime(start)
    hi = to_datetime(end) if end is not None else lo + dt.timedelta(days=1)
    return lo, hi


def session_predicates(sessions: Iterable[tuple[str, object]], ts_column: str = "ts") -> list[str]:
    """One WHERE clause per (symbol, day): exact symbol and the day's half-open UTC range."""
    out = []
    for symbol, day in sessions:
        lo, hi = day_range(to_date(day))
        out.append(f"symbol = {_quote(symbol)} AND {ts_column} >= {_ts(lo)} AND {ts_column} < {_ts(hi)}")
    return out


def read_sessions(
    spark: SparkSession, url: str, dataset: str, sessions: Iterable[tuple[str, object]], properties: dict | None = None
) -> DataFrame:
    """Rows of ``incrementals``, ``snapshots`` or ``trades`` for the given sessions, one partition each."""
    predicates = session_predicates(sessions)
    if not predicates:
        raise ValueError("no sessions to read")
    return spark.read.jdbc(url, TABLES[dataset], predicates=predicates, properties=properties or {})


def read_session_keys(
    spark: SparkSession, url: str, dataset: str, keys: DataFrame, properties: dict | None = None
) -> DataFrame:
    """As :func:`read_sessions`, for the (symbol, trade_date) rows of a key table."""
    wanted = [(r["symbol"], r["trade_date"]) for r in keys.select("symbol", "trade_date").distinct().collect()]
    return read_sessions(spark, url, dataset, wanted, properties)


def read_time_slice(
    spark: SparkSession, url: str, dataset: str, symbol: str, start, end=None, properties: dict | None = None
) -> DataFrame:
    """Rows of one symbol with ``start <= ts < end`` (end defaults to start plus 24 hours)."""
    lo, hi = day_range(start, end)
    where = f"symbol = {_quote(symbol)} AND ts >= {_ts(lo)} AND ts < {_ts(hi)}"
    return spark.read.jdbc(url, TABLES[dataset], predicates=[where], properties=properties or {})


def read_mirror(
    spark: SparkSession, url: str, start, end=None, slices: int = 24, properties: dict | None = None
) -> DataFrame:
    """Account order mirror rows with epoch-nanosecond ``ts`` in ``[start, end)``, in ``slices`` ranges."""
    lo, hi = day_range(start, end)
    lo_ns = int(lo.timestamp()) * 1_000_000_000
    hi_ns = int(hi.timestamp()) * 1_000_000_000
    step = max(1, (hi_ns - lo_ns) // slices)
    bounds = [*range(lo_ns, hi_ns, step), hi_ns]
    predicates = [f"ts >= {a} AND ts < {b}" for a, b in zip(bounds, bounds[1:])]
    return spark.read.jdbc(url, TABLES["mirror"], predicates=predicates, properties=properties or {})


def read_dropcopy(
    spark: SparkSession, url: str, start, end=None, properties: dict | None = None
) -> DataFrame:
    """Drop-copy executions with ``timestamp`` in ``[start, end)``, one partition per UTC day."""
    lo, hi = day_range(start, end)
    days = []
    cur = lo
    while cur < hi:
        nxt = min(hi, dt.datetime.combine(cur.date() + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc))
        days.append(f'"timestamp" >= {_ts(cur)} AND "timestamp" < {_ts(nxt)}')
        cur = nxt
    return spark.read.jdbc(url, TABLES["dropcopy_trades"], predicates=days, properties=properties or {})


def read_positions(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """The whole current positions table."""
    return spark.read.jdbc(url, TABLES["account_positions"], properties=properties or {})


def with_session_date(df: DataFrame, ts_column: str = "ts") -> DataFrame:
    """Add the UTC session date of a timestamp column."""
    from booklake.functions.timecols import utc_date

    return df.withColumn("trade_date", utc_date(F.col(ts_column)))
