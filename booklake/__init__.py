"""booklake: a Spark-native engine for exchange market-data lakes.

The package loads book events, snapshots, trades and account records into a
partitioned Parquet lake, replays events into order books and price-level
books for any number of instruments and days at once, derives quotes,
aggressor-signed trades, aggregated executions and instrument tapes, checks
book integrity, and finds and backfills gaps in the lake.

Every operator is a function from DataFrames to DataFrames; I/O happens only
in ``booklake.sources`` and ``booklake.plans``.
"""

from booklake.session import SESSION_KEYS, build_session, ensure_utc, shared_dir

__all__ = ["SESSION_KEYS", "build_session", "ensure_utc", "shared_dir"]
