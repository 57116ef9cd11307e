"""Load jobs: export source tables to the lake by session, build books, backfill gaps.

Each job is one set-based Spark job over all the sessions it handles: pick
the sessions (a distinct, semi or anti join), write them with dynamic
partition overwrite, and append their row counts to the manifest. Rerunning
a job for the same sessions replaces exactly those sessions. Row counts come
from a projection of the source on (symbol, ts), which the Parquet reader
serves from two columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booklake.functions import titles as TT
from booklake.functions.timecols import nanos_to_timestamp, to_date, utc_date
from booklake.operators.events import normalize_events, sequence_events
from booklake.operators.history import HISTORY_EVENTS, books_at
from booklake.operators.levels import build_level_book
from booklake.operators.quotes import level_depth
from booklake.operators.replay import book_history, build_order_book
from booklake.plans import catalog as C
from booklake.session import materialize
from booklake.sources import lake as L
from booklake.sources.schemas import ACCOUNT_POSITIONS, DROPCOPY_TRADES, LEVEL, MIRROR, ORDER, SNAPSHOT_ORDER, SNAPSHOTS, TRADES

K = ["symbol", "trade_date"]

LAKE_EVENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("i", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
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

LAKE_SNAPSHOTS = T.StructType([*SNAPSHOTS.fields, T.StructField("trade_date", T.DateType())])
LAKE_TRADES = T.StructType([*TRADES.fields, T.StructField("trade_date", T.DateType())])
LAKE_MIRROR = T.StructType(
    [*MIRROR.fields, T.StructField("event_time", T.TimestampType()), T.StructField("trade_date", T.DateType())]
)
LAKE_DROPCOPY = T.StructType([*DROPCOPY_TRADES.fields, T.StructField("trade_date", T.DateType())])
LAKE_ORDER_BOOK = T.StructType(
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
LAKE_LEVEL_BOOK = T.StructType([*LAKE_ORDER_BOOK.fields[:-1], T.StructField("levels", T.ArrayType(LEVEL))])

# The applied events of each session side; a part starts with a row that holds the book so far in ``snap``.
LAKE_BOOK_HISTORY = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("book_side", T.StringType()),
        T.StructField("part", T.LongType()),
        T.StructField("i", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("msg_seq_num", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("broker", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("snap", T.ArrayType(SNAPSHOT_ORDER)),
    ]
)

# The last day that nanoseconds since 1970 in a 64-bit number reach.
LAST_DAY = dt.date(2262, 4, 11)

LAKE_SCHEMAS = {
    "events": LAKE_EVENTS,
    "snapshots": LAKE_SNAPSHOTS,
    "trades": LAKE_TRADES,
    "mirror": LAKE_MIRROR,
    "mirror_processed": LAKE_MIRROR,
    "dropcopy_trades": LAKE_DROPCOPY,
    "order_book": LAKE_ORDER_BOOK,
    "level_book": LAKE_LEVEL_BOOK,
    "book_history": LAKE_BOOK_HISTORY,
}


def read_stored(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """A lake dataset with its declared schema, or an empty one if nothing is stored.

    A run that leaves a session without snapshots or books cannot overwrite
    the session's files, so sessions whose newest manifest row counts 0 are
    left out.
    """
    rows = _files(spark, root, dataset)
    if dataset not in ("snapshots", "order_book", "level_book"):
        return rows
    of_dataset = (F.col("dataset") == L.MANIFEST_DATASET.get(dataset, dataset)) & (F.col("kind") == L.KIND_OF_DATASET[dataset])
    emptied = L.read_manifest(spark, root).where(of_dataset & (F.col("rows") == 0))
    return rows.join(F.broadcast(emptied.select(*K)), K, "left_anti").select(*rows.columns)


def _files(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    schema = LAKE_SCHEMAS[dataset]
    try:
        return L.read_lake(spark, root, dataset, schema)
    except Exception as err:  # a dataset never written has no folder
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _session_counts(df: DataFrame, dataset: str, kind: str) -> DataFrame:
    return df.groupBy(*K).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(dataset).alias("dataset"), F.lit(kind).alias("kind"), *K, "rows"
    )


def _restrict(df: DataFrame, sessions: DataFrame | None) -> DataFrame:
    return df if sessions is None else df.join(F.broadcast(sessions.select(*K).distinct()), K, "left_semi")


# --- market data ------------------------------------------------------------


def ingest_book_events(
    spark: SparkSession,
    incrementals: DataFrame,
    snapshots: DataFrame,
    root: str,
    sessions: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Store events (with trade_date and i) and the same sessions' snapshots.

    Only sessions with events are written; ``sessions`` optionally restricts
    the (symbol, trade_date) pairs. Returns this run's manifest rows.
    """
    run_id = run_id or L.new_run_id()
    typed = _restrict(normalize_events(incrementals), sessions)
    events = sequence_events(typed)
    # Sessions and row counts come from the typed rows: numbering changes neither.
    event_sessions = typed.select(*K).distinct()
    snaps = snapshots.withColumn("trade_date", utc_date(F.col("ts")))
    snaps = snaps.withColumn("price", F.when(F.isnan("price"), F.lit(None).cast("double")).otherwise(F.col("price")))
    snaps = snaps.join(event_sessions, K, "left_semi")
    # Numbering already spread every session over tasks by id block; write as is.
    L.write_partitions(
        events.select(*[f.name for f in LAKE_EVENTS.fields]), L.dataset_path(root, "events"), L.SESSION_PARTITIONS, ["i"],
        redistribute=False,
    )
    L.write_partitions(
        snaps.select(*[f.name for f in LAKE_SNAPSHOTS.fields]),
        L.dataset_path(root, "snapshots"),
        L.SESSION_PARTITIONS,
        ["msg_seq_num", "position"],
    )
    counts = _session_counts(typed, "events", TT.INCREMENTAL)
    snap_counts = _session_counts(snaps, "events", TT.SNAPSHOT)
    # A session with events but no snapshot rows still has its (empty) snapshot stored.
    snap_counts = (
        event_sessions.join(snap_counts, K, "left")
        .select(F.lit("events").alias("dataset"), F.lit(TT.SNAPSHOT).alias("kind"), *K, F.coalesce("rows", F.lit(0)).alias("rows"))
    )
    L.record_manifest(spark, root, counts.unionByName(snap_counts), run_id)
    return L.read_manifest(spark, root, run_id)


def ingest_trades(
    spark: SparkSession, trades: DataFrame, root: str, sessions: DataFrame | None = None, run_id: str | None = None
) -> DataFrame:
    """Store trades by session; NaN price as NULL. Returns this run's manifest rows."""
    run_id = run_id or L.new_run_id()
    df = trades.withColumn("trade_date", utc_date(F.col("ts")))
    df = df.withColumn("price", F.when(F.isnan("price"), F.lit(None).cast("double")).otherwise(F.col("price")))
    df = _restrict(df, sessions)
    L.write_partitions(df.select(*[f.name for f in LAKE_TRADES.fields]), L.dataset_path(root, "trades"), L.SESSION_PARTITIONS, ["trade_id"])
    L.record_manifest(spark, root, _session_counts(df, "trades", TT.TRADES), run_id)
    return L.read_manifest(spark, root, run_id)


def _nanos_range(start, end) -> tuple[int, int]:
    lo_day = to_date(start)
    hi_day = to_date(end) if end is not None else lo_day + dt.timedelta(days=1)
    lo = dt.datetime.combine(lo_day, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(hi_day, dt.time(), tzinfo=dt.timezone.utc)
    return int(lo.timestamp()) * 1_000_000_000, int(hi.timestamp()) * 1_000_000_000


def ingest_mirror(
    spark: SparkSession,
    mirror: DataFrame,
    root: str,
    start,
    end=None,
    processed: bool = False,
    days: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Store account mirror rows with ts in [start, end) by UTC day, keeping nanoseconds.

    ``event_time`` is ts truncated to the microsecond. The processed form
    is a separate dataset. ``days`` optionally restricts the trade dates.
    Returns this run's manifest rows.
    """
    run_id = run_id or L.new_run_id()
    lo, hi = _nanos_range(start, end)
    df = mirror.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    df = df.withColumn("event_time", nanos_to_timestamp(F.col("ts")))
    df = df.withColumn("trade_date", utc_date(F.col("event_time")))
    if days is not None:
        df = df.join(days.select("trade_date").distinct(), "trade_date", "left_semi")
    dataset = "mirror_processed" if processed else "mirror"
    kind = TT.MIRROR_PROCESSED if processed else TT.MIRROR
    L.write_partitions(df.select(*[f.name for f in LAKE_MIRROR.fields]), L.dataset_path(root, dataset), ["trade_date"], ["ts", "mirror_id"])
    counts = df.groupBy("trade_date").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("mirror").alias("dataset"), F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("symbol"), "trade_date", "rows"
    )
    L.record_manifest(spark, root, counts, run_id)
    return L.read_manifest(spark, root, run_id)


def ingest_dropcopy(
    spark: SparkSession, dropcopy: DataFrame, positions: DataFrame, root: str, start, end=None, run_id: str | None = None
) -> DataFrame:
    """Store drop-copy executions with timestamp in [start, end) by UTC day, and the whole positions table.

    The positions copy replaces the previous one. Returns this run's manifest rows.
    """
    run_id = run_id or L.new_run_id()
    lo = dt.datetime.combine(to_date(start), dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(to_date(end), dt.time(), tzinfo=dt.timezone.utc) if end is not None else lo + dt.timedelta(days=1)
    df = dropcopy.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    df = df.withColumn("trade_date", utc_date(F.col("timestamp")))
    L.write_partitions(df.select(*[f.name for f in LAKE_DROPCOPY.fields]), L.dataset_path(root, "dropcopy_trades"), ["trade_date"], ["exec_id"])
    positions.select(*[f.name for f in ACCOUNT_POSITIONS.fields]).write.mode("overwrite").parquet(L.dataset_path(root, "account_positions"))
    counts = df.groupBy("trade_date").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("dropcopy_trades").alias("dataset"), F.lit("dropcopy").alias("kind"), F.lit(None).cast("string").alias("symbol"), "trade_date", "rows"
    )
    L.record_manifest(spark, root, counts, run_id)
    return L.read_manifest(spark, root, run_id)


# --- books ------------------------------------------------------------------


def build_order_books(
    spark: SparkSession,
    incrementals: DataFrame,
    snapshots: DataFrame,
    root: str,
    sessions: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay open sessions and store their order books; returns the stored books of this run.

    Only the replayed sessions are overwritten. The replay output is already
    spread over tasks by session, so it is written without another shuffle.
    """
    run_id = run_id or L.new_run_id()
    events = _restrict(incrementals.withColumn("trade_date", utc_date(F.col("ts"))), sessions).drop("trade_date")
    if sessions is not None:
        snapshots = snapshots.withColumn("trade_date", utc_date(F.col("ts"))).join(
            F.broadcast(sessions.select(*K).distinct()), K, "left_semi"
        ).drop("trade_date")
    book = build_order_book(events, snapshots)
    L.write_partitions(book, L.dataset_path(root, "order_book"), L.SESSION_PARTITIONS, ["book_side", "inc_code"], redistribute=False)
    is_open = F.max(F.coalesce(F.col("status") == "OPEN", F.lit(False)))
    replayed = events.withColumn("trade_date", utc_date(F.col("ts"))).groupBy(*K).agg(is_open.alias("open"))
    files = _files(spark, root, "order_book")
    written = files.join(F.broadcast(replayed.where("open").select(*K)), K, "left_semi").select(*files.columns)
    # a session that is no longer open keeps its old files, but counts 0 rows from now on
    counts = replayed.select(*K).join(written.groupBy(*K).agg(F.count(F.lit(1)).alias("rows")), K, "left").select(
        F.lit("order_book").alias("dataset"), F.lit(TT.BOOK).alias("kind"), *K, F.coalesce("rows", F.lit(0)).alias("rows")
    )
    L.record_manifest(spark, root, counts, run_id)
    return written


def build_level_books(
    spark: SparkSession, order_books: DataFrame, root: str, max_levels: int = 100, run_id: str | None = None
) -> DataFrame:
    """Collapse stored order books into level books and store them; returns the stored level books."""
    run_id = run_id or L.new_run_id()
    levels = build_level_book(order_books, max_levels)
    L.write_partitions(levels, L.dataset_path(root, "level_book"), L.SESSION_PARTITIONS, ["book_side", "inc_code"], redistribute=False)
    stored = _files(spark, root, "level_book").join(F.broadcast(order_books.select(*K).distinct()), K, "left_semi")
    L.record_manifest(spark, root, _session_counts(stored, "level_book", TT.BOOK), run_id)
    return stored


def build_books(
    spark: SparkSession,
    incrementals: DataFrame,
    snapshots: DataFrame,
    root: str,
    sessions: DataFrame | None = None,
    max_levels: int = 100,
    run_id: str | None = None,
) -> DataFrame:
    """Replay open sessions and store their order and level books.

    The level book is derived from the stored order book, so the replay runs
    once and its stored output cuts the lineage. Returns this run's manifest
    rows (kind 'book' for both).
    """
    run_id = run_id or L.new_run_id()
    order_books = build_order_books(spark, incrementals, snapshots, root, sessions, run_id)
    build_level_books(spark, order_books, root, max_levels, run_id)
    run = L.read_manifest(spark, root, run_id)
    emptied = run.where((F.col("dataset") == "order_book") & (F.col("rows") == 0))
    L.record_manifest(spark, root, emptied.withColumn("dataset", F.lit("level_book")), run_id)
    return L.read_manifest(spark, root, run_id).where("rows > 0")


def store_book_history(spark: SparkSession, incrementals: DataFrame, snapshots: DataFrame, root: str, every: int = HISTORY_EVENTS) -> None:
    """Store the changes of every open session's books, with a full book every so many events.

    Only the sessions of ``incrementals`` are overwritten.
    """
    history = book_history(normalize_events(incrementals), snapshots, every).withColumnRenamed("_seg", "part")
    L.write_partitions(history, L.dataset_path(root, "book_history"), L.SESSION_PARTITIONS, ["book_side", "part", "i"], redistribute=False)


def stored_books_at(spark: SparkSession, root: str, moments: DataFrame) -> DataFrame:
    """Books at the moments (symbol, at), from the stored history."""
    return books_at(read_stored(spark, root, "book_history").withColumnRenamed("part", "_seg"), moments)


def backfill_books(
    spark: SparkSession, incrementals: DataFrame, snapshots: DataFrame, listing: DataFrame, root: str, max_levels: int = 100
) -> DataFrame:
    """Build books for stored event sessions that have an incremental file but no book file yet.

    Stored sessions are those of the listing plus this lake's manifest, so a
    second run builds nothing. Returns one row per built session with the
    row counts of both books.
    """
    stored = C.stored_files(listing).select("dataset", "kind", "symbol", "trade_date").unionByName(
        L.stored_sessions(L.read_manifest(spark, root))
    )
    with_events = stored.where((F.col("dataset") == "events") & (F.col("kind") == TT.INCREMENTAL)).select(*K).distinct()
    with_books = stored.where(F.col("dataset") == "order_book").select(*K).distinct()
    needed = with_events.join(with_books, K, "left_anti")
    built = build_books(spark, incrementals, snapshots, root, needed, max_levels)
    order_rows = built.where(F.col("dataset") == "order_book").select(*K, F.col("rows").alias("order_rows"))
    level_rows = built.where(F.col("dataset") == "level_book").select(*K, F.col("rows").alias("level_rows"))
    return order_rows.join(level_rows, K, "full_outer").select(
        *K, F.coalesce("order_rows", F.lit(0)).alias("order_rows"), F.coalesce("level_rows", F.lit(0)).alias("level_rows")
    )


# --- backfills --------------------------------------------------------------


def _stored_with_manifest(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    return C.stored_files(listing).select("dataset", "kind", "symbol", "trade_date").unionByName(
        L.stored_sessions(L.read_manifest(spark, root))
    )


def backfill_symbol(
    spark: SparkSession,
    incrementals: DataFrame,
    snapshots: DataFrame,
    trades: DataFrame,
    listing: DataFrame,
    root: str,
    symbol: str,
    dataset: str = "events",
    overwrite: bool = True,
) -> DataFrame:
    """Export every source day of one symbol, or with ``overwrite=False`` only days not yet stored.

    For events a day counts as stored when it has both an incremental and a
    snapshot file. Returns dataset, symbol, trade_date and source rows per
    exported session.
    """
    if dataset == "events":
        source = incrementals.where(F.col("symbol") == symbol)
    elif dataset == "trades":
        source = trades.where(F.col("symbol") == symbol)
    else:
        raise ValueError(f"unknown dataset {dataset!r}")
    days = source.select("symbol", utc_date(F.col("ts")).alias("trade_date")).distinct()
    if not overwrite:
        stored = _stored_with_manifest(spark, listing, root).where(F.col("symbol") == symbol)
        if dataset == "events":
            inc = stored.where((F.col("dataset") == "events") & (F.col("kind") == TT.INCREMENTAL)).select(*K)
            snap = stored.where((F.col("dataset") == "events") & (F.col("kind") == TT.SNAPSHOT)).select(*K)
            done = inc.intersect(snap)
        else:
            done = stored.where((F.col("dataset") == "trades") & (F.col("kind") == TT.TRADES)).select(*K).distinct()
        days = days.join(done, K, "left_anti")
    if dataset == "events":
        written = ingest_book_events(spark, source, snapshots.where(F.col("symbol") == symbol), root, days)
        written = written.where(F.col("kind") == TT.INCREMENTAL)
    else:
        written = ingest_trades(spark, source, root, days)
    return written.select(F.lit(dataset).alias("dataset"), "symbol", "trade_date", "rows")


def backfill_missing(
    spark: SparkSession,
    incrementals: DataFrame,
    snapshots: DataFrame,
    trades: DataFrame,
    mirror: DataFrame,
    catalog: DataFrame,
    listing: DataFrame,
    root: str,
    dataset: str = "events",
    start=None,
    end=None,
    symbol: str | None = None,
) -> DataFrame:
    """Export the sessions the catalog expects but the lake lacks; one row per exported gap.

    Events gaps come from missing incremental files only. What this lake
    already holds (its manifest) counts as stored, so a second run exports
    nothing new.
    """
    manifest = L.stored_sessions(L.read_manifest(spark, root))
    if dataset == "events":
        gaps = C.missing_events(catalog, listing, start, end, symbol, [TT.INCREMENTAL], manifest=manifest).select(*K)
        src = incrementals.withColumn("trade_date", utc_date(F.col("ts"))).join(gaps, K, "left_semi").drop("trade_date")
        written = ingest_book_events(spark, src, snapshots, root, gaps)
        written = written.where(F.col("kind") == TT.INCREMENTAL)
        return written.select(F.lit("events").alias("dataset"), "symbol", "trade_date", "rows")
    if dataset == "trades":
        gaps = C.missing_trades(catalog, listing, start, end, symbol, manifest=manifest).select(*K)
        src = trades.withColumn("trade_date", utc_date(F.col("ts"))).join(gaps, K, "left_semi").drop("trade_date")
        written = ingest_trades(spark, src, root, gaps)
        return written.select(F.lit("trades").alias("dataset"), "symbol", "trade_date", "rows")
    if dataset == "mirror":
        gaps = C.missing_mirror(catalog, listing, start, end, manifest=manifest)
        lo = to_date(start) if start is not None else dt.date(1970, 1, 1)
        hi = to_date(end) + dt.timedelta(days=1) if end is not None else LAST_DAY
        written = ingest_mirror(spark, mirror, root, lo, hi, days=gaps)
        return written.select(F.lit("mirror").alias("dataset"), "symbol", "trade_date", "rows")
    raise ValueError(f"unknown dataset {dataset!r}")


def daily_load(
    spark: SparkSession,
    incrementals: DataFrame,
    snapshots: DataFrame,
    trades: DataFrame,
    mirror: DataFrame,
    root: str,
    as_of,
    roots=("DOL", "WDO"),
) -> DataFrame:
    """Export as_of's events and trades of the day's active dollar-futures pair.

    Returns one row per (dataset, symbol) exported with its source rows.
    """
    day = to_date(as_of)
    lo = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=1)
    day_mirror = mirror.where(
        (F.col("ts") >= F.lit(int(lo.timestamp()) * 1_000_000_000)) & (F.col("ts") < F.lit(int(hi.timestamp()) * 1_000_000_000))
    )
    pair = C.active_contracts(day_mirror, roots).where(F.col("trade_date") == F.lit(day)).select("symbol", "trade_date")
    in_day = (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))
    ev = incrementals.where(in_day)
    tr = trades.where(in_day)
    events_written = ingest_book_events(spark, ev, snapshots.where(in_day), root, pair)
    trades_written = ingest_trades(spark, tr, root, pair)
    out = events_written.where(F.col("kind") == TT.INCREMENTAL).select(F.lit("events").alias("dataset"), "symbol", "trade_date", "rows")
    return out.unionByName(trades_written.select(F.lit("trades").alias("dataset"), "symbol", "trade_date", "rows"))


# --- catalog ----------------------------------------------------------------


def write_catalog(catalog: DataFrame, path: str, sep: str = ",") -> None:
    """Write header CSV files ('title') per catalog value under ``path``.

    Spaces inside titles are kept as written.
    """
    (
        catalog.select("title", "catalog")
        .write.mode("overwrite")
        .partitionBy("catalog")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


CATALOG_CSV = T.StructType([T.StructField("title", T.StringType()), T.StructField("catalog", T.StringType())])


def read_catalog(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a catalog written by :func:`write_catalog` with a declared schema."""
    return (
        spark.read.schema(CATALOG_CSV)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .select("catalog", F.coalesce("title", F.lit("")).alias("title"))  # CSV reads an empty text as NULL
    )


def refresh_catalog(
    spark: SparkSession,
    incrementals: DataFrame,
    snapshots: DataFrame,
    trades: DataFrame,
    mirror: DataFrame,
    old_catalog: DataFrame,
    out_path: str,
    as_of,
    sep: str = ",",
) -> DataFrame:
    """Add recent source symbol-days to the catalog and write it as a new version at ``out_path``.

    ``out_path`` must differ from where ``old_catalog`` was read; the merged
    catalog is read back from it.
    """
    new = C.recent_titles(incrementals, snapshots, trades, mirror, as_of)
    merged = C.refreshed_catalog(old_catalog, new)
    write_catalog(merged, out_path, sep)
    return read_catalog(spark, out_path, sep)


def nightly_refresh(
    spark: SparkSession,
    incrementals: DataFrame,
    snapshots: DataFrame,
    trades: DataFrame,
    mirror: DataFrame,
    old_catalog: DataFrame,
    listing: DataFrame,
    root: str,
    catalog_path: str,
    as_of,
) -> DataFrame:
    """Refresh the catalog, export every gap that the source can fill, build the books, and report each gap.

    The refreshed catalog is written to ``catalog_path``. Event sessions bring
    their snapshots along; a missing snapshot file alone exports nothing.
    Stored sessions are left as they are, so a second run loads nothing.
    Returns (dataset, symbol, trade_date, outcome, rows, book_rows), with
    outcome 'loaded', 'no_source' or 'left'.
    """
    catalog = refresh_catalog(spark, incrementals, snapshots, trades, mirror, old_catalog, catalog_path, as_of)
    # the gaps as they are before anything is exported
    gaps = materialize(C.gap_report(catalog, listing, manifest=L.stored_sessions(L.read_manifest(spark, root))))
    of = lambda kind: gaps.where(F.col("dataset") == kind).select(*K)
    run_id = L.new_run_id()
    exported = ingest_book_events(spark, incrementals, snapshots, root, of(TT.INCREMENTAL), run_id).where(F.col("kind") == TT.INCREMENTAL)
    build_books(spark, incrementals, snapshots, root, exported.select(*K), run_id=run_id)
    ingest_trades(spark, trades, root, of(TT.TRADES), run_id)
    ingest_mirror(spark, mirror, root, dt.date(1970, 1, 1), LAST_DAY, days=of(TT.MIRROR), run_id=run_id)

    run = L.read_manifest(spark, root, run_id)
    done = run.where(F.col("kind") != TT.BOOK).select(F.col("kind").alias("dataset"), *K, "rows")
    books = run.where(F.col("dataset") == "order_book").select(F.lit(TT.INCREMENTAL).alias("dataset"), *K, F.col("rows").alias("book_rows"))
    # only snapshots can be in the source and yet not be exported
    left = snapshots.select(F.lit(TT.SNAPSHOT).alias("dataset"), "symbol", utc_date(F.col("ts")).alias("trade_date")).distinct().withColumn("in_source", F.lit(True))
    rows = F.coalesce("rows", F.lit(0))
    same_gap = (F.col("g.dataset") == F.col("d.dataset")) & F.col("g.symbol").eqNullSafe(F.col("d.symbol")) & (F.col("g.trade_date") == F.col("d.trade_date"))
    counted = gaps.alias("g").join(done.alias("d"), same_gap, "left").select("g.*", rows.alias("rows"))
    outcome = F.when(F.col("rows") > 0, "loaded").when(F.col("in_source"), "left").otherwise("no_source")
    return counted.join(books, ["dataset", *K], "left").join(left, ["dataset", *K], "left").select(
        "dataset", *K, outcome.alias("outcome"), "rows", F.coalesce("book_rows", F.lit(0)).alias("book_rows")
    )


# --- readers ----------------------------------------------------------------


def read_sessions(spark: SparkSession, root: str, dataset: str, symbols=None, dates=None) -> DataFrame:
    """Stored rows of one dataset for the chosen sessions; all when a filter is None.

    Symbols and dates are partition values, so the filters prune folders
    before any file is opened. Datasets are independent of each other, and
    a session that is not stored simply gives no rows.
    """
    df = read_stored(spark, root, dataset)
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    if dates is not None:
        df = df.where(F.col("trade_date").isin([to_date(d) for d in dates]))
    return df


def stored_depth(spark: SparkSession, root: str, n: int = 10, symbols=None, start=None, end=None) -> DataFrame:
    """Top-``n`` prices and quantities of both sides at every message end, from stored level books alone.

    ``symbols`` are exact, ``start`` and ``end`` inclusive dates; only the
    folders of those sessions are read.
    """
    books = read_sessions(spark, root, "level_book", symbols)
    if start is not None:
        books = books.where(F.col("trade_date") >= F.lit(to_date(start)))
    if end is not None:
        books = books.where(F.col("trade_date") <= F.lit(to_date(end)))
    return level_depth(books, n)


def read_account_data(spark: SparkSession, root: str, days=None, processed: bool = False) -> DataFrame:
    """Stored account mirror rows of the given UTC days (all when None), raw or processed.

    A processed day never stands in for a raw one; an absent day gives an
    empty result with the same columns.
    """
    df = read_stored(spark, root, "mirror_processed" if processed else "mirror")
    if days is not None:
        if not isinstance(days, (list, tuple, set)):
            days = [days]
        df = df.where(F.col("trade_date").isin([to_date(d) for d in days]))
    return df


# --- SQL statements of the results ------------------------------------------
#
# DuckDB statements over the source tables stating what the load jobs store
# (and read back) in their regular whole-table runs; tests compare the two.

INGEST_BOOK_EVENTS_SQL = """
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date,
       row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE) ORDER BY id) - 1 AS i,
       id, ts, msg_seq_num, event_type, side, position, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       quantity, broker, order_id, order_ts, status
FROM incrementals"""

INGEST_TRADES_SQL = """
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date, trade_id, ts, msg_seq_num,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, quantity, buyer, seller, crossed, deleted
FROM trades"""

INGEST_MIRROR_SQL = """
SELECT mirror_id, ts, make_timestamp((ts // 1000)) AS event_time,
       CAST(make_timestamp((ts // 1000)) AS DATE) AS trade_date,
       symbol, account_id, order_id, cl_ord_id, side, order_type, price, quantity, filled_quantity, ord_status, text
FROM mirror"""

INGEST_DROPCOPY_SQL = """
SELECT exec_id, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS trade_date, symbol, account_id,
       order_id, side, price, quantity, exec_type, contra_broker
FROM dropcopy_trades"""

READ_DATASET_SQL = """
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date, ts, msg_seq_num,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, quantity
FROM trades"""

READ_ACCOUNT_DATA_SQL = """
SELECT mirror_id, ts, make_timestamp((ts // 1000)) AS event_time, symbol, account_id, price, quantity
FROM mirror"""

CATALOG_CSV_SQL = "SELECT catalog, title FROM catalog_titles"
