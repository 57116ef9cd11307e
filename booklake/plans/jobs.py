"""Ready-to-run jobs over a folder of source tables.

Every function here takes ``(spark, root)``, where ``root`` holds one Parquet
dataset per source table (``incrementals``, ``snapshots``, ``trades``,
``mirror``, ``dropcopy_trades``, ``account_positions``, ``catalog_titles``,
``lake_files``), and returns a DataFrame. They are the entry points a
scheduler or a notebook calls; the operators they combine live in
``booklake.operators`` and ``booklake.plans``.

Jobs that store data (ingest, backfill, books, catalog files) write into a
fresh folder under the cluster's shared checkpoint directory and return
what they stored, read back from the lake.

Parameters that a job needs and a caller usually varies (a symbol, a date
range, a dataset) are keyword arguments with the defaults used for regular
runs over whole tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booklake.functions import titles as TT
from booklake.functions.timecols import to_date, utc_date
from booklake.operators import events as EV
from booklake.operators import executions as EX
from booklake.operators import levels as LV
from booklake.operators import lots as LO
from booklake.operators import orders as OR
from booklake.operators import quality as QA
from booklake.operators import quotes as QU
from booklake.operators import replay as RP
from booklake.operators import summary as SU
from booklake.operators import tapes as TP
from booklake.operators import trades as TR
from booklake.plans import catalog as CA
from booklake.plans import loads as LD
from booklake.plans import monitoring as MO
from booklake.session import materialize, shared_dir
from booklake.sources import flat as FL
from booklake.sources.tables import Sources

K = ["symbol", "trade_date"]

# The busiest instrument and the whole promised calendar of the feed, used by
# the single-symbol jobs (time_slice, backfill_symbol) in regular runs.
BUSY_SYMBOL = "WDOJ25"
FEED_START = "2025-02-03"
FEED_END = "2025-04-02"

# Widest day range a nanosecond epoch can express; "every stored day".
ALL_DAYS = (dt.date(1970, 1, 1), dt.date(2262, 4, 11))


def _midnight(day) -> dt.datetime:
    return dt.datetime.combine(to_date(day), dt.time(), tzinfo=dt.timezone.utc)


class Market:
    """Lazily derived market tables of one source folder, shared within a job.

    ``symbols`` (exact), ``roots`` (how symbols begin), ``start`` and ``end``
    (inclusive UTC dates) choose sessions. The source tables are filtered, so
    nothing is replayed for other sessions.
    """

    def __init__(self, spark: SparkSession, root: str, symbols=None, start=None, end=None, roots=None):
        self.spark = spark
        self.root = root
        self.src = Sources(spark, root)
        self.chosen = []
        if symbols is not None:
            self.chosen.append(F.col("symbol").isin(list(symbols)))
        if roots is not None:
            self.chosen.append(reduce(or_, (F.col("symbol").startswith(r) for r in roots), F.lit(False)))
        if start is not None:
            self.chosen.append(F.col("ts") >= F.lit(_midnight(start)))
        if end is not None:
            self.chosen.append(F.col("ts") < F.lit(_midnight(end) + dt.timedelta(days=1)))

    def _sessions(self, table: DataFrame) -> DataFrame:
        return reduce(DataFrame.where, self.chosen, table)

    @cached_property
    def incrementals(self) -> DataFrame:
        return self._sessions(self.src.incrementals)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._sessions(self.src.snapshots)

    @cached_property
    def trades(self) -> DataFrame:
        return self._sessions(self.src.trades)

    @cached_property
    def events(self) -> DataFrame:
        return EV.normalize_events(self.incrementals)

    @cached_property
    def sequenced(self) -> DataFrame:
        return EV.sequence_events(self.events)

    @cached_property
    def open_sequenced(self) -> DataFrame:
        return EV.keep_open_sessions(self.sequenced)

    @cached_property
    def replay(self) -> RP.Replay:
        return RP.Replay(self.incrementals, self.snapshots)

    @cached_property
    def order_book(self) -> DataFrame:
        return RP.build_order_book(self.incrementals, self.snapshots)

    @cached_property
    def level_book(self) -> DataFrame:
        return LV.build_level_book(self.replay).rows()

    def top_replay(self, n: int) -> RP.Replay:
        """The replay of the level book for uses that look at its first ``n`` levels only."""
        return LV.build_level_book(self.replay, min(n, LV.MAX_LEVELS))

    def top_levels(self, n: int) -> DataFrame:
        """The rows of ``top_replay``."""
        return self.top_replay(n).rows()

    @cached_property
    def quotes(self) -> DataFrame:
        return QU.quotes(self.top_replay(1))

    @cached_property
    def eligible(self) -> DataFrame:
        return TR.eligible_trades(self.trades)

    def sided(self, strict: bool = False) -> DataFrame:
        return TR.sided_trades(self.trades, self.quotes, strict=strict)

    def materialized(self) -> "Market":
        """Cut the lineage after the replay when several outputs reuse the books.

        Only keys, the top level and the outcome of the integrity checks are
        stored. They stand in for the books wherever nothing else is needed;
        quotes feed both the spread check and the trade classification.
        """
        checked = materialize(QA.with_checks(LV.build_level_book(self.replay)))
        self.__dict__["level_book"] = self.__dict__["order_book"] = checked
        self.__dict__["quotes"] = materialize(QU.quotes(self.level_book))
        return self


# --- events -----------------------------------------------------------------


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw book events with declared types, UTC time and their session date."""
    return Market(spark, root).events


def sequence_events(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based arrival ordinal of every event within its session."""
    return Market(spark, root).sequenced.select("id", "symbol", "trade_date", "i")


def open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that reached the open state, with their event counts."""
    return EV.open_sessions(Market(spark, root).events)


def route_sides(spark: SparkSession, root: str) -> DataFrame:
    """Each event routed to the bid, the ask, or both books."""
    return EV.route_sides(Market(spark, root).events).select("id", "symbol", "trade_date", "book_side")


def time_slice(spark: SparkSession, root: str, symbol: str = BUSY_SYMBOL, start=FEED_START, end=FEED_END) -> DataFrame:
    """Book events of one symbol in ``[start, end)``, as the extraction reads them."""
    return EV.time_slice(Sources(spark, root).incrementals, symbol, start, end)


def attach_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every STARTED event with the snapshot rows of equal symbol and ts, per side."""
    m = Market(spark, root)
    return EV.attach_snapshots(m.events, m.src.snapshots)


def encode_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids replaced by zero-based codes in order of first appearance per session."""
    return EV.encode_order_ids(Market(spark, root).sequenced)


def running_depth(spark: SparkSession, root: str) -> DataFrame:
    """Running count of resting orders per side and the per-side depth bound."""
    return EV.running_depth(Market(spark, root).sequenced)


# --- books ------------------------------------------------------------------


def build_order_book(spark: SparkSession, root: str) -> DataFrame:
    """Replay every open session into per-side books and store them; returns the stored books."""
    m = Market(spark, root)
    book = LD.build_order_books(spark, m.src.incrementals, m.src.snapshots, shared_dir(spark, "lake"))
    return book.select("symbol", "trade_date", "book_side", "inc_code", "ts", "msg_seq_num", "event_type", "orders")


def build_level_book(spark: SparkSession, root: str, max_levels: int = 100) -> DataFrame:
    """Replay, collapse to price levels and store both books; returns the stored level book."""
    m = Market(spark, root)
    lake = shared_dir(spark, "lake")
    order_books = LD.build_order_books(spark, m.src.incrementals, m.src.snapshots, lake)
    book = LD.build_level_books(spark, order_books, lake, max_levels)
    return book.select("symbol", "trade_date", "book_side", "inc_code", "ts", "msg_seq_num", "event_type", "levels")


def book_at(spark: SparkSession, root: str, moments: DataFrame | None = None) -> DataFrame:
    """Both sides' full books at chosen moments (symbol, at), by default at each of the accounts' executions.

    The books' history is stored as changes with a full book now and then, and
    the moments are answered from that store.
    """
    s = Sources(spark, root)
    if moments is None:
        moments = s.dropcopy_trades.select("symbol", F.col("timestamp").alias("at"))
    lake = shared_dir(spark, "lake")
    LD.store_book_history(spark, s.incrementals, s.snapshots, lake)
    return LD.stored_books_at(spark, lake, moments)


def skipped_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of open sessions the replay skipped on both sides."""
    m = Market(spark, root)
    return RP.skipped_events(m.open_sequenced, m.order_book)


def attach_events(spark: SparkSession, root: str) -> DataFrame:
    """Every order-book row with the columns of the event that produced it."""
    m = Market(spark, root)
    return RP.attach_events(m.order_book, m.sequenced)


def resting_orders(spark: SparkSession, root: str, **sessions) -> DataFrame:
    """How long each order rested in the book, and how near the top it came."""
    return OR.resting_orders(Market(spark, root, **sessions).replay)


def message_ends(spark: SparkSession, root: str) -> DataFrame:
    """Book rows of the last applied event of each message."""
    return QU.message_ends(Market(spark, root).order_book)


def project_depth(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top-``n`` level prices and quantities of every level-book row."""
    return LV.project_depth(Market(spark, root).top_levels(n), n)


# --- quotes and depth -------------------------------------------------------


def quotes(spark: SparkSession, root: str, **sessions) -> DataFrame:
    """Best bid and ask at the end of each message of every open session, or of those chosen."""
    return Market(spark, root, **sessions).quotes


def level_prices(spark: SparkSession, root: str, n: int = 10, **sessions) -> DataFrame:
    """Top-``n`` prices of both sides at every message end."""
    return QU.level_prices(Market(spark, root, **sessions).top_replay(n), n)


def level_quantities(spark: SparkSession, root: str, n: int = 10, **sessions) -> DataFrame:
    """Top-``n`` quantities of both sides at every message end."""
    return QU.level_quantities(Market(spark, root, **sessions).top_replay(n), n)


def stored_depth(spark: SparkSession, root: str, n: int = 10, symbols=None, start=None, end=None) -> DataFrame:
    """Store both books, then read the top ``n`` levels of the chosen sessions from the stored level books."""
    s = Sources(spark, root)
    lake = shared_dir(spark, "lake")
    LD.build_books(spark, s.incrementals, s.snapshots, lake)
    return LD.stored_depth(spark, lake, n, symbols, start, end)


def previous_quote(spark: SparkSession, root: str) -> DataFrame:
    """Each message's first quote row paired with the previous message's."""
    return QU.previous_quote(Market(spark, root).quotes)


# --- trades -----------------------------------------------------------------


def eligible_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades that can be classified by aggressor."""
    return Market(spark, root).eligible


def trades_asof_quotes(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Eligible trades with the quote prevailing before their message."""
    m = Market(spark, root)
    out = TR.trades_asof_quotes(m.eligible, m.quotes, strict=strict)
    return out.select(*K, "trade_id", "msg_seq_num", "price", "bid", "ask")


def sided_trades(spark: SparkSession, root: str, strict: bool = False, **sessions) -> DataFrame:
    """Aggressor side of every eligible trade: 0 buy, 1 sell, 2 unknown."""
    return Market(spark, root, **sessions).sided(strict)


def trade_bars(spark: SparkSession, root: str, seconds: int = 60, **sessions) -> DataFrame:
    """Price and aggressor-volume bars per symbol and minute."""
    return TR.trade_bars(Market(spark, root, **sessions).sided(), seconds)


def broker_flow(spark: SparkSession, root: str, **sessions) -> DataFrame:
    """What each broker bought, sold and initiated per symbol and day."""
    return TR.broker_flow(Market(spark, root, **sessions).sided())


def execution_quality(spark: SparkSession, root: str) -> DataFrame:
    """What each account's executions cost against the middle of the market, per symbol."""
    m = Market(spark, root)
    return EX.execution_quality(m.src.dropcopy_trades, m.quotes)


def trades_per_message(spark: SparkSession, root: str) -> DataFrame:
    """Per trade message: last fill, total quantity, first price and fill count."""
    return TR.trades_per_message(Market(spark, root).sided())


def link_fragments(spark: SparkSession, root: str, packet: int = 17) -> DataFrame:
    """Trade messages continuing into the next one, labelled with their chain's last message."""
    linked = TR.link_fragments(TR.trades_per_message(Market(spark, root).sided()), packet)
    return linked.select(*K, "msg_seq_num", "continues", "chain_end")


def aggregated_trades(spark: SparkSession, root: str, packet: int = 17, **sessions) -> DataFrame:
    """Executions split over feed messages rejoined into one row per chain."""
    return TR.aggregated_trades(Market(spark, root, **sessions).sided(), packet)


def aggressor_volume(spark: SparkSession, root: str) -> DataFrame:
    """Buy-, sell- and un-classified traded volume per symbol and day."""
    return TR.aggressor_volume(Market(spark, root).sided())


def unknown_side_count(spark: SparkSession, root: str) -> DataFrame:
    """Trades whose aggressor is unknown, per session, with the total."""
    return TR.unknown_side_count(Market(spark, root).sided())


# --- quality ----------------------------------------------------------------


def check_spread(spark: SparkSession, root: str) -> DataFrame:
    """Locked or crossed quote rows."""
    return QA.check_spread(Market(spark, root).quotes)


def check_price_order(spark: SparkSession, root: str) -> DataFrame:
    """Level-book rows with misordered prices before the first empty level."""
    return QA.check_price_order(LV.build_level_book(Market(spark, root).replay))


def check_book_holes(spark: SparkSession, root: str) -> DataFrame:
    """Level-book rows with a price after the first empty level."""
    return QA.check_book_holes(LV.build_level_book(Market(spark, root).replay))


def book_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every book-integrity violation of every open session."""
    m = Market(spark, root).materialized()
    return QA.book_integrity_report(m.quotes, m.level_book)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-session events, open state, skipped events, violations, trades and sided volume."""
    m = Market(spark, root).materialized()
    violations = QA.book_integrity_report(m.quotes, m.level_book)
    skipped = RP.skipped_events(m.open_sequenced, m.order_book)
    return SU.session_summary(m.events, m.src.trades, skipped, violations, m.sided())


# --- tapes ------------------------------------------------------------------


def book_tape(spark: SparkSession, root: str, **sessions) -> DataFrame:
    """Every applied event of every open session, or of those chosen, with both sides' best levels."""
    m = Market(spark, root, **sessions)
    return TP.book_tape(m.top_levels(1), m.sequenced)


def pair_tape(spark: SparkSession, root: str, roots=("DOL", "WDO"), **sessions) -> DataFrame:
    """Paired futures of one maturity interleaved by message with both legs' best levels."""
    m = Market(spark, root, roots=roots, **sessions)
    return TP.pair_tape(TP.book_tape(m.top_levels(1), m.sequenced), roots)


def pair_dislocations(spark: SparkSession, root: str, roots=("DOL", "WDO")) -> DataFrame:
    """Episodes in which one paired future could be sold above the price of buying the other."""
    return TP.pair_dislocations(pair_tape(spark, root, roots), roots)


# --- catalog and coverage ---------------------------------------------------


def parse_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalog titles split into symbol, kind, field, side and date."""
    return CA.parse_titles(Sources(spark, root).catalog_titles)


def filter_catalog(
    spark: SparkSession, root: str, start="2025-02-10", end="2025-03-21", kind: str | None = "incremental", **kw
) -> DataFrame:
    """Parsed titles within inclusive dates and of a kind (substring)."""
    return CA.filter_catalog(CA.parse_titles(Sources(spark, root).catalog_titles), start, end, kind=kind, **kw)


def event_coverage(spark: SparkSession, root: str, source: str = "lake", **kw) -> DataFrame:
    """Dates per symbol and event type in the lake (or the catalog)."""
    s = Sources(spark, root)
    return CA.event_coverage(source, s.catalog_titles, s.lake_files, **kw)


def trade_coverage(spark: SparkSession, root: str, source: str = "lake", **kw) -> DataFrame:
    """Dates with trade files per symbol."""
    s = Sources(spark, root)
    return CA.trade_coverage(source, s.catalog_titles, s.lake_files, **kw)


def mirror_coverage(spark: SparkSession, root: str, source: str = "lake", **kw) -> DataFrame:
    """Dates with raw mirror files."""
    s = Sources(spark, root)
    return CA.mirror_coverage(source, s.catalog_titles, s.lake_files, **kw)


def book_coverage(spark: SparkSession, root: str, book: str = "order_book", **kw) -> DataFrame:
    """Dates per symbol, field and side of a stored book, empty cells included."""
    return CA.book_coverage(Sources(spark, root).lake_files, book, **kw)


def complete_event_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored symbol-days with both an incremental and a snapshot file."""
    return CA.complete_event_days(Sources(spark, root).lake_files)


def matching_dates(spark: SparkSession, root: str, roots=("DOL", "WDO")) -> DataFrame:
    """Per maturity, days on which every paired root has stored events and trades."""
    return CA.matching_dates(Sources(spark, root).lake_files, roots)


def available_dates(spark: SparkSession, root: str, dataset: str = "events", symbol: str | None = None, match: str = "substring") -> DataFrame:
    """Stored dates per dataset and symbol, ranked by date."""
    return CA.available_dates(Sources(spark, root).lake_files, dataset, symbol, match)


def missing_events(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Event sessions expected by the catalog but absent from the lake."""
    s = Sources(spark, root)
    return CA.missing_events(s.catalog_titles, s.lake_files, **kw)


def missing_trades(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Trade sessions expected by the catalog but absent from the lake."""
    s = Sources(spark, root)
    return CA.missing_trades(s.catalog_titles, s.lake_files, **kw)


def missing_mirror(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Mirror days expected by the catalog without a raw file."""
    s = Sources(spark, root)
    return CA.missing_mirror(s.catalog_titles, s.lake_files, **kw)


def gap_report(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Every expected session absent from the lake across all datasets."""
    s = Sources(spark, root)
    return CA.gap_report(s.catalog_titles, s.lake_files, **kw)


def source_days(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Distinct symbol-days of each source table."""
    s = Sources(spark, root)
    return CA.source_days(s.incrementals, s.snapshots, s.trades, start, end)


def mirror_days(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Distinct dates of the account mirror."""
    return CA.mirror_days(Sources(spark, root).mirror, tz)


def active_contracts(spark: SparkSession, root: str, roots=("DOL", "WDO")) -> DataFrame:
    """Per day, the dollar-futures maturity ordered first, for both paired roots."""
    return CA.active_contracts(Sources(spark, root).mirror, roots)


def _source_titles(s: Sources) -> DataFrame:
    days = CA.source_days(s.incrementals, s.snapshots, s.trades)
    catalog = F.when(F.col("dataset") == TT.TRADES, F.lit("trades")).otherwise(F.lit("events"))
    title = (
        F.when(F.col("dataset") == TT.INCREMENTAL, TT.title_of(TT.INCREMENTAL, F.col("symbol"), F.col("trade_date")))
        .when(F.col("dataset") == TT.SNAPSHOT, TT.title_of(TT.SNAPSHOT, F.col("symbol"), F.col("trade_date")))
        .otherwise(TT.title_of(TT.TRADES, F.col("symbol"), F.col("trade_date")))
    )
    return days.select(catalog.alias("catalog"), title.alias("title"))


def merge_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalog merged with titles of every source symbol-day; old rows win."""
    s = Sources(spark, root)
    return CA.merge_catalog(s.catalog_titles.select("catalog", "title"), _source_titles(s))


def _latest_event_day(s: Sources) -> dt.date:
    row = s.incrementals.agg(F.max(utc_date(F.col("ts"))).alias("d")).first()
    return row["d"] if row and row["d"] else dt.date.today()


def refresh_catalog(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recent source symbol-days added to the catalog, written as a new CSV version.

    ``as_of`` defaults to the latest day with book events.
    """
    s = Sources(spark, root)
    day = as_of or _latest_event_day(s)
    out = shared_dir(spark, "catalog")
    return LD.refresh_catalog(spark, s.incrementals, s.snapshots, s.trades, s.mirror, s.catalog_titles, out, day)


def nightly_refresh(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """What became of every gap in the lake: catalog refreshed, missing sessions exported, their books built.

    ``as_of`` defaults to the latest day with book events.
    """
    s = Sources(spark, root)
    return LD.nightly_refresh(
        spark, s.incrementals, s.snapshots, s.trades, s.mirror, s.catalog_titles, s.lake_files,
        shared_dir(spark, "lake"), shared_dir(spark, "catalog"), as_of or _latest_event_day(s),
    )


def catalog_csv(spark: SparkSession, root: str, sep: str = ",") -> DataFrame:
    """The catalog written as header CSV per catalog and read back."""
    path = shared_dir(spark, "catalog")
    LD.write_catalog(Sources(spark, root).catalog_titles, path, sep)
    return LD.read_catalog(spark, path, sep)


def distinct_values(
    spark: SparkSession, root: str, table: str = "incrementals", column: str = "status", conditions=(("event_type", "STATUS"),)
) -> DataFrame:
    """Distinct values of a column of a source table under AND-ed equality conditions."""
    from booklake.sources.tables import distinct_values as dv

    return dv(spark, root, table, column, dict(conditions))


# --- lake monitoring ----------------------------------------------------------


def directory_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recursive file count per lake directory."""
    return MO.directory_counts(Sources(spark, root).lake_files)


def directory_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Recursive size in gigabytes per lake directory, above half a gigabyte."""
    return MO.directory_sizes(Sources(spark, root).lake_files)


def lake_report(spark: SparkSession, root: str) -> DataFrame:
    """Recursive counts and sizes per lake directory."""
    return MO.lake_report(Sources(spark, root).lake_files)


def files_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Parquet file arrivals per day."""
    return MO.files_per_day(Sources(spark, root).lake_files)


def files_per_day_per_directory(spark: SparkSession, root: str) -> DataFrame:
    """Parquet file arrivals per day and directory."""
    return MO.files_per_day_per_directory(Sources(spark, root).lake_files)


def listing_changes(spark: SparkSession, root: str, old_scan: int = 1, new_scan: int = 2) -> DataFrame:
    """Created, deleted, modified and moved files between two listings."""
    return MO.listing_changes(Sources(spark, root).lake_files, old_scan, new_scan)


# --- loads ------------------------------------------------------------------


def ingest_book_events(spark: SparkSession, root: str) -> DataFrame:
    """Store every event session with its snapshots; returns the stored events."""
    s = Sources(spark, root)
    lake = shared_dir(spark, "lake")
    LD.ingest_book_events(spark, s.incrementals, s.snapshots, lake)
    return LD.read_stored(spark, lake, "events").select(*[f.name for f in LD.LAKE_EVENTS.fields])


def ingest_trades(spark: SparkSession, root: str) -> DataFrame:
    """Store every trade session; returns the stored trades."""
    s = Sources(spark, root)
    lake = shared_dir(spark, "lake")
    LD.ingest_trades(spark, s.trades, lake)
    cols = ["symbol", "trade_date", "trade_id", "ts", "msg_seq_num", "price", "quantity", "buyer", "seller", "crossed", "deleted"]
    return LD.read_stored(spark, lake, "trades").select(*cols)


MIRROR_COLUMNS = [
    "mirror_id", "ts", "event_time", "trade_date", "symbol", "account_id", "order_id", "cl_ord_id",
    "side", "order_type", "price", "quantity", "filled_quantity", "ord_status", "text",
]


def ingest_mirror(spark: SparkSession, root: str, start=ALL_DAYS[0], end=ALL_DAYS[1]) -> DataFrame:
    """Store the account mirror by UTC day for ``[start, end)``; returns the stored rows."""
    lake = shared_dir(spark, "lake")
    LD.ingest_mirror(spark, Sources(spark, root).mirror, lake, start, end)
    return LD.read_stored(spark, lake, "mirror").select(*MIRROR_COLUMNS)


def fifo_lots(spark: SparkSession, root: str) -> DataFrame:
    """Realised profit per account and symbol, matching each closing execution with the oldest open ones first."""
    return LO.fifo_lots(Sources(spark, root).dropcopy_trades)


def order_histories(spark: SparkSession, root: str) -> DataFrame:
    """Each account order's path of states in the mirror, with the steps that can't have happened."""
    return OR.order_histories(Sources(spark, root).mirror)


def ingest_dropcopy(spark: SparkSession, root: str, start=ALL_DAYS[0], end=ALL_DAYS[1]) -> DataFrame:
    """Store drop-copy executions by day and the whole positions table; returns the executions."""
    s = Sources(spark, root)
    lake = shared_dir(spark, "lake")
    LD.ingest_dropcopy(spark, s.dropcopy_trades, s.account_positions, lake, start, end)
    cols = ["exec_id", "timestamp", "trade_date", "symbol", "account_id", "order_id", "side", "price", "quantity", "exec_type", "contra_broker"]
    return LD.read_stored(spark, lake, "dropcopy_trades").select(*cols)


def read_dataset(spark: SparkSession, root: str, dataset: str = "trades", symbols=None, dates=None) -> DataFrame:
    """Store a dataset, then read the chosen sessions back (all by default)."""
    s = Sources(spark, root)
    lake = shared_dir(spark, "lake")
    if dataset == "trades":
        LD.ingest_trades(spark, s.trades, lake)
    elif dataset == "events":
        LD.ingest_book_events(spark, s.incrementals, s.snapshots, lake)
    else:
        LD.build_books(spark, s.incrementals, s.snapshots, lake)
    out = LD.read_sessions(spark, lake, dataset, symbols, dates)
    if dataset in ("trades", "events"):
        return out.select("symbol", "trade_date", "ts", "msg_seq_num", "price", "quantity")
    return out


def read_flat_layout(spark: SparkSession, root: str) -> DataFrame:
    """Books of the one-file-per-field layout as rows with arrays of orders and levels."""
    return FL.read_flat_layout(Sources(spark, root).wide_books)


def read_account_data(spark: SparkSession, root: str, days=None, processed: bool = False) -> DataFrame:
    """Store the raw mirror, then read the chosen days back in the chosen form (all days by default)."""
    lake = shared_dir(spark, "lake")
    LD.ingest_mirror(spark, Sources(spark, root).mirror, lake, *ALL_DAYS)
    out = LD.read_account_data(spark, lake, days, processed)
    return out.select("mirror_id", "ts", "event_time", "symbol", "account_id", "price", "quantity")


def backfill_books(spark: SparkSession, root: str) -> DataFrame:
    """Build books for stored event sessions that have none yet."""
    s = Sources(spark, root)
    return LD.backfill_books(spark, s.incrementals, s.snapshots, s.lake_files, shared_dir(spark, "lake"))


def backfill_missing(spark: SparkSession, root: str, dataset: str = "events", start=None, end=None, symbol=None) -> DataFrame:
    """Export the sessions the catalog expects but the lake lacks."""
    s = Sources(spark, root)
    return LD.backfill_missing(
        spark, s.incrementals, s.snapshots, s.trades, s.mirror, s.catalog_titles, s.lake_files,
        shared_dir(spark, "lake"), dataset, start, end, symbol,
    )


def backfill_symbol(spark: SparkSession, root: str, symbol: str = BUSY_SYMBOL, dataset: str = "events", overwrite: bool = True) -> DataFrame:
    """Export every source day of one symbol (or only the days not yet stored)."""
    s = Sources(spark, root)
    return LD.backfill_symbol(
        spark, s.incrementals, s.snapshots, s.trades, s.lake_files, shared_dir(spark, "lake"), symbol, dataset, overwrite
    )


def daily_load(spark: SparkSession, root: str, as_of=None, roots=("DOL", "WDO")) -> DataFrame:
    """Export a day's events and trades for that day's active dollar-futures pair.

    ``as_of`` defaults to the latest day with an active contract.
    """
    s = Sources(spark, root)
    if as_of is None:
        row = CA.active_contracts(s.mirror, roots).agg(F.max("trade_date").alias("d")).first()
        as_of = row["d"] if row and row["d"] else dt.date.today()
    return LD.daily_load(spark, s.incrementals, s.snapshots, s.trades, s.mirror, shared_dir(spark, "lake"), as_of, roots)
