"""The catalog of expected files, what the lake holds, and the gaps between them.

Two inputs describe the lake:

* the *catalog*: titles of the files that should exist, one row per title
  with the catalog it belongs to (``events``, ``trades`` or ``mirror``);
* a *listing*: one row per stored file (path, directory, file, length,
  modified, scan), from :func:`booklake.sources.listing.scan_listing` or any
  table of that shape; only the latest scan describes the lake now.

Everything here is a distinct, a semi or anti join, or a small group-by over
symbol-days, so the work grows with the number of files and sessions, not
with market data volume.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booklake.functions import titles as TT
from booklake.functions.timecols import date_between, nanos_to_timestamp, to_date, utc_date

EVENT_TYPES = (TT.INCREMENTAL, TT.SNAPSHOT)


# --- titles -----------------------------------------------------------------


def parse_titles(catalog: DataFrame) -> DataFrame:
    """Catalog rows with symbol, kind, field, side and trade_date parsed from the title."""
    p = TT.parse_title(F.col("title"))
    return catalog.select(
        "catalog",
        "title",
        p["symbol"].alias("symbol"),
        p["kind"].alias("kind"),
        p["field"].alias("field"),
        p["side"].alias("side"),
        p["trade_date"].alias("trade_date"),
    )


def filter_catalog(
    parsed: DataFrame,
    start=None,
    end=None,
    symbol: str | None = None,
    kind: str | None = None,
    pattern: str | None = None,
    symbols: Iterable[str] | None = None,
) -> DataFrame:
    """Parsed titles meeting every given condition; no condition returns the input.

    Dates are inclusive and a NULL date fails any bound; ``symbol`` and
    ``kind`` match as substrings, ``pattern`` is a case-insensitive regular
    expression on the title, ``symbols`` an exact list.
    """
    cond = F.lit(True)
    if start is not None or end is not None:
        cond = cond & F.coalesce(date_between(F.col("trade_date"), start, end), F.lit(False))
    if symbol is not None:
        cond = cond & F.coalesce(F.col("symbol").contains(symbol), F.lit(False))
    if kind is not None:
        cond = cond & F.coalesce(F.col("kind").contains(kind), F.lit(False))
    if pattern is not None:
        cond = cond & F.coalesce(F.col("title").rlike(f"(?i){pattern}"), F.lit(False))
    if symbols is not None:
        cond = cond & F.coalesce(F.col("symbol").isin(list(symbols)), F.lit(False))
    return parsed.where(cond).select("catalog", "title", "symbol", "kind", "trade_date")


def merge_catalog(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union of two title tables keyed by (catalog, title); the old row wins a duplicate.

    Among repeated old rows the first in reading order wins. Columns of the
    old table are kept; new rows lacking one get NULL.
    """
    old_t = old.withColumn("_src", F.lit(0)).withColumn("_ord", F.monotonically_increasing_id())
    new_t = new.withColumn("_src", F.lit(1)).withColumn("_ord", F.monotonically_increasing_id())
    both = old_t.unionByName(new_t, allowMissingColumns=True)
    pick = Window.partitionBy("catalog", "title").orderBy("_src", "_ord")
    out = both.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1)
    return out.select(*old.columns)


# --- what the lake holds ----------------------------------------------------


def latest_scan(listing: DataFrame, scan: int | None = None) -> DataFrame:
    """Rows of one scan of a listing: the given one, or the newest."""
    if scan is not None:
        return listing.where(F.col("scan") == F.lit(scan))
    if "scan" not in listing.columns:
        return listing
    newest = listing.agg(F.max("scan").alias("scan"))
    return listing.join(F.broadcast(newest), "scan", "left_semi")


def stored_files(listing: DataFrame, scan: int | None = None) -> DataFrame:
    """Parsed files of the lake: dataset, kind, symbol, field, side, trade_date.

    The dataset is the first folder of the path named like a dataset; the
    kind must belong to that dataset. Unparsable names and NULL dates drop out.
    """
    return parsed_files(latest_scan(listing, scan)).drop("modified")


def parsed_files(rows: DataFrame) -> DataFrame:
    """``stored_files`` of all listing rows given, with the time each file was last modified."""
    p = TT.parse_title(F.col("file"))
    parsed = rows.select(
        TT.dataset_of_path(F.col("directory")).alias("dataset"),
        p["kind"].alias("kind"),
        p["symbol"].alias("symbol"),
        p["field"].alias("field"),
        p["side"].alias("side"),
        p["trade_date"].alias("trade_date"),
        "modified",
    )
    fits = F.lit(False)
    for dataset, kinds in TT.DATASET_KINDS.items():
        fits = fits | ((F.col("dataset") == dataset) & F.col("kind").isin(*kinds))
    return parsed.where(fits & F.col("trade_date").isNotNull())


def expected_files(catalog: DataFrame) -> DataFrame:
    """Parsed catalog titles with a valid date: catalog, kind, symbol, trade_date."""
    return parse_titles(catalog).where(F.col("kind").isNotNull() & F.col("trade_date").isNotNull())


def _stored_union(listing: DataFrame, manifest: DataFrame | None, scan: int | None = None) -> DataFrame:
    files = stored_files(listing, scan).select("dataset", "kind", "symbol", "trade_date")
    if manifest is not None:
        files = files.unionByName(manifest.select("dataset", "kind", "symbol", "trade_date"))
    return files


def _files_source(source: str, catalog: DataFrame | None, listing: DataFrame | None) -> DataFrame:
    """(dataset, kind, symbol, field, side, trade_date) from the lake or the catalog."""
    if source == "lake":
        if listing is None:
            raise ValueError("source 'lake' needs a listing")
        return stored_files(listing)
    if source == "catalog":
        if catalog is None:
            raise ValueError("source 'catalog' needs a catalog")
        return expected_files(catalog).select(
            F.col("catalog").alias("dataset"), "kind", "symbol", "field", "side", "trade_date"
        )
    raise ValueError(f"unknown source {source!r}")


# --- coverage ---------------------------------------------------------------


def event_coverage(
    source: str = "lake",
    catalog: DataFrame | None = None,
    listing: DataFrame | None = None,
    start=None,
    end=None,
    symbol: str | None = None,
    types: Iterable[str] = EVENT_TYPES,
) -> DataFrame:
    """Sorted distinct dates per symbol and event type; [] for a type the symbol lacks.

    A symbol appears when it has any event file of any type in range.
    """
    types = list(types)
    files = _files_source(source, catalog, listing)
    files = files.where(
        (F.col("dataset") == "events") & F.col("kind").isin(*EVENT_TYPES) & date_between(F.col("trade_date"), start, end)
    )
    if symbol is not None:
        files = files.where(F.col("symbol") == symbol)
    per_symbol = files.groupBy("symbol").agg(
        *[
            F.sort_array(F.collect_set(F.when(F.col("kind") == t, F.col("trade_date")))).alias(f"_d_{t}")
            for t in types
        ]
    )
    cells = F.array(*[F.struct(F.lit(t).alias("type"), F.col(f"_d_{t}").alias("dates")) for t in types])
    return per_symbol.select("symbol", F.explode(cells).alias("c")).select("symbol", "c.type", "c.dates")


def trade_coverage(
    source: str = "lake",
    catalog: DataFrame | None = None,
    listing: DataFrame | None = None,
    start=None,
    end=None,
    symbol: str | None = None,
) -> DataFrame:
    """Sorted distinct trade dates per symbol with any in range."""
    files = _files_source(source, catalog, listing)
    files = files.where(
        (F.col("dataset") == "trades") & (F.col("kind") == TT.TRADES) & date_between(F.col("trade_date"), start, end)
    )
    if symbol is not None:
        files = files.where(F.col("symbol") == symbol)
    return files.groupBy("symbol").agg(F.sort_array(F.collect_set("trade_date")).alias("dates"))


def mirror_coverage(
    source: str = "lake",
    catalog: DataFrame | None = None,
    listing: DataFrame | None = None,
    start=None,
    end=None,
    processed: bool = False,
) -> DataFrame:
    """Distinct days with a raw (or, with ``processed``, a processed) mirror file."""
    kind = TT.MIRROR_PROCESSED if processed else TT.MIRROR
    files = _files_source(source, catalog, listing)
    files = files.where(
        (F.col("dataset") == "mirror") & (F.col("kind") == kind) & date_between(F.col("trade_date"), start, end)
    )
    return files.select("trade_date").distinct()


def book_coverage(listing: DataFrame, book: str = "order_book", start=None, end=None, symbol: str | None = None) -> DataFrame:
    """Dates per (symbol, field, side) of a book, with every field and side of each symbol.

    Fields are those of the book's one-field-per-file layout; a cell without
    files has [].
    """
    if book not in ("order_book", "level_book"):
        raise ValueError(f"unknown book {book!r}")
    fields = TT.ORDER_BOOK_FIELDS if book == "order_book" else TT.LEVEL_BOOK_FIELDS
    files = stored_files(listing).where(
        (F.col("dataset") == book) & F.col("field").isin(*fields) & date_between(F.col("trade_date"), start, end)
    )
    if symbol is not None:
        files = files.where(F.col("symbol") == symbol)
    cells = F.array(
        *[F.struct(F.lit(f).alias("field"), F.lit(s).alias("side")) for f in fields for s in TT.BOOK_SIDES]
    )
    per_symbol = files.groupBy("symbol").agg(
        F.collect_set(F.struct("field", "side", "trade_date")).alias("_files")
    )
    grid = per_symbol.select("symbol", "_files", F.explode(cells).alias("c"))
    dates = F.sort_array(
        F.transform(
            F.filter("_files", lambda x: (x["field"] == F.col("c.field")) & (x["side"] == F.col("c.side"))),
            lambda x: x["trade_date"],
        )
    )
    return grid.select("symbol", F.col("c.field").alias("field"), F.col("c.side").alias("side"), dates.alias("dates"))


def complete_event_days(listing: DataFrame) -> DataFrame:
    """Stored symbol-days having both an incremental and a snapshot file."""
    events = stored_files(listing).where(F.col("dataset") == "events")
    inc = events.where(F.col("kind") == TT.INCREMENTAL).select("symbol", "trade_date")
    snap = events.where(F.col("kind") == TT.SNAPSHOT).select("symbol", "trade_date")
    return inc.intersect(snap)


def futures_parts(symbol: F.Column, roots: Iterable[str]) -> F.Column:
    """Struct (root, maturity) of a futures symbol of one of ``roots``, else NULL.

    A futures symbol is a three-letter root, a month letter and a two-digit
    year; the maturity is the last three characters.
    """
    pattern = "^(" + "|".join(roots) + ")[A-Z][0-9]{2}$"
    return F.when(symbol.rlike(pattern), F.struct(F.substring(symbol, 1, 3).alias("root"), F.substring(symbol, 4, 3).alias("maturity")))


def matching_dates(listing: DataFrame, roots: Iterable[str] = ("DOL", "WDO")) -> DataFrame:
    """(maturity, trade_date) on which every root has an events file and a trades file."""
    roots = list(roots)
    files = stored_files(listing).where(F.col("dataset").isin("events", "trades"))
    parts = futures_parts(F.col("symbol"), roots)
    keyed = files.select(parts["root"].alias("root"), parts["maturity"].alias("maturity"), "trade_date", "dataset").where(
        F.col("root").isNotNull()
    )
    grouped = keyed.groupBy("maturity", "trade_date").agg(F.count_distinct("root", "dataset").alias("_n"))
    return grouped.where(F.col("_n") == F.lit(2 * len(roots))).select("maturity", "trade_date")


def available_dates(listing: DataFrame, dataset: str, symbol: str | None = None, match: str = "substring") -> DataFrame:
    """Stored dates of a dataset per symbol, ranked by date (1-based)."""
    files = stored_files(listing).where(F.col("dataset") == dataset)
    if symbol is not None:
        if match == "exact":
            files = files.where(F.col("symbol") == symbol)
        elif match == "substring":
            files = files.where(F.col("symbol").contains(symbol))
        else:
            raise ValueError(f"unknown match {match!r}")
    days = files.select("dataset", "symbol", "trade_date").distinct()
    order = Window.partitionBy("dataset", "symbol").orderBy("trade_date")
    return days.withColumn("rank", F.row_number().over(order).cast("int"))


# --- gaps -------------------------------------------------------------------


def missing_events(
    catalog: DataFrame,
    listing: DataFrame,
    start=None,
    end=None,
    symbol: str | None = None,
    types: Iterable[str] = EVENT_TYPES,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """(type, symbol, trade_date) expected by the events catalog but not stored with that type."""
    types = list(types)
    expected = expected_files(catalog).where(
        (F.col("catalog") == "events") & F.col("kind").isin(*types) & date_between(F.col("trade_date"), start, end)
    )
    if symbol is not None:
        expected = expected.where(F.col("symbol") == symbol)
    expected = expected.select(F.col("kind").alias("type"), "symbol", "trade_date").distinct()
    stored = _stored_union(listing, manifest).where(F.col("dataset") == "events").select(
        F.col("kind").alias("type"), "symbol", "trade_date"
    )
    return expected.join(stored, ["type", "symbol", "trade_date"], "left_anti")


def missing_trades(
    catalog: DataFrame,
    listing: DataFrame,
    start=None,
    end=None,
    symbol: str | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """(symbol, trade_date) expected by the trades catalog without a stored trades file."""
    expected = expected_files(catalog).where(
        (F.col("catalog") == "trades") & (F.col("kind") == TT.TRADES) & date_between(F.col("trade_date"), start, end)
    )
    if symbol is not None:
        expected = expected.where(F.col("symbol") == symbol)
    expected = expected.select("symbol", "trade_date").distinct()
    stored = _stored_union(listing, manifest).where((F.col("dataset") == "trades") & (F.col("kind") == TT.TRADES))
    return expected.join(stored.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti")


def missing_mirror(
    catalog: DataFrame,
    listing: DataFrame,
    start=None,
    end=None,
    symbol: str | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Days expected by the mirror catalog without a raw mirror file.

    A mirror file holds the orders of all symbols, so a missing day is missing
    for every ``symbol`` that is asked for.
    """
    expected = expected_files(catalog).where(
        (F.col("catalog") == "mirror") & (F.col("kind") == TT.MIRROR) & date_between(F.col("trade_date"), start, end)
    )
    expected = expected.select("trade_date").distinct()
    stored = _stored_union(listing, manifest).where((F.col("dataset") == "mirror") & (F.col("kind") == TT.MIRROR))
    return expected.join(stored.select("trade_date"), ["trade_date"], "left_anti")


def gap_report(catalog: DataFrame, listing: DataFrame, start=None, end=None, manifest: DataFrame | None = None) -> DataFrame:
    """Every expected (dataset, symbol, trade_date) absent from the lake; symbol NULL for the mirror."""
    ev = missing_events(catalog, listing, start, end, manifest=manifest).select(
        F.col("type").alias("dataset"), "symbol", "trade_date"
    )
    tr = missing_trades(catalog, listing, start, end, manifest=manifest).select(
        F.lit("trades").alias("dataset"), "symbol", "trade_date"
    )
    mi = missing_mirror(catalog, listing, start, end, manifest=manifest).select(
        F.lit("mirror").alias("dataset"), F.lit(None).cast("string").alias("symbol"), "trade_date"
    )
    return ev.unionByName(tr).unionByName(mi).distinct()


# --- source days and catalog refresh -----------------------------------------


def source_days(
    incrementals: DataFrame,
    snapshots: DataFrame,
    trades: DataFrame,
    start=None,
    end=None,
) -> DataFrame:
    """Distinct (dataset, symbol, trade_date) of each source table, UTC dates of ts.

    ``dataset`` is 'incremental', 'snapshot' or 'trades'. Bounds are inclusive
    and pushed to the scans as ts ranges.
    """
    parts = []
    for name, df in ((TT.INCREMENTAL, incrementals), (TT.SNAPSHOT, snapshots), (TT.TRADES, trades)):
        days = df.where(_ts_in_days(F.col("ts"), start, end)).select(
            F.lit(name).alias("dataset"), "symbol", utc_date(F.col("ts")).alias("trade_date")
        )
        parts.append(days.distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ts_in_days(ts: F.Column, start=None, end=None) -> F.Column:
    """ts within whole UTC days [start, end], as literal bounds the scan can use."""
    import datetime as dt

    cond = F.lit(True)
    if start is not None:
        lo = dt.datetime.combine(to_date(start), dt.time(), tzinfo=dt.timezone.utc)
        cond = cond & (ts >= F.lit(lo))
    if end is not None:
        hi = dt.datetime.combine(to_date(end) + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        cond = cond & (ts < F.lit(hi))
    return cond


def mirror_days(mirror: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct dates of the mirror's epoch-nanosecond ``ts`` in time zone ``tz``."""
    local = nanos_to_timestamp(F.col("ts"))
    if tz != "UTC":
        local = F.from_utc_timestamp(local, tz)
    return mirror.select(utc_date(local).alias("trade_date")).distinct()


def recent_titles(
    incrementals: DataFrame,
    snapshots: DataFrame,
    trades: DataFrame,
    mirror: DataFrame,
    as_of,
    market_days: int = 12,
    mirror_days_back: int = 26,
) -> DataFrame:
    """Catalog titles of recently seen source data.

    Market data: symbol-days with ts from midnight ``market_days`` before
    ``as_of`` to midnight of ``as_of``, both inclusive. Mirror: days with ts
    from midnight ``mirror_days_back`` before to midnight after ``as_of``,
    inclusive.
    """
    import datetime as dt

    day = to_date(as_of)
    midnight = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    lo = midnight - dt.timedelta(days=market_days)
    market = (F.col("ts") >= F.lit(lo)) & (F.col("ts") <= F.lit(midnight))
    parts = []
    for kind, df, cat in (
        (TT.INCREMENTAL, incrementals, "events"),
        (TT.SNAPSHOT, snapshots, "events"),
        (TT.TRADES, trades, "trades"),
    ):
        days = df.where(market).select("symbol", utc_date(F.col("ts")).alias("trade_date")).distinct()
        parts.append(days.select(F.lit(cat).alias("catalog"), TT.title_of(kind, F.col("symbol"), F.col("trade_date")).alias("title")))
    m_lo = int((midnight - dt.timedelta(days=mirror_days_back)).timestamp()) * 1_000_000_000
    m_hi = int((midnight + dt.timedelta(days=1)).timestamp()) * 1_000_000_000
    m = mirror_days(mirror.where((F.col("ts") >= F.lit(m_lo)) & (F.col("ts") <= F.lit(m_hi))))
    parts.append(m.select(F.lit("mirror").alias("catalog"), TT.title_of(TT.MIRROR, None, F.col("trade_date")).alias("title")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refreshed_catalog(old_catalog: DataFrame, new_titles: DataFrame) -> DataFrame:
    """Old catalog plus new titles, one row per distinct (catalog, title)."""
    return merge_catalog(old_catalog.select("catalog", "title"), new_titles.select("catalog", "title"))


# --- active contracts -------------------------------------------------------


def active_contracts(mirror: DataFrame, roots: Iterable[str] = ("DOL", "WDO")) -> DataFrame:
    """Per UTC day, the maturity ordered first among the paired roots, one row per root.

    The earliest ts wins, ties broken by the smallest symbol.
    """
    roots = list(roots)
    parts = futures_parts(F.col("symbol"), roots)
    rows = mirror.select("ts", "symbol", parts["maturity"].alias("maturity")).where(F.col("maturity").isNotNull())
    rows = rows.withColumn("trade_date", utc_date(nanos_to_timestamp(F.col("ts"))))
    first = rows.groupBy("trade_date").agg(F.min(F.struct("ts", "symbol", "maturity")).alias("_first"))
    root_list = F.array(*[F.lit(r) for r in roots])
    out = first.select("trade_date", F.col("_first.maturity").alias("maturity"), F.explode(root_list).alias("root"))
    return out.select("trade_date", "root", F.concat("root", "maturity").alias("symbol"))


# --- SQL statements of the results ------------------------------------------
#
# DuckDB statements over the source tables (views named like the tables) that
# state what the jobs above return. Tests run them on the same tables and
# compare; they are not used by the jobs.


def _parsed_sql(table: str, name_col: str, extra: str) -> str:
    """SQL of parsed names: kind, symbol, field, side and trade_date of ``name_col``."""
    d = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
    return f"""
    SELECT {extra}, kind, symbol, field, side,
           CASE WHEN regexp_full_match(dtext, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(dtext, '%Y-%m-%d') AS DATE) END AS trade_date
    FROM (
      SELECT *,
        CASE WHEN regexp_full_match(b, '{d}') THEN 'mirror'
             WHEN regexp_full_match(b, '{d}_processed') THEN 'mirror_processed'
             WHEN regexp_full_match(b, '([^-]+)-incremental-{d}') THEN 'incremental'
             WHEN regexp_full_match(b, '([^-]+)-snapshot-{d}') THEN 'snapshot'
             WHEN regexp_full_match(b, '([^-]+)-([^-]+)-(bid|ask)-{d}') THEN 'book'
             WHEN regexp_full_match(b, '([^-]+)-{d}') THEN 'trades' END AS kind,
        CASE WHEN regexp_full_match(b, '{d}(_processed)?') THEN NULL
             WHEN regexp_full_match(b, '([^-]+)-(incremental|snapshot)-{d}')
               OR regexp_full_match(b, '([^-]+)-([^-]+)-(bid|ask)-{d}')
               OR regexp_full_match(b, '([^-]+)-{d}') THEN regexp_extract(b, '^([^-]+)-', 1) END AS symbol,
        CASE WHEN regexp_full_match(b, '([^-]+)-(incremental|snapshot)-{d}') THEN NULL
             WHEN regexp_full_match(b, '([^-]+)-([^-]+)-(bid|ask)-{d}') THEN regexp_extract(b, '^[^-]+-([^-]+)-', 1) END AS field,
        CASE WHEN regexp_full_match(b, '([^-]+)-(incremental|snapshot)-{d}') THEN NULL
             WHEN regexp_full_match(b, '([^-]+)-([^-]+)-(bid|ask)-{d}') THEN regexp_extract(b, '^[^-]+-[^-]+-(bid|ask)-', 1) END AS side,
        regexp_extract(b, '([0-9]+-[0-9]+-[0-9]+)(_processed)?$', 1) AS dtext
      FROM (SELECT *, regexp_replace({name_col}, '\\.parquet$', '') AS b FROM {table})
    )"""


PARSE_TITLES_SQL = _parsed_sql("catalog_titles", "title", "catalog, title")

# Expected files: parsed catalog titles with a kind and a valid date.
_EXPECTED_SQL = f"(SELECT * FROM ({PARSE_TITLES_SQL}) WHERE kind IS NOT NULL AND trade_date IS NOT NULL)"

# Stored files: the latest listing, dataset from the first matching folder, kind fitting the dataset.
_STORED_SQL = f"""(SELECT * FROM (
  SELECT *, list_filter(string_split(directory, '/'),
           lambda x: x IN ('events', 'trades', 'mirror', 'order_book', 'level_book'))[1] AS dataset
  FROM ({_parsed_sql("(SELECT * FROM lake_files WHERE scan = (SELECT max(scan) FROM lake_files))", "file", "directory")})
) WHERE trade_date IS NOT NULL AND (
     (dataset = 'events' AND kind IN ('incremental', 'snapshot'))
  OR (dataset = 'trades' AND kind = 'trades')
  OR (dataset = 'mirror' AND kind IN ('mirror', 'mirror_processed'))
  OR (dataset IN ('order_book', 'level_book') AND kind = 'book')))"""

FILTER_CATALOG_SQL = f"""
SELECT catalog, title, symbol, kind, trade_date FROM ({PARSE_TITLES_SQL})
WHERE trade_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-21' AND contains(kind, 'incremental')"""

MISSING_EVENTS_SQL = f"""
SELECT DISTINCT kind AS type, symbol, trade_date FROM {_EXPECTED_SQL} e
WHERE catalog = 'events' AND kind IN ('incremental', 'snapshot')
  AND NOT EXISTS (SELECT 1 FROM {_STORED_SQL} s
                  WHERE s.dataset = 'events' AND s.kind = e.kind AND s.symbol = e.symbol AND s.trade_date = e.trade_date)"""

MISSING_TRADES_SQL = f"""
SELECT DISTINCT symbol, trade_date FROM {_EXPECTED_SQL} e
WHERE catalog = 'trades' AND kind = 'trades'
  AND NOT EXISTS (SELECT 1 FROM {_STORED_SQL} s
                  WHERE s.dataset = 'trades' AND s.symbol = e.symbol AND s.trade_date = e.trade_date)"""

MISSING_MIRROR_SQL = f"""
SELECT DISTINCT trade_date FROM {_EXPECTED_SQL} e
WHERE catalog = 'mirror' AND kind = 'mirror'
  AND NOT EXISTS (SELECT 1 FROM {_STORED_SQL} s
                  WHERE s.dataset = 'mirror' AND s.kind = 'mirror' AND s.trade_date = e.trade_date)"""

GAP_REPORT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT type AS dataset, symbol, trade_date FROM ({MISSING_EVENTS_SQL})
  UNION ALL SELECT 'trades', symbol, trade_date FROM ({MISSING_TRADES_SQL})
  UNION ALL SELECT 'mirror', CAST(NULL AS VARCHAR), trade_date FROM ({MISSING_MIRROR_SQL}))"""

COMPLETE_EVENT_DAYS_SQL = f"""
SELECT symbol, trade_date FROM {_STORED_SQL} WHERE dataset = 'events' AND kind = 'incremental'
INTERSECT
SELECT symbol, trade_date FROM {_STORED_SQL} WHERE dataset = 'events' AND kind = 'snapshot'"""

MATCHING_DATES_SQL = f"""
SELECT substr(symbol, 4, 3) AS maturity, trade_date FROM {_STORED_SQL}
WHERE dataset IN ('events', 'trades') AND regexp_full_match(symbol, '(DOL|WDO)[A-Z][0-9]{{2}}')
GROUP BY 1, 2 HAVING count(DISTINCT (substr(symbol, 1, 3), dataset)) = 4"""

EVENT_COVERAGE_SQL = f"""
WITH f AS (SELECT * FROM {_STORED_SQL} WHERE dataset = 'events' AND kind IN ('incremental', 'snapshot'))
SELECT s.symbol, t.type,
       coalesce((SELECT list(DISTINCT trade_date ORDER BY trade_date) FROM f
                 WHERE f.symbol = s.symbol AND f.kind = t.type), []) AS dates
FROM (SELECT DISTINCT symbol FROM f) s, (VALUES ('incremental'), ('snapshot')) t(type)"""

TRADE_COVERAGE_SQL = f"""
SELECT symbol, list(DISTINCT trade_date ORDER BY trade_date) AS dates
FROM {_STORED_SQL} WHERE dataset = 'trades' GROUP BY symbol"""

MIRROR_COVERAGE_SQL = f"SELECT DISTINCT trade_date FROM {_STORED_SQL} WHERE dataset = 'mirror' AND kind = 'mirror'"

BOOK_COVERAGE_SQL = f"""
WITH f AS (SELECT * FROM {_STORED_SQL}
           WHERE dataset = 'order_book' AND field IN ('price', 'quantity', 'broker', 'inc_code', 'order_id'))
SELECT s.symbol, g.field, g.side,
       coalesce((SELECT list(DISTINCT trade_date ORDER BY trade_date) FROM f
                 WHERE f.symbol = s.symbol AND f.field = g.field AND f.side = g.side), []) AS dates
FROM (SELECT DISTINCT symbol FROM f) s,
     (SELECT * FROM (VALUES ('price'), ('quantity'), ('broker'), ('inc_code'), ('order_id')) a(field),
                    (VALUES ('bid'), ('ask')) b(side)) g"""

AVAILABLE_DATES_SQL = f"""
SELECT dataset, symbol, trade_date,
       CAST(row_number() OVER (PARTITION BY dataset, symbol ORDER BY trade_date) AS INTEGER) AS rank
FROM (SELECT DISTINCT dataset, symbol, trade_date FROM {_STORED_SQL} WHERE dataset = 'events')"""

SOURCE_DAYS_SQL = """
SELECT DISTINCT 'incremental' AS dataset, symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date FROM incrementals
UNION SELECT DISTINCT 'snapshot', symbol, CAST(timezone('UTC', ts) AS DATE) FROM snapshots
UNION SELECT DISTINCT 'trades', symbol, CAST(timezone('UTC', ts) AS DATE) FROM trades"""

MIRROR_DAYS_SQL = "SELECT DISTINCT CAST(make_timestamp((ts // 1000)) AS DATE) AS trade_date FROM mirror"

ACTIVE_CONTRACTS_SQL = """
WITH f AS (
  SELECT CAST(make_timestamp((ts // 1000)) AS DATE) AS trade_date,
         arg_min(substr(symbol, 4, 3), (ts, symbol)) AS maturity
  FROM mirror WHERE regexp_full_match(symbol, '(DOL|WDO)[A-Z][0-9]{2}') GROUP BY 1)
SELECT trade_date, root, root || maturity AS symbol FROM f, (VALUES ('DOL'), ('WDO')) r(root)"""

MERGE_CATALOG_SQL = """
SELECT DISTINCT catalog, title FROM (
  SELECT catalog, title FROM catalog_titles
  UNION ALL
  SELECT CASE WHEN dataset = 'trades' THEN 'trades' ELSE 'events' END,
         CASE WHEN dataset = 'trades' THEN symbol || '-' || strftime(trade_date, '%Y-%m-%d')
              ELSE symbol || '-' || dataset || '-' || strftime(trade_date, '%Y-%m-%d') END
  FROM (""" + SOURCE_DAYS_SQL + "))"

REFRESH_CATALOG_SQL = """
WITH a AS (SELECT max(CAST(timezone('UTC', ts) AS DATE)) AS d FROM incrementals),
lo AS (SELECT CAST(d AS TIMESTAMP) - INTERVAL 12 DAY AS lo, CAST(d AS TIMESTAMP) AS hi,
              CAST(d AS TIMESTAMP) - INTERVAL 26 DAY AS mlo, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS mhi FROM a)
SELECT DISTINCT catalog, title FROM (
  SELECT catalog, title FROM catalog_titles
  UNION ALL SELECT 'events', symbol || '-incremental-' || strftime(CAST(timezone('UTC', ts) AS DATE), '%Y-%m-%d')
    FROM incrementals, lo WHERE timezone('UTC', ts) BETWEEN lo AND hi
  UNION ALL SELECT 'events', symbol || '-snapshot-' || strftime(CAST(timezone('UTC', ts) AS DATE), '%Y-%m-%d')
    FROM snapshots, lo WHERE timezone('UTC', ts) BETWEEN lo AND hi
  UNION ALL SELECT 'trades', symbol || '-' || strftime(CAST(timezone('UTC', ts) AS DATE), '%Y-%m-%d')
    FROM trades, lo WHERE timezone('UTC', ts) BETWEEN lo AND hi
  UNION ALL SELECT 'mirror', strftime(CAST(make_timestamp((ts // 1000)) AS DATE), '%Y-%m-%d')
    FROM mirror, lo WHERE ts BETWEEN epoch_ns(mlo) AND epoch_ns(mhi))"""
