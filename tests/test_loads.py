"""Load jobs: session-scoped overwrite, manifests, idempotent backfills and catalog files."""

import os

import pytest
from pyspark.sql import functions as F

from booklake.plans import catalog as CA
from booklake.plans import loads as LD
from booklake.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources(spark, os.path.join(data_dir, "sf0.01"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_replaces_only_its_sessions(spark, src, scratch):
    LD.ingest_trades(spark, src.trades, scratch)
    first = _rows(LD.read_stored(spark, scratch, "trades"))
    one = src.trades.select("symbol", F.to_date("ts").alias("trade_date")).distinct().orderBy("symbol", "trade_date").limit(1)
    LD.ingest_trades(spark, src.trades, scratch, sessions=one)
    assert _rows(LD.read_stored(spark, scratch, "trades")) == first
    assert len(first) == src.trades.count()


def test_event_sessions_store_events_and_their_snapshots(spark, src, scratch):
    manifest = LD.ingest_book_events(spark, src.incrementals, src.snapshots, scratch)
    events = LD.read_stored(spark, scratch, "events")
    assert events.count() == src.incrementals.count()
    snaps = LD.read_stored(spark, scratch, "snapshots")
    assert snaps.join(events.select("symbol", "trade_date").distinct(), ["symbol", "trade_date"], "left_anti").count() == 0
    counted = manifest.where(F.col("kind") == "incremental").agg(F.sum("rows")).first()[0]
    assert counted == src.incrementals.count()


def test_backfill_missing_closes_gaps_once(spark, src, scratch):
    first = LD.backfill_missing(spark, src.incrementals, src.snapshots, src.trades, src.mirror, src.catalog_titles, src.lake_files, scratch, "trades")
    exported = first.count()
    assert exported > 0
    manifest = LD.L.stored_sessions(LD.L.read_manifest(spark, scratch))
    left = CA.missing_trades(src.catalog_titles, src.lake_files, manifest=manifest)
    assert left.join(first.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_semi").count() == 0
    second = LD.backfill_missing(spark, src.incrementals, src.snapshots, src.trades, src.mirror, src.catalog_titles, src.lake_files, scratch, "trades")
    assert second.count() == 0


def test_backfill_books_builds_once(spark, src, scratch):
    first = LD.backfill_books(spark, src.incrementals, src.snapshots, src.lake_files, scratch)
    rows = first.collect()
    assert rows and all(r["order_rows"] == r["level_rows"] for r in rows)
    second = LD.backfill_books(spark, src.incrementals, src.snapshots, src.lake_files, scratch)
    assert second.count() == 0


def test_backfill_symbol_skips_stored_days(spark, src, scratch):
    first = LD.backfill_symbol(spark, src.incrementals, src.snapshots, src.trades, src.lake_files, scratch, "WDOJ25", "trades", overwrite=False)
    assert first.count() > 0
    again = LD.backfill_symbol(spark, src.incrementals, src.snapshots, src.trades, src.lake_files, scratch, "WDOJ25", "trades", overwrite=False)
    assert again.count() == 0


def test_catalog_csv_round_trip_keeps_spaces_and_case(spark, scratch):
    # Made-up titles with padding, case and a comma.
    rows = [("events", " DOLH25-incremental-2025-02-03 "), ("trades", "dolh25-2025-02-03"), ("mirror", "2025-02-03,x"), ("mirror", "2025-02-03,x")]
    cat = spark.createDataFrame(rows, "catalog string, title string")
    path = os.path.join(scratch, "catalog")
    LD.write_catalog(cat, path)
    assert _rows(LD.read_catalog(spark, path)) == sorted(rows)


def test_rerun_without_snapshots_or_open_state_reads_back_nothing_old(spark, src, scratch):
    reset = src.snapshots.select("symbol", F.to_date("ts").alias("d")).distinct()
    one = src.incrementals.where("status = 'OPEN'").select("symbol", F.to_date("ts").alias("d")).join(reset, ["symbol", "d"]).orderBy("symbol", "d").first()
    of = lambda df: df.where((F.col("symbol") == one.symbol) & (F.to_date("ts") == F.lit(one.d)))
    events, snaps = of(src.incrementals), of(src.snapshots)
    stored = ("snapshots", "order_book", "level_book")
    counts = lambda: [LD.read_stored(spark, scratch, d).count() for d in stored]
    LD.ingest_book_events(spark, events, snaps, scratch)
    LD.build_books(spark, events, snaps, scratch)
    before = counts()
    assert all(before)
    closed = events.withColumn("status", F.lit("CLOSED"))
    LD.ingest_book_events(spark, closed, snaps.limit(0), scratch)
    assert LD.build_books(spark, closed, snaps, scratch).count() == 0
    assert counts() == [0, 0, 0]
    LD.ingest_book_events(spark, events, snaps, scratch)
    LD.build_books(spark, events, snaps, scratch)
    assert counts() == before


def test_mirror_backfill_takes_open_bounds(spark, src, scratch):
    args = (spark, src.incrementals, src.snapshots, src.trades, src.mirror, src.catalog_titles, src.lake_files, scratch, "mirror")
    assert LD.backfill_missing(*args).count() == LD.L.read_manifest(spark, scratch).count()


def test_empty_titles_survive_and_short_dates_have_no_kind(spark, scratch):
    titles = spark.createDataFrame([("", "events"), ("DOLH25-incremental-2025-3-7", "events"), ("DOLH25-2025-03-07", "trades")], "title string, catalog string")
    LD.write_catalog(titles, scratch + "/c")
    assert _rows(LD.read_catalog(spark, scratch + "/c")) == _rows(titles.select("catalog", "title"))
    assert {r.title: r.kind for r in CA.parse_titles(titles).collect()} == {"": None, "DOLH25-incremental-2025-3-7": None, "DOLH25-2025-03-07": "trades"}


def test_nightly_refresh_fills_every_gap_that_the_source_can(spark, data_dir, scratch):
    src = Sources(spark, os.path.join(data_dir, "sf0.001"))
    tables = (src.incrementals, src.snapshots, src.trades, src.mirror, src.catalog_titles, src.lake_files)
    day = src.incrementals.agg(F.max(F.to_date("ts"))).first()[0]
    first = LD.nightly_refresh(spark, *tables, scratch + "/lake", scratch + "/c1", day).collect()
    date_of = {"incremental": F.to_date("ts"), "snapshot": F.to_date("ts"), "trades": F.to_date("ts"), "mirror": F.to_date(F.timestamp_micros(F.expr("ts div 1000")))}
    held = {}
    for (name, date), df in zip(date_of.items(), tables):
        symbol = F.lit(None) if name == "mirror" else F.col("symbol")
        held |= {(name, r.s, r.d): r.n for r in df.groupBy(symbol.alias("s"), date.alias("d")).agg(F.count("*").alias("n")).collect()}
    gaps = {(r.dataset, r.symbol, r.trade_date) for r in CA.gap_report(LD.read_catalog(spark, scratch + "/c1"), src.lake_files).collect()}
    assert {(r.dataset, r.symbol, r.trade_date) for r in first} == gaps and len(first) == len(gaps)
    books = {(r.symbol, r.trade_date): r["count"] for r in LD.read_stored(spark, scratch + "/lake", "order_book").groupBy("symbol", "trade_date").count().collect()}
    for r in first:
        there = held.get((r.dataset, r.symbol, r.trade_date), 0)
        alone = r.dataset == "snapshot" and ("incremental", r.symbol, r.trade_date) not in gaps
        assert r.rows == (0 if alone else there)
        assert r.outcome == ("loaded" if r.rows else "left" if there else "no_source")
        assert r.book_rows == (books.get((r.symbol, r.trade_date), 0) if r.dataset == "incremental" else 0)
    assert books and {r.outcome for r in first} >= {"loaded", "no_source"}
    again = LD.nightly_refresh(spark, *tables, scratch + "/lake", scratch + "/c2", day).collect()
    assert again and all(r.outcome != "loaded" for r in again)
