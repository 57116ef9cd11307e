"""Overdue files against a plain comparison of deadlines and arrivals, for several cuts of the stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from booklake.plans import jobs
from booklake.sources.tables import Sources
from booklake.streaming.arrivals import LISTING_SCAN
from booklake.streaming.overdue import arrivals, overdue_files, read_overdue

UTC = dt.timezone.utc


def watched(spark, rows, catalog, base, cuts):
    low = 0
    for high in [*cuts, len(rows)]:
        spark.createDataFrame(rows[low:high], LISTING_SCAN).write.mode("append").parquet(f"{base}/listings")
        overdue_files(spark, f"{base}/listings", catalog, f"{base}/watch", f"{base}/checkpoint").awaitTermination()
        low = high
    return sorted((r.dataset, r.symbol or "", r.trade_date, r.us) for r in read_overdue(spark, f"{base}/watch").select("*", F.unix_micros("deadline").alias("us")).collect())


def test_late_punctual_and_missing_files(spark, scratch):
    titles = [("ABCD1-2025-02-03", "trades"), ("ABCD1-2025-02-04", "trades"), ("ABCD1-2025-02-05", "trades"), ("2025-02-03", "mirror"), ("ABCD1-2025-03-03", "trades")]
    file = lambda folder, name, at: (f"/lake/{folder}/{name}", f"/lake/{folder}", name, 1, at, 1)
    due = dt.datetime(2025, 2, 4, 2, tzinfo=UTC)
    rows = [
        file("trades", "ABCD1-2025-02-03.parquet", due),  # just in time
        file("mirror", "2025-02-03.parquet", due + dt.timedelta(microseconds=1)),  # just too late
        file("trades", "ABCD1-2025-02-05.parquet", due + dt.timedelta(days=3)),  # late; that of the day before never comes
    ]
    catalog = spark.createDataFrame(titles, "title string, catalog string")
    got = watched(spark, rows, catalog, scratch, [1, 2])
    assert [(g[0], str(g[2])) for g in got] == [("mirror", "2025-02-03"), ("trades", "2025-02-04"), ("trades", "2025-02-05")]


@pytest.mark.parametrize("shares", [[], [0.2, 0.21, 0.7]])
def test_whole_tables_for_any_cut(spark, data_dir, scratch, shares):
    root = os.path.join(data_dir, "odd")
    source = Sources(spark, root)
    rows = source.lake_files.select(*LISTING_SCAN.names).orderBy("modified").collect()
    rows = [(*r[:4], r.modified.astimezone(UTC), r.scan) for r in rows]
    expected = jobs.CA.gap_report(source.catalog_titles, source.lake_files.limit(0)).collect()
    first = {}
    for r in arrivals(source.lake_files).withColumn("us", F.unix_micros("modified")).collect():
        key = (r.dataset, r.symbol or "", r.trade_date)
        first[key] = min(first.get(key, r.us), r.us)
    end = int(max(r[4] for r in rows).timestamp() * 1e6)
    want = []
    for r in expected:
        due = ((r.trade_date - dt.date(1970, 1, 1)).days + 1) * 86_400_000_000 + 7_200_000_000
        if due < end and first.get((r.dataset, r.symbol or "", r.trade_date), due + 1) > due:
            want.append((r.dataset, r.symbol or "", r.trade_date, due))
    assert watched(spark, rows, source.catalog_titles, scratch, [int(s * len(rows)) for s in shares]) == sorted(want)
