"""The audit streams resume from their checkpoints and record each path once."""

import os

import datetime as dt

from booklake.streaming.arrivals import file_arrivals, lake_arrivals, read_audit


def _touch(path, size):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"x" * size)


def test_lake_arrivals_resume_without_duplicates(spark, scratch):
    lake, audit, ckpt = f"{scratch}/lake", f"{scratch}/audit", f"{scratch}/ckpt"
    _touch(f"{lake}/events/A-incremental-2025-02-03.parquet", 10)
    _touch(f"{lake}/trades/A-2025-02-03.parquet", 20)
    lake_arrivals(spark, lake, audit, ckpt).awaitTermination()
    _touch(f"{lake}/trades/A-2025-02-04.parquet", 30)
    lake_arrivals(spark, lake, audit, ckpt).awaitTermination()
    lake_arrivals(spark, lake, audit, ckpt).awaitTermination()
    rows = read_audit(spark, audit).collect()
    paths = sorted(r["path"] for r in rows)
    assert paths == sorted(
        [f"{lake}/events/A-incremental-2025-02-03.parquet", f"{lake}/trades/A-2025-02-03.parquet", f"{lake}/trades/A-2025-02-04.parquet"]
    )


def test_listing_stream_keeps_first_scan(spark, scratch):
    listing_dir, audit, ckpt = f"{scratch}/listings", f"{scratch}/audit", f"{scratch}/ckpt"
    ts = dt.datetime(2025, 2, 3, 12, tzinfo=dt.timezone.utc)
    rows = [("/l/a.parquet", 1, 1), ("/l/b.parquet", 2, 1), ("/l/a.parquet", 5, 2), ("/l/c.parquet", 3, 2)]
    schema = "path string, directory string, file string, length long, modified timestamp, scan int"
    for scan in (1, 2):
        part = [(p, "/l", p[3:], n, ts, s) for p, n, s in rows if s == scan]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(listing_dir)
        file_arrivals(spark, listing_dir, audit, ckpt).awaitTermination()
    got = sorted((r["path"], r["length"], r["first_scan"]) for r in read_audit(spark, audit).collect())
    assert got == [("/l/a.parquet", 1, 1), ("/l/b.parquet", 2, 1), ("/l/c.parquet", 3, 2)]
