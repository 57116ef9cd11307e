"""How books are stored and read back: few files, and no shuffle of whole books."""

import datetime as dt
from pathlib import Path

from booklake.plans.loads import build_books, read_stored
from booklake.sources.schemas import INCREMENTALS, SNAPSHOTS


def _store_books(spark, root, sessions=None):
    # Made-up sessions with a reset, whose events go to both sides.
    events, snaps = [], []
    for s in range(6):
        at = lambda k: dt.datetime(2025, 2, 3 + s % 2, 12, 0, k, tzinfo=dt.timezone.utc)
        kinds = ["STATUS", "STARTED", "INSERT", "INSERT", "STARTED", "INSERT", "INSERT"]
        for k, kind in enumerate(kinds):
            side = None if kind != "INSERT" else "AB"[k % 2]
            events.append((s * 10 + k, at(k), f"SYM{s}", k, kind, side, 1, 10.0 + k, 5, 1, k, None, "OPEN" if kind == "STATUS" else None))
            if kind == "STARTED":
                snaps.append((at(k), f"SYM{s}", k, "B", 1, 9.0, 5, 1, 99))
    return build_books(spark, spark.createDataFrame(events, INCREMENTALS), spark.createDataFrame(snaps, SNAPSHOTS), root, sessions)


def test_each_session_is_stored_in_one_file(spark, scratch):
    _store_books(spark, scratch)
    for book in ("order_book", "level_book"):
        folders = [f for f in Path(scratch, book).glob("*/*") if f.is_dir()]
        assert len(folders) == 6
        assert [len(list(f.glob("*.parquet"))) for f in folders] == [1] * 6


def test_stored_level_books_are_read_without_a_shuffle(spark, scratch):
    _store_books(spark, scratch)
    sized = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        books = read_stored(spark, scratch, "level_book")
        assert books.count() > 0
        plan = books._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", sized)
    assert "SortMergeJoin" not in plan
