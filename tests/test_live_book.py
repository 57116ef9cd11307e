"""The live books against the last rows of a full replay, for any cut of the feed into batches and runs."""

import os
import random

import pytest
from pyspark.sql import functions as F

from booklake.operators.replay import build_order_book
from booklake.sources.tables import Sources
from booklake.streaming.live_book import live_book, read_live_books


@pytest.mark.parametrize("folder, runs", [("sf0.001", 1), ("odd", 4)])
def test_live_books_equal_the_replay(spark, data_dir, scratch, folder, runs):
    source = Sources(spark, os.path.join(data_dir, folder))
    rows = source.incrementals.toArrow().to_pylist()
    ids = sorted({r["id"] for r in rows})
    cuts = sorted(random.Random(runs).sample(ids, runs - 1)) + [ids[-1] + 1]
    low = ids[0]
    for high in cuts:
        part = source.incrementals.where(F.col("id").between(low, high - 1))
        part.orderBy(F.rand(1)).write.mode("append").parquet(f"{scratch}/feed")
        live_book(spark, f"{scratch}/feed", source.snapshots, f"{scratch}/lake", f"{scratch}/checkpoint").awaitTermination()
        low = high
    books = build_order_book(source.incrementals, source.snapshots)
    last = books.groupBy("symbol", "trade_date", "book_side").agg(F.max_by(F.struct(*books.columns[3:]), "inc_code").alias("row"))
    want = last.select("symbol", "trade_date", "book_side", "row.*")
    got = read_live_books(spark, f"{scratch}/lake")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
