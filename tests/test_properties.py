"""Properties of whole-table results: independence from partitioning and batch size, conservation."""

import os
from collections import Counter

from pyspark.sql import functions as F

from booklake.operators.levels import build_level_book
from booklake.operators.replay import build_order_book
from booklake.sources.tables import Sources


def _books(spark, root):
    s = Sources(spark, root)
    rows = build_order_book(s.incrementals, s.snapshots).collect()
    return Counter((r["symbol"], r["trade_date"], r["book_side"], r["inc_code"], repr(r["orders"])) for r in rows)


def test_replay_ignores_partition_count_and_batch_size(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    base = _books(spark, root)
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        assert _books(spark, root) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old_batch)


def test_untruncated_levels_conserve_quantity(spark, data_dir):
    s = Sources(spark, os.path.join(data_dir, "sf0.01"))
    books = build_order_book(s.incrementals, s.snapshots)
    levels = build_level_book(books, max_levels=100000)
    order_qty = F.aggregate("orders", F.lit(0).cast("long"), lambda acc, o: acc + F.coalesce(o["quantity"], F.lit(0).cast("long")))
    level_qty = F.aggregate("levels", F.lit(0).cast("long"), lambda acc, lv: acc + F.coalesce(lv["quantity"], F.lit(0).cast("long")))
    key = ["symbol", "trade_date", "book_side", "inc_code"]
    joined = books.select(*key, order_qty.alias("a")).join(levels.select(*key, level_qty.alias("b")), key)
    assert joined.count() == books.count()
    assert joined.where(F.col("a") != F.col("b")).count() == 0
