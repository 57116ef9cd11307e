"""Reader for books stored as wide tables with one file per field.

In that layout every session side of a book has a file for each field, named
``order_book/YYYY-MM/SYMBOL-FIELD-SIDE-DATE.parquet`` or the same under
``level_book``. Row r of every file belongs to the r-th book row, and its
columns ``bid_0``, ``bid_1``, ... or ``ask_0``, ... are the slots from the top
down. An ``inc_code`` file has the single column ``0``. All values are
floating-point numbers, and 0 stands for an empty slot.

The fields of each (session, side, row) are brought together in one
aggregation, so the work spreads over the cluster by row, not by file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booklake.functions.titles import BOOK, BOOK_SIDES, LEVEL_BOOK_FIELDS, ORDER_BOOK_FIELDS, dataset_of_path, parse_title
from booklake.sources.schemas import LEVEL, ORDER

FIELDS = {"order_book": ORDER_BOOK_FIELDS, "level_book": LEVEL_BOOK_FIELDS}


def _file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def read_wide_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, row, ts, cells) of every wide file under ``folder``, read in one scan.

    ``cells`` are a row's columns in slot order. Files narrower than others
    give NULL cells behind their last column.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(folder)

    def cells(pattern: str) -> Column:
        found = sorted((c for c in raw.columns if re.fullmatch(pattern, c)), key=lambda c: int(c.split("_")[-1]))
        return F.array(*(F.col(f"`{c}`").cast("double") for c in found)).cast("array<double>")

    path = F.col("_metadata.file_path")
    name = parse_title(_file_name(path))
    sides = [F.when(name["side"] == side, cells(f"{side}_[0-9]+")) for side in BOOK_SIDES]
    index = [F.col(c).cast("timestamp") for c in raw.columns if c.startswith("__index_level_")]
    return raw.select(
        path.alias("path"),
        F.col("_metadata.row_index").alias("row"),
        F.coalesce(*index, F.lit(None).cast("timestamp")).alias("ts"),
        F.when(name["field"] == "inc_code", cells("0")).otherwise(F.coalesce(*sides)).alias("cells"),
    )


def _slots(book: str, kind, empty: Column) -> Column:
    """The slots of a book as structs of ``kind``; empty ones are ``empty``, and left out at the end.

    A slot is empty if its price is 0, or if its price is NULL and its other
    fields are too or are 0. Without any file of the book the result is NULL.
    """
    fields = kind.fieldNames()
    held = {f: F.col(f"{book}_{f}") for f in fields}
    zipped = F.arrays_zip(*(F.col(f"_{book}_{f}") for f in fields))
    value = lambda x, f: x[f"_{book}_{f}"]

    def is_empty(x: Column) -> Column:
        others = [F.coalesce(value(x, f), F.lit(0.0)) == 0 for f in ("quantity", "broker")]
        return F.when(value(x, "price").isNotNull(), value(x, "price") == 0).otherwise(others[0] & others[1])

    last = F.array_max(F.transform(zipped, lambda x, i: F.when(~is_empty(x), i + 1)))
    slot = lambda x: F.when(is_empty(x), empty).otherwise(
        F.struct(*(value(x, f).cast(kind[f].dataType).alias(f) for f in fields))
    )
    return F.when(F.coalesce(*held.values()).isNotNull(), F.slice(F.transform(zipped, slot), 1, F.coalesce(last, F.lit(0)))).cast(
        f"array<{kind.simpleString()}>"
    )


def read_flat_layout(cells: DataFrame) -> DataFrame:
    """Both books of wide files, as one row for each (symbol, trade_date, book_side, row).

    ``cells`` holds path, row, ts and cells, as :func:`read_wide_files` gives
    them. ``orders`` has NULL for an empty slot between orders and ``levels``
    has (0, 0, 0, 0) for an empty level; slots behind the last one are
    padding. A book without files for a side is NULL, and so is a field whose
    file is missing. ``inc_code`` names the event of a row, for the level book
    too. Files with other names are ignored, and repeated rows count once.
    """
    path = F.col("path")
    rows = cells.select(parse_title(_file_name(path)).alias("name"), dataset_of_path(path).alias("book"), "row", "ts", "cells")
    rows = rows.where((F.col("name.kind") == BOOK) & F.col("name.trade_date").isNotNull())
    held = [
        F.first(F.when((F.col("book") == book) & (F.col("name.field") == field), F.col("cells")), ignorenulls=True).alias(f"{book}_{field}")
        for book, fields in FIELDS.items()
        for field in fields
    ]
    keys = [F.col("name.symbol").alias("symbol"), F.col("name.trade_date").alias("trade_date"), F.col("name.side").alias("book_side"), "row"]
    found = rows.groupBy(*keys).agg(F.min("ts").alias("ts"), *held)
    # a missing file counts as one without columns, as zipping needs every array
    none = F.array().cast("array<double>")
    found = found.withColumns({f"_{book}_{f}": F.coalesce(f"{book}_{f}", none) for book, fields in FIELDS.items() for f in fields})
    hole = F.expr("named_struct('price', 0D, 'quantity', 0L, 'broker', 0, 'level_len', 0)")
    return found.select(
        "symbol", "trade_date", "book_side", "row", "ts",
        F.get("order_book_inc_code", F.lit(0)).cast("long").alias("inc_code"),
        _slots("order_book", ORDER, F.lit(None)).alias("orders"),
        _slots("level_book", LEVEL, hole).alias("levels"),
    )
