"""Lake file names and catalog titles: parsing and formatting.

A title names one stored file of the lake without its ``.parquet`` suffix:

* ``SYMBOL-incremental-DATE`` and ``SYMBOL-snapshot-DATE``: book events and snapshots;
* ``SYMBOL-FIELD-SIDE-DATE`` with SIDE ``bid`` or ``ask``: one field of a book;
* ``SYMBOL-DATE``: trades;
* ``DATE`` and ``DATE_processed``: the raw and the processed account mirror.

DATE is ``YYYY-MM-DD``. Everything is case-sensitive. A title of another
shape has a NULL kind; a date that does not exist (``2025-02-30``) or is not
written ``YYYY-MM-DD`` (``2025-3-7``) gives a NULL date but keeps its kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of stored files.
INCREMENTAL, SNAPSHOT, BOOK, TRADES, MIRROR, MIRROR_PROCESSED = (
    "incremental",
    "snapshot",
    "book",
    "trades",
    "mirror",
    "mirror_processed",
)

# Top-level lake folders, one per dataset.
DATASETS = ("events", "trades", "mirror", "order_book", "level_book")

# Which kinds of file each dataset folder holds.
DATASET_KINDS = {
    "events": (INCREMENTAL, SNAPSHOT),
    "trades": (TRADES,),
    "mirror": (MIRROR, MIRROR_PROCESSED),
    "order_book": (BOOK,),
    "level_book": (BOOK,),
}

# Fields stored per book side in the one-field-per-file layout.
ORDER_BOOK_FIELDS = ("price", "quantity", "broker", "inc_code", "order_id")
LEVEL_BOOK_FIELDS = ("price", "quantity", "broker", "level_len")
BOOK_SIDES = ("bid", "ask")

_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
_SHAPES = [
    (MIRROR, rf"^{_DATE}$", None, None, None, 1),
    (MIRROR_PROCESSED, rf"^{_DATE}_processed$", None, None, None, 1),
    (INCREMENTAL, rf"^([^-]+)-incremental-{_DATE}$", 1, None, None, 2),
    (SNAPSHOT, rf"^([^-]+)-snapshot-{_DATE}$", 1, None, None, 2),
    (BOOK, rf"^([^-]+)-([^-]+)-(bid|ask)-{_DATE}$", 1, 2, 3, 4),
    (TRADES, rf"^([^-]+)-{_DATE}$", 1, None, None, 2),
]


def strip_parquet(name: Column) -> Column:
    """The name without one trailing ``.parquet``."""
    return F.regexp_replace(name, r"\.parquet$", "")


def iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; another form or an impossible date gives NULL."""
    strict = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(strict, F.try_to_date(text, "yyyy-MM-dd"))


def parse_title(name: Column) -> Column:
    """Struct of (symbol, kind, field, side, trade_date) parsed from a title or file name."""
    base = strip_parquet(name)
    kind = F.lit(None).cast("string")
    symbol = F.lit(None).cast("string")
    field = F.lit(None).cast("string")
    side = F.lit(None).cast("string")
    date_text = F.lit(None).cast("string")
    # Later shapes are tried only when earlier ones fail: build the CASE from the last.
    for shape_kind, pattern, sym_g, field_g, side_g, date_g in reversed(_SHAPES):
        hit = base.rlike(pattern)
        kind = F.when(hit, F.lit(shape_kind)).otherwise(kind)
        symbol = F.when(hit, F.regexp_extract(base, pattern, sym_g) if sym_g else F.lit(None).cast("string")).otherwise(symbol)
        field = F.when(hit, F.regexp_extract(base, pattern, field_g) if field_g else F.lit(None).cast("string")).otherwise(field)
        side = F.when(hit, F.regexp_extract(base, pattern, side_g) if side_g else F.lit(None).cast("string")).otherwise(side)
        date_text = F.when(hit, F.regexp_extract(base, pattern, date_g)).otherwise(date_text)
    return F.struct(
        symbol.alias("symbol"),
        kind.alias("kind"),
        field.alias("field"),
        side.alias("side"),
        iso_date(date_text).alias("trade_date"),
    )


def dataset_of_path(directory: Column) -> Column:
    """The first folder of a directory path that names a lake dataset, else NULL."""
    return F.get(F.filter(F.split(directory, "/"), lambda x: x.isin(*DATASETS)), 0)


def title_of(kind: str, symbol: Column | None, trade_date: Column) -> Column:
    """Format a catalog title for a symbol-day (or a day, for the mirror)."""
    day = F.date_format(trade_date, "yyyy-MM-dd")
    if kind == INCREMENTAL:
        return F.concat_ws("-", symbol, F.lit("incremental"), day)
    if kind == SNAPSHOT:
        return F.concat_ws("-", symbol, F.lit("snapshot"), day)
    if kind == TRADES:
        return F.concat_ws("-", symbol, day)
    if kind == MIRROR:
        return day
    if kind == MIRROR_PROCESSED:
        return F.concat(day, F.lit("_processed"))
    raise ValueError(f"no title format for kind {kind!r}")
