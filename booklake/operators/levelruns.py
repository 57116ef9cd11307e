"""Price levels of many order rows at once, and checks of them.

This module runs inside Python workers. It imports nothing from the package,
so a cluster does not need the package installed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEVEL_FIELDS = [
    pa.field("price", pa.float64()),
    pa.field("quantity", pa.int64()),
    pa.field("broker", pa.int32()),
    pa.field("level_len", pa.int32()),
]


def _slots_of_price(row: np.ndarray, price: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For each run of equal prices, the slots with its price in the whole row.

    Only rows whose prices neither rise nor fall throughout can repeat a price in another run.
    """
    if len(row) < 2:
        return slots
    inside, up, down = row[1:] == row[:-1], price[1:] > price[:-1], price[1:] < price[:-1]
    # Where the price turns, or stays as it was before a hole.
    turns = inside & ~(up | down)
    turns[1:] |= inside[1:] & inside[:-1] & (up[1:] != up[:-1])
    if not turns.any():
        return slots
    turning = np.zeros(row[-1] + 1, bool)
    turning[row[1:][turns]] = True
    mixed = np.flatnonzero(turning[row])
    order = mixed[np.lexsort((price[mixed], row[mixed]))]
    first = np.concatenate([[True], (np.diff(row[order]) != 0) | (np.diff(price[order]) != 0)])
    sums = np.add.reduceat(slots[order], np.flatnonzero(first))
    out = slots.copy()
    out[order] = sums[np.cumsum(first) - 1]
    return out


def _slots_of_first_price(row: np.ndarray, price: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """As ``_slots_of_price``, but right for the first run of each row only, which needs no sorting."""
    if not len(row):
        return slots
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    sizes = np.diff(first, append=len(row))
    out = slots.copy()
    out[first] = np.add.reduceat(np.where(price == np.repeat(price[first], sizes), slots, 0), first)
    return out


def levels_of(orders: pa.ListArray, max_levels: int | None) -> pa.ListArray:
    """The first ``max_levels`` levels of each list of orders (see ``levels.levels_expr``)."""
    sizes = pc.fill_null(pc.list_value_length(orders), 0).to_numpy(zero_copy_only=False)
    slots = orders.flatten()
    column = dict(zip((f.name for f in slots.type), slots.flatten()))
    as_numpy = lambda values: values.to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    hole, unpriced = as_numpy(slots.is_null()), as_numpy(column["price"].is_null())
    price = as_numpy(column["price"].fill_null(0.0))
    starts = np.ones(len(row), bool)
    alike = (hole[1:] & hole[:-1]) | (~unpriced[1:] & ~unpriced[:-1] & (price[1:] == price[:-1]))
    starts[1:] = (row[1:] != row[:-1]) | ~alike
    at = np.flatnonzero(starts)

    row, hole, price, priced = row[at], hole[at], price[at], ~unpriced[at]
    length = np.where(hole, 0, 1)
    # The first level of a row may be a hole or have no price; then its length doesn't count prices.
    count = _slots_of_first_price if max_levels == 1 else _slots_of_price
    length[priced] = count(row[priced], price[priced], np.diff(at, append=len(starts))[priced])
    if len(at):
        quantity = np.add.reduceat(as_numpy(column["quantity"].fill_null(0)), at)
        unknown = ~hole & ~np.logical_or.reduceat(as_numpy(column["quantity"].is_valid()), at)
    else:
        quantity, unknown = np.zeros(0, np.int64), np.zeros(0, bool)
    broker = pc.if_else(pa.array(hole), pa.scalar(0, pa.int32()), column["broker"].take(pa.array(at)))

    runs = np.bincount(row, minlength=len(sizes))
    rank = np.arange(len(at)) - np.repeat(np.cumsum(runs) - runs, runs)
    kept = pa.array(rank < (len(at) if max_levels is None else max_levels))
    levels = pa.StructArray.from_arrays(
        [
            pa.array(price, mask=~priced & ~hole),
            pa.array(quantity, pa.int64(), mask=unknown),
            broker,
            pa.array(length.astype(np.int32)),
        ],
        fields=_LEVEL_FIELDS,
    ).filter(kept)
    counts = np.bincount(row[as_numpy(kept)], minlength=len(sizes))
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, levels, mask=orders.is_null())


def level_rows(books: pa.RecordBatch, max_levels: int | None) -> pa.RecordBatch:
    """Book rows with ``levels`` in place of their ``orders``."""
    at = books.schema.names.index("orders")
    return books.set_column(at, "levels", levels_of(books.column(at), max_levels))


def check_rows(books: pa.RecordBatch) -> pa.RecordBatch:
    """Level-book rows with the checks ``out_of_order`` and ``holed``, and only the first of their ``levels``."""
    levels = books.column("levels")
    sizes = pc.fill_null(pc.list_value_length(levels), 0).to_numpy(zero_copy_only=False)
    slots = levels.flatten()
    row = np.repeat(np.arange(len(sizes)), sizes)
    prices = slots.flatten()[slots.type.get_field_index("price")]
    price, priced = prices.fill_null(0.0).to_numpy(), prices.is_valid().to_numpy(zero_copy_only=False)

    empties = np.concatenate([[0], np.cumsum(priced & (price == 0.0))])
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    after_empty = empties[1:] > empties[starts][row]
    holed = np.zeros(len(sizes), bool)
    holed[row[after_empty & priced & (price != 0.0)]] = True

    above = priced & ~after_empty
    of, price = row[above], price[above]
    bid = pc.fill_null(pc.equal(books.column("book_side"), "bid"), False).to_numpy(zero_copy_only=False)
    wrong = np.where(bid[of[1:]], price[1:] > price[:-1], price[1:] < price[:-1]) & (of[1:] == of[:-1])
    out_of_order = np.zeros(len(sizes), bool)
    out_of_order[of[1:][wrong]] = True

    offsets = np.concatenate([[0], np.cumsum(sizes > 0)]).astype(np.int32)
    top = pa.ListArray.from_arrays(pa.array(offsets), slots.take(pa.array(starts[sizes > 0])), mask=levels.is_null())
    books = books.set_column(books.schema.names.index("levels"), "levels", top)
    return books.append_column("out_of_order", pa.array(out_of_order)).append_column("holed", pa.array(holed))
