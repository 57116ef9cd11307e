"""Stays of orders in many book rows at once.

This module runs inside Python workers. It imports nothing from the package,
so a cluster does not need the package installed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Rows count as neighbours only within 2**16 consecutive event ordinals, so a long session can be dealt to tasks in such blocks.
ORDINAL_BLOCK_BITS = 16


def order_stays(books: pa.RecordBatch) -> pa.RecordBatch:
    """One row per order and run of neighbouring rows that hold it, and one without an order for each run's first row.

    A run is the rows of one side and block in the order of their events.
    ``left_i`` and ``left_ts`` tell the run's next row after the order's last
    one, NULL if there is none.
    """
    i = books.column("inc_code").to_numpy()
    keys = [books.column(name).dictionary_encode().indices.to_numpy() for name in ("symbol", "trade_date", "book_side")]
    starts = np.ones(len(i), bool)
    starts[1:] = np.any([k[1:] != k[:-1] for k in (*keys, i >> ORDINAL_BLOCK_BITS)], axis=0)
    run = np.cumsum(starts)

    orders = books.column("orders")
    sizes = orders.value_lengths().fill_null(0).to_numpy()
    row = np.repeat(np.arange(len(i)), sizes)
    slot = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    slots = orders.flatten()
    order = slots.flatten()[slots.type.get_field_index("order_id")]
    known = np.flatnonzero(order.is_valid().to_numpy(zero_copy_only=False))
    order, row, slot = order.fill_null(0).to_numpy()[known], row[known], slot[known]

    # The sort is stable, so the rows of an order stay in their order.
    by = np.lexsort((order, run[row]))
    order, row, slot = order[by], row[by], slot[by]
    new = np.ones(len(row), bool)
    new[1:] = (order[1:] != order[:-1]) | (run[row[1:]] != run[row[:-1]])
    other_row = new.copy()
    other_row[1:] |= row[1:] != row[:-1]
    at = np.flatnonzero(new)
    last = row[np.append(at[1:], len(row)) - 1] if len(at) else at
    states, best = (np.add.reduceat(other_row.astype(np.int64), at), np.minimum.reduceat(slot, at)) if len(at) else (at, at)
    after = np.minimum(last + 1, len(i) - 1)
    stayed = (after == last) | starts[after]

    heads = np.flatnonzero(starts)
    first = pa.array(np.concatenate([row[at], heads]))
    of_order = lambda values, **kw: pa.concat_arrays([pa.array(values, pa.int64(), **kw), pa.nulls(len(heads), pa.int64())])
    ends, following = of_order(last), of_order(after, mask=stayed)
    columns = {name: books.column(name).take(first) for name in ("symbol", "trade_date", "book_side")} | {
        "order_id": of_order(order[at]),
        "first_i": books.column("inc_code").take(first),
        "first_ts": books.column("ts").take(first),
        "last_i": books.column("inc_code").take(ends),
        "left_i": books.column("inc_code").take(following),
        "left_ts": books.column("ts").take(following),
        "states": of_order(states),
        "best_slot": of_order(best),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
